"""The command-line runner finds every report job by name."""

from __future__ import annotations

import os
import tempfile

import pytest

from wreckon.__main__ import find_job, main, report_names
from wreckon.plans.prepare import prepare_from
from wreckon.sources.tables import Tables


def test_every_name_resolves_to_a_job():
    names = report_names()
    assert "county_rates" in names and "stream_daily_state_counts" in names
    assert all(callable(find_job(n)) for n in names)
    with pytest.raises(SystemExit):
        find_job("no_such_report")


def test_run_writes_the_result(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ranking")
    assert main(["county_ranking", "--data", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["county", "rank"]


def test_one_state_year_and_county(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hours")
    raw = prepare_from(Tables(spark, tiny), "TX").where("year = 2018")
    county, n = raw.groupBy("county").count().orderBy("count", "county", ascending=False).first()
    args = ["hourly_counts", "--data", tiny, "--state", "TX", "--period", "2018", "--county", county, "--out", out]
    assert main(args) == 0
    rows = spark.read.parquet(out).collect()
    assert {r["county"] for r in rows} == {county} and sum(r["n"] for r in rows) == n


def test_a_choice_that_a_report_lacks(tiny):
    with pytest.raises(SystemExit):
        main(["holiday_calendar", "--data", tiny, "--period", "2018"])
