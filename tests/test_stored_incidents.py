"""Reports from a stored incident table equal those prepared from the raw feed."""

from __future__ import annotations

from dataclasses import replace

import pytest
from wreckon.__main__ import find_job, main
from wreckon.config import DEFAULT
from wreckon.plans.prepare import run_preparation
from wreckon.sources.tables import Tables


@pytest.fixture(scope="module")
def stored(spark, tiny, tmp_path_factory):
    """Every state's incidents, with the raw columns that single reports need."""
    out = tmp_path_factory.mktemp("stored")
    run_preparation(spark, Tables(spark, tiny), f"{out}/incidents", f"{out}/quarantine", None, ["end_time", "sunrise_sunset"])
    return f"{out}/incidents"


def test_a_year_reads_only_its_partition(spark, tiny, stored):
    hours = find_job("hourly_counts")(spark, tiny, replace(DEFAULT, incidents=stored), "2018")
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2018" in plan


def test_column_that_was_not_stored(spark, tiny, tmp_path):
    run_preparation(spark, Tables(spark, tiny), f"{tmp_path}/incidents", f"{tmp_path}/quarantine")
    with pytest.raises(ValueError, match="without end_time"):
        find_job("incident_duration_profile")(spark, tiny, replace(DEFAULT, incidents=f"{tmp_path}/incidents"))


def test_from_the_command_line(spark, tiny, stored, tmp_path):
    args = ["county_ranking", "--data", tiny, "--state", "TX", "--out"]
    assert main([*args, f"{tmp_path}/a", "--incidents", stored]) == 0 and main([*args, f"{tmp_path}/b"]) == 0
    a, b = (sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").collect())) for name in "ab")
    assert a == b and a
    with pytest.raises(SystemExit):
        main(["late_arrivals_by_day", "--data", tiny, "--incidents", stored])
