"""Published tables hold what the single reports return, and come from one preparation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from wreckon.config import ReportConfig
from wreckon.plans.dashboard import period_reports, publish_dashboard
from wreckon.plans.prepare import read_incidents
from wreckon.plans.reference_sql import available, reference_sql
from wreckon.sources.tables import Tables


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("dashboard") / "ca")
    summary = publish_dashboard(spark, Tables(spark, sf001), out).collect()
    return out, {(r.report, r.period): (r.row_count, r.n_total) for r in summary}


def test_tables_equal_the_single_reports(spark, sf001, published):
    out, summary = published
    con = duck(sf001)
    for report in sorted({name for name, _ in summary} & set(available())):
        table = spark.read.parquet(f"{out}/reports/{report}")
        if (report, "2016-2019") in summary and not report.startswith("severity_share"):
            table = table.where(F.col("period") == "2016-2019").drop("period")
        columns = con.sql(reference_sql(report)).columns
        assert assert_same_rows(table.select(*columns), con, reference_sql(report)) > 0, report


def test_summary(spark, published):
    out, summary = published
    assert len(summary) == 18 * 5 + 4
    incidents = read_incidents(spark, f"{out}/incidents")
    per_year = {str(r.year): r["count"] for r in incidents.groupBy("year").count().collect()}
    for year in ("2016", "2017", "2018", "2019"):
        assert summary["city_counts", year][1] == summary["severity_points", year][0] == per_year[year]
        assert summary["severity_points", year][1] is None
    assert summary["hourly_counts", "2016-2019"][1] == sum(per_year[y] for y in ("2016", "2017", "2018", "2019"))
    assert summary["extreme_counties", "2017"][0] == 6 and summary["report_dimensions", None][1] is None


def test_reports_read_the_stored_incidents(spark, sf001, published):
    incidents = read_incidents(spark, f"{published[0]}/incidents")
    for name, report in period_reports(incidents, Tables(spark, sf001), ReportConfig()).items():
        assert not [f for f in report().inputFiles() if "accidents_raw" in f], name


def test_state_without_incidents(spark, tiny, tmp_path):
    summary = publish_dashboard(spark, Tables(spark, tiny), str(tmp_path / "zz"), ReportConfig("ZZ")).collect()
    counts = {(r.report, r.period): (r.row_count, r.n_total) for r in summary}
    assert len(counts) == 94
    assert {v for k, v in counts.items() if k[1]} == {(0, None)}
    assert counts["report_dimensions", None] == (5, None)
