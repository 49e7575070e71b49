"""The physical plans have the intended shape: dimension joins are broadcast, the state
filter reaches the Parquet reader, the latest-delivery limit runs before the shuffle,
year filters prune the stored table, and no Python UDF runs in any report."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from wreckon.plans import browse, conditions, demographics, dimensions, quality, rates, spatial, temporal
from wreckon.plans.prepare import prepare_from, read_incidents, run_preparation
from wreckon.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_plan(spark, sf001):
    plan = plan_of(prepare_from(Tables(spark, sf001), "CA"))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "EqualTo(state,CA)" in plan
    lines = plan.splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(state" in line and ", id#" in line)
    assert "WindowGroupLimit" in lines[shuffle + 1], "a partial row limit must sit below the id shuffle"


# Every report job of the plan modules; jobs that write tables, train a model or run a
# stream are checked elsewhere.
WRITERS = {
    "prepare_incidents_job", "quarantine_invalid_accidents_job", "upsert_accidents_job",
    "export_incidents_csv_job", "severity_risk_model_job", "hotspot_cell_clusters_job",
}
REPORTS = [
    getattr(module, name)
    for module in (browse, conditions, demographics, dimensions, quality, rates, spatial, temporal)
    for name in sorted(vars(module))
    if name.endswith("_job") and name not in WRITERS and getattr(module, name).__module__ == module.__name__
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_year_filter_prunes_stored_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="plan-test-")
    run_preparation(spark, Tables(spark, sf001), f"{out}/incidents", f"{out}/quarantine", "CA")
    inc = read_incidents(spark, f"{out}/incidents")
    one_year = inc.where(F.col("year") == 2018)
    plan = plan_of(one_year)
    part_filters = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "= 2018)" in part_filters
    assert one_year.count() == prepare_from(Tables(spark, sf001), "CA").where(F.col("year") == 2018).count()
