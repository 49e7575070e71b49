"""Search, sort and page through a state's incidents, as an interactive table does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.plans.prepare import report_incidents
from wreckon.sources.tables import Tables

SEARCH_COLUMNS = ["county", "city", "street", "weather_condition", "event_description"]
PAGE_COLUMNS = ["id", "county", "city", "street", "severity", "start_ts", "weather_condition", "event_description"]


def incident_search_page(
    incidents: DataFrame, cfg: ReportConfig = DEFAULT, search: str = "rain", offset: int = 0, limit: int = 50
) -> DataFrame:
    """Matches of ``search`` (case-insensitive, in any text column) ordered by start time
    descending then id; places ``offset + 1`` to ``offset + limit`` with their place.

    The page is cut with a top-(offset + limit) sort, which keeps at most that many rows
    per task before the final merge; the page size is the feature, not a sample.
    """
    scoped = incidents.where(F.col("state") == cfg.state)
    if search:
        needle = F.lit(search.lower())
        hits = [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False)) for c in SEARCH_COLUMNS]
        scoped = scoped.where(reduce(lambda a, b: a | b, hits))
    order = [F.col("start_ts").desc_nulls_last(), F.col("id").asc_nulls_last()]
    top = scoped.select(*PAGE_COLUMNS).orderBy(*order).limit(offset + limit)
    placed = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return placed.where(F.col("position") > offset).select("position", *PAGE_COLUMNS)


def incident_search_page_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return incident_search_page(report_incidents(Tables(spark, root), cfg), cfg)
