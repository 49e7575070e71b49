"""How long incidents last, and how many are open at the same time.

An incident's end comes from the ``end_time`` text of its kept delivery, so the incidents must
carry that raw column (``prepare_from(..., carry=["end_time"])``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.calendar import parse_local_time, seconds_between
from wreckon.operators.relational import slice_incidents
from wreckon.plans.prepare import report_incidents
from wreckon.sources.tables import Tables

PERCENTILES = (25, 50, 75, 90)


def duration_seconds() -> Column:
    """Seconds from ``start_ts`` to the end; NULL for an unreadable end or one before the start."""
    seconds = seconds_between(F.col("start_ts"), parse_local_time(F.col("end_time")))
    return F.when(seconds >= 0, seconds)


def incident_duration_profile(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Duration statistics in minutes per county and severity, over the incidents that have one.

    A percentile is the smallest duration that at least so many percent don't exceed. It is read
    off running sums over the counted distinct durations, which are bounded by their range in
    seconds, so a county with very many incidents is no burden.
    """
    keys = ["county", "severity"]
    counted = slice_incidents(incidents, cfg, period).groupBy(*keys, duration_seconds().alias("seconds")).agg(
        F.count(F.lit(1)).alias("n")
    )
    timed_n = F.when(F.col("seconds").isNotNull(), F.col("n"))
    group = Window.partitionBy(*keys)
    running = counted.select(
        *keys, "n", "seconds", timed_n.alias("timed_n"),
        F.sum(timed_n).over(group).alias("_all"),
        F.sum(timed_n).over(group.orderBy(F.col("seconds").asc_nulls_last())).alias("_upto"),
    )

    def percentile(p: int) -> Column:
        reached = F.col("_upto") * 100 >= F.col("_all") * p
        return (F.min(F.when(reached, F.col("seconds"))) / 60.0).alias(f"p{p}")

    low, *high = [percentile(p) for p in PERCENTILES]
    return running.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum("timed_n"), F.lit(0)).cast("bigint").alias("timed_n"),
        (F.sum(F.col("seconds") * F.col("timed_n")) / F.sum("timed_n") / 60.0).alias("mean_minutes"),
        (F.min("seconds") / 60.0).alias("min_minutes"),
        low, *high,
        (F.max("seconds") / 60.0).alias("max_minutes"),
    )


def incident_duration_profile_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, period: str | None = None) -> DataFrame:
    incidents = report_incidents(Tables(spark, root), cfg, ["end_time"])
    return incident_duration_profile(incidents, cfg, period or cfg.all_years_label)
