"""Forecast of each county's incidents per month of the last configured year.

The feed grows steadily, so the months of the training years get a straight trend line. A
county's part of it is its share of all training incidents. Counties with few incidents are
drawn towards the average county, as much as their counts are noise, and calendar months
depart from the trend only as far as many incidents support it. The result is compared with
what happened.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.operators.relational import count_by
from wreckon.plans.prepare import report_incidents
from wreckon.session import written
from wreckon.sources.tables import Tables

# A calendar month's departure from the trend counts half once it rests on so many incidents.
SEASON_PRIOR = 1000.0


def expected_totals(monthly: dict[tuple[int, int], int], years: list[int], target: int) -> list[float]:
    """Incidents expected in each month of ``target`` over all counties, from counts by (year, month)."""
    months = [(y, m) for y in years for m in range(1, 13)]
    time = np.array([12 * (y - target) + m for y, m in months], float)
    counts = np.array([monthly.get(k, 0) for k in months], float)
    slope, level = np.polyfit(time, counts, 1)
    trend = np.maximum(slope * time + level, 0).reshape(-1, 12).sum(axis=0)
    season = (counts.reshape(-1, 12).sum(axis=0) + SEASON_PRIOR) / (trend + SEASON_PRIOR)
    return (np.maximum(slope * np.arange(1, 13) + level, 0) * season).tolist()


def county_month_forecast(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``state, county, month, expected, n`` for every county with incidents in the training years.

    The last configured year is forecast from the ones before it. ``incidents`` holds all states;
    ``n`` is the actual number. Only totals per month and two figures on counties reach the driver.
    """
    *years, target = cfg.years
    counts = written(count_by(incidents.where(F.col("year").isin(list(cfg.years))), ["state", "county", "year", "month"]), "month-counts")
    training = counts.where(F.col("year") < target)
    monthly = {(r.year, r.month): r.n for r in training.groupBy("year", "month").agg(F.sum("n").alias("n")).collect()}
    per_county = training.groupBy("state", "county").agg(F.sum("n").alias("total"))
    spread = per_county.agg(F.avg("total").alias("mean"), F.var_pop("total").alias("variance"), F.sum("total").alias("all")).first()
    mean, everything = float(spread["mean"] or 0), float(spread["all"] or 1)
    # Counts of equal counties would vary by their mean; only what exceeds that tells them apart.
    noise = min(1.0, mean / spread["variance"]) if spread["variance"] else 1.0
    usual = noise * mean + (1 - noise) * F.col("total")

    totals = F.array(*[F.lit(x) for x in expected_totals(monthly, years, target)])
    forecast = per_county.select("state", "county", (usual / everything).alias("_share"), F.posexplode(totals).alias("_place", "_all"))
    forecast = forecast.select("state", "county", (F.col("_place") + 1).alias("month"), (F.col("_share") * F.col("_all")).alias("expected"))
    actual = counts.where(F.col("year") == target).select("state", "county", "month", "n")
    return forecast.join(actual, ["state", "county", "month"], "left").fillna(0, ["n"])


def county_month_forecast_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return county_month_forecast(report_incidents(Tables(spark, root), cfg, all_states=True), cfg)
