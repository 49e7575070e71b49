"""Incidents that start soon after and close to another one.

A self-join in space and time. Each incident lies in one cell of a grid of longitude, latitude
and time, and is offered as the earlier one to every cell that its reach touches. So an equality
join finds all pairs within reach, and the exact distance is only computed for neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.calendar import seconds_between
from wreckon.plans.prepare import prepare_from
from wreckon.sources.tables import Tables

EARTH_RADIUS_MI = 3958.8
CELL_DEGREES = 0.05
CELLS_AROUND = 7200  # cells in a full circle of longitude


def miles_between(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Distance along the sphere between two (longitude, latitude) points in degrees."""
    (lng1, lat1), (lng2, lat2) = a, b
    across = F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2) * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + across
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_MI)


def _cells(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / CELL_DEGREES), F.floor(high / CELL_DEGREES)))


def secondary_incidents(incidents: DataFrame, minutes: int = 120, miles: float = 2.0) -> DataFrame:
    """One row per incident that follows at least one other within ``minutes`` and ``miles``.

    ``earlier_n`` counts those it follows; ``first_id``, ``minutes`` and ``miles`` describe the
    one that started first (ties: smallest id, then state). Borders of states and counties don't
    matter. Incidents without a point follow none.
    """
    seconds = seconds_between(F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("start_ts"))
    rows = incidents.select("state", "id", "county", F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat"), seconds.alias("at"))
    rows = rows.where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    span = 60 * minutes
    later = rows.select(
        "*",
        F.pmod(F.floor(F.col("lng") / CELL_DEGREES), F.lit(CELLS_AROUND)).alias("cell_x"),
        F.floor(F.col("lat") / CELL_DEGREES).alias("cell_y"),
        F.floor(F.col("at") / span).alias("cell_t"),
    )

    # How far the reach extends in degrees; close to a pole it goes all the way round.
    north = miles / EARTH_RADIUS_MI
    east = F.degrees(F.asin(F.least(F.sin(F.lit(north)) / F.cos(F.radians("lat")), F.lit(1.0))))
    east = F.when(F.radians(F.abs("lat")) + north < 1.57, F.least(east * 1.0001, F.lit(179.9))).otherwise(179.9)
    up = F.degrees(F.lit(north)) * 1.0001
    first = F.struct("at", "id", "state", "lng", "lat").alias("first")
    offered = (
        rows.select(first, east.alias("east"), _cells(F.col("lat") - up, F.col("lat") + up).alias("cell_y"))
        .select("first", "cell_y", _cells(F.col("first.lng") - F.col("east"), F.col("first.lng") + F.col("east")).alias("x"))
        .select("first", "cell_y", F.pmod("x", F.lit(CELLS_AROUND)).alias("cell_x"), F.explode(F.array(
            F.floor(F.col("first.at") / span), F.floor(F.col("first.at") / span) + 1
        )).alias("cell_t"))
    )
    apart = miles_between((F.col("first.lng"), F.col("first.lat")), (F.col("lng"), F.col("lat")))
    near = later.join(offered, ["cell_x", "cell_y", "cell_t"]).where(
        (F.col("id") != F.col("first.id")) & (F.col("at") > F.col("first.at")) & (F.col("at") - F.col("first.at") <= span) & (apart <= miles)
    )
    found = near.groupBy("state", "id", "county", "lng", "lat", "at").agg(F.count(F.lit(1)).alias("earlier_n"), F.min("first").alias("first"))
    return found.select(
        "state", "id", "county", "earlier_n", F.col("first.id").alias("first_id"),
        ((F.col("at") - F.col("first.at")) / 60.0).alias("minutes"), apart.alias("miles"),
    )


def secondary_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Secondary incidents of all states."""
    return secondary_incidents(prepare_from(Tables(spark, root), None))
