"""Finding the counties in which incidents really lie, and incidents that lie elsewhere.

The spatial join cuts every outline into grid cells once. A cell lists the outlines that reach
into it, each with only the edges that a horizontal line through the cell can cross. Incidents
are looked up by their cell with an equality join, and built-in functions then apply the
even-odd rule to those few edges. Incidents are neither paired with all outlines nor grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.plans.prepare import prepare_from
from wreckon.plans.quality import state_full_name
from wreckon.plans.spatial import county_boundaries
from wreckon.sources.tables import Tables

CELL_DEGREES = 0.1


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def outline_cells(boundaries: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """One row per grid cell (``cell_x``, ``cell_y``) with the outlines that may cover its points.

    ``shapes`` holds each outline's ``id``, ``state_name``, ``county`` and ``rings``; a ring is
    the array of its edges that share latitudes with the cell.
    """
    rings = boundaries.select("id", "state_name", F.lower("county").alias("county"), F.posexplode("polygon").alias("ring", "points"))
    following = F.concat(F.slice("points", 2, F.size("points")), F.slice("points", 1, 1))
    edges = rings.select(
        "id", "state_name", "county", "ring",
        F.explode(F.zip_with("points", following, lambda a, b: F.struct(
            a["lng"].alias("x1"), a["lat"].alias("y1"), b["lng"].alias("x2"), b["lat"].alias("y2")
        ))).alias("edge"),
    ).where("edge.y1 <> edge.y2")  # a level edge is never crossed by a level line
    low, high = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    shape = ["id", "state_name", "county"]
    strips = edges.select("*", F.explode(F.sequence(_cell(low, size), _cell(high, size))).alias("cell_y")).groupBy(
        *shape, "ring", "cell_y"
    ).agg(
        F.collect_list("edge").alias("edges"),
        F.min(F.least("edge.x1", "edge.x2")).alias("west"), F.max(F.greatest("edge.x1", "edge.x2")).alias("east"),
    )
    cells = strips.select("*", F.explode(F.sequence(_cell(F.col("west"), size), _cell(F.col("east"), size))).alias("cell_x"))
    per_shape = cells.groupBy("cell_x", "cell_y", *shape).agg(F.collect_list("edges").alias("rings"))
    return per_shape.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct(*shape, "rings")).alias("shapes"))


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: a line from the point eastwards crosses the ring an odd number of times."""

    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]))

    return F.size(F.filter(edges, crossed)) % 2 == 1


def locate(points: DataFrame, boundaries: DataFrame, lng: str, lat: str, size: float = CELL_DEGREES) -> DataFrame:
    """``points`` with ``outlines``: the ``id``, ``state_name`` and ``county`` of every outline
    that a row's point lies in, by ``id``; an empty array if there is none."""
    x, y = F.col(lng), F.col(lat)
    placed = points.withColumns({"cell_x": _cell(x, size), "cell_y": _cell(y, size)})
    joined = placed.join(outline_cells(boundaries, size), ["cell_x", "cell_y"], "left")
    around = F.filter("shapes", lambda s: F.exists(s["rings"], lambda ring: _inside(ring, x, y)))
    named = F.transform(around, lambda s: F.struct(s["id"].alias("id"), s["state_name"].alias("state_name"), s["county"].alias("county")))
    return joined.withColumn("outlines", F.array_sort(F.coalesce(named, F.array()))).drop("cell_x", "cell_y", "shapes")


def misplaced_incidents(incidents: DataFrame, boundaries: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """Incidents whose point lies in no outline of the county they name.

    ``has_outline`` tells whether that county has an outline at all, and ``found_in`` lists the
    outlines in which the point does lie. An incident without a point lies nowhere.
    """
    rows = incidents.select(
        "id", "state", "county", F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat"),
        state_full_name(F.col("state")).alias("_state_name"), F.lower("county").alias("_county"),
    )
    found = locate(rows, boundaries, "lng", "lat", size)
    own = F.exists("outlines", lambda o: (o["state_name"] == F.col("_state_name")) & (o["county"] == F.col("_county")))
    drawn = boundaries.select(
        F.col("state_name").alias("_state_name"), F.lower("county").alias("_county"), F.lit(True).alias("_drawn")
    ).distinct()
    return found.where(~F.coalesce(own, F.lit(False))).join(drawn, ["_state_name", "_county"], "left").select(
        "id", "state", "county", "lng", "lat",
        F.coalesce("_drawn", F.lit(False)).alias("has_outline"),
        F.transform("outlines", lambda o: o["id"]).alias("found_in"),
    )


def misplaced_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Misplaced incidents of all states."""
    t = Tables(spark, root)
    return misplaced_incidents(prepare_from(t, None), county_boundaries(t.county_outlines))
