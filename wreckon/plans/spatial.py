"""Map tables: county polygons, the choropleth, located extreme counties, severity points,
screen-grid clusters across zoom levels, the metric density grid and its hot spots.

All grids are deterministic cells computed with built-in math functions; a cell's
members are merged by a grouped aggregate, so a hot spot of many points costs one
partial-aggregation entry per task, not one group in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.operators.relational import count_by, slice_incidents
from wreckon.plans.demographics import vehicle_counts_clean
from wreckon.plans.prepare import report_incidents
from wreckon.plans.rates import county_rates
from wreckon.session import checkpoint_root
from wreckon.sources.tables import Tables

TILE_PX = 256
EARTH_RADIUS_M = 6378137.0

# Marker colour of each severity on point maps.
SEVERITY_COLORS = {1: "green", 2: "yellow", 3: "orange", 4: "red"}


def county_boundaries(outlines: DataFrame) -> DataFrame:
    """One polygon per outline id: rings by ascending ``ring``, vertices by ascending
    ``seq`` (closing vertex kept), with the state name and a title-cased county name."""
    vertices = outlines.dropDuplicates(["id", "ring", "seq"])
    rings = vertices.groupBy("id", "ring").agg(
        F.sort_array(F.collect_list(F.struct("seq", "lng", "lat"))).alias("_pts")
    )
    rings = rings.select(
        "id", "ring",
        F.transform("_pts", lambda p: F.struct(p["lng"].alias("lng"), p["lat"].alias("lat"))).alias("_ring"),
    )
    polys = rings.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("ring", "_ring"))).alias("_rings"))
    return polys.select(
        "id",
        F.substring_index("id", ",", 1).alias("state_name"),
        F.initcap(F.substring_index("id", ",", -1)).alias("county"),
        F.transform("_rings", lambda r: r["_ring"]).alias("polygon"),
    )


def choropleth_table(boundaries: DataFrame, rates: DataFrame, outline_state: str, period: str) -> DataFrame:
    """Every outline of a state with the period's incident count of the county whose name
    matches ignoring case; 0 where none does."""
    counts = rates.where(F.col("period") == period).groupBy(F.lower("county").alias("_key")).agg(
        F.sum("n").alias("_n")
    )
    shapes = boundaries.where(F.col("state_name") == outline_state).withColumn("_key", F.lower("county"))
    out = shapes.join(counts, "_key", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select("id", "county", "polygon", n.alias("n"), F.sqrt(n).alias("sqrt_n"))


def extreme_counties(rates: DataFrame, place_points: DataFrame, state_label: str, period: str, k: int = 3) -> DataFrame:
    """The ``k`` counties with the most and the ``k`` with the fewest incidents, ties by
    name, each with its geocoded point (NULL when the place table lacks it)."""
    one = rates.where(F.col("period") == period)
    by_period = Window.partitionBy("period")
    ranked = one.select(
        "county", "n",
        F.row_number().over(by_period.orderBy(F.col("n").desc(), F.col("county"))).alias("_top"),
        F.row_number().over(by_period.orderBy(F.col("n").asc(), F.col("county"))).alias("_bottom"),
    ).where((F.col("_top") <= k) | (F.col("_bottom") <= k))
    sides = F.explode(
        F.array(
            F.struct(F.lit("top").alias("side"), F.col("_top").alias("position")),
            F.struct(F.lit("bottom").alias("side"), F.col("_bottom").alias("position")),
        )
    )
    both = ranked.select("county", "n", sides.alias("_s")).select(
        "_s.side", F.col("_s.position").cast("int").alias("position"), "county", "n"
    ).where(F.col("position") <= k)
    points = place_points.where(F.col("state") == state_label).dropDuplicates(["county", "state"]).select("county", "lng", "lat")
    return both.join(points, "county", "left").select("side", "position", "county", "n", "lng", "lat")


def severity_color(severity: Column) -> Column:
    mapping = F.create_map(*[x for k, v in SEVERITY_COLORS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, severity)


def severity_points(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    scoped = slice_incidents(incidents, cfg, period)
    return scoped.where(F.col("severity").isin(list(SEVERITY_COLORS))).select(
        "id", "county", "severity", severity_color(F.col("severity")).alias("color"),
        F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat"), "street",
    )


def mercator_pixel(lng: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Web-Mercator pixel coordinates at a zoom level (256-pixel tiles)."""
    scale = TILE_PX * (2.0 ** zoom)
    r = F.radians(lat)
    x = (lng + 180.0) / 360.0 * scale
    y = (F.lit(1.0) - F.ln(F.tan(r) + F.lit(1.0) / F.cos(r)) / math.pi) / 2.0 * scale
    return x, y


def severity_clusters(incidents: DataFrame, cfg: ReportConfig, period: str, zoom: int = 10, cell_px: int = 80) -> DataFrame:
    """Incidents merged per county, severity and ``cell_px`` screen cell at one zoom."""
    scoped = slice_incidents(incidents, cfg, period)
    x, y = mercator_pixel(F.col("start_lng"), F.col("start_lat"), zoom)
    cells = scoped.select(
        "county", "severity", "start_lng", "start_lat",
        F.floor(x / cell_px).cast("bigint").alias("cell_x"),
        F.floor(y / cell_px).cast("bigint").alias("cell_y"),
    )
    return cells.groupBy("county", "severity", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n"), F.avg("start_lng").alias("lng"), F.avg("start_lat").alias("lat")
    )


def severity_marker_clusters(
    incidents: DataFrame, cfg: ReportConfig, period: str, min_zoom: int = 0, max_zoom: int = 18, cell_px: int = 80
) -> DataFrame:
    """Marker clusters per county and severity for every zoom level from ``min_zoom`` to ``max_zoom``.

    Cells of ``cell_px`` pixels nest across zoom levels (a cell at zoom z is the union of
    four cells at z + 1), so the incidents are aggregated once at ``max_zoom`` and every
    coarser level is derived from those partial sums by halving the cell indices. A
    cluster's point is the mean of its incidents' coordinates; ``n`` is its size.
    """
    scoped = slice_incidents(incidents, cfg, period)
    x, y = mercator_pixel(F.col("start_lng"), F.col("start_lat"), max_zoom)
    finest = scoped.select(
        "county", "severity", "start_lng", "start_lat",
        F.floor(x / cell_px).cast("bigint").alias("_cx"), F.floor(y / cell_px).cast("bigint").alias("_cy"),
    ).groupBy("county", "severity", "_cx", "_cy").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("start_lng").alias("_slng"), F.sum("start_lat").alias("_slat")
    )
    levels = finest.select("*", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom"))
    per_level = levels.select(
        "county", "severity", "zoom",
        F.expr(f"shiftright(_cx, {max_zoom} - zoom)").alias("cell_x"),
        F.expr(f"shiftright(_cy, {max_zoom} - zoom)").alias("cell_y"),
        "_n", "_slng", "_slat",
    )
    out = per_level.groupBy("county", "severity", "zoom", "cell_x", "cell_y").agg(
        F.sum("_n").alias("n"), F.sum("_slng").alias("_slng"), F.sum("_slat").alias("_slat")
    )
    return out.select(
        "county", "severity", F.col("zoom").cast("int").alias("zoom"), "cell_x", "cell_y",
        F.col("n").cast("bigint").alias("n"),
        (F.col("_slng") / F.col("n")).alias("lng"), (F.col("_slat") / F.col("n")).alias("lat"),
    )


def metric_cell(lng: Column, lat: Column, cell_m: float) -> tuple[Column, Column]:
    """Spherical-Mercator metre coordinates cut into ``cell_m`` cells."""
    mx = F.lit(EARTH_RADIUS_M) * F.radians(lng)
    my = F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.floor(mx / cell_m).cast("bigint"), F.floor(my / cell_m).cast("bigint")


def density_grid(incidents: DataFrame, cfg: ReportConfig, period: str, cell_m: float = 200.0) -> DataFrame:
    """Incidents per county and metric cell, scaled to the county's densest cell."""
    scoped = slice_incidents(incidents, cfg, period)
    cx, cy = metric_cell(F.col("start_lng"), F.col("start_lat"), cell_m)
    cells = count_by(scoped.select("county", cx.alias("cell_x"), cy.alias("cell_y")), ["county", "cell_x", "cell_y"])
    # A window over the aggregated cells: a county's cells are bounded by its area, not
    # by its number of incidents, and this keeps the incidents to one pass.
    peak = F.max("n").over(Window.partitionBy("county"))
    return cells.select("county", "cell_x", "cell_y", "n", (F.col("n") / peak).alias("intensity"))


NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


TILE_CELLS = 256  # a tile's side; its 65,536 cells at most are grouped in one go
SPOT = "county string, cell_x long, cell_y long, spot_x long, spot_y long"


def cell_components(cells: DataFrame) -> DataFrame:
    """Connected groups of cells per county, linking cells whose indices differ by at most
    one in both directions.

    Returns ``county, cell_x, cell_y, spot_x, spot_y`` where the spot is the smallest
    ``(cell_x, cell_y)`` of the component. Cells are first grouped within square tiles. Only
    groups that touch across the border of two tiles remain to be merged, which are few
    beside the cells.
    """

    def tile_components(cells: pd.DataFrame) -> pd.DataFrame:
        """Connected groups among the cells of one county and tile, each with its smallest cell."""
        cells = cells[["county", "cell_x", "cell_y"]].drop_duplicates().sort_values(["cell_x", "cell_y"])
        x, y = (cells[c].to_numpy() % TILE_CELLS + 1 for c in ("cell_x", "cell_y"))
        n = len(cells)
        grid = np.full((TILE_CELLS + 2, TILE_CELLS + 2), n)  # n stands for no cell
        grid[x, y] = np.arange(n)
        near = np.stack([grid[x + dx, y + dy] for dx, dy in NEIGHBOUR_OFFSETS])
        first = np.arange(n + 1)
        while True:
            least = np.minimum(first, np.append(first[near].min(axis=0), n))
            np.minimum.at(least, first, least.copy())  # a group's first cell learns what its cells have met
            least = least[least]
            if np.array_equal(least, first):
                break
            first = least
        spots = cells.iloc[first[:n]]
        return cells.assign(spot_x=spots["cell_x"].to_numpy(), spot_y=spots["cell_y"].to_numpy())

    checkpoint_root(cells.sparkSession)
    tile = [F.floor(F.col(c) / TILE_CELLS).alias(f"_{c}") for c in ("cell_x", "cell_y")]
    tiled = cells.select("county", "cell_x", "cell_y").groupBy("county", *tile)
    grouped = tiled.applyInPandas(tile_components, SPOT).checkpoint(eager=True)

    def on_rim(c: str) -> Column:
        return F.pmod(F.col(c), F.lit(TILE_CELLS)).isin(0, TILE_CELLS - 1)

    rim = grouped.where(on_rim("cell_x") | on_rim("cell_y")).select(
        "county", "cell_x", "cell_y", F.struct(F.col("spot_x").alias("x"), F.col("spot_y").alias("y")).alias("spot")
    )
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_OFFSETS]))
    probes = rim.select("county", "cell_x", "cell_y", "spot", offsets.alias("_o")).select(
        "county", (F.col("cell_x") + F.col("_o.dx")).alias("cell_x"), (F.col("cell_y") + F.col("_o.dy")).alias("cell_y"), "spot"
    )
    touching = probes.join(rim.withColumnRenamed("spot", "other"), ["county", "cell_x", "cell_y"])
    links = touching.where(F.col("spot") != F.col("other")).select("county", "spot", "other").distinct()
    merged = merged_spots(links.checkpoint(eager=True)).select(
        "county", F.col("spot.x").alias("spot_x"), F.col("spot.y").alias("spot_y"), "lab"
    )
    return grouped.join(merged, ["county", "spot_x", "spot_y"], "left").select(
        "county", "cell_x", "cell_y",
        F.coalesce("lab.x", "spot_x").alias("spot_x"), F.coalesce("lab.y", "spot_y").alias("spot_y"),
    )


def merged_spots(links: DataFrame) -> DataFrame:
    """The smallest spot, ``lab``, that each ``spot`` reaches over ``links`` to an ``other`` one,
    which hold both directions.

    Min-label propagation over the links alternates with pointer jumping (a label's own
    label), which shortens long chains geometrically; each round's labels are checkpointed
    to the shared folder so the plan never grows with the number of rounds.
    """
    labels = links.select("county", "spot", F.col("spot").alias("lab")).distinct().checkpoint(eager=True)
    while True:
        met = links.join(labels.withColumnRenamed("spot", "other"), ["county", "other"]).select("county", "spot", "lab")
        spread = labels.unionByName(met).groupBy("county", "spot").agg(F.min("lab").alias("lab"))
        hop = spread.select("county", F.col("spot").alias("lab"), F.col("lab").alias("_hop"))
        jumped = spread.join(hop, ["county", "lab"]).select("county", "spot", F.col("_hop").alias("lab")).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("lab", "_old"), ["county", "spot"]).where(
            F.col("lab") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def hotspot_cell_clusters(incidents: DataFrame, cfg: ReportConfig, period: str, threshold: int = 5, cell_m: float = 200.0) -> DataFrame:
    """Dense density-grid cells (``n >= threshold``) grouped into adjacent hot spots."""
    dense = density_grid(incidents, cfg, period, cell_m).where(F.col("n") >= threshold).select(
        "county", "cell_x", "cell_y", "n"
    ).checkpoint(eager=True)
    comp = cell_components(dense)
    members = dense.join(comp, ["county", "cell_x", "cell_y"])
    spots = members.groupBy("county", "spot_x", "spot_y").agg(
        F.sum("n").cast("bigint").alias("spot_n"), F.count(F.lit(1)).cast("bigint").alias("spot_cells")
    )
    return members.join(spots, ["county", "spot_x", "spot_y"]).select(
        "county", "cell_x", "cell_y", F.col("n").cast("bigint").alias("n"), "spot_x", "spot_y", "spot_n", "spot_cells"
    )


# Jobs over the landed tables under ``root``.


def _rates(t: Tables, cfg: ReportConfig) -> DataFrame:
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return county_rates(report_incidents(t, cfg), t.county_population, vehicles, cfg)


def county_boundaries_job(spark: SparkSession, root: str) -> DataFrame:
    return county_boundaries(Tables(spark, root).county_outlines)


def choropleth_table_job(spark, root, cfg: ReportConfig = DEFAULT, outline_state: str = "california", period: str | None = None):
    t = Tables(spark, root)
    return choropleth_table(county_boundaries(t.county_outlines), _rates(t, cfg), outline_state, period or cfg.all_years_label)


def extreme_counties_job(spark, root, cfg: ReportConfig = DEFAULT, state_label: str = "California", period: str | None = None, k: int = 3):
    t = Tables(spark, root)
    return extreme_counties(_rates(t, cfg), t.place_points, state_label, period or cfg.all_years_label, k)


def severity_points_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return severity_points(report_incidents(Tables(spark, root), cfg), cfg, period or cfg.all_years_label)


def severity_clusters_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None, zoom: int = 10):
    return severity_clusters(report_incidents(Tables(spark, root), cfg), cfg, period or cfg.all_years_label, zoom)


def severity_marker_clusters_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return severity_marker_clusters(report_incidents(Tables(spark, root), cfg), cfg, period or cfg.all_years_label)


def density_grid_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return density_grid(report_incidents(Tables(spark, root), cfg), cfg, period or cfg.all_years_label)


def hotspot_cell_clusters_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None, threshold: int = 5):
    return hotspot_cell_clusters(report_incidents(Tables(spark, root), cfg), cfg, period or cfg.all_years_label, threshold)
