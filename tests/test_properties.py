"""Properties that hold whatever the data: conservation of incidents across breakdowns,
shares summing to one, and repartitioning changing nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wreckon.config import DEFAULT
from wreckon.plans import conditions, rates, spatial, temporal
from wreckon.plans.prepare import prepare_from
from wreckon.sources.tables import Tables


@pytest.fixture(scope="module")
def inc(spark, sf001):
    return prepare_from(Tables(spark, sf001), "CA").cache()


def _period_total(inc):
    return inc.where(F.col("year").between(2016, 2019)).count()


def test_yearly_counts_sum_to_all_years(spark, sf001):
    t = Tables(spark, sf001)
    from wreckon.plans.demographics import vehicle_counts_clean

    r = rates.county_rates(prepare_from(t, "CA"), t.county_population, vehicle_counts_clean(t.vehicle_counts, t.county_population))
    per = r.groupBy("county").agg(
        F.sum(F.when(F.col("period") != DEFAULT.all_years_label, F.col("n"))).alias("years"),
        F.sum(F.when(F.col("period") == DEFAULT.all_years_label, F.col("n"))).alias("total"),
    )
    assert per.where(F.col("years") != F.col("total")).count() == 0


def test_marker_clusters_conserve_points_at_every_zoom(inc):
    total = _period_total(inc)
    mc = spatial.severity_marker_clusters(inc, DEFAULT, DEFAULT.all_years_label, 0, 18)
    per_zoom = {r.zoom: r.n for r in mc.groupBy("zoom").agg(F.sum("n").alias("n")).collect()}
    assert per_zoom == {z: total for z in range(19)}
    z10 = spatial.severity_clusters(inc, DEFAULT, DEFAULT.all_years_label, 10)
    want = {(r.county, r.severity, r.cell_x, r.cell_y): r.n for r in z10.collect()}
    got = {(r.county, r.severity, r.cell_x, r.cell_y): r.n for r in mc.where(F.col("zoom") == 10).collect()}
    assert got == want


def test_grids_and_breakdowns_conserve_incidents(inc):
    total = _period_total(inc)
    assert spatial.density_grid(inc, DEFAULT, DEFAULT.all_years_label).agg(F.sum("n")).first()[0] == total
    hw = temporal.hour_weekday_matrix(inc, DEFAULT, DEFAULT.all_years_label)
    assert hw.agg(F.sum("n")).first()[0] == total
    rf = conditions.road_features(inc, DEFAULT, DEFAULT.all_years_label, [])
    assert all(r.n == total for r in rf.groupBy("feature").agg(F.sum("n").alias("n")).collect())


def test_shares_sum_to_one(inc):
    s = conditions.severity_share(inc, DEFAULT, ["county"])
    sums = s.groupBy("county", "period").agg(F.sum("n").alias("n"), F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums if r.n > 0)
    assert all(r.s == 0.0 for r in sums if r.n == 0)


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    base = prepare_from(t, "CA")
    shuffled = base.repartition(13, "city")
    a = sorted(tuple(r) for r in conditions.counts_per(base, DEFAULT, "2018", "hour").collect())
    b = sorted(tuple(r) for r in conditions.counts_per(shuffled, DEFAULT, "2018", "hour").collect())
    assert a == b


def test_hotspots_are_adjacent_components(inc):
    cells = spatial.hotspot_cell_clusters(inc, DEFAULT, DEFAULT.all_years_label, threshold=2).collect()
    by_spot = {}
    for r in cells:
        by_spot.setdefault((r.county, r.spot_x, r.spot_y), []).append(r)
    for (county, sx, sy), members in by_spot.items():
        assert (sx, sy) == min((m.cell_x, m.cell_y) for m in members)
        assert all(m.spot_cells == len(members) and m.spot_n == sum(x.n for x in members) for m in members)
    # No two cells of different spots touch.
    index = {(r.county, r.cell_x, r.cell_y): (r.spot_x, r.spot_y) for r in cells}
    for (county, x, y), spot in index.items():
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                other = index.get((county, x + dx, y + dy))
                assert other is None or other == spot


def test_cell_components_match_union_find_on_a_long_chain(spark):
    # Made-up cells: a 400-cell zig-zag chain (diameter 400), a diagonal pair, a lone
    # cell, and the same chain shape in a second county offset so it never touches.
    chain = []
    for i in range(400):
        row, col = divmod(i, 40)
        chain.append((row * 2, col if row % 2 == 0 else 39 - col))
    chain += [(2 * r + 1, 39 if r % 2 == 0 else 0) for r in range(9)]
    cells = [("A", x, y) for x, y in chain] + [("A", 100, 100), ("A", 101, 101), ("A", 200, 0)]
    cells += [("B", x + 500, y) for x, y in chain]
    df = spark.createDataFrame(cells, "county string, cell_x long, cell_y long")
    got = {(r.county, r.cell_x, r.cell_y): (r.spot_x, r.spot_y) for r in spatial.cell_components(df).collect()}

    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    index = set(cells)
    for county, x, y in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                other = (county, x + dx, y + dy)
                if other in index:
                    a, b = find((county, x, y)), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    members = {}
    for c in cells:
        members.setdefault(find(c), []).append(c)
    want = {c: min((m[1], m[2]) for m in group) for group in members.values() for c in group}
    assert got == want
    assert len({v for k, v in got.items() if k[0] == "A"}) == 3


def test_only_groups_that_touch_across_tiles_are_merged_over_links(spark, monkeypatch):
    # Made-up cells: a block over the corner of four tiles, and a ring inside one tile.
    block = [("A", x, y) for x in range(-30, 30) for y in range(-30, 30)]
    ring = [("A", x, y) for x in range(100, 140) for y in range(100, 140) if {x, y} & {100, 139}]
    met, merge = [], spatial.merged_spots
    monkeypatch.setattr(spatial, "merged_spots", lambda links: met.append(links.count()) or merge(links))
    cells = spark.createDataFrame([*block, *ring], "county string, cell_x long, cell_y long")
    got = [tuple(r) for r in spatial.cell_components(cells).collect()]
    assert sorted(got) == sorted([(*c, -30, -30) for c in block] + [(*c, 100, 100) for c in ring])
    assert met == [12]  # each two of the four tiles, in both directions
