"""The spatial join equals an even-odd test of every point against every outline."""

from __future__ import annotations

import math
import random

import pytest

from wreckon.plans.placement import locate, misplaced_incidents
from wreckon.plans.spatial import county_boundaries

# Made-up outlines (id, ring, corners): overlapping squares, an island, a notched shape.
SHAPES = [
    ("california,ash", 0, [(0, 0), (4, 0), (4, 4), (0, 4)]),
    ("california,ash", 1, [(10, 10), (10.05, 10), (10.05, 10.05), (10, 10.05)]),
    ("california,birch", 0, [(3, 3), (7, 3), (7, 7), (3, 7)]),
    ("texas,ash", 0, [(20, 0), (26, 0), (26, 6), (23, 1), (20, 6)]),
]


def boundaries(spark, shapes):
    rows = [
        (name, ring, k, float(x), float(y))
        for name, ring, corners in shapes for k, (x, y) in enumerate([*corners, corners[0]])
    ]
    return county_boundaries(spark.createDataFrame(rows, "id string, ring int, seq int, lng double, lat double"))


def in_ring(corners, x, y) -> bool:
    odd = False
    for (x1, y1), (x2, y2) in zip(corners, [*corners[1:], corners[0]]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


@pytest.mark.parametrize("size", [0.1, 1.7, 50.0])
def test_points_match_brute_force(spark, size):
    rng = random.Random(7)
    stars = [
        (f"texas,star{k}", 0, [(x + r * math.cos(a / 4), y + r * math.sin(a / 4)) for a in range(25) for r in [rng.uniform(0.3, 3)]])
        for k, (x, y) in enumerate([(-3, -3), (1, 2), (5, 5), (24, 3)])
    ]
    shapes = SHAPES + stars
    points = [(i, rng.uniform(-7, 28), rng.uniform(-7, 12)) for i in range(1500)]
    points += [(1500 + i, rng.uniform(9.99, 10.06), rng.uniform(9.99, 10.06)) for i in range(50)]
    table = spark.createDataFrame(points, "n int, x double, y double")
    got = {r.n: [o.id for o in r.outlines] for r in locate(table, boundaries(spark, shapes), "x", "y", size).collect()}
    assert got == {n: sorted({s for s, _, c in shapes if in_ring(c, x, y)}) for n, x, y in points}


def test_misplaced(spark):
    rows = [
        ("in", "CA", "Ash", 1.0, 1.0), ("on-island", "CA", "ASH", 10.02, 10.02), ("in-both", "CA", "Ash", 3.5, 3.5),
        ("next-door", "CA", "Ash", 6.0, 6.0), ("other-state", "TX", "Ash", 1.0, 1.0), ("at-sea", "CA", "Birch", -9.0, 1.0),
        ("in-notch", "TX", "Ash", 23.0, 4.0), ("undrawn", "CA", "Cedar", 3.5, 3.5), ("no-point", "CA", "Ash", None, None),
        ("unknown-state", "ZZ", "Ash", 1.0, 1.0),
    ]
    incidents = spark.createDataFrame(rows, "id string, state string, county string, start_lng double, start_lat double")
    got = {r.id: (r.has_outline, r.found_in) for r in misplaced_incidents(incidents, boundaries(spark, SHAPES)).collect()}
    assert got == {
        "next-door": (True, ["california,birch"]), "other-state": (True, ["california,ash"]), "at-sea": (True, []),
        "in-notch": (True, []), "undrawn": (False, ["california,ash", "california,birch"]), "no-point": (True, []),
        "unknown-state": (False, ["california,ash"]),
    }


def test_no_outlines(spark):
    incidents = spark.createDataFrame([("a", "CA", "Ash", 1.0, 1.0)], "id string, state string, county string, start_lng double, start_lat double")
    (row,) = misplaced_incidents(incidents, boundaries(spark, SHAPES).limit(0)).collect()
    assert (row.has_outline, row.found_in) == (False, [])
