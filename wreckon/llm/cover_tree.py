"""Exact near-duplicate vectors by dual traversal of cover trees.

Vectors are compared within their label only. Per label, the distance to one pivot orders
the vectors into slices of similar size; two slices can hold a close pair only if their
distances to the pivot come near each other. Each pair of slices is one small task: both
get a cover tree, whose levels halve the covering radius, and the trees are walked together.
A pair of nodes too far apart for its radii is dropped, one so close that all of its points
must be linked is counted whole, and only the rest is opened.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.graph import connected_components
from wreckon.llm.store import read_table, stored

LEAST_COSINE = 0.98
SLICE = 1000
BANDS = 1000  # of distance to the pivot, per label
PAIRS_AT_ONCE = 50_000
ROUNDING = 1e-9


@dataclass
class Level:
    """Nodes of one level: each covers the points ``order[start:end]`` within ``radius`` of its centre."""

    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray


def cover_tree(points: np.ndarray, smallest: float) -> tuple[np.ndarray, list[Level]]:
    """Order of the points, and levels from the root to nodes of a radius below ``smallest``."""
    order, levels = np.arange(len(points)), []
    starts, ends, reach = np.array([0]), np.array([len(points)]), 2.0
    while True:
        centre = order[starts]
        owner = np.repeat(np.arange(len(starts)), ends - starts)
        far = np.linalg.norm(points[order] - points[centre[owner]], axis=1)
        levels.append(Level(centre, np.maximum.reduceat(far, starts), starts, ends))
        if levels[-1].radius.max() <= smallest:
            return order, levels
        reach /= 2
        new_starts, new_ends = [], []
        for start, end in zip(starts, ends):
            while start < end:  # the first point not yet covered becomes a centre
                if end - start == 1:
                    inside = 1
                else:
                    part = order[start:end]
                    near = np.linalg.norm(points[part] - points[part[0]], axis=1) <= reach
                    order[start:end] = np.concatenate([part[near], part[~near]])
                    inside = int(near.sum())
                new_starts.append(start)
                new_ends.append(start + inside)
                start += inside
        starts, ends = np.array(new_starts), np.array(new_ends)


def _all_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated ranges, and which range each number came from."""
    size = ends - starts
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + starts[owner], owner


def close_pairs(a: np.ndarray, b: np.ndarray, same: bool, weight_a: np.ndarray, weight_b: np.ndarray, least: float = LEAST_COSINE):
    """Links between unit vectors ``a`` and ``b``: weight linked to each, and links that join all groups.

    With ``same``, ``a`` is ``b`` and every pair counts once for either end. Returns the
    linked weights of a and of b, and arrays i, j of links enough to connect what is linked.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least))
    order_a, tree_a = cover_tree(a, reach / 8)
    order_b, tree_b = (order_a, tree_a) if same else cover_tree(b, reach / 8)
    sum_a, sum_b = (np.concatenate([[0], np.cumsum(w[o])]) for w, o in ((weight_a, order_a), (weight_b, order_b)))
    found_a, found_b, links = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64), []
    waiting = [(0, 0, np.array([0]), np.array([0]))]
    while waiting:
        la, lb, na, nb = waiting.pop()
        if len(na) > PAIRS_AT_ONCE:
            half = len(na) // 2
            waiting += [(la, lb, na[:half], nb[:half]), (la, lb, na[half:], nb[half:])]
            continue
        x, y = tree_a[la], tree_b[lb]
        apart = np.linalg.norm(a[x.centre[na]] - b[y.centre[nb]], axis=1)
        radii = x.radius[na] + y.radius[nb]
        whole = apart + radii < reach - ROUNDING
        for i, j in zip(na[whole], nb[whole]):  # every point of one node is linked to every one of the other
            np.add.at(found_a, [x.start[i], x.end[i]], np.array([1, -1]) * (sum_b[y.end[j]] - sum_b[y.start[j]]))
            np.add.at(found_b, [y.start[j], y.end[j]], np.array([1, -1]) * (sum_a[x.end[i]] - sum_a[x.start[i]]))
            left, right = order_a[x.start[i] : x.end[i]], order_b[y.start[j] : y.end[j]]
            links += [(left, np.full(len(left), right[0])), (np.full(len(right), left[0]), right)]
        rest = ~whole & (apart <= radii + reach + ROUNDING)
        na, nb = na[rest], nb[rest]
        if not len(na):
            continue
        if la + 1 < len(tree_a) or lb + 1 < len(tree_b):  # open both nodes: children are ranges of the next level
            la2, lb2 = min(la + 1, len(tree_a) - 1), min(lb + 1, len(tree_b) - 1)
            ca, owner = _all_of(np.searchsorted(tree_a[la2].start, x.start[na]), np.searchsorted(tree_a[la2].start, x.end[na]))
            nb = nb[owner]
            cb, owner = _all_of(np.searchsorted(tree_b[lb2].start, y.start[nb]), np.searchsorted(tree_b[lb2].start, y.end[nb]))
            waiting.append((la2, lb2, ca[owner], cb))
            continue
        i, owner = _all_of(x.start[na], x.end[na])
        j, again = _all_of(y.start[nb[owner]], y.end[nb[owner]])
        i = i[again]
        linked = np.einsum("ij,ij->i", a[order_a[i]], b[order_b[j]]) >= least
        i, j = i[linked], j[linked]
        for found, at, weight in ((found_a, i, weight_b[order_b[j]]), (found_b, j, weight_a[order_a[i]])):
            np.add.at(found, at, weight)
            np.add.at(found, at + 1, -weight)
        links.append((order_a[i], order_b[j]))
    total_a, total_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    total_a[order_a], total_b[order_b] = np.cumsum(found_a)[:-1], np.cumsum(found_b)[:-1]
    i, j = (np.concatenate(part) for part in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
    return total_a, total_b, i, j


def _grouped(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links to the smallest id of each group instead of all links given."""
    label = ids.copy()
    while len(i):
        least = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        if (label == before).all():
            break
    tied = label != ids
    return ids[tied], label[tied]


def _compare(key: tuple, sides: pd.DataFrame) -> pd.DataFrame:
    """Links within a slice, or between two; rows of id, links found, and an id it is linked to."""
    columns, same = ["id", "links", "to"], key[1] == key[2]
    left, right = sides[sides["is_left"]], sides[~sides["is_left"]]
    a = np.stack(left["unit"])
    b = a if same else np.stack(right["unit"])
    links_a, links_b, i, j = close_pairs(a, b, same, left["copies"].to_numpy(), (left if same else right)["copies"].to_numpy())
    id_a, id_b = left["id"].to_numpy(), right["id"].to_numpy()
    if same:
        ids, found = id_a, links_a
    else:
        ids, found, j = np.concatenate([id_a, id_b]), np.concatenate([links_a, links_b]), j + len(id_a)
    node, to = _grouped(ids, i, j)
    return pd.concat([
        pd.DataFrame({"id": ids, "links": found, "to": ids}), pd.DataFrame({"id": node, "links": 0, "to": to})
    ])[columns]


def _sliced(placed: DataFrame) -> DataFrame:
    """Bands of distance as slices of about SLICE vectors, and of twice as many at most.

    A band grows beyond that if very many vectors are equally far from the pivot, or if their
    label has more vectors than BANDS times SLICE. It is then dealt to slices by a hash of the
    ids. They span the same distances, so all of them are compared with each other.
    """
    large = placed.groupBy("label", "band").agg(F.count("*").alias("held")).where(F.col("held") > 2 * SLICE)
    parts = F.coalesce(F.ceil(F.col("held") / SLICE), F.lit(1))
    name = F.col("band") + BANDS * F.pmod(F.xxhash64("id"), parts)
    dealt = placed.join(stored(large, "large-bands"), ["label", "band"], "left").withColumn("slice", name)
    return stored(dealt.drop("band", "held"), "slices")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows whose label, vector or one
    of its components is null, or whose vector is zero or not finite, are linked with
    nothing. Vectors of different length are never linked. Equal vectors are compared once
    and counted as often as they occur.
    """
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", vector.alias("v"), norm.alias("norm"))
    usable = rows.where("label is not null and id is not null and norm > 0 and norm < double('infinity')")
    units = usable.select("id", F.struct("label", F.size("v").alias("size")).alias("label"), F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    distinct = stored(units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    pivots = distinct.groupBy("label").agg(F.min_by("unit", "id").alias("pivot"), F.count("*").alias("n"))
    placed = distinct.join(pivots, "label").withColumn("at", F.sqrt(F.aggregate(
        F.zip_with("unit", "pivot", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)))
    bounds = placed.groupBy("label").agg(F.percentile_approx("at", [k / BANDS for k in range(1, BANDS)], 10_000).alias("cuts"), F.max("n").alias("n"))
    slices = F.least(F.greatest(F.ceil(F.col("n") / SLICE), F.lit(1)), F.lit(BANDS))
    bounds = bounds.select("label", F.filter("cuts", lambda _, k: (k + 1) * slices % BANDS < slices).alias("cuts"))
    placed = placed.drop("n", "pivot").join(bounds, "label").withColumn(
        "band", F.size(F.filter("cuts", lambda c: c < F.col("at")))).drop("cuts")
    placed = _sliced(stored(placed, "bands"))

    spans = placed.groupBy("label", "slice").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    spans = stored(spans, "slice-spans")
    other = spans.select(F.col("label").alias("l"), F.col("slice").alias("right"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    reach = float(np.sqrt(2 - 2 * LEAST_COSINE) + ROUNDING)
    pairs = spans.join(other, (F.col("label") == F.col("l")) & (F.col("slice") <= F.col("right")) & (F.col("low2") <= F.col("high") + reach) & (F.col("low") <= F.col("high2") + reach))
    pairs = stored(pairs.select("label", F.col("slice").alias("left"), "right"), "slice-pairs")
    columns = ["label", "left", "right", "id", "unit", "copies"]
    left = placed.withColumnRenamed("slice", "left").join(pairs, ["label", "left"])
    right = placed.withColumnRenamed("slice", "right").join(pairs, ["label", "right"]).where(F.col("left") < F.col("right"))
    sides = left.select(*columns, F.lit(True).alias("is_left")).union(right.select(*columns, F.lit(False)))
    found = sides.groupBy("label", "left", "right").applyInPandas(_compare, "id long, links long, to long")
    found = stored(found, "vector-links")

    # A vector is found linked with itself and its copies; the first of those isn't a link.
    links = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.where("id <> to").select("id", "to"))
    first = distinct.join(links, "id").join(groups, distinct["id"] == groups["node"], "left").select(
        "label", "unit", "n_links", F.coalesce("component", "id").alias("component_id"))
    known = units.join(first, ["label", "unit"]).select("id", "n_links", "component_id").dropDuplicates(["id"])
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(known, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector, and whether it is the one of its group that stays."""
    return link_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
