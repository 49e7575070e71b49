"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

A SuperMinHash signature gives every shingle one rank in each of its components, in an
order of its own, so the ranks of a shingle are spread over the whole range instead of
being independent. Signatures vary less than those of plain MinHash, and a text with many
shingles fills all components in the first few steps, where the work stops.

Equal shingle sets are collapsed first. Documents that agree in a whole band of their
signatures are candidates. In each band bucket all members are compared with its smallest
id, and groups are joined up. Members that are still in different groups afterwards are
compared only if their rarest shingles leave room for enough common ones, an exact filter.
So a bucket of many copies costs about one comparison each, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wreckon.llm.graph import connected_components
from wreckon.llm.store import own_columns, read_table, stored, tidy
from wreckon.llm.text import mix, shingle_set

PERCENT = 85  # linked: 100 * intersection >= percent * union, if no other limit is given
COMPONENTS = 144
MISSED = 1 / 60_000
SHINGLES_AT_ONCE = 50_000


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and of components in each, for a limit of ``percent``.

    Longer bands make fewer candidates. These are the longest with which a pair just at the
    limit is missed with a probability of at most MISSED; pairs above it are missed less.
    """
    for rows in range(COMPONENTS, 0, -1):
        bands = COMPONENTS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    raise ValueError(f"signatures of {COMPONENTS} components can't find pairs with a similarity of {percent} %")


def _uniform(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    state = mix(state, np.full(1, 0x9E3779B97F4A7C15, np.uint64))
    return state, (state >> np.uint64(11)) * 2.0**-53


def signatures(sets: list[np.ndarray], size: int = COMPONENTS) -> np.ndarray:
    """SuperMinHash signatures, one row per set. Rows of empty sets stay infinite.

    In step j every element draws a value from [j, j + 1) for the next component of its
    own random order. A set is done once all of its components hold values below j + 1.
    """
    signature = np.full((len(sets), size), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    state = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = None
    for step in range(size):
        if not len(owner):
            break
        state, value = _uniform(state)
        state, draw = _uniform(state)
        chosen = step + (draw * (size - step)).astype(np.int64)
        each = np.arange(len(owner))
        component = chosen if order is None else order[each, chosen]
        np.minimum.at(signature.reshape(-1), owner * size + component, step + value)
        unfinished = (signature.max(axis=1) >= step + 1)[owner]
        if order is None:  # orders are only written down where a second step is needed
            order = np.tile(np.arange(size, dtype=np.uint16), (int(unfinished.sum()), 1))
            each, chosen, component = np.arange(len(order)), chosen[unfinished], component[unfinished]
            order[each, chosen] = order[:, step]
            owner, state = owner[unfinished], state[unfinished]
        else:
            order[each, chosen] = order[:, step]
            if not unfinished.all():
                owner, state, order = owner[unfinished], state[unfinished], order[unfinished]
    return signature


PROFILE = "doc_id long, n_shingles long, digest binary, bands array<long>"


def _profiles(docs: DataFrame, percent: int) -> DataFrame:
    n_bands, n_rows = banding(percent)

    def rows(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
        values = signatures(sets, n_bands * n_rows).view(np.uint64).reshape(len(sets), n_bands, n_rows)
        bands = np.zeros((len(sets), n_bands), np.uint64)
        for k in range(n_rows):
            bands = mix(bands, values[:, :, k])
        digests = [_digest(s) if len(s) else None for s in sets]
        return pd.DataFrame({
            "doc_id": pd.array(ids, "Int64"), "n_shingles": [len(s) for s in sets], "digest": digests,
            "bands": [b if len(s) else None for b, s in zip(bands.view(np.int64), sets)],
        })

    def profiled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc_id)
                sets.append(shingle_set(text))
                held += len(sets[-1])
                if held >= SHINGLES_AT_ONCE:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(ids, sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tidy(profiled), PROFILE)


def _digest(shingles: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(shingles.tobytes())


@F.pandas_udf(ArrayType(LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t).view(np.int64) for t in texts], dtype=object)


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", (F.size("sa") + F.size("sb")).alias("sizes"), _common("sa", "sb").alias("n"))
    return both.where(100 * F.col("n") >= percent * (F.col("sizes") - F.col("n"))).select("a", "b")


def _size_fits(a: str, b: str, percent: int):
    """Sets of too different a size can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def group_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if they share ``percent`` % of all shingles of either.

    A component is named by its smallest id. Texts that are null, empty or without words
    are linked with nothing, nor are rows with a null id, whose component is null. Rows
    that repeat an id are each returned and share that id's component, which any of their
    texts can link to others.
    """
    profiles = stored(_profiles(docs, percent), "profiles")
    usable = profiles.where("doc_id is not null and digest is not null")
    distinct = usable.groupBy("digest").agg(F.min("doc_id").alias("first"))
    first = usable.join(distinct.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = first.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.min_by("n", "doc_id").alias("hub_n"), F.max("doc_id").alias("last"))
    buckets = stored(members.join(shared.where("hub < last").drop("last"), ["band", "key"]), "buckets")

    tried = stored(buckets.where(F.col("doc_id") != F.col("hub")).where(_size_fits("n", "hub_n", percent)).select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    needed = stored(buckets.select("doc_id").distinct(), "candidates")
    texts = docs.join(needed, "doc_id", "left_semi").select(F.col("doc_id").cast("long"), "text").distinct()
    sets = stored(texts.select("doc_id", F.xxhash64("text").alias("version"), _shingles("text").alias("shingles")), "shingles")
    links = stored(_confirmed(tried, sets, percent), "links")
    links = links.union(_links_between_groups(buckets, tried, connected_components(links), sets, percent))

    same = usable.join(distinct, "digest").where(F.col("doc_id") != F.col("first")).select("first", "doc_id")
    groups = connected_components(links.union(same))
    return profiles.join(groups, profiles["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _links_between_groups(buckets: DataFrame, tried: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between candidates that the first comparisons left in different groups.

    Shingles are put in one order for all texts, the rarest first. If the first shingle that
    two texts share is the p-th of one and the q-th of the other, they can't have more in
    common than what follows it in either, and only pairs for which that is enough are made.
    """
    grouped = buckets.join(groups, buckets["doc_id"] == groups["node"], "left").select(
        "band", "key", "doc_id", F.coalesce("component", "doc_id").alias("own")
    )
    mixed = grouped.groupBy("band", "key").agg(F.min("own").alias("main"), F.max("own").alias("other")).where("main < other")
    open_ = grouped.join(mixed.drop("other"), ["band", "key"]).groupBy("doc_id").agg(
        F.first("own").alias("own"), F.max(F.col("own") != F.col("main")).alias("stray"))
    parts = stored(open_.join(sets, "doc_id").select("doc_id", "version", F.size("shingles").alias("n"), "own", "stray", F.explode("shingles").alias("shingle")), "open-shingles")
    common = parts.groupBy("shingle").count().where("count > 1").withColumnRenamed("shingle", "s")
    rank = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy(F.coalesce("count", F.lit(1)), "shingle"))
    ranked = parts.join(common, F.col("shingle") == F.col("s"), "left").withColumn("left", F.col("n") - rank + 1)
    # Shingles that no other text has take their rank but can't be shared.
    ranked = stored(ranked.where("s is not null").where(100 * F.col("left") >= percent * F.col("n")).drop("s", "count"), "rare-shingles")
    stray = ranked.where("stray").select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("own").alias("ob"), F.col("left").alias("lb"))
    enough = (100 + percent) * F.least("left", "lb") >= percent * (F.col("n") + F.col("nb"))
    pairs = ranked.join(stray, "shingle").where((F.col("own") != F.col("ob")) & enough)
    pairs = pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
    return _confirmed(stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs"), sets, percent)


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns as they were.

    Of rows that repeat that id, one stays for each different text.
    """
    groups = group_copies(docs, percent)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    gone = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept.select(*own_columns(docs))
    row = F.struct(*own_columns(docs))
    again = kept.join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), row.alias("row"))
    once = again.groupBy("id", "version").agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*own_columns(docs)).union(once)


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document, and whether it is the one that stays."""
    groups = group_copies(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
