"""Mix sources towards target token weights with hash thresholds instead of a sort.

Every document has a fixed pseudo-random place, the hash of its id. A source whose target
is 1.3 times its size gives each document once, and once more those whose place lies below
a threshold. The threshold is found from histograms: sizes are summed by source and hash
bucket, whole buckets are taken while the budget lasts, and only the bucket on the boundary
is looked at again in finer buckets. What is left, less than the document on the boundary,
is offered to the smaller documents beyond it in the same way. Selecting is then a filter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wreckon.llm.store import own_columns, read_table, stored, unused_name
from wreckon.llm.text import words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BUCKET_BITS = 12
PLACE_BITS = 60
# How often a rest of the budget is offered to smaller documents.
REFILLS = 3


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    return pd.Series([len(words(t)) for t in texts], dtype="int64")


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> list[float]:
    """Target size per source, in the order given.

    ``share`` of the total size is dealt out by the repeating ``weights``. No target goes
    above ``most`` times its source's size; what is cut there is dealt out again among
    the sources still below, until nothing is above.
    """
    total = share * sum(size for _, size in sizes)
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i % len(weights)] for i in open_)
        for i in open_:
            targets[i] = rest * weights[i % len(weights)] / weight
        full = {i for i in open_ if targets[i] > most * sizes[i][1]}
        if not full:
            break
        for i in full:
            targets[i] = float(most * sizes[i][1])
        open_ -= full
    return targets


def plan_sources(sized: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """One row per source with its size, target, whole copies and the budget beyond them.

    The table of sources passes through the driver, one short row each.
    """
    rows = [(r["source"], r["size"] or 0) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    planned = []
    for (source, size), target in zip(rows, source_targets(rows, weights, share, most)):
        copies = int(target // size) if size else 0
        planned.append((source, size, target, copies, float(target - copies * size)))
    schema = "source string, source_size long, target double, copies int, budget double"
    return sized.sparkSession.createDataFrame(planned, schema)


def _bucket(bits: int) -> Column:
    return F.shiftright("place", PLACE_BITS - bits)


def _threshold(offered: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the place below which all offered documents fit into its budget.

    ``offered`` has source, place, size; ``budgets`` has source and budget. Returns
    source, upto (exclusive) and the budget left over.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"), "budget")
    done = []
    for bits in range(BUCKET_BITS, PLACE_BITS + 1, BUCKET_BITS):
        inside = offered.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        inside = inside.where(_bucket(bits - BUCKET_BITS) == F.col("prefix"))
        sums = inside.groupBy("source", "budget", _bucket(bits).alias("bucket")).agg(
            F.sum("size").alias("size"), (F.min("place") < F.max("place")).alias("mixed")
        )
        running = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("size").over(running))
        # The first bucket that doesn't fit whole is the boundary.
        boundary = sums.where(F.col("upto") > F.col("budget")).groupBy("source").agg(
            F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("size")).alias("budget"), "mixed")).alias("b")
        )
        state = stored(boundary.select("source", F.col("b.bucket").alias("prefix"), "b.budget", "b.mixed"), "boundary")
        done.append(state.select(
            "source", F.shiftleft("prefix", PLACE_BITS - bits).alias("upto"), "budget", F.lit(bits).alias("bits")
        ))
        state = state.where("mixed").drop("mixed")
        if state.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found.groupBy("source").agg(F.max(F.struct("bits", "upto", "budget")).alias("t")).select("source", "t.upto", "t.budget")


def mixture(sized: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """The plan of sources, and rules (source, from_place, upto, below_size) for one more copy.

    ``sized`` has source, place and size. A document gets one copy more if a rule of its
    source covers its place and its size is under the rule's bound.
    """
    plan = stored(plan_sources(sized, weights, share, most), "sources")
    budgets, offered, rules = plan.where("budget >= 1").select("source", "budget"), sized.where("size > 0"), []
    beyond = budgets.select("source", F.lit(0).cast("long").alias("from_place"), F.lit(2**62).alias("below_size"), "budget")
    for _ in range(1 + REFILLS):
        limits = beyond.select(F.col("source").alias("s"), "from_place", "below_size")
        smaller = offered.join(limits, F.col("source").eqNullSafe(F.col("s")))
        smaller = smaller.where("place >= from_place and size < below_size").select("source", "place", "size")
        cut = _threshold(smaller, beyond.select("source", "budget")).withColumnRenamed("source", "s")
        rule = beyond.join(cut.withColumnRenamed("budget", "left"), F.col("source").eqNullSafe(F.col("s")), "left")
        rule = stored(rule.select(
            "source", "from_place", F.coalesce("upto", F.lit(2**62)).alias("upto"), "below_size", F.coalesce("left", F.lit(0.0)).alias("left")
        ), "rules")
        rules.append(rule.drop("left"))
        beyond = rule.where("left >= 1").select(
            "source", F.col("upto").alias("from_place"), (F.floor("left") + 1).alias("below_size"), F.col("left").alias("budget")
        )
        if beyond.isEmpty():
            break
    every = rules[0]
    for more in rules[1:]:
        every = every.union(more)
    by_source = every.groupBy(F.col("source").alias("r")).agg(F.collect_list(F.struct("from_place", "upto", "below_size")).alias("rules"))
    return plan, stored(plan.join(by_source, F.col("source").eqNullSafe(F.col("r")), "left").drop("r"), "mixture")


def _place(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - PLACE_BITS)


def _copies(place: Column, size: Column, copies: Column, rules: Column) -> Column:
    """Copies of a document, given the plan and the rules of its source."""
    one_more = F.exists(rules, lambda r: (place >= r["from_place"]) & (place < r["upto"]) & (size < r["below_size"]))
    return copies + F.coalesce(one_more, F.lit(False)).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, columns as they were.

    Documents without words are left out. A null source is a source of its own; repeated
    rows and ids share one place and are taken together.
    """
    place, size = unused_name(docs, "place"), unused_name(docs, "size")
    sized = docs.withColumn(size, word_count("text")).withColumn(place, _place("doc_id"))
    narrow = stored(sized.select("source", F.col(place).alias("place"), F.col(size).alias("size")), "sizes")
    _, rules = mixture(narrow)
    of = unused_name(docs, "mixture")
    taken = sized.join(rules.select(F.struct(*rules.columns).alias(of)), F.col("source").eqNullSafe(F.col(f"{of}.source")))
    times = _copies(F.col(place), F.col(size), F.col(f"{of}.copies"), F.col(f"{of}.rules"))
    taken = taken.where(F.col(size) > 0).withColumn(size, times).where(F.col(size) > 0)
    return taken.withColumn(place, F.explode(F.sequence(F.lit(1), size))).select(*own_columns(docs))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document and how many of its words the mix takes, repeats counted."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", _place("doc_id").alias("place"), word_count("text").alias("size")), "sizes")
    _, rules = mixture(sized)
    joined = sized.join(rules.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    times = _copies(*map(F.col, ("place", "size", "copies", "rules")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
