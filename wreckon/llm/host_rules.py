"""Quality rules whose strictness depends on how a document's host does as a whole.

Each document is measured on its own. The failures are then summed by host, and each
host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
them, so that a host with two documents isn't condemned by one of them. Documents of a
host that still stands out have to meet stricter limits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wreckon.llm.store import own_columns, read_table, stored, unused_name
from wreckon.llm.text import hash_words, run_hashes, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """A document fails below ``min_words`` or above a percentage of its words."""

    min_words: int = 20
    repeat_percent: int = 30
    symbol_percent: int = 10


STANDARD = Limits()
STRICT = Limits(min_words=40, repeat_percent=15, symbol_percent=5)
# A host has to meet the strict limits if the odds of failing there are this many times the common odds.
HOST_ODDS = 3


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated 8-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    found = words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    runs = run_hashes(hash_words(found), WINDOW)
    repeated = 0
    if len(runs):
        _, group, size = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(size[group] > 1)
        steps = np.zeros(len(found) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + WINDOW, -1)
        repeated = int((np.cumsum(steps) > 0).sum())
    return (
        len(found),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def _fails(m: str, limits: Limits) -> Column:
    """Whether the measures in struct column ``m`` break any of the limits."""
    of = lambda name: F.col(f"{m}.{name}")
    return (
        (of("n_words") < limits.min_words)
        | (100 * of("n_repeat_words") > limits.repeat_percent * of("n_words"))
        | (100 * of("n_symbols") > limits.symbol_percent * of("n_words"))
    )


def host_rates(measured: DataFrame, host: str, m: str) -> DataFrame:
    """Documents, failures, shrunk failure ``rate`` and the ``common`` rate per host.

    The beta prior's mean is the share of failures over all documents; its weight comes
    from how much hosts differ beyond chance (method of moments). Hosts that differ no
    more than chance allows are all given the common rate.
    """
    per_host = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(_fails(m, STANDARD).cast("long")).alias("failed")
    )
    per_host = stored(per_host, "hosts")
    total = per_host.agg(
        F.sum("n").alias("docs"), F.count("*").alias("hosts"),
        (F.sum("failed") / F.sum("n")).alias("mean"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("between"),
    ).first()
    if not total["docs"]:
        return per_host.withColumns({"rate": F.lit(0.0), "common": F.lit(0.0)})
    docs, hosts, mean = total["docs"], total["hosts"], total["mean"]
    chance = mean * (1 - mean)
    spread = total["between"] - docs * mean * mean - (hosts - 1) * chance
    # The share of a document's variance that its host explains; hosts of one document tell nothing about it.
    room = chance * (docs - total["squares"] / docs - (hosts - 1))
    share = spread / room if room > 1e-9 else 0.0
    weight = 1 / min(max(share, 1e-6), 1.0) - 1
    rate = (F.col("failed") + weight * mean) / (F.col("n") + weight)
    return per_host.withColumns({"rate": rate, "common": F.lit(float(mean))})


def _judged(measured: DataFrame, rates: DataFrame, host: str, m: str, kept: str) -> DataFrame:
    """Add the verdict ``kept`` to documents with their measures."""
    stands_out = F.col("rate") * (1 - F.col("common")) > HOST_ODDS * F.col("common") * (1 - F.col("rate"))
    name, is_bad = unused_name(measured, "bad_host"), unused_name(measured, "is_bad")
    bad = stored(rates.where(stands_out).select(F.col("host").alias(name), F.lit(True).alias(is_bad)), "bad-hosts")
    joined = measured.join(bad, F.col(host).eqNullSafe(F.col(name)), "left")
    strict = F.coalesce(is_bad, F.lit(False)) & _fails(m, STRICT)
    return joined.withColumn(kept, ~_fails(m, STANDARD) & ~strict).drop(name, is_bad)


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their columns as they were.

    Texts that are null or empty have no words and fail. A null host is a host of its
    own. Repeated rows are judged alike. Texts are measured twice, once for the hosts'
    rates and once for the verdict, which is cheaper than moving them through a shuffle.
    """
    m, kept = unused_name(docs, "measures"), unused_name(docs, "passes")
    measured = docs.withColumn(m, measures("text"))
    rates = host_rates(measured.select(host, m), host, m)
    return _judged(measured, rates, host, m, kept).where(kept).select(*own_columns(docs))


def host_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", "source", measures("text").alias("m")), "measures")
    judged = _judged(measured, host_rates(measured, "source", "m"), "source", "m", "passes")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "m.*", "passes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.col("passes") & ~base).alias("kept"),
    )
