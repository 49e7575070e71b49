"""Remove passages of whole lines that occur earlier in the corpus.

The corpus is seen as one long sequence of lines, of which only stretches of lines that occur
more than once are kept. Prefix doubling ranks all runs of 1, 2, 4, ... of these lines: a
run's rank is the place of its two halves' ranks among all such pairs, so the ranks order the
suffixes, and runs of any length are equal if the ranks at their start and end are. A run
that occurs once has no rank and takes no part in longer ones.

An interval of suffixes that have their first MIN_WORDS words or more in common is a repeated
run. Its earliest place stays and its others are cut. Runs that are shortest from their last
line backwards are treated alike. The two kinds together cover every line of each maximal
repeated run of MIN_WORDS words or more, and no other line.

Lines without a word are no part of the sequences, so a shortest run has at most MIN_WORDS
lines, which is as deep as suffixes have to be ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from wreckon.llm.store import own_columns, read_table, stored, tidy, unused_name

MIN_WORDS = 50
LINES_AT_ONCE = 200_000


def shortest_runs(words_per_line: np.ndarray, least: int) -> np.ndarray:
    """Distinct (first, end) of runs that have ``least`` words but wouldn't without their last or first line."""
    total = np.concatenate([[0], np.cumsum(words_per_line)])
    end = np.searchsorted(total, total[:-1] + least)  # shortest from each first line on
    first = np.searchsorted(total, total[1:] - least, side="right") - 1  # and back from each last line
    n = len(words_per_line)
    onward = np.stack([np.arange(n), end], 1)[end <= n]
    back = np.stack([first, np.arange(1, n + 1)], 1)[first >= 0]
    return np.unique(np.concatenate([onward, back]), axis=0)


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that has a word: doc_id, version (of the text), nth such line, number, words, and a 128-bit digest."""
    names = ["doc_id", "version", "nth", "number", "words", "high", "low"]

    def table(rows: list[tuple]) -> pd.DataFrame:
        size = [len(r[2]) for r in rows]
        columns = [np.repeat(np.array([r[k] for r in rows], np.int64), size) for k in (0, 1)]
        columns.append(np.concatenate([np.arange(n) for n in size]))
        columns += [np.concatenate([r[k] for r in rows]) for k in (2, 3)]
        digests = np.frombuffer(b"".join(r[4] for r in rows), np.int64).reshape(-1, 2)
        return pd.DataFrame(dict(zip(names, [*columns, digests[:, 0], digests[:, 1]])))

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, held = [], 0
            for doc_id, version, text in frame.itertuples(index=False):
                lines = (text or "").encode().split(b"\n")
                words = np.array([len(line.split()) for line in lines], np.int64)
                filled = np.flatnonzero(words)
                rows.append((doc_id, version, filled, words[filled], b"".join(xxh3_128_digest(lines[k]) for k in filled)))
                held += len(filled)
                if held >= LINES_AT_ONCE:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    texts = docs.select(_order("doc_id").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return texts.mapInPandas(tidy(found), "doc_id long, version long, nth int, number int, words int, high long, low long")


def _order(doc_id: str):
    """Documents are earlier the smaller their id; those without one come last."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys that occur more than once, with their ``place`` in the order of all of them."""
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    return stored(repeated.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), "ranks")


def _sequences(lines: DataFrame) -> DataFrame:
    """Stretches of repeated lines with MIN_WORDS words or more, one row each.

    ``at`` is the stretch's place in one long sequence, with a gap after each stretch, and
    ``ranks`` has its lines' ranks. The shortest runs in it are given by their ``start`` in
    the stretch, their ``length``, and the numbers of their ``first`` and ``last`` line.
    """

    def laid_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = TaskContext.get().partitionId() << 40
        for frame in frames:
            rows = []
            for doc_id, version, *lists in frame.itertuples(index=False):
                nth, number, words, ranks = map(np.asarray, lists)
                cuts = [0, *(np.flatnonzero(np.diff(nth) != 1) + 1), len(nth)]
                for a, b in zip(cuts, cuts[1:]):
                    runs = shortest_runs(words[a:b], MIN_WORDS)
                    if len(runs):
                        start, end = runs.T
                        rows.append((doc_id, version, at, ranks[a:b], start, end - start, number[a:b][start], number[a:b][end - 1]))
                        at += b - a + 1
            yield pd.DataFrame(rows, columns=["doc_id", "version", "at", "ranks", "start", "length", "first", "last"])

    repeated = lines.join(_ranked(lines, "high", "low"), ["high", "low"])
    texts = repeated.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("nth", "number", "words", "place"))).alias("line"), F.sum("words").alias("n"))
    texts = texts.where(F.col("n") >= MIN_WORDS).select("doc_id", "version", "line.nth", "line.number", "line.words", "line.place")
    return texts.mapInPandas(
        tidy(laid_out),
        "doc_id long, version long, at long, ranks array<long>, start array<int>, length array<int>, first array<int>, last array<int>",
    )


def _suffix_ranks(sequences: DataFrame) -> DataFrame:
    """Rank of the 2 ** ``level`` lines from each place ``at`` on, where they occur more than once."""
    ranks = sequences.select("at", F.posexplode("ranks").alias("k", "rank")).select((F.col("at") + F.col("k")).alias("at"), "rank")
    longest = sequences.agg(F.max(F.array_max("length"))).first()[0] or 0
    levels, half = [ranks.withColumn("level", F.lit(0))], 1
    while 2 * half <= longest:
        pairs = ranks.join(ranks.select((F.col("at") - half).alias("at"), F.col("rank").alias("next")), "at")
        ranks = pairs.join(_ranked(pairs, "rank", "next"), ["rank", "next"]).select("at", F.col("place").alias("rank"))
        ranks = stored(ranks, "suffix-ranks")
        levels.append(ranks.withColumn("level", F.lit(len(levels))))
        half *= 2
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Places of runs that occur earlier: doc_id, version and spans, an array of first and last line.

    The earliest place per run is found with minima combined before the shuffle, so a passage
    in a third of all documents is no burden.
    """
    sequences = stored(_sequences(stored(_lines(docs), "lines")), "repeated-lines")
    ranks = _suffix_ranks(sequences)
    runs = sequences.select("doc_id", "version", "at", F.explode(F.arrays_zip("start", "length", "first", "last")).alias("run"))
    level = F.floor(F.log2("run.length") + 1e-9).cast("int")  # the largest power of two that fits
    runs = runs.select("doc_id", "version", "run.length", "run.first", "run.last", level.alias("level"), (F.col("at") + F.col("run.start")).alias("at"))
    end = F.col("at") + F.col("length") - F.pow(F.lit(2), "level").cast("long")
    runs = runs.withColumn("tail", end).join(ranks.withColumnRenamed("rank", "head_rank"), ["level", "at"])
    runs = runs.join(ranks.select("level", F.col("at").alias("tail"), F.col("rank").alias("tail_rank")), ["level", "tail"])
    interval = ["length", "head_rank", "tail_rank"]
    runs = stored(runs.select("doc_id", "version", "first", "last", *interval), "runs")

    place = F.struct("doc_id", "version", "first")
    repeated = runs.groupBy(*interval).agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept <> other")
    later = runs.join(repeated.drop("other"), interval).where(place != F.col("kept"))
    return stored(later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "line-spans")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, gone in zip(texts, spans):
        if gone is not None and len(gone):
            lines = text.split("\n")
            keep = np.ones(len(lines), bool)
            for span in gone:
                keep[span["first"] : span["last"] + 1] = False
            text = "\n".join(line for line, stays in zip(lines, keep) if stays)
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents without the passages that occur earlier, other columns as they were.

    Earlier is a smaller ``doc_id``, or a line further up in the same text, so a line repeated
    over and over is left once. A later copy of a whole document is left with an empty text. Null and empty texts, and texts in which
    nothing repeats, stay as they are. Rows that repeat both id and text count as one
    document and are kept or cut alike.
    """
    of, version, gone = (unused_name(docs, name) for name in ("of", "version", "gone"))
    spans = repeated_runs(docs).toDF(of, version, gone).hint("merge")  # as large as the corpus has it, so never broadcast
    joined = docs.join(spans, (_order("doc_id") == F.col(of)) & (F.xxhash64("text") == F.col(version)), "left")
    return joined.select(*(_without("text", gone).alias(c) if c == "text" else own for c, own in zip(docs.columns, own_columns(docs))))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return drop_repeated_lines(docs).withColumn("chars_removed", F.col("chars_before") - F.length("text")).drop("chars_before")
