"""Judge text quality by how well good and bad examples help to compress a text.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad. A text is compressed with either, in blocks, so that a long text can't do without the
dictionary. The difference of the two sizes, relative to the text's own, is turned into a
probability by a logistic curve fitted to examples that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wreckon.llm.store import read_table, stored

# The model is fitted to at most this many texts of each label, none longer than MAX_CHARS.
EXAMPLES = 1500
MAX_CHARS = 50_000
DICTIONARY_BYTES = 64 * 1024
BLOCK = 4096
LEVEL = 3
THRESHOLD = 0.7


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[k : k + BLOCK] for k in range(0, len(data), BLOCK)]


def dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the texts; of few texts, their last part as it is."""
    samples = [b for t in texts for b in blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(data: bytes) -> zstandard.ZstdCompressor:
    if not data:
        return zstandard.ZstdCompressor(level=LEVEL)
    known = zstandard.ZstdCompressionDict(data)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)


def difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """How much smaller a text gets with the good dictionary, as a share of its size."""
    parts = blocks(text)
    size = sum(map(len, parts))
    return sum(len(bad.compress(b)) - len(good.compress(b)) for b in parts) / size if size else 0.0


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull towards zero."""
    design, found = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * found
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def examples(docs: DataFrame, labels: DataFrame) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """A bounded sample of (text, label), and the number of labelled ids for each label.

    Ids are picked by hash. Null labels are passed over; an id with both labels counts
    as bad.
    """
    one = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    one = stored(one, "labels")
    counts = {r["quality"]: r["count"] for r in one.groupBy("quality").count().collect()}
    picked = [one.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(EXAMPLES) for q in (0, 1)]
    picked = stored(picked[0].union(picked[1]).withColumnRenamed("doc_id", "id"), "examples")
    rows = docs.where(F.length("text").between(1, MAX_CHARS)).join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
    rows = rows.groupBy("id", "quality").agg(F.min("text").alias("text")).orderBy(F.xxhash64("id")).collect()
    return [(r["text"], r["quality"]) for r in rows], counts


def train(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Fit the classifier; returns a function from a text column to its score, 0 to 1.

    Every other example goes into the dictionaries, the rest sets the curve. Examples are
    weighted by how common their label is. Without examples of both labels, each text's
    score is the share of good ones, or a half if there are no labels.
    """
    found, counts = examples(docs, labels)
    seen, unseen = found[::2], found[1::2]
    share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    if {q for _, q in seen} != {0, 1} or {q for _, q in unseen} != {0, 1}:
        return lambda text: F.lit(share)
    good_bytes, bad_bytes = (dictionary([t for t, q in seen if q == label]) for label in (1, 0))
    good, bad = compressor(good_bytes), compressor(bad_bytes)
    y = np.array([q for _, q in unseen], float)
    x = np.array([difference(t, good, bad) for t, _ in unseen])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    slope, intercept = logistic(x, y, weight)

    @F.pandas_udf(DoubleType())
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = compressor(good_bytes), compressor(bad_bytes)
        for texts in series:
            x = np.array([difference(t, good, bad) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30))))

    return score


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels, dealt by a checksum, isn't learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    score = train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
