"""Audit of how the sources of each language differ in their words.

Only terms that enough documents of a language hold are compared. They are found by prefix
refinement: the documents per short byte prefix are counted, rare prefixes are discarded, the
kept ones are extended, and so on until complete terms remain. So rare terms, which are most
of any vocabulary, are never counted one by one across the cluster.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.llm.store import keep_batches_small, read_table, stored

# Bytes of the first prefixes; each level doubles them.
FIRST_PREFIX = 8
# Ends a complete term, so that it is told apart from longer terms that start with it.
END = b"\0"
# A sieve is a bit per hashed prefix. It has this size whatever the vocabulary; when it fills
# up, more rare prefixes pass it and are discarded by their exact counts instead.
SIEVE_BITS = 1 << 26
SIEVE_PART_BITS = 1 << 15  # bits in one of Spark's bitmaps
# Counters of a task are handed on when they hold so many keys.
KEYS_AT_ONCE = 500_000
ROWS_PER_BLOCK = 200_000
SHARE_UNIT = 1_000_000_000

_ASCII_LETTERS = (*range(0x41, 0x5B), *range(0x61, 0x7B))
_TO_TERMS = bytes(b | 0x20 if b in _ASCII_LETTERS else b if b >= 0x80 else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TO_TERMS).split() if text else []


class Sieve:
    """Which (language, key) pairs may have been kept: never wrong about one that was."""

    def __init__(self, kept: DataFrame):
        """``kept`` has a string ``lang`` and a binary ``key``."""
        whole = F.concat(F.col("lang").cast("binary"), F.lit(END), F.col("key"))
        bits = kept.select(F.crc32(whole).bitwiseAND(SIEVE_BITS - 1).alias("bit"))
        parts = bits.groupBy((F.floor(F.col("bit") / SIEVE_PART_BITS)).cast("int").alias("part")).agg(
            F.bitmap_construct_agg(F.col("bit") % SIEVE_PART_BITS).alias("bits")
        )
        self.bits = np.zeros(SIEVE_BITS // 8, np.uint8)
        size = SIEVE_PART_BITS // 8
        for part, some in parts.toLocalIterator():
            self.bits[part * size : (part + 1) * size] = np.frombuffer(some, np.uint8)

    def passes(self, lang: str, keys: list[bytes]) -> np.ndarray:
        start = zlib.crc32(lang.encode() + END)
        at = np.fromiter((zlib.crc32(k, start) for k in keys), np.uint32, len(keys)) & (SIEVE_BITS - 1)
        return (self.bits[at >> 3] >> (at & 7)) & 1 == 1


def _documents(docs: DataFrame) -> DataFrame:
    keep_batches_small(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text)


def _counted(
    docs: DataFrame, by: list[str], keys: Callable[[bytes], list | set], kept: Callable[[str, list[bytes]], np.ndarray]
) -> DataFrame:
    """Sum over all documents how often ``keys`` names each key, by the columns ``by``.

    ``kept`` picks the keys of a language worth handing on. A task adds up its own documents.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[tuple, Counter] = {}

        def results() -> Iterator[pd.DataFrame]:
            for group, counter in counters.items():
                names = list(counter)
                chosen = np.flatnonzero(kept(group[0], names))
                if len(chosen):
                    n = np.fromiter(counter.values(), np.int64, len(counter))[chosen]
                    yield pd.DataFrame(dict(zip(by, group)) | {"key": [names[i] for i in chosen], "n": n})
            counters.clear()

        for frame in frames:
            for *group, text in zip(*(frame[c] for c in by), frame["text"]):
                counters.setdefault(tuple(group), Counter()).update(keys(text))
            if sum(map(len, counters.values())) > KEYS_AT_ONCE:
                yield from results()
        yield from results()

    schema = ", ".join(f"{c} string" for c in by) + ", key binary, n long"
    return docs.select(*by, "text").mapInPandas(count, schema).groupBy(*by, "key").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``lang``, ``term`` and ``docs``: terms that at least ``min_docs`` documents of a language hold.

    Every row is a document; null texts have no terms and a null language is the empty one.
    """
    docs = _documents(docs)
    complete, sieve, before, length = [], None, 0, FIRST_PREFIX
    while True:

        def prefixes(text: bytes, before=before, length=length) -> set[bytes]:
            return {(t + END)[:length] for t in set(terms(text)) if len(t) >= before}

        def extends_kept(lang: str, keys: list[bytes], sieve=sieve, before=before) -> np.ndarray:
            return sieve.passes(lang, [k[:before] for k in keys]) if sieve else np.ones(len(keys), bool)

        level = _counted(docs, ["lang"], prefixes, extends_kept).where(F.col("n") >= min_docs)
        level = stored(level, f"prefixes-{length}")
        ended = F.substring("key", -1, 1) == F.lit(END)
        complete.append(level.where(ended))
        open_prefixes = level.where(~ended)
        if open_prefixes.isEmpty():
            break
        sieve, before, length = Sieve(open_prefixes), length, 2 * length
    found = complete[0]
    for more in complete[1:]:
        found = found.union(more)
    term = F.expr("substring(key, 1, length(key) - 1)").cast("string")
    return found.select("lang", term.alias("term"), F.col("n").alias("docs"))


def term_counts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: occurrences of the kept terms of each language."""
    sieve = Sieve(kept.select("lang", F.col("term").cast("binary").alias("key")))
    found = _counted(_documents(docs), ["lang", "source"], terms, sieve.passes)
    found = found.select("lang", "source", F.col("key").cast("string").alias("term"), "n")
    return found.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "n")


def _share(n: Column | str) -> Column:
    """Smoothed share of a term in billionths, in exact arithmetic; NULL without kept terms."""
    over = F.when(F.col("total") + F.col("terms") > 0, F.col("total") + 2 * F.col("terms"))
    return F.call_function(
        "div", (F.lit(n) if isinstance(n, int) else F.col(n)).cast("decimal(20,0)") * SHARE_UNIT + 2 * SHARE_UNIT, over.cast("decimal(20,0)")
    ) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of term distances for each two sources of a language, over all kept terms.

    The terms of a language are dealt to blocks. Each block holds the shares of its terms in
    every source of the language, and compares all of them at once.
    """
    blocks = counts.count() // ROWS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    rows = counts.join(groups, ["lang", "source"]).select("lang", block, "source", "term", _share("n").alias("p"))
    sources = groups.join(counts.select("lang", block).distinct(), "lang").select("lang", "block", "source", _share(0).alias("p"))

    def compare(rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = pd.Index(sources["source"])
        column, found = pd.factorize(rows["term"])
        shares = np.repeat(sources["p"].to_numpy(np.int64)[:, None], len(found), axis=1)
        shares[names.get_indexer(rows["source"]), column] = rows["p"]
        out = []
        for k, name in enumerate(names):
            apart = shares - shares[k]
            value = (apart * apart // (shares + shares[k])).sum(axis=1)
            out.append(pd.DataFrame({"lang": sources["lang"], "source": name, "item": names, "value": value}))
        return pd.concat(out)

    compared = rows.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language is from its other sources, and by which terms.

    Columns ``lang, source, part, item, value, rank``. Part ``pair``: ``item`` is another source
    of the language and ``value`` the distance over all kept terms; all pairs are listed. Part
    ``term``: ``item`` is a term that the source uses more than its language does, and ``value``
    the term's distance; the ``top`` ones are listed. Ranks start with the largest value, ties by
    item. The distance of shares p and q is (p-q)²/(p+q), in billionths and rounded down.

    Null languages and sources count as empty names, null texts as empty texts. A source without
    kept terms is listed with its pairs; a table without rows gives none. Every row is one
    document, repeated or not, and other columns are ignored.
    """
    kept = stored(frequent_terms(docs, min_docs), "kept-terms")
    counts = stored(term_counts(docs, kept), "term-counts")
    terms_of = kept.groupBy("lang").agg(F.count("*").alias("terms"))

    def with_totals(groups: DataFrame, by: list[str]) -> DataFrame:
        totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
        return groups.join(totals, by, "left").join(terms_of, "lang", "left").fillna(0, ["total", "terms"])

    names = _documents(docs).select("lang", "source").distinct()
    groups = stored(with_totals(names, ["lang", "source"]), "sources")
    langs = with_totals(groups.select("lang").distinct(), ["lang"])

    # The result itself has a row for every two sources of a language.
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.where(F.col("source") != F.col("item")).join(
        _pair_distances(counts, groups), ["lang", "source", "item"], "left"
    ).fillna(0, ["value"])

    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(langs, "lang").select("lang", "term", _share("n").alias("q"))
    own = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", _share("n").alias("p"))
    marked = own.join(usual, ["lang", "term"]).where("p > q")
    marked = marked.select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    return ranked("pair", pairs).union(ranked("term", marked).where(F.col("rank") <= top))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the documents table, over terms in ten documents or more."""
    return source_divergence(read_table(spark, folder, "documents"))
