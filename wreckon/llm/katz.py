"""Score texts with a Katz backoff model: Good-Turing discounts and normalised backoff.

The model is a table of all words and word pairs of the training texts, so it grows with them.
It stays in Spark's hands: it is written in parts, and texts are looked up part by part.

Katz's recursion gives a word w after v the discounted share of the pair if it is known, or
else v's backoff weight times the probability of w. In logarithms a text's score is thus a
sum over its words and pairs alone: each word adds its own probability and its backoff
weight, and each known pair corrects these two to its own probability. This correction is
what the table holds, so that a text needs one lookup per word and pair, in any order.

There are nearly as many pairs as words in the texts, so their size on disk decides. Between
tasks they travel as one row per part, whose columns hold many numbers each (:func:`packed`).

The most frequent words and pairs, each at least HOT_SHARE of all tokens and so at most
1 / HOT_SHARE of either, are also sent to every task. They make up most of each text and
would be looked up in one part by all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.store import read_table, short_lived, stored, tidy
from wreckon.llm.text import hash_words, lower_words

HOT_SHARE = 2.5e-7  # at most 4 million words and as many pairs; real texts have far fewer
DISCOUNTED = 5  # counts up to this are discounted
TOKENS_AT_ONCE = 2_000_000
SCORED_AT_ONCE = 500_000
LEAST_PARTS, MOST_PARTS = 40, 30_000
TOKENS_IN_PART = 1_500_000
ROUNDS = 3
# No word is empty or holds a space, so these two can't be mistaken for words.
END, START = map(int, hash_words([b"", b" "]).view(np.int64))
OTHERS = 0  # in place of a word, for all that are not heavy


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the start, of a text's words and of the end that follows them."""
    return hash_words([b" ", *lower_words(text), b""]).view(np.int64)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash per pair of hashes."""
    bits = word.view(np.uint64)
    return before ^ ((bits << np.uint64(1)) | (bits >> np.uint64(63))).view(np.int64)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct one starts in it, and how often it occurs."""
    order, new = np.argsort(keys), np.ones(len(keys), bool)
    ordered = keys[order]
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    return order, starts, np.diff(starts, append=len(keys))


def positions(among: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in the sorted ``among``, or -1."""
    if not len(among):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return np.where(among[at] == keys, at, -1)


def packed(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers as bytes: the lowest byte of each, then the next ones.

    What Spark writes is compressed, and bytes that numbers have in common then take no room.
    Ascending integers are kept as differences, which are small.
    """
    numbers = np.diff(numbers, prepend=numbers.dtype.type(0)) if ascending else np.ascontiguousarray(numbers)
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type = np.int64, ascending: bool = False) -> np.ndarray:
    """All numbers of a column of :func:`packed` rows."""
    width = np.dtype(kind).itemsize
    rows = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(width, -1).T).view(kind).ravel() for x in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *(map(np.cumsum, rows) if ascending else rows)])


def dealt(part: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row for each part with its numbers, packed and in order of the first column."""
    order = np.argsort(next(iter(columns.values())))
    order = order[np.argsort(part[order], kind="stable")]
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=part.dtype.type(-1)))
    split = {name: np.split(c[order], starts[1:]) if len(starts) else [] for name, c in columns.items()}
    rows = {name: pa.array([packed(x, k == 0) for x in pieces], pa.binary()) for k, (name, pieces) in enumerate(split.items())}
    return {"part": pa.array(part[starts].astype(np.int32)), **rows}


@dataclass
class Parts:
    """Where words and pairs are kept: a pair lies with one of its words.

    Pairs of heavy words, which could fill much of a part, are dealt out one by one.
    """

    number: int
    heavy: np.ndarray  # sorted

    def of(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        at = np.where(positions(self.heavy, word) < 0, word, pair).view(np.uint64)
        return ((at >> np.uint64(32)) * np.uint64(self.number) >> np.uint64(32)).astype(np.int16)


def discounts(having: list[int]) -> list[float]:
    """Katz's discount factors for counts 1 to DISCOUNTED.

    ``having[r]`` is the number of entries seen r times. Where the numbers are too few to
    give a factor between 0 and 1, the count stays as it is.
    """
    out = [1.0] * DISCOUNTED
    if having[1]:
        rest = (DISCOUNTED + 1) * having[DISCOUNTED + 1] / having[1]
        for r in range(1, DISCOUNTED + 1):
            if having[r] and rest < 1:
                d = ((r + 1) * having[r + 1] / (r * having[r]) - rest) / (1 - rest)
                out[r - 1] = d if 0 < d < 1 else 1.0
    return out


def _discounted(count: np.ndarray, factors: list[float]) -> np.ndarray:
    return count * np.array([1.0, *factors, 1.0])[np.minimum(count, DISCOUNTED + 1).astype(int)]


def _in_rounds(rows: DataFrame, by: Column, purpose: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stored results of a step that handles some rows after others, so that only what it shuffles for these is on disk."""
    return reduce(DataFrame.union, [stored(step(rows.where(F.pmod(by, F.lit(ROUNDS)) == k)), purpose) for k in range(ROUNDS)])


def _bulks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of many texts at once."""
    waiting, held = [], 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            waiting.append(tokens(text))
            held += len(waiting[-1])
            if held >= TOKENS_AT_ONCE:
                yield np.concatenate(waiting)
                waiting, held = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _count_words(docs: DataFrame) -> DataFrame:
    """Table of word and count. The start of texts is among them."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _bulks(batches):
            order, starts, times = distinct_keys(found)
            yield pa.RecordBatch.from_pydict({"word": found[order[starts]], "count": times})

    return docs.select("text").mapInArrow(tidy(counts), "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _count_pairs(docs: DataFrame, parts: Parts, heavy_times: np.ndarray) -> DataFrame:
    """Packed table of before, word, count and times, the count of the word; in parts by the word before."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _bulks(batches):
            follows = np.flatnonzero(found != START)
            word, before = found[follows], found[follows - 1]
            keys = pair_keys(before, word)
            order, starts, count = distinct_keys(keys)
            first = order[starts]
            word = word[first]
            yield pa.RecordBatch.from_pydict(dealt(parts.of(word, keys[first]), word=word, before=before[first], count=count))

    def summed(rows: pa.Table) -> pa.Table:
        word, before, count = unpacked(rows["word"], ascending=True), unpacked(rows["before"]), unpacked(rows["count"])
        keys = pair_keys(before, word)
        order, starts, _ = distinct_keys(keys)
        first, count = order[starts], np.add.reduceat(count[order], starts)
        word, before = word[first], before[first]
        # All pairs that end in a word are here, unless it is heavy.
        _, same = np.unique(word, return_inverse=True)
        times, heavy = np.bincount(same, count)[same].astype(np.int64), positions(parts.heavy, word)
        times[heavy >= 0] = heavy_times[heavy[heavy >= 0]]
        return pa.table(dealt(parts.of(before, keys[first]), before=before, word=word, count=count, times=times))

    found = docs.select("text").mapInArrow(tidy(counts), "part int, word binary, before binary, count binary")
    return found.groupBy("part").applyInArrow(summed, "part int, before binary, word binary, count binary, times binary")


@dataclass
class Model:
    """``grams`` has part and, packed, key, value (log10), count and known (1 for words).

    ``heavy`` has key, value, base and known of the words that are not in it.
    """

    grams: DataFrame
    heavy: dict[str, np.ndarray]
    parts: Parts
    total: int
    distinct: int
    unknown: float  # probability that the next word is one not seen in training
    hot_share: float

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.total + self.distinct + 1))


def train(docs: DataFrame, hot_share: float = HOT_SHARE) -> Model:
    """Count and normalise; ``docs`` needs only ``text``. Without texts, every word is unknown."""
    with short_lived(docs.sparkSession, "language-model") as keep:
        return _normalised(docs, hot_share, keep)


def _normalised(docs: DataFrame, hot_share: float, keep: Callable[[DataFrame, str], DataFrame]) -> Model:
    words = keep(_count_words(docs), "words")
    times = F.least("count", F.lit(DISCOUNTED + 2)).alias("times")  # all that are seen more often are one group
    groups = words.where(F.col("word") != START).groupBy(times).agg(F.count("*").alias("n"), F.sum("count").alias("all")).collect()
    total, distinct = (sum(r[name] for r in groups) for name in ("all", "n"))
    found = {r["times"]: r["n"] for r in groups}
    factors = discounts([found.get(r, 0) for r in range(DISCOUNTED + 2)])
    # What discounting takes from rare words goes to unknown ones, and one occurrence at least.
    mass = total - sum(r * found.get(r, 0) * (1 - d) for r, d in enumerate(factors, 1))
    scale = 1 / max(mass + 1, total)

    number = min(MOST_PARTS, max(LEAST_PARTS, total // TOKENS_IN_PART))
    heavy = words.where((F.col("count") >= total / (4 * number)) | F.col("word").isin(START, END)).toArrow().sort_by("word")
    parts, heavy_times = Parts(number, heavy["word"].to_numpy()), heavy["count"].to_numpy()
    pairs = keep(_count_pairs(docs, parts, heavy_times), "pairs")

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each heavy word, and all others together, what follows it by count."""
        groups, sums = (len(parts.heavy) + 1) * (DISCOUNTED + 2), 0
        for batch in batches:
            before, count = unpacked(batch["before"], ascending=True), unpacked(batch["count"])
            group = (positions(parts.heavy, before) + 1) * (DISCOUNTED + 2) + np.minimum(count, DISCOUNTED + 2) - 1
            p = _discounted(unpacked(batch["times"]), factors) * scale
            sums = sums + np.array([np.bincount(group, x, groups) for x in (None, count, p)])
        if np.ndim(sums):
            some = np.flatnonzero(sums[0])
            before = np.append(OTHERS, parts.heavy)[some // (DISCOUNTED + 2)]
            yield pa.RecordBatch.from_pydict({"before": before, "times": some % (DISCOUNTED + 2) + 1, "n": sums[0][some], "seen": sums[1][some], "lower": sums[2][some]})

    tallies = pairs.select("before", "count", "times").mapInArrow(tidy(tallied), "before long, times long, n double, seen double, lower double")
    tallies = tallies.groupBy("before", "times").agg(*(F.sum(x).alias(x) for x in ("n", "seen", "lower"))).toPandas()
    having = tallies.groupby("times")["n"].sum()
    pair_factors = discounts([having.get(r, 0) for r in range(DISCOUNTED + 2)])

    def backoff(mass: np.ndarray, times: np.ndarray, lower: np.ndarray) -> np.ndarray:
        # One occurrence more than counted, so that something is left for other words.
        return np.log10((1 - mass / (times + 1)) / (1 - lower))

    tallies["mass"] = tallies["seen"] * np.array([*pair_factors, 1.0, 1.0])[tallies["times"] - 1]
    followed = tallies.groupby("before")[["mass", "lower"]].sum().reindex(parts.heavy, fill_value=0.0)
    heavy_backoff = np.where(parts.heavy == END, 0.0, backoff(followed["mass"].to_numpy(), heavy_times, followed["lower"].to_numpy()))

    def valued(rows: pa.Table) -> pa.Table:
        before, word = unpacked(rows["before"], ascending=True), unpacked(rows["word"])
        count, p = unpacked(rows["count"]), _discounted(unpacked(rows["times"]), factors) * scale
        mass = _discounted(count, pair_factors)
        # All pairs that start with a word are here, unless it is heavy.
        own, same = np.unique(before, return_inverse=True)
        times = np.bincount(same, count).astype(np.int64)
        left, at = backoff(np.bincount(same, mass), times, np.bincount(same, p)), positions(parts.heavy, own)
        light = at < 0
        times[~light], left[~light] = heavy_times[at[~light]], heavy_backoff[at[~light]]
        corrected = np.log10(mass / (times[same] + 1)) - left[same] - np.log10(p)
        alone = np.log10(_discounted(times[light], factors) * scale) + left[light]
        n = len(alone) + len(count)
        return pa.table(dealt(
            np.full(n, rows["part"][0].as_py(), np.int16), key=np.concatenate([own[light], pair_keys(before, word)]),
            value=np.concatenate([alone, corrected]), count=np.concatenate([times[light], count]),
            known=(np.arange(n) < len(alone)).astype(np.int8),
        ))

    grams = _in_rounds(pairs, F.col("part"), "grams", lambda some: some.groupBy("part").applyInArrow(
        valued, "part int, key binary, value binary, count binary, known binary"
    ))
    model = Model(grams, {}, parts, total, distinct, 1 - mass * scale, hot_share)
    known = parts.heavy != START  # which comes before words but never after one
    alone = np.log10(_discounted(heavy_times, factors) * scale)
    model.heavy = {
        "key": parts.heavy, "value": np.where(known, alone, 0.0) + heavy_backoff,
        "base": np.where(known, model.base(heavy_times), 0.0), "known": known.astype(float),
    }
    return model


def _entries(rows: pa.Table | pa.RecordBatch, model_base: Callable[[np.ndarray], np.ndarray], least: float = 0) -> dict[str, np.ndarray]:
    """Unpacked key, value, base and known of what was counted ``least`` times or more."""
    count = unpacked(rows["count"])
    often = count >= least
    known = unpacked(rows["known"], np.int8)[often].astype(float)
    return {
        "key": unpacked(rows["key"], ascending=True)[often], "value": unpacked(rows["value"], float)[often],
        "base": known * model_base(count[often]), "known": known,
    }


def _frequent(model: Model, base: Callable[[np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """Columns of the words and pairs that are sent to all tasks, sorted by key."""
    least = max(1.0, model.hot_share * model.total)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(_entries(batch, base, least))

    table = model.grams.mapInArrow(tidy(often), "key long, value double, base double, known double").toArrow()
    columns = {name: np.concatenate([table[name].to_numpy(), model.heavy[name]]) for name in table.column_names}
    order = np.argsort(columns["key"])
    return {name: c[order] for name, c in columns.items()}


SUMS = ("known", "base", "value")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``base_score`` is that of single words with one added to each count. Null and empty
    texts are their end alone; rows that repeat an id are scored apart.
    """
    size, parts, unknown = model.total + model.distinct + 1, model.parts, model.unknown
    base = lambda count: np.log10((count + 1) / size)
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(model, base))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 33
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                texts.append(tokens(text))
                held += len(texts[-1])
                if held >= SCORED_AT_ONCE:
                    yield looked_up(group, ids, texts)
                    group += 1
                    ids, texts, held = [], [], 0
        if ids:
            yield looked_up(group, ids, texts)

    def looked_up(group: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        """A row with what is known here of a group of texts, then one for each part with their other words and pairs."""
        frequent, n = shared.value, len(ids)
        found, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
        follows = np.flatnonzero(found != START)
        before = found[follows - 1]
        keys, first = np.concatenate([found, pair_keys(before, found[follows])]), np.concatenate([found, before])
        owner = np.concatenate([owner, owner[follows]])
        order = np.argsort(keys)  # keys in order are found much faster
        keys, first, owner = keys[order], first[order], owner[order]
        at = positions(frequent["key"], keys)
        here = at >= 0
        sums = np.concatenate([np.bincount(owner[here], frequent[name][at[here]], n) for name in SUMS])
        keys, first, owner = keys[~here], first[~here], owner[~here]
        rows = dealt(parts.of(first, keys), key=keys, owner=owner)
        more = [None] * len(rows["part"])
        return pa.RecordBatch.from_pydict({
            "part": pa.array([group % parts.number, *rows["part"].to_pylist()], pa.int32()),
            "texts": pa.array([group] * (len(more) + 1), pa.int64()),
            "key": pa.array([None, *rows["key"].to_pylist()], pa.binary()),
            "owner": pa.array([packed(np.arange(n, dtype=np.int32), ascending=True), *rows["owner"].to_pylist()], pa.binary()),
            "sums": pa.array([packed(sums), *more], pa.binary()),
            "doc_id": pa.array([ids, *more], pa.list_(pa.int64())), "n_tokens": pa.array([lengths - 1, *more], pa.list_(pa.int64())),
        })

    def answered(questions: pa.Table, grams: pa.Table) -> pa.Table:
        """Sums over the words and pairs of each text that are in this part."""
        entries = _entries(grams, base)
        owners, sums = questions["owner"].to_pylist(), questions["sums"].to_pylist()
        for k, key in enumerate(questions["key"]):
            if key.is_valid:
                at = positions(entries["key"], unpacked(pa.array([key.as_py()]), ascending=True))
                here = at >= 0
                who, same = np.unique(unpacked(pa.array([owners[k]]), np.int32)[here], return_inverse=True)
                owners[k] = packed(who, ascending=True)
                sums[k] = packed(np.concatenate([np.bincount(same, entries[name][at[here]], len(who)) for name in SUMS]))
        return pa.table({
            "texts": questions["texts"], "owner": pa.array(owners, pa.binary()), "sums": pa.array(sums, pa.binary()),
            "doc_id": questions["doc_id"], "n_tokens": questions["n_tokens"],
        })

    def added(rows: pa.Table) -> pa.Table:
        ids, n_tokens = (rows[name].drop_null().to_pylist()[0] for name in ("doc_id", "n_tokens"))
        owner = unpacked(rows["owner"], np.int32, ascending=True)
        sums = [unpacked(pa.array([x]), float).reshape(len(SUMS), -1) for x in rows["sums"].to_pylist()]
        known, low, value = (np.bincount(owner, x, len(ids)) for x in np.concatenate(sums, axis=1))
        others = np.array(n_tokens) - known
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": known.astype(np.int64),
            "base_score": low - others * math.log10(size), "score": value + others * math.log10(unknown),
        })

    def scored(some: DataFrame) -> DataFrame:
        questions = some.mapInArrow(tidy(asked), f"part int, texts long, key binary, {sums}").groupBy("part")
        answers = questions.cogroup(model.grams.groupBy("part")).applyInArrow(answered, f"texts long, {sums}")
        return answers.groupBy("texts").applyInArrow(added, "doc_id long, n_tokens long, n_known long, base_score double, score double")

    sums = "owner binary, sums binary, doc_id array<long>, n_tokens array<long>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _in_rounds(docs, F.xxhash64("doc_id"), "scores", scored)


def language_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them, dealt by a checksum of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
