"""Byte-pair encoding of whole corpora, and decoding, in batched numpy rounds.

A task gathers the words it has not met before and encodes them together: their symbols lie
in one flat array, the rank of every neighbouring pair is found by binary search over the
sorted pair keys, and each round merges the lowest-ranked pair of every word at once. Texts
are then put together from the words' token ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wreckon.llm.store import keep_batches_small, read_table

# What a tokenizer file must say about cutting words, which `_pieces` does with numpy.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]

NO_RANK = np.int32(2**31 - 1)
SPACE, LETTER, NUMBER, OTHER, UNSEEN = range(5)
# New words are encoded in groups of about this many bytes, and texts read in such groups.
GROUP_BYTES = 1 << 20
REMEMBERED_BYTES = 64 << 20
BYTES_PER_ENTRY = 160
DECODED_AT_ONCE = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairEncoder:
    """Encodes and decodes with one tokenizer file.

    The file must describe a byte-level vocabulary whose tokens mark the ends of words, drop
    white space and cut words by :data:`SPLIT_PATTERN`; any other is refused.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        suffix = model.get("end_of_word_suffix")
        if not suffix or spec.get("decoder") or cut.get("pattern", {}).get("Regex") != SPLIT_PATTERN:
            raise ValueError(f"{tokenizer_file}: not a byte-level vocabulary with word ends")
        self.library = Tokenizer.from_file(tokenizer_file)
        vocab = model["vocab"]

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        joined = np.array([vocab[a + b] for a, b in merges], np.int32)
        ranks = np.arange(len(merges), dtype=np.int32)
        order = np.argsort(left << 32 | right)
        self.keys, self.ranks, self.joined = (left << 32 | right)[order], ranks[order], joined
        # A merge is final if no pair with the new symbol ranks before it. Then all its
        # occurrences in a word can be merged in one round.
        lowest = np.full(max(vocab.values()) + 1, NO_RANK, np.int32)
        np.minimum.at(lowest, left, ranks)
        np.minimum.at(lowest, right, ranks)
        self.final = lowest[joined] > ranks

        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        self.classes = np.full(0x110000, UNSEEN, np.uint8)

        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if self.special else None

        names = vocab | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        written = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            written[i] = name.encode() + b" "
        self.letters = np.frombuffer(b"".join(written), np.uint8)
        self.lengths = np.array([len(w) for w in written], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

        self.known: dict[bytes, bytes] = {}
        self.remembered = 0

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; ``owner`` is each symbol's word, in ascending order.

        Returns the final symbols with their words, in the same order.
        """
        rank = np.full(len(symbols), NO_RANK, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(symbols)])
            lowest = np.minimum.reduceat(rank, first)
            open_words = lowest < NO_RANK
            if not open_words.all():
                left = np.repeat(open_words, size)
                done.append((symbols[~left], owner[~left]))
                symbols, owner, rank = symbols[left], owner[left], rank[left]
                lowest, size = lowest[open_words], size[open_words]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, size))
            # Of overlapping pairs, as in "aaa", every second one is merged.
            run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            leftmost = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            at = at[(place % 2 == 0) & (self.final[rank[at]] | leftmost)]

            symbols[at] = self.joined[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only pairs next to a merge have changed.
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbols) - 1]
            rank[at] = NO_RANK
            near = near[owner[near] == owner[near + 1]]
            rank[near] = self._ranks(symbols[near], symbols[near + 1])
        symbols, owner = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int32) for k in (0, 1))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _normal(self, items: list[bytes]) -> list[str]:
        """Words in the tokenizer's normal form. Only those with non-ASCII letters need the library."""
        texts = [i.decode(errors="replace") if not i.isascii() else i.lower().decode() for i in items]
        rare = [k for k, i in enumerate(items) if not i.isascii()]
        normalize = self.library.normalizer.normalize_str if self.library.normalizer else str
        found = normalize("\0".join(texts[k] for k in rare)).split("\0")
        if len(found) != len(rare):  # a word holds the separator itself
            found = [normalize(texts[k]) for k in rare]
        for k, text in zip(rare, found):
            texts[k] = text
        return texts

    def _classes(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the tokenizer library sees each character."""
        found = self.classes[points]
        if (found == UNSEEN).any():
            for point in np.unique(points[found == UNSEEN]).tolist():
                c = chr(point)
                alone, twice, between = (
                    len(self.library.pre_tokenizer.pre_tokenize_str(s)) for s in (c, c + c, f"a{c}a")
                )
                kind = LETTER if between == 1 else NUMBER if twice == 2 else OTHER
                self.classes[point] = kind if alone else SPACE
            found = self.classes[points]
        return found

    def _encode(self, items: list[bytes]) -> list[bytes]:
        """Token ids of distinct words without white space and control tokens."""
        texts = self._normal(items)
        whole = "".join(texts)
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        word = np.repeat(np.arange(len(texts)), sizes)
        kind = self._classes(points)
        new_word = np.r_[True, word[1:] != word[:-1]][: len(word)]
        start = new_word | np.r_[True, kind[1:] != kind[:-1]][: len(word)] | (kind == NUMBER)
        self._join_endings(points, start, new_word)

        # Characters become bytes, each with the piece it belongs to.
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        letter = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8)
        piece = np.repeat(np.cumsum(start) - 1, width)
        ends = np.r_[piece[1:] != piece[:-1], True][: len(piece)]
        used = np.repeat(kind != SPACE, width)
        symbols = np.where(ends, self.last[letter], self.inner[letter])[used]
        symbols, piece = self.merge(symbols, piece[used])

        of_piece = word[start]
        counts = np.bincount(of_piece[piece], minlength=len(texts))
        ends = 4 * np.cumsum(counts)
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist())]

    @staticmethod
    def _join_endings(points: np.ndarray, start: np.ndarray, new_word: np.ndarray) -> None:
        """An apostrophe that stands alone before a short ending makes one piece with it."""
        n = len(points)
        padded = np.r_[points, np.zeros(3, points.dtype)]
        same = np.r_[~new_word, np.zeros(3, bool)]
        alone = np.flatnonzero((points == ord("'")) & start)
        for ending in ENDINGS:
            hit = alone
            for k, c in enumerate(ending, start=1):
                hit = hit[(padded[hit + k] == ord(c)) & same[hit + k]]
            start[hit + 1] = False
            after = hit + 1 + len(ending)
            after = after[after < n]
            start[after] = True

    def learn(self, new: set[bytes]) -> None:
        """Encode words and remember them."""
        plain: set[bytes] = set()
        mixed: dict[bytes, list[bytes]] = {}
        for word in new:
            parts = self.special_pattern.split(word) if self.special and b"<" in word else [word]
            if len(parts) > 1:
                mixed[word] = [p for p in parts if p]
                plain.update(p for p in mixed[word] if p not in self.special)
            else:
                plain.add(word)
        group, size = [], 0
        for word in plain:
            group.append(word)
            size += len(word)
            if size >= GROUP_BYTES:
                self._remember(group)
                group, size = [], 0
        if group:
            self._remember(group)
        for word, parts in mixed.items():
            ids = (np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.known[p] for p in parts)
            self.known[word] = b"".join(ids)

    def _remember(self, group: list[bytes]) -> None:
        found = self._encode(group)
        self.known.update(zip(group, found))
        self.remembered += sum(map(len, group)) + sum(map(len, found)) + BYTES_PER_ENTRY * len(group)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        items = [t.split() if t else [] for t in texts]
        if self.remembered > REMEMBERED_BYTES:
            self.known, self.remembered = {}, 0
        if new := set().union(*items).difference(self.known):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, i)) for i in items]

    def decode(self, ids: bytes) -> bytes:
        """The text of token ids: their tokens with single spaces between, control tokens included."""
        numbers, parts = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(numbers), DECODED_AT_ONCE):
            some = numbers[at : at + DECODED_AT_ONCE]
            lengths = self.lengths[some]
            shift = self.starts[some] - (np.cumsum(lengths) - lengths)
            parts.append(self.letters[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts)[:-1]


_encoders: dict[str, PairEncoder] = {}


def encoder(tokenizer_file: str) -> PairEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PairEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def text_groups(texts: list[bytes | None]) -> Iterator[slice]:
    """Neighbouring texts of about :data:`GROUP_BYTES` together; a longer text is alone."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text or b"") > GROUP_BYTES:
            yield slice(first, k)
            first, size = k, 0
        size += len(text or b"")
    yield slice(first, len(texts))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each whole text, little-endian unsigned 32-bit.

    The ids equal those of the tokenizer library without special tokens added; control tokens
    that occur in a text keep their own ids. A null or empty text has no ids, repeated rows and
    null ids are carried along, an empty table gives an empty one, and other columns are
    ignored. Every file path must be readable on the executors.
    """

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer_file)
        for frame in frames:
            texts = frame["text"].tolist()
            for part in text_groups(texts):
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part].astype("Int64"), "ids": codec.encode(texts[part])})

    keep_batches_small(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInPandas(encoded, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the text that the ids stand for. Null ids decode to an empty text."""

    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer_file)
        for frame in frames:
            ids = frame["ids"].tolist()
            for part in text_groups(ids):
                texts = [codec.decode(i or b"") for i in ids[part]]
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part].astype("Int64"), "ids": ids[part], "text": texts})

    keep_batches_small(encoded.sparkSession)
    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return rows.mapInPandas(decoded, "doc_id long, ids binary, text binary").withColumn("text", F.col("text").cast("string"))


def encoding_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode_documents(encode_documents(read_table(spark, folder, "documents"), tokenizer_file), tokenizer_file)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
