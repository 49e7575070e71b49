"""Kept terms, counts and distances equal a brute-force version in Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wreckon.llm import divergence
from wreckon.llm.divergence import frequent_terms, source_divergence

SCHEMA = "doc_id int, text string, lang string, source string, n string, `item.x` int"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts: dict[tuple, Counter] = {}
    docs: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang, with_term in docs.items():
        kept = [t for t, n in with_term.items() if n >= min_docs]
        sources = [s for a, s in counts if a == lang]
        n = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        usual = {t: sum(n[s][t] for s in sources) for t in kept}

        def share(of: dict) -> dict:
            return {t: 1 + 10**9 * (of[t] + 2) // (sum(of.values()) + 2 * len(kept)) for t in kept}

        def distance(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        shares, q = {s: share(n[s]) for s in sources}, share(usual)
        for s in sources:
            p = shares[s]
            pairs = [(sum(distance(p[t], shares[o][t]) for t in kept), o) for o in sources if o != s]
            marked = [(distance(p[t], q[t]), t) for t in kept if n[s][t] and p[t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marked, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[:limit], 1)]
    return sorted(out)


def random_documents(seed: int, count: int) -> list[tuple]:
    """Made-up texts whose words share prefixes and cross every prefix length."""
    rng = random.Random(seed)
    stems = ["a", "abc", "abcd", "abcdefg", "abcdefgh", "Grüße", "漢字", "x" * 15, "x" * 16, "x" * 40, "x" * 41]
    words = stems + [s + e for s in stems for e in ("s", "ed", "é")]
    rows = []
    for i in range(count):
        text = " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 25))) + f" once{i}, 12-{i}"
        lang, source = rng.choice(["en", "en", "en", "de", None, ""]), rng.choice(["hot"] * 5 + ["b", "c", None])
        rows.append((i, rng.choice([text, text, text, text.upper(), None, ""]), lang, source, "x", 1))
    return rows


@pytest.mark.parametrize("seed, min_docs", [(1, 3), (2, 10), (3, 1)])
def test_matches_brute_force(spark, monkeypatch, seed, min_docs):
    monkeypatch.setattr(divergence, "ROWS_PER_BLOCK", 20)  # so that a language has several blocks
    rows = random_documents(seed, 150)
    rows += rows[:5]  # repeated documents count again
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, min_docs, 4)


def test_no_term_is_frequent(spark):
    rows = [(1, "one two", "en", "a", "", 0), (2, "three", "en", "b", "", 0), (3, None, "de", "a", "", 0)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=2).collect()
    assert sorted(map(tuple, got)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_long_prefixes_are_not_counted_further(spark):
    docs = spark.createDataFrame([(i, f"common{'x' * 90} rare{'abcdefghijkl'[i] * 90}", "en", "a", "", 0) for i in range(12)], SCHEMA)
    assert [tuple(r) for r in frequent_terms(docs, 12).collect()] == [("en", "common" + "x" * 90, 12)]
