"""Operators over documents, checked against brute force on small made-up corpora."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wreckon.llm import compression, host_rules, katz, mixing, near_copies, packing, personal_data, repeated_lines
from wreckon.llm.text import run_hashes, shingle_set

SCHEMA = "doc_id long, text string, source string, n_chars long, Size string, place string, `a.b` string, gone string, bad_host string"


def frame(spark, texts, ids=None, sources=None):
    """Documents with columns whose names the operators might use themselves."""
    rows = [
        (i if ids is None else ids[i], t, sources[i] if sources else f"s{i % 3}", None, "kept", None, None, None, None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, repeats, one very long text and null ids."""
    long = " ".join(prose(1, 30_000))
    texts = [None, "", " \n\t", "one", "one", " ".join(prose(2, 80)), " ".join(prose(2, 80)), long, "x" * 50_000, "last. " * 60]
    return frame(spark, texts, ids=[0, 1, 2, 3, 4, 5, 5, 6, None, 7], sources=["a", None, "a", "", "a", "b", "b", "b", None, "c"])


OVER_DOCUMENTS = [
    host_rules.keep_good_documents, repeated_lines.drop_repeated_lines, near_copies.drop_near_copies, mixing.mix_sources
]


@pytest.mark.parametrize("operator", OVER_DOCUMENTS)
def test_documents_keep_their_columns(odd_docs, operator):
    out = operator(odd_docs)
    assert out.schema.names == odd_docs.schema.names
    assert {r["Size"] for r in out.collect()} == {"kept"}


@pytest.mark.parametrize("operator", OVER_DOCUMENTS)
def test_no_documents(odd_docs, operator):
    assert operator(odd_docs.where("doc_id = 99")).count() == 0


def test_measures_of_a_text():
    text = "a b c d e f g h\n\nx $ y\na b c d e f g h\nx $ y"
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = host_rules.measure(text)
    assert (n_words, word_chars, n_symbols, n_dup_lines) == (22, 22, 2, 2)
    words = text.split()
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    assert n_repeat == len(covered)
    assert host_rules.measure(None) == (0, 0, 0, 0, 0)


def test_strict_limits_only_on_a_bad_host(spark):
    fine, short, junk = " ".join(prose(3, 100)), " ".join(prose(4, 25)), "no"
    texts = [junk] * 60 + [fine, short] + [fine] * 200 + [short]
    docs = frame(spark, texts, sources=["bad"] * 62 + ["good"] * 201)
    kept = {r["doc_id"] for r in host_rules.keep_good_documents(docs).collect()}
    assert 60 in kept and 61 not in kept and 262 in kept and not kept & set(range(60))


def test_host_prior_is_recovered(spark):
    """Hosts whose failure rates come from a beta distribution with a weight of 2 + 6."""
    pick = np.random.default_rng(5)
    rates = pick.beta(2, 6, 6000)
    rows = [(str(h), (10 if fails else 100, 0, 0, 0, 0)) for h, rate in enumerate(rates) for fails in pick.random(8) < rate]
    schema = "source string, m struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long>"
    host = host_rules.host_rates(spark.createDataFrame(rows, schema), "source", "m").where("failed = 8 or failed = 0").first()
    weight = (host["failed"] - host["rate"] * host["n"]) / (host["rate"] - host["common"])
    assert abs(host["common"] - 0.25) < 0.01 and abs(weight - 8) < 0.8


def test_repeated_passages_are_cut_from_later_texts(spark):
    line = [" ".join(prose(10 + k, 20)) for k in range(6)]
    texts = [
        "\n".join([line[0], line[1], line[2], "end"]),
        "\n".join(["new", line[0], "", line[1], line[2], "end", "more"]),  # a blank line inside goes too
        "\n".join([line[3], line[0], line[1]]),  # 40 words in common are too few
        "\n".join([line[4]] * 9),
    ]
    out = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert out[0] == texts[0] and out[2] == texts[2]
    assert out[1] == "new\nmore"
    assert out[3] == line[4]


def lines_left(texts: list[str], least: int) -> list[str]:
    """Texts after a plain comparison of every suffix with every earlier one."""
    lines = [(d, t.split("\n")) for d, t in enumerate(texts)]
    suffixes = [(d, k, of[k:]) for d, of in lines for k in range(len(of))]
    gone = set()
    for n, (d, k, suffix) in enumerate(suffixes):
        for _, _, earlier in suffixes[:n]:
            common = next((m for m, (x, y) in enumerate(zip(suffix, earlier)) if x != y), min(len(suffix), len(earlier)))
            if sum(len(line.split()) for line in suffix[:common]) >= least:
                gone |= {(d, k + m) for m in range(common)}
    return ["\n".join(line for k, line in enumerate(of) if (d, k) not in gone) for d, of in lines]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_match_all_pairs_of_suffixes(spark, seed):
    """Random sequences over few lines, short ones among them, so that runs overlap and nest."""
    pick = random.Random(seed)
    lines = [" ".join(prose(k, pick.choice([1, 2, 9, 20]))) for k in range(7)]
    stretch = [pick.choice(lines) for _ in range(70)]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 25))) for _ in range(25)]
    texts += ["\n".join(["start", *stretch[a : a + 45], "end"]) for a in (0, 9, 20)] + [texts[3]]
    out = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(frame(spark, texts)).collect()}
    want = lines_left(texts, repeated_lines.MIN_WORDS)
    assert want != texts and [out[k] for k in range(len(texts))] == want


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_brute_force(spark, percent):
    pick = random.Random(5)
    base, texts = prose(6, 150), []
    for _ in range(120):  # edits around the threshold, so that some copies of one text aren't linked
        words = list(base)
        for _ in range(pick.randrange(6)):
            words[pick.randrange(150)] = f"e{pick.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(100 + k, 60)) for k in range(30)] + ["a b", "a b", "A B", "", None]
    sets = [set(shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r["component_id"] for r in near_copies.group_copies(frame(spark, texts), percent).collect()}
    assert found == dict(enumerate(group))


def test_pipeline_drops_copies_from_80_percent_on(spark):
    base = prose(7, 200)
    texts = [" ".join([*base[:n], *prose(8 + n, 200 - n)]) for n in (200, 182, 172)]
    one, near, far = (set(shingle_set(t).tolist()) for t in texts)
    assert 0.8 <= len(one & near) / len(one | near) < 0.85 and len(one & far) / len(one | far) < 0.8
    assert {r["doc_id"] for r in corpus_pipeline.near_dedup(spark, frame(spark, texts), "").collect()} == {0, 2}


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_bands_find_pairs_at_the_limit(percent):
    bands, rows = near_copies.banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands < 1 / 50_000


def test_signatures_estimate_similarity():
    sets = [shingle_set(" ".join(f"w{k}" for k in range(a, a + 400))) for a in (0, 40)]
    shared = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
    one, two = near_copies.signatures(sets, 1000)
    assert abs((one == two).mean() - shared) < 0.04


def test_targets_and_mix(spark):
    assert mixing.source_targets([("a", 100), ("b", 1000)], share=1.0) == [200.0, 900.0]
    docs = frame(spark, [" ".join(prose(k, 5 + k % 90)) for k in range(600)])
    sizes = {r["doc_id"]: (r["source"], len(r["text"].split())) for r in docs.collect()}
    total = {s: sum(n for o, n in sizes.values() if o == s) for s in ("s0", "s1", "s2")}
    want = dict(zip(total, mixing.source_targets(sorted(total.items()))))
    taken = [r["doc_id"] for r in mixing.mix_sources(docs).collect()]
    assert max(taken.count(d) for d in set(taken)) <= 2
    for source in total:
        got = sum(sizes[d][1] for d in taken if sizes[d][0] == source)
        assert abs(got - want[source]) <= 10
    assert sorted(taken) == sorted(r["doc_id"] for r in mixing.mix_sources(docs.repartition(7)).collect())


def test_near_copies_when_the_last_document_fills_a_batch(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHINGLES_AT_ONCE", 1)
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}") for i in range(6)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()) == [0, 2, 4]


def test_repeated_ids_with_different_texts(spark):
    first, second = (" ".join(prose(k, 100)) for k in (11, 12))
    near_second = second.rsplit(" ", 1)[0]
    docs = frame(spark, [first, second, second, near_second, first], ids=[1, 1, 1, 2, 3])
    groups = {(r["doc_id"], r["component_id"]) for r in near_copies.group_copies(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1)}
    kept = near_copies.drop_near_copies(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, first), (1, second)])


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_a_round_trip(odd_docs, tokenizer_file):
    pieces = packing.pack_documents(odd_docs, tokenizer_file).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = sorted(tuple([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect())
    got = []
    for _, rows in pieces.sort_values("start").groupby(["doc_id", "doc_tokens"], dropna=False):
        copies = int((rows["start"] == 0).sum())
        for k in range(copies):  # repeated rows have the same pieces
            got.append(tuple(np.frombuffer(b"".join(rows["ids"].iloc[k::copies]), "<u4").tolist()))
    assert sorted(got) == want
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= packing.WINDOW
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]


def test_differencing_balances_windows():
    lengths = np.minimum(np.random.default_rng(0).exponential(800, 600).astype(int) + 1, 4095)  # as documents have them
    windows = packing.pack(lengths, 4096)
    filled = np.bincount(windows, lengths)
    assert filled.max() <= 4096 and filled.mean() > 0.96 * 4096


class PlainKatz:
    """The model by its textbook recursion, word after word."""

    def __init__(self, texts: list[str | None]):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = ["<s>", *(text or "").split(), "</s>"]
            self.words.update(found[1:])
            self.pairs.update(zip(found, found[1:]))
        self.times = {**self.words, "<s>": len(texts)}
        self.total = self.words.total()
        mass = sum(map(self.discounted(self.words), self.words.values()))
        self.scale = 1 / max(mass + 1, self.total)
        self.unknown = 1 - mass * self.scale

    @staticmethod
    def discounted(counts: Counter):
        having = Counter(counts.values())
        factors = katz.discounts([having[r] for r in range(katz.DISCOUNTED + 2)])
        return lambda n: n * factors[n - 1] if n <= katz.DISCOUNTED else n

    def alone(self, word: str) -> float:
        return self.discounted(self.words)(self.words[word]) * self.scale if word in self.words else self.unknown

    def after(self, before: str, word: str) -> float:
        known = {w: self.discounted(self.pairs)(n) / (self.times[before] + 1) for (v, w), n in self.pairs.items() if v == before}
        if word in known:
            return known[word]
        return self.alone(word) * (1 - sum(known.values())) / (1 - sum(map(self.alone, known)))


@pytest.mark.parametrize("hot_share", [1e-6, 0.02, 1.0])
def test_language_model_matches_plain_recursion(spark, hot_share):
    texts = [" ".join(prose(k, 40 + k % 3, 5 + k)) for k in range(40)] + [None, "only once"]
    plain = PlainKatz(texts)
    for before in ("<s>", "w1", "w30", "once", "never"):
        assert sum(plain.after(before, w) for w in [*plain.words, "never"]) == pytest.approx(1)
    model = katz.train(frame(spark, texts), hot_share=hot_share)
    unseen = [*texts, "w1 w2 never seen never seen w1 w2", "w39 " * 9]
    rows = {r["doc_id"]: r for r in katz.score(frame(spark, unseen), model).collect()}
    assert len(rows) == len(unseen)
    for k, text in enumerate(unseen):
        found = [*(text or "").split(), "</s>"]
        assert rows[k]["score"] == pytest.approx(sum(math.log10(plain.after(v, w)) for v, w in zip(["<s>", *found], found)))
        base = sum(math.log10((plain.words[w] + 1) / (plain.total + len(plain.words) + 1)) for w in found)
        assert rows[k]["base_score"] == pytest.approx(base)
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(found), sum(w in plain.words for w in found))


def test_language_model_takes_few_bytes_a_pair(spark):
    texts = [" ".join(prose(k, 5_000)) for k in range(40)]
    pairs = {pair for text in texts for pair in zip(["<s>", *text.split()], [*text.split(), "</s>"])}
    grams = katz.train(frame(spark, texts)).grams
    assert grams.count() <= katz.LEAST_PARTS  # rows hold many pairs each
    assert sum(os.path.getsize(f"/{f.removeprefix('file:').lstrip('/')}") for f in grams.inputFiles()) < 16 * len(pairs)


def test_language_model_without_texts(spark, odd_docs):
    model = katz.train(odd_docs.where("false"))
    rows = katz.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and not any(r["n_known"] for r in rows)
    assert katz.score(odd_docs.where("false"), model).count() == 0


def test_scores_of_odd_texts(odd_docs):
    rows = katz.score(odd_docs, katz.train(odd_docs)).toPandas()
    assert len(rows) == odd_docs.count()
    assert np.isfinite(rows["score"]).all() and (rows["score"] < 0).all()
    assert (rows.loc[rows["doc_id"].isin([0, 1, 2]), "n_tokens"] == 1).all()


def test_compression_tells_good_from_bad(spark):
    good = [" ".join(prose(k, 120, 400)) for k in range(80)]
    bad = [" ".join(f"{w}$$$" for w in prose(k, 120, 400)) for k in range(80)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 80), 0) for k in range(160) if k % 4], "doc_id long, quality int, toxic int")
    rows = docs.select("doc_id", compression.train(docs, labels)("text").alias("score")).collect()
    unseen = [(r["score"] > 0.5) == (r["doc_id"] < 80) for r in rows if r["doc_id"] < 160 and r["doc_id"] % 4 == 0]
    assert sum(unseen) / len(unseen) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert compression.train(docs, labels.where("quality = 1")) is not None


# Made-up personal data for the test; none of it belongs to anyone.
PERSONAL = [
    "mail a.b@c.example_d@e.org, again x@y@z.org é 1.2.3.4.5.6.7.8 and 300.1.1.1 or 001.2.3.255",
    "card 4111 1111 1111 1111, 4111111111111112; call +1 (555) 010-9999 or +12 or 555-010-1234",
    'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"', None, "", "a" * 30_000 + "@", "1 2 " * 20_000,
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in twice) % 10 == 0
    return {"email": True, "ip": kind == "ip" and max(map(int, found.split("."))) < 256, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(spark):
    rows = personal_data.find_personal_data(frame(spark, PERSONAL)).collect()
    for r in rows:
        text = PERSONAL[r["doc_id"]] or ""
        if len(text) < 1000:  # the plain patterns take too long on the others
            want = {(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])}
            assert {(s["kind"], s["start"], s["end"]) for s in r["base"]} == want
        assert set(r["base"]) <= set(r["spans"])
    assert any(s["kind"] == "secret" for s in next(r for r in rows if r["doc_id"] == 2)["spans"])


def test_run_hashes_tell_order_and_length():
    a = np.array([1, 2, 1, 2, 2, 1], np.uint64)
    runs = run_hashes(a, 2)
    assert runs[0] == runs[2] and len(set(runs.tolist())) == 3
