"""Find personal data: fixed patterns, and further spans by weak supervision.

Addresses, IP numbers, card numbers and phone numbers in their usual forms are found by
patterns alone. Further candidates, long tokens that may be secrets and phone numbers in
national form, are judged by labelers that each look at something else: the form of the
span, a gazetteer of words that announce such data, and the characters around it. A labeler
may also abstain. Expectation-maximisation finds how reliable each labeler is without any
labelled data, and its verdicts train a classifier over features of the span itself, which
makes the decision. The texts are only touched by Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.store import read_table, stored

# Kinds in the order in which spans that start together are listed. Possessive quantifiers
# and the look-behinds change no match; they keep very long runs from being tried repeatedly.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to have a match at all.
NEEDED = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"

# Candidates for weak supervision: kind listed, pattern.
CANDIDATES = {
    "phone": r"(?<![0-9A-Za-z+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{24,}(?![A-Za-z0-9_+/-])",
}
# Words that announce such data when they stand shortly before it.
GAZETTEER = {
    "phone": r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|tfno|telefon|téléphone|teléfono)\b",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential)",
}
AROUND = 24
LABELERS = ("form", "announced", "enclosed")
PASSES = 30


def _matches(text: Column, pattern: str, needed: str | None = None) -> Column:
    """Array of (start, end, found) of all matches; places count characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    step = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("found"))
    empty = F.lit([]).cast("array<struct<start:int,end:int,found:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(step, start, add, lambda state: state["spans"])
    return F.when(text.rlike(needed), spans).otherwise(empty) if needed else spans


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def _named(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def base_spans(text: Column) -> Column:
    """Array of (start, rank, end, kind) of everything that the fixed patterns find, sorted."""
    found = [
        _named(F.filter(_matches(text, pattern, NEEDED[kind]), lambda s: _valid(kind, s["found"])), kind, rank)
        for rank, (kind, pattern) in enumerate(KINDS.items())
    ]
    return F.array_sort(F.concat(*found))


def _votes(kind: str, found: Column, before: Column, after: Column) -> list[Column]:
    """1 for, 0 against, -1 no opinion; one per labeler."""
    if kind == "secret":
        mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
        form = F.when(mixed & ~found.rlike("[/_-]"), 1).when(mixed, -1).otherwise(0)
    else:
        form = F.when(found.startswith("("), 1).otherwise(-1)
    announced = F.when(before.rlike(GAZETTEER[kind]), 1).otherwise(-1 if kind == "phone" else 0)
    enclosed = F.when(before.rlike("[:=]\\s*[\"']?$"), 1).when(before.rlike("[\\w/.]$") | after.rlike("^[\\w/]"), 0).otherwise(-1)
    return [form, announced, enclosed]


def candidate_spans(text: Column) -> Column:
    """Array of candidates with the labelers' votes and the classifier's features."""

    def judged(kind: str, s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - AROUND + 1, F.lit(1)), F.least(s["start"], F.lit(AROUND)))
        after = F.substring(text, s["end"] + 1, F.lit(AROUND))
        votes = _votes(kind, s["found"], before, after)
        digits = F.length(_digits(s["found"])) * 4 / F.length(s["found"])
        return F.struct(
            s["start"].alias("start"), F.lit(len(KINDS) if kind == "secret" else 3).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            *(v.alias(name) for name, v in zip(LABELERS, votes)),
            F.least(F.length(s["found"]) / 8, F.lit(8)).cast("int").alias("size"), digits.cast("int").alias("digits"),
            (s["found"] == F.lower(s["found"])).cast("int").alias("lower"),
        )

    return F.concat(*(F.transform(_matches(text, p, p), lambda s: judged(kind, s)) for kind, p in CANDIDATES.items()))


FEATURES = ("kind", "size", "digits", "lower")


def estimate(patterns: list[Row]) -> list[float]:
    """Posterior of each vote pattern by expectation-maximisation, majority votes first.

    ``patterns`` has votes and ``count``. A labeler's reliability is how often it votes for
    or against true and false spans; abstaining says nothing. One imagined vote of each
    kind, three to one in the labeler's favour, keeps estimates from running to 0 or 1.
    """
    belief = []
    for p in patterns:
        cast = [p[name] for name in LABELERS if p[name] >= 0]
        belief.append((sum(cast) + 0.5) / (len(cast) + 1))
    for _ in range(PASSES):
        total = sum(p["count"] for p in patterns)
        prior = (sum(b * p["count"] for b, p in zip(belief, patterns)) + 1) / (total + 2)
        odds = [math.log(prior / (1 - prior))] * len(patterns)
        for name in LABELERS:
            weight = {(truth, vote): 3.0 if truth == vote else 1.0 for truth in (0, 1) for vote in (0, 1)}
            for b, p in zip(belief, patterns):
                if p[name] >= 0:
                    weight[1, p[name]] += b * p["count"]
                    weight[0, p[name]] += (1 - b) * p["count"]
            for k, p in enumerate(patterns):
                if p[name] >= 0:
                    chance = [weight[truth, p[name]] / (weight[truth, 0] + weight[truth, 1]) for truth in (0, 1)]
                    odds[k] += math.log(chance[1] / chance[0])
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return belief


def train_classifier(candidates: DataFrame) -> dict:
    """Log odds per feature value, from the labelers' combined verdicts.

    The table of vote patterns and feature values is small however many candidates there
    are: every column has a few values only.
    """
    columns = [*LABELERS, *FEATURES]
    patterns = candidates.groupBy(*columns).count().collect()
    belief = estimate(patterns)
    yes = sum(b * p["count"] for b, p in zip(belief, patterns))
    no = sum(p["count"] for p in patterns) - yes
    model: dict = {"start": math.log((yes + 1) / (no + 1))}
    for name in FEATURES:
        sums: dict = {}
        for b, p in zip(belief, patterns):
            pair = sums.setdefault(p[name], [1.0, 1.0])
            pair[0] += (1 - b) * p["count"]
            pair[1] += b * p["count"]
        model[name] = {value: math.log(pair[1] / (yes + len(sums)) / (pair[0] / (no + len(sums)))) for value, pair in sums.items()}
    return model


def _accepted(model: dict, s: Column) -> Column:
    odds = F.lit(model["start"])
    for name in FEATURES:
        for value, weight in model[name].items():
            odds = odds + F.when(s[name] == F.lit(value), F.lit(weight)).otherwise(0.0)
    return odds > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans by fixed patterns) and ``spans`` (all), each sorted by start.

    A span is a struct of start, rank, end and kind. Added spans never overlap the fixed
    ones. Null and empty texts have none; repeated rows and null ids are returned as they
    come.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", base_spans(text).alias("base"), candidate_spans(text).alias("more")), "spans")
    model = train_classifier(found.select(F.explode("more").alias("c")).select("c.*"))
    free = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    added = F.transform(
        F.filter("more", lambda c: _accepted(model, c) & free(c)),
        lambda c: F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")),
    )
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
