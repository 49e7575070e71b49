"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wreckon.config import DEFAULT
from wreckon.plans import conditions
from wreckon.plans.model import severity_risk_model_job
from wreckon.plans.prepare import prepare_from
from wreckon.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_streets_bounds(spark, request, which):
    inc = prepare_from(Tables(spark, request.getfixturevalue(which)), "CA")
    k = 10
    scoped = inc.where(F.col("year").between(2016, 2019)).select(
        "county", conditions.street_name(F.col("street")).alias("street")
    ).where(F.col("street").isNotNull() & (F.col("street") != ""))
    exact = {}
    for r in scoped.groupBy("county", "street").count().collect():
        exact.setdefault(r.county, {})[r.street] = r["count"]
    approx = {}
    for r in conditions.approx_top_streets(inc, DEFAULT, DEFAULT.all_years_label, k).collect():
        approx.setdefault(r.county, []).append((r.rank, r.street, r.n))
    assert set(approx) == set(exact)
    for county, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c_k = ranked[min(k, len(ranked)) - 1]
        listed = sorted(approx[county])
        assert [p for p, _, _ in listed] == list(range(1, min(k, len(counts)) + 1))
        names = {s for _, s, _ in listed}
        for _, street, n in listed:
            assert abs(n - counts[street]) <= 0.01 * total
            assert counts[street] >= c_k - 0.02 * total
        assert all(s in names for s, c in counts.items() if c > c_k + 0.02 * total)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_locations_bounds(spark, request, which):
    inc = prepare_from(Tables(spark, request.getfixturevalue(which)), "CA")
    got = {(r.county, r.period): (r.n, r.locations) for r in conditions.approx_distinct_locations(inc).collect()}
    scoped = inc.where(F.col("year").between(2016, 2019))
    exact = {}
    for period, frame in [(str(y), scoped.where(F.col("year") == y)) for y in DEFAULT.years] + [("2016-2019", scoped)]:
        for r in frame.groupBy("county").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("start_lng", "start_lat").alias("d")
        ).collect():
            exact[(r.county, period)] = (r.n, r.d)
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        gn, gd = got[key]
        assert gn == n
        assert gd == d if d < 100 else abs(gd - d) <= 0.05 * d


def test_severity_model_held_out_quality(spark, sf001):
    scores = severity_risk_model_job(spark, sf001)
    labels = prepare_from(Tables(spark, sf001), None).where(F.col("year") == 2019).select(
        "id", F.col("severity").isin(3, 4).cast("double").alias("label")
    )
    joined = scores.join(labels, "id")
    assert joined.count() == labels.count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_severe", labelCol="label").evaluate(joined)
    row = joined.agg(F.avg("p_severe").alias("p"), F.avg("label").alias("s"), F.min("p_severe"), F.max("p_severe")).first()
    assert auc >= 0.60
    assert abs(row.p - row.s) <= 0.03
    assert 0.0 <= row[2] <= row[3] <= 1.0


def test_distinct_locations_in_the_estimating_range(spark):
    # Made-up incidents: county "Wide" has 40,000 distinct points (beyond the sketch's
    # exact range), county "Narrow" repeats 50 points 2,000 times each.
    wide = spark.range(40_000).select(
        F.lit("Wide").alias("county"), (F.col("id") % 200 / 1000.0 - 120.0).alias("start_lng"),
        (F.floor(F.col("id") / 200) / 1000.0 + 36.0).alias("start_lat"),
    )
    narrow = spark.range(100_000).select(
        F.lit("Narrow").alias("county"), (F.col("id") % 50 / 1000.0 - 121.0).alias("start_lng"),
        F.lit(37.0).alias("start_lat"),
    )
    inc = wide.unionByName(narrow).select(
        F.lit("CA").alias("state"), "county", "start_lng", "start_lat", F.lit(2018).alias("year")
    )
    got = {(r.county, r.period): (r.n, r.locations) for r in conditions.approx_distinct_locations(inc).collect()}
    assert got[("Narrow", "2018")] == (100_000, 50) and got[("Narrow", "2016-2019")] == (100_000, 50)
    n, est = got[("Wide", "2016-2019")]
    assert n == 40_000 and abs(est - 40_000) <= 0.05 * 40_000
    assert ("Wide", "2017") not in got


def test_top_streets_beyond_the_tracked_items(spark):
    # Made-up incidents on 10,000 streets of one county: street i gets about
    # 20000 / (i + 1) incidents, plus a long flat tail, so the sketch must evict.
    heads = spark.range(200).select(F.col("id").alias("s"), (F.lit(20_000) / (F.col("id") + 1)).cast("int").alias("k"))
    tail = spark.range(200, 10_000).select(F.col("id").alias("s"), F.lit(3).alias("k"))
    streets = heads.unionByName(tail)
    rows = streets.select(F.concat(F.lit("Road "), F.col("s").cast("string")).alias("street"), F.explode(F.sequence(F.lit(1), F.col("k"))).alias("_"))
    inc = rows.select(F.lit("CA").alias("state"), F.lit("Big").alias("county"), "street", F.lit(2017).alias("year"))
    exact = {r.street: r["count"] for r in inc.groupBy("street").count().collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c_k = ranked[9]
    got = conditions.approx_top_streets(inc, DEFAULT, DEFAULT.all_years_label, 10).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.n - exact[r.street]) <= 0.01 * total
        assert exact[r.street] >= c_k - 0.02 * total
    listed = {r.street for r in got}
    assert all(s in listed for s, c in exact.items() if c > c_k + 0.02 * total)


def test_every_county_lists_streets_even_if_all_are_equally_busy(spark):
    # Made-up incidents: 10,000 streets with three each, and a county with two streets.
    flat = spark.range(30_000).select(F.lit("Flat").alias("county"), F.concat(F.lit("Road "), (F.col("id") % 10_000).cast("string")).alias("street"))
    few = spark.createDataFrame([("Few", "A"), ("Few", "A"), ("Few", "B")], "county string, street string")
    inc = flat.union(few).select(F.lit("CA").alias("state"), "county", "street", F.lit(2017).alias("year"))
    got = conditions.approx_top_streets(inc, DEFAULT, DEFAULT.all_years_label, 10, max_items_tracked=64).collect()
    assert sorted(r["rank"] for r in got if r["county"] == "Flat") == list(range(1, 11))
    assert [(r["street"], r["n"]) for r in sorted(got, key=lambda r: r["rank"]) if r["county"] == "Few"] == [("A", 2), ("B", 1)]
