"""Training of the severity model: features are encoded once for all strengths."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from wreckon.plans import model


def test_features_are_encoded_once_for_all_strengths(spark, monkeypatch):
    # Made-up incidents: those with a stop sign are mostly severe.
    number = F.col("id")
    frame = spark.range(300, numPartitions=2).select(
        number.cast("string").alias("id"), (2016 + number % 4).cast("int").alias("year"),
        ((number % 8 < 4) != (number % 11 == 0)).cast("double").alias("label"),
        *[F.when(number % 7 != i % 7, number % (i + 5)).cast("double").alias(c) for i, c in enumerate(model.NUMERIC_FEATURES)],
        *[(number % 7 == i % 7).cast("double").alias(f"{c}_missing") for i, c in enumerate(model.NUMERIC_FEATURES)],
        *[(number % 8 < 4 if c == "stop" else number % 3 == 0).cast("double").alias(f"{c}_f") for c in model.FLAG_FEATURES],
        *[(number % 5).cast("string").alias(c) for c in model.CATEGORY_FEATURES],
    ).cache()
    fits, fit = [], StringIndexer._fit
    monkeypatch.setattr(StringIndexer, "_fit", lambda self, rows: fits.append(rows.count()) or fit(self, rows))
    trained = model.train_severity_model(frame, [2016, 2017, 2018])
    assert fits == [150, 225]  # the years before the one that strengths are checked on, then all
    scores = model.score_severity(trained, frame, 2019).join(frame, "id").groupBy("stop_f").agg(F.avg("p_severe").alias("p"))
    by_sign = {r.stop_f: r.p for r in scores.collect()}
    assert 0 < by_sign[0.0] < 0.5 < by_sign[1.0] < 1
