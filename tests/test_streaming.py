"""The incident stream ends at the batch result, across several triggers, a restart and a
replayed batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from wreckon.plans.maintenance import upsert_batch
from wreckon.plans.prepare import prepare_from, quarantine_invalid_accidents
from wreckon.schemas import INCIDENT_COLUMNS
from wreckon.sources.tables import Tables
from wreckon.streaming import incident_stream as S


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land_in_arrival_order(raw, folder, parts):
    """Write the feed as ``parts`` files in arrival order, one landing write per part."""
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "id", "source_file")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_stream_with_restart_matches_batch(spark, sf001):
    t = Tables(spark, sf001)
    raw = t.accidents_raw
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    counts = ("county_year_counts", "daily_state_counts")

    early = raw.where(F.col("ingested_at") < "2018-06-01")
    late = raw.where(F.col("ingested_at") >= "2018-06-01")
    _land_in_arrival_order(early, landing, 2)
    S.run_incident_stream(spark, landing, t, out, ckpt, None, counts, max_files_per_trigger=1)
    _land_in_arrival_order(late, landing, 2)
    S.run_incident_stream(spark, landing, t, out, ckpt, None, counts, max_files_per_trigger=1)

    expected = prepare_from(t, None)
    got = S.read_stream_incidents(spark, out)
    assert _rows(got, INCIDENT_COLUMNS) == _rows(expected, INCIDENT_COLUMNS)

    want_cy = expected.groupBy("state", "county", "year").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(S.read_counts(spark, out, "county_year_counts"), want_cy.columns) == _rows(want_cy, want_cy.columns)
    want_daily = expected.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("severity").isin(3, 4), 1)).alias("severe")
    )
    assert _rows(S.read_counts(spark, out, "daily_state_counts"), want_daily.columns) == _rows(want_daily, want_daily.columns)


def test_replayed_batch_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    raw = t.accidents_raw
    out = tempfile.mkdtemp(prefix="replay-test-")
    sync = S.IncidentSync(spark, t, out, "CA", ("county_year_counts",))
    first = raw.where(F.col("ingested_at") < "2018-01-01")
    second = raw.where(F.col("ingested_at") >= "2018-01-01")
    sync(first, 0)
    sync(second, 1)
    once = _rows(S.read_stream_incidents(spark, out), INCIDENT_COLUMNS)
    counts_once = _rows(S.read_counts(spark, out, "county_year_counts"), ["state", "county", "year", "n"])
    sync(second, 1)
    assert _rows(S.read_stream_incidents(spark, out), INCIDENT_COLUMNS) == once
    assert _rows(S.read_counts(spark, out, "county_year_counts"), ["state", "county", "year", "n"]) == counts_once
    assert once == _rows(prepare_from(t, "CA"), INCIDENT_COLUMNS)


def test_replay_after_partial_batch_fills_in_only_what_is_missing(spark, sf001):
    t = Tables(spark, sf001)
    raw = t.accidents_raw
    out = tempfile.mkdtemp(prefix="partial-test-")
    sync = S.IncidentSync(spark, t, out, None, ("daily_state_counts",))
    first = raw.where(F.col("ingested_at") < "2018-01-01")
    second = raw.where(F.col("ingested_at") >= "2018-01-01")
    sync(first, 0)
    # A run that stopped after storing batch 1's incidents but before its counts.
    upsert_batch(spark, os.path.join(out, "incidents"), second, t, 2, None)
    sync(second, 1)
    expected = prepare_from(t, None)
    assert _rows(S.read_stream_incidents(spark, out), INCIDENT_COLUMNS) == _rows(expected, INCIDENT_COLUMNS)
    want = expected.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("severity").isin(3, 4), 1)).alias("severe")
    )
    assert _rows(S.read_counts(spark, out, "daily_state_counts"), want.columns) == _rows(want, want.columns)
    assert _rows(S.read_quarantine(spark, out), ["id", "state", "reason"]) == _rows(
        quarantine_invalid_accidents(raw), ["id", "state", "reason"]
    )
