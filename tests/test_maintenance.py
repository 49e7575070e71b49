"""Upsert by id and the CSV hand-off: idempotence, untouched rows, exact round trips."""

from __future__ import annotations

import glob
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from wreckon.plans import maintenance as M
from wreckon.plans.prepare import prepare_from, prepare_incidents
from wreckon.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, VERSION_COLUMNS
from wreckon.sources.snapshots import committed_versions
from wreckon.sources.tables import Tables


def _rows(df, cols=INCIDENT_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_is_idempotent_and_leaves_other_ids(spark, sf001):
    t = Tables(spark, sf001)
    raw = t.accidents_raw
    cut = datetime(2018, 7, 1)
    before, after = raw.where(F.col("ingested_at") < cut), raw.where(F.col("ingested_at") >= cut)
    root = tempfile.mkdtemp(prefix="upsert-test-")
    initial = prepare_incidents(before, t.code_pages, t.holiday_dates, t.weather_classes, "CA", VERSION_COLUMNS)
    M.write_base(M.delivery_rows(before, t, "CA"), root, 0)
    M.upsert_batch(spark, root, after, t, 1, "CA")
    once = _rows(M.read_stored_incidents(spark, root))
    assert once == _rows(prepare_from(t, "CA"))
    # The same batch again, as a new version: nothing changes, and its change set is empty.
    removed, added = M.upsert_batch(spark, root, after, t, 2, "CA")
    assert committed_versions(spark, root + "/deltas") == [1, 2]
    assert removed.count() == 0 and added.count() == 0
    assert _rows(M.read_stored_incidents(spark, root)) == once
    # Compaction folds the deltas into a new base without changing the table.
    assert M.compact_incidents(spark, root) == 2
    assert committed_versions(spark, root + "/base") == [0, 2]
    assert _rows(M.read_stored_incidents(spark, root)) == once
    # Ids the batch never mentions keep their stored rows exactly.
    touched = after.where(F.col("state") == "CA").select("id").distinct()
    untouched_before = initial.join(touched, "id", "left_anti")
    untouched_after = M.read_stored_incidents(spark, root).join(touched, "id", "left_anti")
    assert _rows(untouched_after, M.STORED_COLUMNS) == _rows(untouched_before, M.STORED_COLUMNS)


def test_csv_round_trip_with_awkward_text(spark):
    # Made-up rows whose text needs quoting: commas, doubled quotes, a line break,
    # leading and trailing blanks, an empty string and nulls.
    base = dict(
        id="A-1", state="CA", county="Ash", city=" Aton ", street='Main "Old" St, North', severity=2, tmc=201.0,
        event_description="Lane closed\nuntil noon", weather_condition="", weather_type=None, start_lng=-120.5,
        start_lat=36.25, start_ts=datetime(2016, 7, 4, 8, 15), date=date(2016, 7, 4), year=2016, month=7, hour=8,
        day="Monday", is_weekend=False, is_holiday=True, day_type="Public Holiday", bump=True, stop=False,
        give_way=False, traffic_signal=True, traffic_calming=False,
    )
    other = dict(base, id="A-2", city=None, street=None, tmc=None, event_description=None, bump=None)
    df = spark.createDataFrame([tuple(r[c] for c in INCIDENT_COLUMNS) for r in (base, other)], INCIDENT_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-test-") + "/incidents"
    M.export_incidents_csv(df, out)
    text = "".join(open(p).read() for p in sorted(glob.glob(out + "/part-*.csv")))
    assert text.splitlines()[0] == ",".join(INCIDENT_COLUMNS)
    assert '"Main ""Old"" St, North"' in text and ",NA," in text and ",TRUE," in text
    assert "2016-07-04 08:15:00" in text
    assert _rows(M.read_incidents_csv(spark, out)) == _rows(df)


def test_upsert_equals_preparing_everything(spark, odd):
    t = Tables(spark, odd)
    raw = t.accidents_raw
    cut = datetime(2018, 3, 1)
    root = tempfile.mkdtemp(prefix="upsert-test-")
    M.write_base(M.delivery_rows(raw.where(F.col("ingested_at") < cut), t, "CA"), root)
    M.upsert_batch(spark, root, raw.where(F.col("ingested_at") >= cut), t, 1, "CA")
    merged = M.read_stored_incidents(spark, root)
    assert _rows(merged) == _rows(prepare_from(t, "CA"))


def _delivery(raw, id_, **values):
    """A made-up delivery with the columns of the feed."""
    given = {
        "id": id_, "state": "CA", "severity": 2, "start_time": "2017-03-01 08:00:00", "county": "Aldmont",
        "source_file": "landing/a.csv", "ingested_at": datetime(2017, 3, 2), **values,
    }
    return tuple(given.get(c) for c in raw.columns)


def test_tied_deliveries_keep_the_first_and_changes_agree(spark, odd):
    t, root = Tables(spark, odd), tempfile.mkdtemp(prefix="tie-test-")
    batch = lambda **v: spark.createDataFrame([_delivery(t.accidents_raw, "A-1", **v)], t.accidents_raw.schema)
    M.upsert_batch(spark, root, batch(county="First"), t, 1)
    counts = {"First": 1}
    for version, values in ((2, {"county": "Tied"}), (3, {"county": "Corrected", "ingested_at": datetime(2017, 3, 3)})):
        for rows, step in zip(M.upsert_batch(spark, root, batch(**values), t, version), (-1, 1)):
            for r in rows.collect():
                counts[r["county"]] = counts.get(r["county"], 0) + step
        stored = [r["county"] for r in M.read_stored_incidents(spark, root).collect()]
        assert [c for c, n in counts.items() if n] == stored
    assert stored == ["Corrected"]


def test_a_removed_id_stays_away_after_compaction(spark, odd):
    t, root = Tables(spark, odd), tempfile.mkdtemp(prefix="compact-test-")
    batch = lambda **v: spark.createDataFrame([_delivery(t.accidents_raw, "A-1", **v)], t.accidents_raw.schema)
    M.upsert_batch(spark, root, batch(), t, 1)
    M.upsert_batch(spark, root, batch(severity=9, ingested_at=datetime(2017, 3, 3)), t, 2)
    assert M.read_stored_incidents(spark, root).count() == 0
    M.compact_incidents(spark, root)
    M.upsert_batch(spark, root, batch(), t, 3)
    assert M.read_stored_incidents(spark, root).count() == 0
