"""Landing CSV files: types, missing values, malformed records, and files landed once."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.utils import StreamingQueryException

from wreckon.schemas import RAW_SCHEMA
from wreckon.streaming.csv_landing import land_csv_feed, read_landed, read_rejected

COLUMNS = RAW_SCHEMA.fieldNames()


def record(**fields: str) -> str:
    """A made-up record: every field missing but the given ones, as they stand in the file."""
    return ",".join(fields.get(c, "NA") for c in COLUMNS)


@pytest.fixture
def feed(spark, tmp_path):
    """Functions that put a file into the landing folder, run the job, and read both tables."""
    (tmp_path / "files").mkdir()
    paths = [str(tmp_path / p) for p in ("files", "raw", "rejected", "checkpoint")]

    class Feed:
        @staticmethod
        def put(name: str, *records: str, header: str = ",".join(COLUMNS)) -> None:
            (tmp_path / "files" / name).write_text("\n".join([header, *records]) + "\n", newline="")

        @staticmethod
        def land(files_at_once: int | None = None):
            land_csv_feed(spark, *paths, files_at_once=files_at_once)
            return read_landed(spark, paths[1]).collect(), read_rejected(spark, paths[2]).collect()

    return Feed


def test_values_keep_their_text_and_precision(feed):
    feed.put(
        "a.csv",
        record(
            id="A-1", severity="3", start_lat="38.123456789012345", description='" two\r\nlines, ""quoted"" "',
            street="  I-5 N ", side='""', city='"NA"', county="na", stop="true", bump="False",
            ingested_at="2019-01-02 03:04:05.678901",
        ),
    )
    (row,), rejected = feed.land()
    assert rejected == []
    assert (row.id, row.severity, row.start_lat) == ("A-1", 3, 38.123456789012345)
    assert (row.description, row.street) == (' two\r\nlines, "quoted" ', "  I-5 N ")
    assert (row.side, row.city, row.county, row.state, row.tmc) == ("", None, "na", None, None)
    assert (row.stop, row.bump, row.crossing) == (True, False, None)
    assert row.ingested_at == datetime(2019, 1, 2, 3, 4, 5, 678901)


def test_malformed_records_are_set_aside_whole(feed):
    bad = [
        "truncated", record(id="long") + ",more", record(id="bad-int", severity="2.5"),
        record(id="bad-double", tmc="x201"), record(id="bad-flag", stop="maybe"),
        record(id="bad-time", ingested_at="yesterday"), record(id="empty-number", tmc='""'),
    ]
    feed.put("a.csv", record(id="A-1"), *bad, record(id="A-2"), record(id="A-2"))
    rows, rejected = feed.land()
    assert sorted(r.id for r in rows) == ["A-1", "A-2", "A-2"]
    assert sorted(r.record for r in rejected) == sorted(bad)
    assert all(r.path.endswith("/files/a.csv") for r in rejected)


def test_each_file_lands_once(feed):
    assert feed.land() == ([], [])
    feed.put("a.csv", record(id="A-1"))
    feed.put("b.csv", record(id="A-2"), "cut")
    assert len(feed.land(files_at_once=1)[0]) == 2
    rows, rejected = feed.land()
    assert (len(rows), len(rejected)) == (2, 1)
    feed.put("c.csv", record(id="A-3"))
    rows, rejected = feed.land()
    assert (sorted(r.id for r in rows), len(rejected)) == (["A-1", "A-2", "A-3"], 1)


def test_another_header_stops_the_run(feed):
    feed.put("a.csv", record(id="A-1"), header=",".join(reversed(COLUMNS)))
    with pytest.raises(StreamingQueryException):
        feed.land()
