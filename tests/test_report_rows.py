"""Single reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from wreckon.config import DEFAULT
from wreckon.plans.quality import row_digest
from wreckon.plans.rates import county_vehicle_type_rates


def test_rows_with_the_same_values_in_other_columns_differ(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, "a")], "x string, y string")
    assert rows.select(row_digest(rows).alias("d")).distinct().count() == 2


def test_every_county_has_four_vehicle_types(spark):
    incidents = spark.createDataFrame([("CA", "Listed", 2017)] * 2 + [("CA", "Unlisted", 2017)], "state string, county string, year int")
    sheet = spark.createDataFrame([("CA", "Listed", 1000, 500, 0, 4)], "state string, county string, autos long, trucks long, trlrs long, misc long")
    got = {(r["county"], r["vehicle_type"]): (r["n"], r["vehicles"], r["rate"]) for r in county_vehicle_type_rates(incidents, sheet, DEFAULT).collect()}
    assert got == {
        ("Listed", "autos"): (2, 1000, 2.0), ("Listed", "trucks"): (2, 500, 4.0), ("Listed", "trailers"): (2, 0, None),
        ("Listed", "other"): (2, 4, 500.0), **{("Unlisted", t): (1, None, None) for t in ("autos", "trucks", "trailers", "other")},
    }
