"""Duration percentiles by hand, and forecasts against last year's values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wreckon.config import ReportConfig
from wreckon.plans.durations import incident_duration_profile
from wreckon.plans.forecast import county_month_forecast, county_month_forecast_job, expected_totals
from wreckon.plans.prepare import prepare_from
from wreckon.sources.tables import Tables

CFG = ReportConfig()


def test_duration_profile_by_hand(spark):
    start = datetime(2018, 3, 11, 1, 30)  # the night when clocks change in the US
    ends = [
        "2018-03-11 01:31:00", "2018-03-11 01:32:00.000000000", "2018-03-11 03:30:30", "2018-03-11 01:32:00",
        "2018-03-11 01:29:59", None, "", "2018-02-30 00:00:00", "2018-03-11 01:30:00",
    ]
    rows = [(str(i), "CA", "Ash", 2, 2018, start, e) for i, e in enumerate(ends)]
    rows += [("x", "CA", "Birch", 3, 2018, start, None), ("y", "CA", "Birch", 3, 2015, start, ends[0]), ("z", "NV", "Ash", 2, 2018, start, ends[0])]
    table = spark.createDataFrame(rows, "id string, state string, county string, severity int, year int, start_ts timestamp_ntz, end_time string")
    got = {(r.county, r.severity): tuple(r)[2:] for r in incident_duration_profile(table, CFG, "2016-2019").collect()}
    # Durations 0, 1, 2, 2 and 120.5 minutes.
    assert got["Ash", 2] == (9, 5, pytest.approx(25.1), 0.0, 1.0, 2.0, 2.0, 120.5, 120.5)
    assert got["Birch", 3] == (1, 0, *[None] * 7)


def test_trend_and_season():
    line = {(y, m): 100 * (12 * (y - 2016) + m) for y in (2016, 2017, 2018) for m in range(1, 13)}
    assert expected_totals(line, [2016, 2017, 2018], 2019) == pytest.approx([100 * (36 + m) for m in range(1, 13)])
    winter = {k: 10**6 * (2 if k[1] == 12 else 1) for k in line}
    found = expected_totals(winter, [2016, 2017, 2018], 2019)
    assert found[11] > 1.7 * found[5]
    assert expected_totals({(2016, 1): 9}, [2016, 2017, 2018], 2019) == [0.0] * 12


def test_forecast_ignores_the_year_it_forecasts(spark, tiny):
    incidents = prepare_from(Tables(spark, tiny), None)
    both = [
        {(r.state, r.county, r.month): r.expected for r in county_month_forecast(rows).collect()}
        for rows in (incidents, incidents.where("year < 2019"))
    ]
    assert both[0] == pytest.approx(both[1]) and len(both[0]) > 100
    assert county_month_forecast(incidents.where("year >= 2019")).count() == 0


@pytest.mark.parametrize("which", ["tiny", "sf001", "odd"])
def test_forecast_beats_last_year(spark, request, which):
    root = request.getfixturevalue(which)
    forecast = county_month_forecast_job(spark, root)
    last = prepare_from(Tables(spark, root), None).where("year = 2018").groupBy("state", "county", "month").agg(F.count("*").alias("p"))
    error = forecast.join(last, ["state", "county", "month"], "left").fillna(0, ["p"]).agg(
        F.sum(F.pow(F.col("expected") - F.col("n"), 2)).alias("ours"), F.sum(F.pow(F.col("p") - F.col("n"), 2)).alias("naive"),
        F.min("expected").alias("least"), F.count("expected").alias("filled"), F.count("*").alias("all"),
    ).first()
    assert error.ours <= 0.7 * error.naive and error.least >= 0 and error.filled == error.all
