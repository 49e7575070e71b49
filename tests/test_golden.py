"""A nine-delivery fixture with hand-computed answers.

All rows, names and numbers below are made up for the test. Years are 2016-2019, the
state is CA, the holidays are 2016-07-04 and 2016-12-25, and codes 201 and 241 have
descriptions. Deliveries include a second, later copy of one id, an out-of-state row and
a bad start time, so the checks also cover re-delivery and validation.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wreckon.config import ReportConfig
from wreckon.plans import conditions, demographics, rates, temporal
from wreckon.plans.prepare import prepare_incidents
from wreckon.schemas import RAW_SCHEMA

CFG = ReportConfig("CA", (2016, 2017, 2018, 2019))

# (id, state, county, city, severity, start_time, tmc, weather_condition, ingested_at)
DELIVERIES = [
    ("1", "CA", "Ash", "Aton", 2, "2016-07-04 08:15:00", 201.0, "Clear", datetime(2016, 7, 4, 9)),
    ("2", "CA", "Ash", "Aton", 3, "2016-07-11 08:40:00", 201.0, "Light Rain", datetime(2016, 7, 11, 9)),
    ("3", "CA", "Ash", "Avale", 2, "2016-07-11 17:05:00", 241.0, "Light Rain", datetime(2016, 7, 11, 18)),
    ("4", "CA", "Birch", "Bton", 2, "2016-07-18 23:59:59", None, "Fog", datetime(2016, 7, 19, 1)),
    ("5", "CA", "Birch", "Bton", 4, "2016-12-25 00:00:00.000000000", 999.0, None, datetime(2016, 12, 25, 3)),
    ("6", "CA", "Ash", "Aton", 2, "2017-03-12 02:30:00", 201.0, "Clear", datetime(2017, 3, 12, 4)),
    ("7", "CA", "Del Cedar", "Cton", 2, "2018-06-02 12:00:00", 201.0, "Clear", datetime(2018, 6, 2, 13)),
    ("8", "CA", "Birch", "Bton", 2, "2019-01-02 07:00:00", 201.0, "Overcast", datetime(2019, 1, 2, 8)),
    ("9", "NV", "Ash", "Nton", 1, "2019-01-02 07:00:00", 201.0, "Clear", datetime(2019, 1, 2, 8)),
    # A later correction of id 8 (same content) and an invalid re-delivery of a new id.
    ("8", "CA", "Birch", "Bton", 2, "2019-01-02 07:00:00", 201.0, "Overcast", datetime(2019, 1, 3, 8)),
    ("10", "CA", "Ash", "Aton", 2, "2019-13-02 07:00:00", 201.0, "Clear", datetime(2019, 1, 3, 8)),
]

CODE_PAGE = (
    "<html><body><table><tr><th>Code</th><th>Text</th></tr>"
    "<tr><td>201</td><td><b>Stationary</b> traffic</td></tr>"
    "<tr><td>241</td><td>Lane &amp; shoulder closed</td></tr></table></body></html>"
)

WEATHER = [
    ("Clear", "Clear"), ("Fair", "Clear"), ("Overcast", "Cloudy"), ("Fog", "Haze/Fog"),
    ("Light Drizzle", "Drizzle"), ("Light Rain", "Rain"), ("Light Snow", "Snow"), ("Small Hail", "Hail"),
]

# County -> (male, female) in each of the 18 age bands; the total row (group 0) sums them.
BANDS = {"Ash": (40, 60), "Birch": (20, 30), "Del Cedar": (10, 15), "Elm": (4, 6)}

VEHICLE_SHEET = [
    (1, "ASH", "1,000"), (2, "BIRCH", "1,500"), (3, "DEL CEDER", "250"), (4, "ELM", "90"), (5, "OUT OF STATE", "7"),
]


@pytest.fixture(scope="module")
def fx(spark):
    names = RAW_SCHEMA.fieldNames()
    rows = []
    for i, (rid, st, county, city, sev, start, tmc, wc, ing) in enumerate(DELIVERIES):
        base = {n: None for n in names}
        base.update(
            id=rid, state=st, county=county, city=city, severity=sev, start_time=start, tmc=tmc,
            weather_condition=wc, ingested_at=ing, source_file=f"landing/part-{i:02d}.csv",
            street="Main St", start_lng=-120.0 + i / 100, start_lat=36.0 + i / 100, source="feed_a",
        )
        for flag in ("amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
                     "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop"):
            base[flag] = flag == "stop" and rid in {"2", "5"}
        rows.append(tuple(base[n] for n in names))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    pages = spark.createDataFrame(
        [(1, "u", datetime(2019, 1, 1), CODE_PAGE)], "page_id long, url string, fetched_at timestamp_ntz, html string"
    )
    holidays = spark.createDataFrame(
        [("CA", date(2016, 7, 4), "Independence Day"), ("CA", date(2016, 12, 25), "Christmas"),
         ("CA", date(2016, 12, 25), "Christmas Day")],
        "state string, holiday_date date, holiday_name string",
    )
    weather = spark.createDataFrame(WEATHER, "weather_condition string, weather_type string")
    pop_rows = []
    for county, (m, f) in BANDS.items():
        pop_rows.append(("CA", county, 0, 18 * (m + f), 18 * m, 18 * f))
        pop_rows += [("CA", county, g, m + f, m, f) for g in range(1, 19)]
    population = spark.createDataFrame(
        pop_rows, "state string, ctyname string, agegrp int, tot_pop long, tot_male long, tot_female long"
    )
    sheet = spark.createDataFrame(
        [("CA", r, c, t, "0", "0", "0", t) for r, c, t in VEHICLE_SHEET],
        "state string, row_no int, counties string, autos string, trucks string, trlrs string, misc string, total string",
    )
    inc = prepare_incidents(raw, pages, holidays, weather, "CA").cache()
    vehicles = demographics.vehicle_counts_clean(sheet, population)
    rts = rates.county_rates(inc, population, vehicles, CFG).cache()
    return {"inc": inc, "population": population, "vehicles": vehicles, "rates": rts}


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_preparation(fx):
    inc = rows_by(fx["inc"], "id")
    assert sorted(inc) == [(str(i),) for i in range(1, 9)]
    five = inc[("5",)]
    assert five.day == "Sunday" and five.is_holiday and five.day_type == "Public Holiday"
    assert five.event_description is None and five.weather_type is None
    assert inc[("6",)].hour == 2
    assert inc[("1",)].event_description == "Stationary traffic"
    assert inc[("3",)].event_description == "Lane & shoulder closed"
    assert inc[("4",)].weather_type == "Haze/Fog"


def test_vehicle_names_repaired(fx):
    v = rows_by(fx["vehicles"], "county")
    assert {k[0]: r.total for k, r in v.items()} == {"Ash": 1000, "Birch": 1500, "Del Cedar": 250, "Elm": 90}


def test_county_rates(fx):
    r = rows_by(fx["rates"], "county", "period")
    assert len(r) == 15 and not any(k[0] == "Elm" for k in r)
    assert [(r[(c, "2016")].n, r[(c, "2016")].rank) for c in ("Birch", "Ash", "Del Cedar")] == [(2, 1), (3, 2), (0, 3)]
    assert [(r[(c, "2016-2019")].n, r[(c, "2016-2019")].rank) for c in ("Birch", "Ash", "Del Cedar")] == [(3, 1), (4, 2), (1, 2)]


def test_demographics_and_kpis(fx):
    d = rows_by(demographics.county_demographics(fx["population"], fx["vehicles"], "CA"), "county")[("Ash",)]
    assert (d.elderly, d.children, d.pct_elderly, d.pct_children, d.pct_vehicles) == (500, 300, 0.28, 0.17, 0.56)
    k = rows_by(rates.county_kpis(fx["rates"], "2016-2019"), "county")[("Ash",)]
    assert (k.n_label, k.population_label, k.vehicles_label) == ("4", "1,800", "1,000")
    assert (k.pop_rate_label, k.veh_rate_label, k.rank_label) == ("3/1,000 people", "4/1,000 vehicles", "2/3")


def test_severity_shares(fx):
    s = rows_by(conditions.severity_share(fx["inc"], CFG, []), "period", "severity")
    assert [s[("2016", v)].share for v in (2, 3, 4)] == pytest.approx([0.6, 0.2, 0.2])
    assert [s[("2017", v)].share for v in (2, 3, 4)] == pytest.approx([1.0, 0.0, 0.0])
    assert s[("2016", 2)].label == "2 (60.00%)"
    lit = rows_by(conditions.severity_share_state_literal(fx["inc"], CFG), "period", "severity")
    assert all(lit[(p, v)].share is None for p in ("2017", "2018", "2019", "2016-2019") for v in (2, 3, 4))
    assert lit[("2016", 3)].share == pytest.approx(0.2)


def test_weather_share_within_class(fx):
    w = conditions.weather_severity_share(fx["inc"], CFG, "2016").where(F.col("county") == "Ash")
    got = {(r.weather_type, r.severity): r.share for r in w.collect()}
    assert got == {("Clear", 2): 1.0, ("Rain", 2): 0.5, ("Rain", 3): 0.5}


def test_weekday_and_day_type_rates(fx):
    wd = temporal.category_rates(fx["inc"], "day", CFG, "2016").where(F.col("county") == "Ash")
    assert {(r.day, r.n, r.days) for r in wd.collect()} == {("Monday", 3, 3), ("Sunday", 0, 1)}
    dt = temporal.category_rates(fx["inc"], "day_type", CFG, "2016").where(F.col("county") == "Ash")
    assert {(r.day_type, r.n, r.days) for r in dt.collect()} == {("Weekday", 2, 2), ("Public Holiday", 1, 2)}
    lit = temporal.day_type_rates_literal(fx["inc"], CFG, "2016").where(F.col("county") == "Ash")
    assert {(r.day_type, r.n, r.divisor) for r in lit.collect()} == {("Weekday", 2, 3), ("Public Holiday", 1, 2)}


def test_population_views(fx):
    bands = demographics.age_band_population(fx["population"], "CA").where(F.col("county") == "Ash")
    assert sorted((r.ordinal, r.population) for r in bands.collect()) == [(1, 400), (2, 500), (3, 400), (4, 500)]
    lit = demographics.age_band_population_literal(fx["population"], fx["rates"], "CA").where(F.col("county") == "Ash")
    assert sorted(r.population for r in lit.collect()) == [2000, 2000, 2500, 2500]
    g = rows_by(demographics.gender_population(fx["population"], "CA"), "county", "gender")
    assert (g[("Ash", "Male")].population, g[("Ash", "Female")].population) == (720, 1080)
    gl = rows_by(demographics.gender_population_literal(fx["population"], fx["rates"], "CA"), "county", "gender")
    assert (gl[("Ash", "Male")].population, gl[("Ash", "Female")].population) == (7200, 10800)
    assert gl[("Elm", "Male")].population == 2 * 18 * 4
