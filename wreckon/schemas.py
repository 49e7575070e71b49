"""Declared schemas of the landed feed and of the prepared incident table."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _B, _I = T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType()

ROAD_FEATURE_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]

# The five road features the reports break incidents down by.
REPORT_FEATURES = ["bump", "stop", "give_way", "traffic_signal", "traffic_calming"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("source", _S),
        T.StructField("tmc", _D),
        T.StructField("severity", _I),
        T.StructField("start_time", _S),
        T.StructField("end_time", _S),
        T.StructField("start_lat", _D),
        T.StructField("start_lng", _D),
        T.StructField("end_lat", _D),
        T.StructField("end_lng", _D),
        T.StructField("distance_mi", _D),
        T.StructField("description", _S),
        T.StructField("number", _D),
        T.StructField("street", _S),
        T.StructField("side", _S),
        T.StructField("city", _S),
        T.StructField("county", _S),
        T.StructField("state", _S),
        T.StructField("zipcode", _S),
        T.StructField("country", _S),
        T.StructField("timezone", _S),
        T.StructField("airport_code", _S),
        T.StructField("weather_timestamp", _S),
        T.StructField("temperature_f", _D),
        T.StructField("wind_chill_f", _D),
        T.StructField("humidity_pct", _D),
        T.StructField("pressure_in", _D),
        T.StructField("visibility_mi", _D),
        T.StructField("wind_direction", _S),
        T.StructField("wind_speed_mph", _D),
        T.StructField("precipitation_in", _D),
        T.StructField("weather_condition", _S),
        *[T.StructField(f, _B) for f in ROAD_FEATURE_FLAGS],
        T.StructField("sunrise_sunset", _S),
        T.StructField("civil_twilight", _S),
        T.StructField("nautical_twilight", _S),
        T.StructField("astronomical_twilight", _S),
        T.StructField("source_file", _S),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Column order of the prepared incident table.
INCIDENT_COLUMNS = [
    "id", "state", "county", "city", "street", "severity", "tmc", "event_description",
    "weather_condition", "weather_type", "start_lng", "start_lat", "start_ts", "date",
    "year", "month", "hour", "day", "is_weekend", "is_holiday", "day_type",
    "bump", "stop", "give_way", "traffic_signal", "traffic_calming",
]

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("state", _S),
        T.StructField("county", _S),
        T.StructField("city", _S),
        T.StructField("street", _S),
        T.StructField("severity", _I),
        T.StructField("tmc", _D),
        T.StructField("event_description", _S),
        T.StructField("weather_condition", _S),
        T.StructField("weather_type", _S),
        T.StructField("start_lng", _D),
        T.StructField("start_lat", _D),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", _I),
        T.StructField("month", _I),
        T.StructField("hour", _I),
        T.StructField("day", _S),
        T.StructField("is_weekend", _B),
        T.StructField("is_holiday", _B),
        T.StructField("day_type", _S),
        *[T.StructField(f, _B) for f in REPORT_FEATURES],
    ]
)

# Delivery version carried beside a stored incident so that later deliveries win a merge.
VERSION_COLUMNS = ["ingested_at", "source_file"]

# The stored incident table: incident columns plus the delivery version.
STORED_SCHEMA = T.StructType(
    [*INCIDENT_SCHEMA.fields, T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("source_file", _S)]
)

_L, _TS = T.LongType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared schemas of the landed dimension tables, so reads need no schema inference.
TABLE_SCHEMAS = {
    "accidents_raw": RAW_SCHEMA,
    "code_pages": _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "holiday_dates": _struct(("state", _S), ("holiday_date", T.DateType()), ("holiday_name", _S)),
    "county_population": _struct(
        ("state", _S), ("ctyname", _S), ("agegrp", _I), ("tot_pop", _L), ("tot_male", _L), ("tot_female", _L)
    ),
    "vehicle_counts": _struct(
        ("state", _S), ("row_no", _I), ("counties", _S), ("autos", _S), ("trucks", _S), ("trlrs", _S),
        ("misc", _S), ("total", _S),
    ),
    "county_outlines": _struct(("id", _S), ("ring", _I), ("seq", _I), ("lng", _D), ("lat", _D)),
    "place_points": _struct(("county", _S), ("state", _S), ("lng", _D), ("lat", _D)),
    "weather_classes": _struct(("weather_condition", _S), ("weather_type", _S)),
}
