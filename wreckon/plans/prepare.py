"""Preparation: the landed feed of one state (or all) into the enriched incident table.

Plan shape: one scan of the feed with the state filter pushed into Parquet, one shuffle
by ``(state, id)`` to keep each id's latest delivery (Spark applies the row-number limit
per partition before the shuffle, so a much re-delivered id cannot pile up in one task),
then three broadcast joins against small dimensions. The fact table is
never shuffled for the enrichment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.calendar import day_type, is_weekend, parse_local_time, weekday_name
from wreckon.schemas import INCIDENT_COLUMNS, RAW_SCHEMA, STORED_SCHEMA, VERSION_COLUMNS
from wreckon.session import fresh_folder, written
from wreckon.sources.code_pages import code_lookup, event_code_table
from wreckon.sources.holidays import holiday_calendar
from wreckon.sources.tables import Tables

QUARANTINE_COLUMNS = ["id", "state", "source_file", "ingested_at", "reason"]

# Raw columns the incident table is built from.
RAW_INCIDENT_INPUTS = {
    "id", "state", "county", "city", "street", "severity", "tmc", "weather_condition",
    "start_lng", "start_lat", "start_time", "bump", "stop", "give_way", "traffic_signal",
    "traffic_calming", "ingested_at", "source_file",
}


# Deliveries of an id that tie on arrival are told apart by their content, so that the
# choice is the same on every run, whatever the partitioning.
TIE_BREAK = [
    "start_time", "severity", "county", "city", "street", "tmc", "weather_condition",
    "start_lng", "start_lat",
]


def delivery_order(carry: list[str] | None = None) -> list[Column]:
    """Latest first: greatest ``ingested_at``, then greatest ``source_file``, then content,
    that of the carried columns included."""
    content = [*TIE_BREAK, *[c for c in carry or [] if c not in (*TIE_BREAK, "ingested_at", "source_file")]]
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in content],
    ]


def latest_deliveries(
    raw: DataFrame, keys: tuple[str, ...] = ("state", "id"), carry: list[str] | None = None
) -> DataFrame:
    """Each id's latest delivery within its state (see :func:`delivery_order`)."""
    w = Window.partitionBy(*keys).orderBy(*delivery_order(carry))
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def invalid_reason(df: DataFrame) -> Column:
    """The first failed check of a delivery, or NULL when it is valid."""
    sev = F.col("severity")
    return (
        F.when(parse_local_time(F.col("start_time")).isNull(), F.lit("bad_start_time"))
        .when(sev.isNull() | ~sev.between(1, 4), F.lit("bad_severity"))
        .when(F.col("county").isNull(), F.lit("no_county"))
    )


def weather_lookup(weather_classes: DataFrame) -> DataFrame:
    """One class per condition; a condition listed twice keeps its smallest class name."""
    return weather_classes.groupBy("weather_condition").agg(F.min("weather_type").alias("weather_type"))


def event_code_lookup(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``event_description`` of the code equal to the decimal ``tmc``; rows with
    no or an unknown code keep a NULL description. Never multiplies rows."""
    lookup = code_lookup(codes)
    return df.join(lookup, df["tmc"] == lookup["_code"], "left").drop("_code")


def holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """``is_holiday``: the row's date is listed for its state. ``holidays`` must hold
    distinct ``(state, holiday_date)`` pairs (see ``holiday_calendar``)."""
    hol = holidays.select(F.col("state").alias("_h_state"), F.col("holiday_date").alias("_h_date"))
    on = (F.col("state") == F.col("_h_state")) & (F.col(date_col) == F.col("_h_date"))
    joined = df.join(hol, on, "left")
    return joined.withColumn("is_holiday", F.col("_h_date").isNotNull()).drop("_h_state", "_h_date")


def weather_class(df: DataFrame, weather_classes: DataFrame) -> DataFrame:
    """``weather_type`` of the exactly equal condition; unmapped conditions get NULL."""
    return df.join(weather_lookup(weather_classes), "weather_condition", "left")


def calendar_parts(df: DataFrame, text_col: str = "start_time") -> DataFrame:
    """``start_ts`` (zoneless) and ``date`` from the local wall-clock text."""
    return df.withColumn("start_ts", parse_local_time(F.col(text_col))).withColumn("date", F.to_date("start_ts"))


def enrich(
    valid: DataFrame,
    codes: DataFrame,
    holidays: DataFrame,
    weather_classes: DataFrame,
    carry: list[str] | None = None,
) -> DataFrame:
    """Add codes, calendar parts, the holiday flag and weather classes to valid
    deliveries; every join is with a small dimension."""
    carry = [c for c in (carry or []) if c not in INCIDENT_COLUMNS]
    joined = weather_class(holiday_flag(event_code_lookup(calendar_parts(valid), codes), holidays), weather_classes)
    weekend = is_weekend(F.col("date"))
    return joined.select(
        "id", "state", "county", "city", "street", "severity", "tmc", "event_description",
        "weather_condition", "weather_type", "start_lng", "start_lat", "start_ts", "date",
        F.year("start_ts").alias("year"),
        F.month("start_ts").alias("month"),
        F.hour("start_ts").alias("hour"),
        weekday_name(F.col("date")).alias("day"),
        weekend.alias("is_weekend"),
        "is_holiday",
        day_type(F.col("is_holiday"), weekend).alias("day_type"),
        "bump", "stop", "give_way", "traffic_signal", "traffic_calming",
        *carry,
    )


def split_latest(raw: DataFrame, state: str | None, carry: list[str] | None = None) -> DataFrame:
    """Latest delivery per id of one state (all states for ``None``) with its
    ``_reason`` (NULL when valid)."""
    scoped = raw if state is None else raw.where(F.col("state") == state)
    latest = latest_deliveries(scoped, carry=carry)
    return latest.withColumn("_reason", invalid_reason(latest))


def prepare_incidents(
    raw: DataFrame,
    code_pages: DataFrame,
    holiday_dates: DataFrame,
    weather_classes: DataFrame,
    state: str | None = DEFAULT.state,
    carry: list[str] | None = None,
) -> DataFrame:
    """The enriched incident table: one row per id whose latest delivery is valid.

    ``carry`` names raw columns to keep beside the incident columns (for example the
    delivery version or model features).
    """
    latest = split_latest(raw, state, carry)
    valid = latest.where(F.col("_reason").isNull()).drop("_reason")
    return enrich(
        valid, event_code_table(code_pages), holiday_calendar(holiday_dates), weather_classes, carry
    )


def prepare_from(tables: Tables, state: str | None = DEFAULT.state, carry: list[str] | None = None) -> DataFrame:
    return prepare_incidents(
        tables.accidents_raw, tables.code_pages, tables.holiday_dates, tables.weather_classes, state, carry
    )


def report_incidents(
    tables: Tables, cfg: ReportConfig, carry: list[str] | None = None, all_states: bool = False
) -> DataFrame:
    """The incidents that a report of ``cfg`` covers: from its stored table if it names one,
    else prepared from the raw feed. A stored table must hold the states that are reported."""
    state = None if all_states else cfg.state
    if cfg.incidents is None:
        return prepare_from(tables, state, carry)
    stored = read_incidents(tables.spark, cfg.incidents, carry or []).select(*INCIDENT_COLUMNS, *(carry or []))
    return stored if state is None else stored.where(F.col("state") == state)


def quarantine_invalid_accidents(raw: DataFrame) -> DataFrame:
    """Every raw delivery that fails validation, re-deliveries included, with the first reason."""
    return (
        raw.withColumn("reason", invalid_reason(raw))
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def write_incidents(incidents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the incident table partitioned by year so year filters prune files; by
    default an existing ``path`` is an error rather than replaced."""
    incidents.write.mode(mode).partitionBy("year").parquet(path)


def read_incidents(spark: SparkSession, path: str, carry: list[str] | None = None) -> DataFrame:
    """Read a table written by :func:`run_preparation` with its declared schema.

    ``carry`` names columns that the caller depends on beside the incident columns. It is an
    error if the table was prepared without them, as they would read as NULL.
    """
    extra = [RAW_SCHEMA[c] for c in carry or [] if c not in STORED_SCHEMA.fieldNames()]
    if carry and (missing := set(carry) - set(spark.read.parquet(path).columns)):
        raise ValueError(f"{path} was prepared without {', '.join(sorted(missing))}")
    schema = StructType([*STORED_SCHEMA.fields, *extra])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_preparation(
    spark: SparkSession,
    tables: Tables,
    incidents_path: str,
    quarantine_path: str,
    state: str | None = DEFAULT.state,
    carry: list[str] | None = None,
) -> None:
    """The batch preparation job: write the incident table and quarantine the invalid
    latest deliveries, both from one pass over the feed's latest deliveries.

    ``state`` None prepares all states. ``carry`` names further raw columns to store, which
    some reports need: ``end_time`` for durations, ``sunrise_sunset`` for daylight."""
    carry = [c for c in carry or [] if c not in VERSION_COLUMNS]
    needed = [c for c in tables.accidents_raw.columns if c in RAW_INCIDENT_INPUTS or c in carry]
    latest = written(split_latest(tables.accidents_raw.select(*needed), state, carry), "latest-deliveries")
    bad = latest.where(F.col("_reason").isNotNull()).select(
        "id", "state", "source_file", "ingested_at", F.col("_reason").alias("reason")
    )
    bad.write.mode("errorifexists").parquet(quarantine_path)
    valid = latest.where(F.col("_reason").isNull()).drop("_reason")
    incidents = enrich(
        valid,
        event_code_table(tables.code_pages),
        holiday_calendar(tables.holiday_dates),
        tables.weather_classes,
        [*VERSION_COLUMNS, *carry],
    )
    write_incidents(incidents, incidents_path)


def prepare_incidents_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Run the preparation job into a fresh shared folder and return the stored table."""
    out = fresh_folder(spark, "incidents")
    run_preparation(spark, Tables(spark, root), f"{out}/incidents", f"{out}/quarantine", cfg.state)
    return read_incidents(spark, f"{out}/incidents").select(*INCIDENT_COLUMNS)


def quarantine_invalid_accidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the incident table of all states, and every failing raw delivery to a
    quarantine table beside it; return the latter."""
    out, tables = fresh_folder(spark, "quarantine"), Tables(spark, root)
    quarantine_invalid_accidents(tables.accidents_raw).write.parquet(f"{out}/quarantine")
    write_incidents(prepare_from(tables, None), f"{out}/incidents")
    return spark.read.parquet(f"{out}/quarantine")
