"""Monitoring of the landed feed and of the joins between the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.calendar import parse_local_time
from wreckon.plans.demographics import vehicle_counts_clean
from wreckon.plans.prepare import prepare_from, weather_lookup
from wreckon.plans.spatial import county_boundaries
from wreckon.sources.code_pages import code_lookup, event_code_table
from wreckon.sources.tables import Tables

# Full names of the feed's state codes, as the outline and place tables spell them
# (outline ids use them in lower case, place points in title case).
STATE_NAMES = {
    "CA": "california", "TX": "texas", "FL": "florida", "NY": "new york", "PA": "pennsylvania",
    "OR": "oregon", "AZ": "arizona", "NC": "north carolina", "MN": "minnesota", "WA": "washington",
}

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_SECONDS = 7 * 24 * 3600


def row_digest(df: DataFrame) -> F.Column:
    """A 128-bit digest of the whole row: two 64-bit xxHash values over the columns in
    forward and reverse order. Equal rows give equal digests, so whole-row duplicates
    are counted without shuffling the rows themselves. Digests are only compared among
    the deliveries of one id, so a false match needs two 64-bit collisions within a
    handful of rows."""
    cols = [F.col(c) for c in df.columns]
    cols.append(F.concat(*[c.isNull().cast("int").cast("string") for c in cols]))  # a hash passes over nulls
    return F.struct(F.xxhash64(*cols).alias("h1"), F.xxhash64(*reversed(cols)).alias("h2"))


def raw_quality_report(raw: DataFrame, code_pages: DataFrame, weather_classes: DataFrame) -> DataFrame:
    """Per state: rows, ids, re-delivered ids, exact repeats, failed checks (counted
    independently), unmapped weather conditions and unknown event codes.

    Flags and a 32-byte row digest are computed before any shuffle. Rows are first
    combined per ``(state, id, digest)`` (spreading even a hot id over many tasks), then
    per ``(state, id)`` with map-side partial aggregation, so no id's rows meet in one task.
    """
    weather = weather_lookup(weather_classes).select(F.col("weather_condition").alias("_wc"), F.lit(1).alias("_wk"))
    codes = code_lookup(event_code_table(code_pages)).select("_code", F.lit(1).alias("_ck"))
    sev = F.col("severity")
    flagged = (
        raw.withColumn("_digest", row_digest(raw))
        .join(weather, F.col("weather_condition") == F.col("_wc"), "left")
        .join(codes, F.col("tmc") == F.col("_code"), "left")
        .select(
            "state", "id", "_digest",
            parse_local_time(F.col("start_time")).isNull().cast("int").alias("bad_start_time"),
            (sev.isNull() | ~sev.between(1, 4)).cast("int").alias("bad_severity"),
            F.col("county").isNull().cast("int").alias("no_county"),
            (F.col("weather_condition").isNotNull() & F.col("_wk").isNull()).cast("int").alias("unmapped_weather"),
            (F.col("tmc").isNotNull() & F.col("_ck").isNull()).cast("int").alias("unknown_tmc"),
        )
    )
    measures = ["bad_start_time", "bad_severity", "no_county", "unmapped_weather", "unknown_tmc"]
    copies = flagged.groupBy("state", "id", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.sum(m).alias(m) for m in measures]
    )
    per_id = copies.groupBy("state", "id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), *[F.sum(m).alias(m) for m in measures]
    )
    per_state = per_id.groupBy("state").agg(
        F.sum("_rows").alias("rows"),
        F.count("id").alias("ids"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("redelivered_ids"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        *[F.sum(m).alias(m) for m in measures],
    )
    return per_state.select("state", *[F.col(c).cast("bigint").alias(c) for c in per_state.columns if c != "state"])


def late_arrivals_by_day(raw: DataFrame) -> DataFrame:
    """Per arrival date: deliveries, those with a valid start time, those more than seven
    days late, and the largest lateness in hours (zoneless clock arithmetic)."""
    start = parse_local_time(F.col("start_time"))
    lateness = F.timestamp_diff("MICROSECOND", start, F.col("ingested_at"))
    rows = raw.select(F.to_date("ingested_at").alias("arrival_date"), start.alias("_start"), lateness.alias("_late"))
    per = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_start").alias("valid_time_rows"),
        F.count(F.when(F.col("_late") > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(1))).alias("late_rows"),
        F.max("_late").alias("_max"),
    )
    return per.select(
        "arrival_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "valid_time_rows", "late_rows")],
        (F.col("_max") / F.lit(float(MICROS_PER_HOUR))).alias("max_lateness_hours"),
    )


def state_full_name(code: F.Column) -> F.Column:
    names = F.create_map(*[x for k, v in STATE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(names, code)


def county_coverage_check(
    incidents: DataFrame,
    population: DataFrame,
    vehicles_clean: DataFrame,
    boundaries: DataFrame,
    place_points: DataFrame,
) -> DataFrame:
    """Per state and county with incidents: whether each dimension has a matching row."""
    counts = incidents.groupBy("state", "county").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    full = state_full_name(F.col("state"))
    counts = counts.withColumn("_outline_state", full).withColumn("_place_state", F.initcap(full))
    pop = population.select("state", F.col("ctyname").alias("county"), F.lit(True).alias("_p")).distinct()
    veh = vehicles_clean.select("state", "county", F.lit(True).alias("_v")).distinct()
    shapes = boundaries.select(F.col("state_name").alias("_outline_state"), F.lower("county").alias("_lc"), F.lit(True).alias("_o")).distinct()
    places = place_points.select(F.col("state").alias("_place_state"), "county", F.lit(True).alias("_pt")).distinct()
    out = (
        counts.join(pop, ["state", "county"], "left")
        .join(veh, ["state", "county"], "left")
        .withColumn("_lc", F.lower("county"))
        .join(shapes, ["_outline_state", "_lc"], "left")
        .join(places, ["_place_state", "county"], "left")
    )

    def flag(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(False))

    return out.select(
        "state", "county", "n",
        flag("_p").alias("has_population"), flag("_v").alias("has_vehicles"),
        flag("_o").alias("has_outline"), flag("_pt").alias("has_point"),
    )


# Jobs over the landed tables under ``root``.


def raw_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return raw_quality_report(t.accidents_raw, t.code_pages, t.weather_classes)


def late_arrivals_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals_by_day(Tables(spark, root).accidents_raw)


def county_coverage_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return county_coverage_check(
        prepare_from(t, None),
        t.county_population,
        vehicle_counts_clean(t.vehicle_counts, t.county_population),
        county_boundaries(t.county_outlines),
        t.place_points,
    )
