"""Breakdowns of a period's incidents by road feature, severity, weather, hour, month,
city, event description and street.

Each report aggregates the incident table once (partial aggregation before the shuffle
absorbs a hot county) and applies windows only to the aggregated groups. Flags are
aggregated before they are unpivoted, so the fact rows are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.labels import percent_label
from wreckon.operators.relational import count_by, pivot_years, share_within, slice_incidents, unpivot_flags
from wreckon.plans.prepare import report_incidents, weather_lookup
from wreckon.schemas import REPORT_FEATURES
from wreckon.sources.tables import Tables

# Positional weather classing: slot i holds the class of the i-th distinct condition in
# order of first appearance (None: no class). Three slots per line.
WEATHER_SLOTS = [
    "Clear", "Cloudy", "Haze/Fog",
    "Cloudy", "Cloudy", "Cloudy",
    "Drizzle", None, "Clear",
    "Haze/Fog", "Haze/Fog", "Haze/Fog",
    "Rain", "Drizzle", "Rain",
    "Haze/Fog", "Snow", "Snow",
    "Haze/Fog", "Haze/Fog", "Rain",
    "Drizzle", "Rain", "Clear",
    "Cloudy", "Haze/Fog", "Haze/Fog",
    "Drizzle", "Haze/Fog", "Haze/Fog",
    "Clear", "Rain", "Clear",
    "Drizzle", "Hail", "Drizzle",
    "Rain", "Rain", "Haze/Fog",
    "Rain", "Cloudy", "Cloudy",
    "Rain", "Rain", "Rain",
    "Rain", "Rain", "Snow",
    "Snow", "Cloudy", "Drizzle",
    "Rain", "Clear", "Haze/Fog",
    "Haze/Fog", "Clear", "Snow",
    "Snow", "Rain", "Haze/Fog",
    "Haze/Fog", "Rain", "Haze/Fog",
    "Rain", "Snow", "Clear",
    "Haze/Fog",
]


def street_name(c):
    """Street with leading and trailing white space removed, case kept."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _scoped(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    return slice_incidents(incidents, cfg, period)


def road_features(incidents: DataFrame, cfg: ReportConfig, period: str, keys: list[str]) -> DataFrame:
    """``keys, feature, present, n`` for the five report features."""
    combos = count_by(_scoped(incidents, cfg, period), [*keys, *REPORT_FEATURES])
    long = unpivot_flags(combos, keys, REPORT_FEATURES, "n")
    return long.groupBy(*keys, "feature", "present").agg(F.sum("n").cast("bigint").alias("n"))


def road_feature_severity(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Severity mix of incidents with and without each road feature."""
    per = road_features(incidents, cfg, period, ["severity"])
    return per.select(
        "feature", "present", "severity", "n", share_within("n", ["feature", "present"]).alias("share")
    )


def severity_share(incidents: DataFrame, cfg: ReportConfig, keys: list[str]) -> DataFrame:
    """Zero-filled severity mix per ``keys`` and period, over the severities each key had
    in the configured years, with shares and percentage labels."""
    scoped = incidents.where(F.col("state") == cfg.state)
    wide = pivot_years(scoped, [*keys, "severity"], cfg)
    long = wide.unpivot([*keys, "severity"], cfg.periods, "period", "n")
    share = F.coalesce(share_within("n", [*keys, "period"]), F.lit(0.0))
    return long.select(
        *keys, "period", "severity", F.col("n").cast("bigint").alias("n"), share.alias("share")
    ).withColumn("label", percent_label(F.col("severity"), F.col("share")))


def severity_share_state_literal(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The statewide mix in the legacy convention: a severity missing from a year is NULL
    there and in the all-years total, and a period with any NULL count gets NULL shares
    and labels throughout."""
    scoped = incidents.where(F.col("state") == cfg.state)
    years = list(cfg.years)
    wide = scoped.where(F.col("year").isin(years)).groupBy("severity").pivot("year", years).count()
    total = F.lit(0).cast("bigint")
    for y in years:
        total = total + F.col(str(y))
    wide = wide.withColumn(cfg.all_years_label, total)
    long = wide.unpivot(["severity"], cfg.periods, "period", "n")
    by_period = Window.partitionBy("period")
    complete = F.min(F.col("n").isNotNull().cast("int")).over(by_period) == 1
    share = F.when(complete, F.try_divide(F.col("n").cast("double"), F.sum("n").over(by_period)))
    return long.select(
        "period", "severity", F.col("n").cast("bigint").alias("n"), share.alias("share")
    ).withColumn("label", percent_label(F.col("severity"), F.col("share")))


def weather_severity_counts(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    scoped = _scoped(incidents, cfg, period).where(F.col("weather_type").isNotNull())
    return count_by(scoped, ["county", "weather_type", "severity"])


def weather_severity_share(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    counts = weather_severity_counts(incidents, cfg, period)
    return counts.withColumn("share", share_within("n", ["county", "weather_type"]))


def counts_per(incidents: DataFrame, cfg: ReportConfig, period: str, col: str) -> DataFrame:
    """Observed ``county, <col>, n`` groups of a period; counts, not averages."""
    return count_by(_scoped(incidents, cfg, period), ["county", col])


def weather_condition_classes(incidents: DataFrame, weather_classes: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every stored weather condition of the state's incidents with its class and count;
    unmapped conditions show a NULL class."""
    counts = count_by(incidents.where(F.col("state") == cfg.state), ["weather_condition"])
    lookup = weather_lookup(weather_classes)
    return counts.join(lookup, "weather_condition", "left").select("weather_condition", "weather_type", "n")


def weather_first_seen_index(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Conditions numbered by first appearance (earliest ``(ingested_at, id)``, NULL
    counting as a value) and classed through :data:`WEATHER_SLOTS`.

    ``incidents`` must carry the ``ingested_at`` of each kept delivery.
    """
    first = incidents.where(F.col("state") == cfg.state).groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ingested_at", "id")).alias("_first")
    )
    numbered = first.withColumn("idx", F.row_number().over(Window.orderBy("_first")).cast("int"))
    slots = F.array(*[F.lit(s).cast("string") for s in WEATHER_SLOTS])
    return numbered.select(
        "weather_condition", "idx", "n", F.try_element_at(slots, F.col("idx")).alias("weather_type")
    )


def top_streets_by_county(incidents: DataFrame, cfg: ReportConfig, period: str, k: int = 10) -> DataFrame:
    """The ``k`` streets with the most incidents per county (trimmed names, ties by name).

    Spark pushes the ``rank <= k`` filter below the shuffle (a partial window group
    limit), so each task sends at most ``k`` streets per county.
    """
    street = street_name(F.col("street"))
    scoped = _scoped(incidents, cfg, period).select("county", street.alias("street")).where(
        F.col("street").isNotNull() & (F.col("street") != "")
    )
    counts = count_by(scoped, ["county", "street"])
    w = Window.partitionBy("county").orderBy(F.col("n").desc(), F.col("street"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("county", "rank", "street", "n")


def approx_top_streets(
    incidents: DataFrame, cfg: ReportConfig, period: str, k: int = 10, max_items_tracked: int = 2048
) -> DataFrame:
    """Busiest streets per county from one pass of mergeable frequent-item sketches.

    ``approx_top_k`` keeps a bounded item map per county, hash bucket of the street and
    task, merged across tasks; its count error is at most about ``3.5 / max_items_tracked``
    of the rows. A sketch leaves out streets that it can't tell from rare ones, so each
    bucket also names one street, counted once: a county of equally busy streets still
    lists ``k`` of them.
    """
    street = street_name(F.col("street"))
    scoped = _scoped(incidents, cfg, period).select("county", street.alias("street")).where(
        F.col("street").isNotNull() & (F.col("street") != "")
    )
    bucket = F.pmod(F.xxhash64("street"), F.lit(max(64, 4 * k)))
    tops = scoped.groupBy("county", bucket.alias("_bucket")).agg(
        F.expr(f"approx_top_k(street, {k}, {max_items_tracked})").alias("_top"), F.min("street").alias("_any")
    )
    listed = F.transform("_top", lambda i: F.struct(i["item"].alias("street"), i["count"].cast("bigint").alias("n")))
    one = F.array(F.struct(F.col("_any").alias("street"), F.lit(1).cast("bigint").alias("n")))
    items = tops.select("county", F.explode(F.concat(listed, one)).alias("_i")).groupBy("county", "_i.street").agg(
        F.max("_i.n").alias("n")
    )
    w = Window.partitionBy("county").orderBy(F.col("n").desc(), F.col("street"))
    ranked = items.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("county", "rank", "street", "n")


def approx_distinct_locations(
    incidents: DataFrame, cfg: ReportConfig = DEFAULT, lg_nom_entries: int = 14
) -> DataFrame:
    """Exact incidents and an estimate of distinct ``(lng, lat)`` points per county and
    period, from mergeable theta sketches.

    A theta sketch holds every hash until it has ``2**lg_nom_entries`` of them, so the
    estimate is exact below that; above it the relative error is about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8 % at the default). Each incident feeds its year's
    and the all-years sketch in the same pass (as grouping sets would), so the incidents
    are scanned once and sketches are merged per task before the shuffle.
    """
    scoped = incidents.where((F.col("state") == cfg.state) & F.col("year").isin(list(cfg.years)))
    point = F.concat_ws(",", F.col("start_lng").cast("string"), F.col("start_lat").cast("string"))
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit(cfg.all_years_label))).alias("period")
    both = scoped.select("county", periods, point.alias("_point"))
    agg = both.groupBy("county", "period").agg(
        F.count(F.lit(1)).alias("n"), F.theta_sketch_agg("_point", lg_nom_entries).alias("_sk")
    )
    return agg.select(
        "county", "period", F.col("n").cast("bigint").alias("n"),
        F.theta_sketch_estimate("_sk").cast("bigint").alias("locations"),
    )


def severity_by_daylight(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Severity mix by daylight (the feed's ``sunrise_sunset``: Day or Night) per county.

    ``incidents`` must carry ``sunrise_sunset`` from the kept delivery; a missing value
    is its own group. ``share`` is ``n`` over the county's incidents with the same daylight.
    """
    counts = count_by(_scoped(incidents, cfg, period), ["county", "sunrise_sunset", "severity"])
    return counts.select(
        "county", F.col("sunrise_sunset").alias("daylight"), "severity", "n",
        share_within("n", ["county", "sunrise_sunset"]).alias("share"),
    )


def hourly_severity_share(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Severity mix by local hour of day per county for a period: ``n`` incidents of the
    county, hour and severity, and ``share`` of the county's incidents in that hour."""
    counts = count_by(_scoped(incidents, cfg, period), ["county", "hour", "severity"])
    return counts.withColumn("share", share_within("n", ["county", "hour"]))


# Jobs over the landed tables under ``root``.


def _inc(spark: SparkSession, root: str, cfg: ReportConfig, carry: list[str] | None = None) -> DataFrame:
    return report_incidents(Tables(spark, root), cfg, carry)


def road_features_state_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return road_features(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, [])


def road_features_county_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return road_features(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, ["county"])


def road_feature_severity_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return road_feature_severity(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def severity_share_state_job(spark, root, cfg: ReportConfig = DEFAULT):
    return severity_share(_inc(spark, root, cfg), cfg, [])


def severity_share_state_literal_job(spark, root, cfg: ReportConfig = DEFAULT):
    return severity_share_state_literal(_inc(spark, root, cfg), cfg)


def severity_share_county_job(spark, root, cfg: ReportConfig = DEFAULT):
    return severity_share(_inc(spark, root, cfg), cfg, ["county"])


def weather_severity_counts_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return weather_severity_counts(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def weather_severity_share_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return weather_severity_share(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def hourly_counts_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return counts_per(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, "hour")


def monthly_counts_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return counts_per(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, "month")


def city_counts_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return counts_per(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, "city")


def event_description_counts_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return counts_per(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, "event_description")


def weather_condition_classes_job(spark, root, cfg: ReportConfig = DEFAULT):
    return weather_condition_classes(_inc(spark, root, cfg), Tables(spark, root).weather_classes, cfg)


def weather_first_seen_index_job(spark, root, cfg: ReportConfig = DEFAULT):
    return weather_first_seen_index(_inc(spark, root, cfg, ["ingested_at"]), cfg)


def top_streets_by_county_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None, k: int = 10):
    return top_streets_by_county(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, k)


def approx_top_streets_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None, k: int = 10):
    return approx_top_streets(_inc(spark, root, cfg), cfg, period or cfg.all_years_label, k)


def severity_by_daylight_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return severity_by_daylight(_inc(spark, root, cfg, ["sunrise_sunset"]), cfg, period or cfg.all_years_label)


def hourly_severity_share_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return hourly_severity_share(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def approx_distinct_locations_job(spark, root, cfg: ReportConfig = DEFAULT):
    return approx_distinct_locations(_inc(spark, root, cfg), cfg)
