"""Time profiles: exposure (observed days), weekday and day-type rates, the hour x weekday
heat table, the holiday effect and the monthly trend.

Observed days are counted by first aggregating to ``(county, year, category, date)``
groups, so no distinct aggregate runs over the fact rows, and the county counts of the
rates reports come from that same aggregate. Dense
county x category outputs come from pivots over the short category lists, never from a
cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.calendar import DAY_TYPES, WEEKDAYS, level_ordinal
from wreckon.operators.relational import count_by
from wreckon.plans.prepare import report_incidents
from wreckon.session import checkpoint_root
from wreckon.sources.holidays import holiday_calendar
from wreckon.sources.tables import Tables

CATEGORIES = {"day": WEEKDAYS, "day_type": DAY_TYPES}


def _state_years(incidents: DataFrame, cfg: ReportConfig) -> DataFrame:
    return incidents.where((F.col("state") == cfg.state) & F.col("year").isin(list(cfg.years)))


def category_base(incidents: DataFrame, key: str, cfg: ReportConfig) -> DataFrame:
    """``county, year, <key>, date, n``: the aggregate of the fact rows that both the
    statewide exposure and the county counts are derived from."""
    return count_by(_state_years(incidents, cfg), ["county", "year", key, "date"])


def shared_category_base(incidents: DataFrame, key: str, cfg: ReportConfig) -> DataFrame:
    """:func:`category_base` written once to the shared checkpoint folder.

    The optimizer prunes the exposure branch and the county branch differently, so
    without this they would each scan and de-duplicate the incidents. The aggregate has
    at most one row per county, date and category, so writing it is cheap at any scale.
    """
    checkpoint_root(incidents.sparkSession)
    return category_base(incidents, key, cfg).checkpoint(eager=True)


def exposure_from_base(base: DataFrame, key: str) -> DataFrame:
    per_date = base.groupBy("year", key, "date").agg(F.sum("n").alias("n"))
    per = per_date.groupBy("year", key).agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("days")
    )
    return per.select(
        "year", key, level_ordinal(F.col(key), CATEGORIES[key]).alias("ordinal"), "n", "days",
        F.try_divide(F.col("n").cast("double"), F.col("days")).alias("rate"),
    )


def exposure(incidents: DataFrame, key: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Statewide ``year, <key>, ordinal, n, days, rate`` where ``days`` counts the dates of
    that category with at least one incident (observed, not calendar, days)."""
    return exposure_from_base(category_base(incidents, key, cfg), key)


def exposure_totals(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Incidents and observed days summed over the years, per weekday and per day type.

    Each incident is counted under its weekday and its day type in one pass; days are
    observed per year and then summed, which is exact since years share no dates.
    """
    kinds = F.explode(
        F.array(
            F.struct(F.lit("day").alias("kind"), F.col("day").alias("category")),
            F.struct(F.lit("day_type").alias("kind"), F.col("day_type").alias("category")),
        )
    ).alias("_k")
    rows = _state_years(incidents, cfg).select("year", "date", kinds).select("year", "date", "_k.kind", "_k.category")
    per_date = count_by(rows, ["kind", "category", "year", "date"])
    per = per_date.groupBy("kind", "category").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("days")
    )
    ordinal = F.when(F.col("kind") == "day", level_ordinal(F.col("category"), WEEKDAYS)).otherwise(
        level_ordinal(F.col("category"), DAY_TYPES)
    )
    return per.select(
        "kind", "category", ordinal.alias("ordinal"), "n", "days",
        F.try_divide(F.col("n").cast("double"), F.col("days")).alias("rate"),
    )


def county_category_counts(base: DataFrame, key: str, cfg: ReportConfig, period: str) -> DataFrame:
    """Dense ``county, <key>, n`` over every county with an incident in the configured
    years and every level of the category; ``n`` counts the period's incidents."""
    levels = CATEGORIES[key]
    in_p = F.col("year").isin(cfg.years_of(period))
    wide = base.groupBy("county").pivot(key, levels).agg(F.sum(F.when(in_p, F.col("n"))))
    wide = wide.fillna(0, subset=levels)
    return wide.unpivot(["county"], levels, key, "n")


def category_rates(incidents: DataFrame, key: str, cfg: ReportConfig, period: str) -> DataFrame:
    """County incidents per statewide observed day of each category, for a period.

    Exposure is computed statewide before any county is chosen, and only categories
    with exposure in a year of the period get rows.
    """
    return category_rates_from_base(shared_category_base(incidents, key, cfg), key, cfg, period)


def category_rates_from_base(base: DataFrame, key: str, cfg: ReportConfig, period: str) -> DataFrame:
    """:func:`category_rates` of one more period from a base made once."""
    in_p = F.col("year").isin(cfg.years_of(period))
    # Conditional sums rather than a filter: a period filter would be pushed into this
    # branch's copy of ``base`` and stop Spark from reusing one shuffle for both branches.
    days = exposure_from_base(base, key).groupBy(key).agg(
        F.sum(F.when(in_p, F.col("days"))).cast("bigint").alias("days")
    ).where(F.col("days") > 0)
    counts = county_category_counts(base, key, cfg, period)
    out = counts.join(days, key, "inner")
    return out.select(
        "county", key, level_ordinal(F.col(key), CATEGORIES[key]).alias("ordinal"),
        F.col("n").cast("bigint").alias("n"), "days",
        F.try_divide(F.col("n").cast("double"), F.col("days")).alias("rate"),
    )


def day_type_rates_literal(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Day-type rates in the legacy convention: divided by the statewide incidents of the
    day type for a single year, and by its observed days for the all-years period."""
    in_p = F.col("year").isin(cfg.years_of(period))
    base = shared_category_base(incidents, "day_type", cfg)
    measure = "days" if period == cfg.all_years_label else "n"
    div = exposure_from_base(base, "day_type").groupBy("day_type").agg(
        F.sum(F.when(in_p, F.col(measure))).cast("bigint").alias("divisor")
    ).where(F.col("divisor") > 0)
    counts = county_category_counts(base, "day_type", cfg, period)
    out = counts.join(div, "day_type", "inner")
    return out.select(
        "county", "day_type", level_ordinal(F.col("day_type"), DAY_TYPES).alias("ordinal"),
        F.col("n").cast("bigint").alias("n"), "divisor",
        F.try_divide(F.col("n").cast("double"), F.col("divisor")).alias("rate"),
    )


def hour_weekday_matrix(incidents: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    scoped = incidents.where((F.col("state") == cfg.state) & F.col("year").isin(cfg.years_of(period)))
    counts = count_by(scoped, ["county", "day", "hour"])
    return counts.select("county", "day", level_ordinal(F.col("day"), WEEKDAYS).alias("ordinal"), "hour", "n")


def calendar_days(years: tuple[int, ...]) -> int:
    return (date(years[-1] + 1, 1, 1) - date(years[0], 1, 1)).days


def holiday_effect_by_county(incidents: DataFrame, holiday_dates: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each county's incidents per holiday versus per other calendar day over the years."""
    total_days = calendar_days(cfg.years)
    hol = holiday_calendar(holiday_dates).where(
        (F.col("state") == cfg.state) & F.year("holiday_date").isin(list(cfg.years))
    )
    h = hol.select(F.count(F.lit(1)).cast("bigint")).scalar()
    per = _state_years(incidents, cfg).groupBy("county").agg(
        F.count(F.when(F.col("is_holiday"), F.lit(1))).cast("bigint").alias("holiday_n"),
        F.count(F.when(~F.col("is_holiday"), F.lit(1))).cast("bigint").alias("other_n"),
    )
    holiday_rate = F.try_divide(F.col("holiday_n").cast("double"), F.nullif(h, F.lit(0)))
    other_rate = F.try_divide(F.col("other_n").cast("double"), F.nullif(F.lit(total_days) - h, F.lit(0)))
    out = per.select(
        "county", h.alias("holiday_days"), "holiday_n", "other_n",
        holiday_rate.alias("holiday_rate"), other_rate.alias("other_rate"),
    )
    return out.withColumn(
        "ratio", F.try_divide(F.col("holiday_rate"), F.nullif(F.col("other_rate"), F.lit(0.0)))
    )


def county_monthly_trend(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """48 months per county (zero-filled) with the change against a year earlier."""
    months = [y * 100 + m for y in cfg.years for m in range(1, 13)]
    scoped = _state_years(incidents, cfg).withColumn("_ym", F.col("year") * 100 + F.col("month"))
    wide = scoped.groupBy("county").pivot("_ym", months).count()
    names = [str(v) for v in months]
    wide = wide.fillna(0, subset=names)
    long = wide.unpivot(["county"], names, "_ym", "n").select(
        "county",
        (F.col("_ym").cast("int") / 100).cast("int").alias("year"),
        (F.col("_ym").cast("int") % 100).alias("month"),
        F.col("n").cast("bigint").alias("n"),
    )
    prev = F.lag("n").over(Window.partitionBy("county", "month").orderBy("year"))
    return long.select("county", "year", "month", "n", prev.alias("prev_year_n")).withColumn(
        "change", F.col("n") - F.col("prev_year_n")
    )


# Jobs over the landed tables under ``root``.


def _inc(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    return report_incidents(Tables(spark, root), cfg)


def weekday_exposure_job(spark, root, cfg: ReportConfig = DEFAULT):
    return exposure(_inc(spark, root, cfg), "day", cfg)


def day_type_exposure_job(spark, root, cfg: ReportConfig = DEFAULT):
    return exposure(_inc(spark, root, cfg), "day_type", cfg)


def exposure_totals_job(spark, root, cfg: ReportConfig = DEFAULT):
    return exposure_totals(_inc(spark, root, cfg), cfg)


def weekday_rates_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return category_rates(_inc(spark, root, cfg), "day", cfg, period or cfg.all_years_label)


def day_type_rates_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return category_rates(_inc(spark, root, cfg), "day_type", cfg, period or cfg.all_years_label)


def day_type_rates_literal_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return day_type_rates_literal(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def hour_weekday_matrix_job(spark, root, cfg: ReportConfig = DEFAULT, period: str | None = None):
    return hour_weekday_matrix(_inc(spark, root, cfg), cfg, period or cfg.all_years_label)


def holiday_effect_by_county_job(spark, root, cfg: ReportConfig = DEFAULT):
    return holiday_effect_by_county(_inc(spark, root, cfg), Tables(spark, root).holiday_dates, cfg)


def county_monthly_trend_job(spark, root, cfg: ReportConfig = DEFAULT):
    return county_monthly_trend(_inc(spark, root, cfg), cfg)
