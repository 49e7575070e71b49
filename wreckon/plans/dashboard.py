"""Refreshing a whole state dashboard from one preparation of its incidents.

The incidents are prepared and stored once, partitioned by year. Every report is then computed
from the stored table and written as a table of its own, all periods together: a one-year
period reads only its year. Counties' rates and the counts by weekday and day type, which
several reports share, are also computed once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.plans import conditions, demographics, rates, spatial, temporal
from wreckon.plans.prepare import read_incidents, run_preparation
from wreckon.plans.quality import STATE_NAMES
from wreckon.session import fresh_folder, written
from wreckon.sources.tables import Tables

# Reports are small once aggregated, so several are computed at a time to keep a cluster busy.
REPORTS_AT_ONCE = 4

Report = Callable[[], DataFrame]


def period_reports(incidents: DataFrame, tables: Tables, cfg: ReportConfig) -> dict[str, Report]:
    """The reports that cover periods; each gives one table with a ``period`` column."""
    vehicles = demographics.vehicle_counts_clean(tables.vehicle_counts, tables.county_population)
    by_county = written(rates.county_rates(incidents, tables.county_population, vehicles, cfg), "county-rates")
    shapes = spatial.county_boundaries(tables.county_outlines)
    state_name = STATE_NAMES.get(cfg.state, "")
    by_day, by_type = (temporal.shared_category_base(incidents, key, cfg) for key in ("day", "day_type"))

    def all_periods(report: Callable[[str], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [report(p).select(F.lit(p).alias("period"), "*") for p in cfg.periods])

    of_one_period = {
        "county_ranking": partial(rates.county_ranking, by_county),
        "county_distribution": partial(rates.county_distribution, by_county),
        "county_kpis": partial(rates.county_kpis, by_county),
        "choropleth_table": partial(spatial.choropleth_table, shapes, by_county, state_name),
        "extreme_counties": partial(spatial.extreme_counties, by_county, tables.place_points, state_name.title()),
        "road_features_state": lambda period: conditions.road_features(incidents, cfg, period, []),
        "road_features_county": lambda period: conditions.road_features(incidents, cfg, period, ["county"]),
        "severity_points": partial(spatial.severity_points, incidents, cfg),
        "severity_marker_clusters": partial(spatial.severity_marker_clusters, incidents, cfg),
        "density_grid": partial(spatial.density_grid, incidents, cfg),
        "weather_severity_share": partial(conditions.weather_severity_share, incidents, cfg),
        "hourly_counts": lambda period: conditions.counts_per(incidents, cfg, period, "hour"),
        "monthly_counts": lambda period: conditions.counts_per(incidents, cfg, period, "month"),
        "weekday_rates": partial(temporal.category_rates_from_base, by_day, "day", cfg),
        "day_type_rates": partial(temporal.category_rates_from_base, by_type, "day_type", cfg),
        "city_counts": lambda period: conditions.counts_per(incidents, cfg, period, "city"),
    }
    return {name: partial(all_periods, report) for name, report in of_one_period.items()} | {
        "severity_share_state": partial(conditions.severity_share, incidents, cfg, []),
        "severity_share_county": partial(conditions.severity_share, incidents, cfg, ["county"]),
    }


def single_reports(incidents: DataFrame, tables: Tables, cfg: ReportConfig) -> dict[str, Report]:
    """The reports that don't depend on a period."""
    vehicles = demographics.vehicle_counts_clean(tables.vehicle_counts, tables.county_population)
    return {
        "report_dimensions": partial(rates.report_dimensions, incidents, cfg),
        "county_demographics": partial(demographics.county_demographics, tables.county_population, vehicles, cfg.state),
        "age_band_population": partial(demographics.age_band_population, tables.county_population, cfg.state),
        "gender_population": partial(demographics.gender_population, tables.county_population, cfg.state),
    }


def publish_dashboard(spark: SparkSession, tables: Tables, out: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write the incidents and every report of ``cfg.state`` under the new folder ``out``.

    Returns one row per report and period: ``row_count``, and ``n_total``, the sum of the
    report's column ``n`` (NULL without such a column or without rows). Reports without
    periods have a NULL period. ``out`` gets ``incidents``, ``quarantine`` and one folder per
    report under ``reports``; nothing in it may exist yet.
    """
    run_preparation(spark, tables, f"{out}/incidents", f"{out}/quarantine", cfg.state)
    incidents = read_incidents(spark, f"{out}/incidents")

    by_period, singles = period_reports(incidents, tables, cfg), single_reports(incidents, tables, cfg)

    def write(item: tuple[str, Report]) -> DataFrame:
        name, frame = item[0], item[1]()
        path = f"{out}/reports/{name}"
        frame.write.parquet(path)
        return _summary(name, spark.read.schema(frame.schema).parquet(path), name in by_period)

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        found = reduce(DataFrame.union, pool.map(write, [*by_period.items(), *singles.items()]))
    expected = spark.createDataFrame(
        [(name, p) for name in by_period for p in cfg.periods] + [(name, None) for name in singles], "report string, period string"
    )
    same = (expected["report"] == found["report"]) & expected["period"].eqNullSafe(found["period"])
    return expected.join(found, same, "left").select(
        expected["report"], expected["period"], F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "n_total"
    )


def _summary(name: str, table: DataFrame, has_periods: bool) -> DataFrame:
    period = F.col("period") if has_periods else F.lit(None).cast("string")
    total = F.sum("n") if "n" in table.columns else F.lit(None)
    return table.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("row_count"), total.cast("bigint").alias("n_total")
    ).select(F.lit(name).alias("report"), "period", "row_count", "n_total")


def publish_dashboard_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Publish into a fresh shared folder and return the summary."""
    return publish_dashboard(spark, Tables(spark, root), fresh_folder(spark, "dashboard"), cfg)
