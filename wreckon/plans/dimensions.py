"""Jobs that publish the dimension tables the reports join against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.config import DEFAULT, ReportConfig
from wreckon.plans.demographics import (
    age_band_population_literal,
    gender_population_literal,
    vehicle_counts_clean,
)
from wreckon.plans.prepare import report_incidents
from wreckon.plans.rates import county_rates
from wreckon.sources.code_pages import event_code_table
from wreckon.sources.holidays import holiday_calendar
from wreckon.sources.tables import Tables


def event_code_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The traffic event code list from the newest stored code page."""
    return event_code_table(Tables(spark, root).code_pages).select("tmc", "event_description")


def holiday_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return holiday_calendar(Tables(spark, root).holiday_dates)


def _rates(t: Tables, cfg: ReportConfig) -> DataFrame:
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return county_rates(report_incidents(t, cfg), t.county_population, vehicles, cfg)


def age_band_population_literal_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return age_band_population_literal(t.county_population, _rates(t, cfg), cfg.state)


def gender_population_literal_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return gender_population_literal(t.county_population, _rates(t, cfg), cfg.state)
