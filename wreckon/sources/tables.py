"""Readers for the landed tables.

Every table lives as ``<root>/<name>.parquet`` and is read with its declared schema, so
a drifting file fails loudly instead of changing types, and no read pays for a schema
inference pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wreckon.schemas import TABLE_SCHEMAS

TABLE_NAMES = (
    "accidents_raw", "code_pages", "holiday_dates", "county_population",
    "vehicle_counts", "county_outlines", "place_points", "weather_classes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the landed tables under one root folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """Read a landed table with its declared schema (no inference pass)."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(self.root, name))

    @property
    def accidents_raw(self) -> DataFrame:
        return self.read("accidents_raw")

    @property
    def code_pages(self) -> DataFrame:
        return self.read("code_pages")

    @property
    def holiday_dates(self) -> DataFrame:
        return self.read("holiday_dates")

    @property
    def county_population(self) -> DataFrame:
        return self.read("county_population")

    @property
    def vehicle_counts(self) -> DataFrame:
        return self.read("vehicle_counts")

    @property
    def county_outlines(self) -> DataFrame:
        return self.read("county_outlines")

    @property
    def place_points(self) -> DataFrame:
        return self.read("place_points")

    @property
    def weather_classes(self) -> DataFrame:
        return self.read("weather_classes")
