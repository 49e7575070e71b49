"""CSV sources: header-row files with quoted fields and ``NA`` for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_READ_OPTIONS = {"header": "true", "nullValue": "NA", "quote": '"', "escape": '"', "multiLine": "true"}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read header-row CSV. With a schema nothing is inferred; without one Spark infers
    types in an extra pass, which is meant for small files only."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
