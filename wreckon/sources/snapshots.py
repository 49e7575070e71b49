"""Versioned copies of a table in one folder, written once and never deleted.

Version ``n`` of a table lives in ``<root>/v=<n>-<attempt>``. A write goes to a new
attempt folder; Spark's ``_SUCCESS`` marker tells complete attempts from interrupted
ones, and readers only see complete ones. Writing a version that already has a
complete attempt is skipped, because a version is always computed from the same inputs
(the same batch and the same older version), so a replay after a restart changes
nothing and removes nothing. Listing goes through the Hadoop file-system API, so any
store Spark can write to works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _attempts(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Complete attempts per version number, each list sorted by folder name."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return {}
    found: dict[int, list[str]] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        number = name[2:].split("-", 1)[0]
        if number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(number), []).append(status.getPath().toString())
    return {v: sorted(p) for v, p in found.items()}


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` with a complete attempt, ascending."""
    return sorted(_attempts(spark, root))


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """The folder of a complete attempt of ``version``."""
    return _attempts(spark, root)[version][0]


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest complete version older than ``version``, or None."""
    older = [v for v in committed_versions(spark, root) if v < version]
    return older[-1] if older else None


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``version`` unless a complete attempt of it exists; return its folder."""
    spark = df.sparkSession
    existing = _attempts(spark, root).get(version)
    if existing:
        return existing[0]
    path = f"{root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(spark, root, version))


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return read_version(spark, root, versions[-1], schema)


def read_all_versions(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Union of one complete attempt of every version (for append-only tables)."""
    versions = committed_versions(spark, root)
    return read_versions(spark, root, versions, schema) if versions else None


def read_versions(spark: SparkSession, root: str, versions: list[int], schema=None) -> DataFrame:
    """Union of one complete attempt of each listed version, read in one scan.

    The folders are read relative to ``root``, so the version folder name is a partition
    column (``v``) of the scan; only the columns of ``schema`` (or the data's) are kept.
    """
    attempts = _attempts(spark, root)
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[attempts[v][0] for v in versions])
    keep = schema.fieldNames() if schema is not None else [c for c in df.columns if c != "v"]
    return df.select(*keep)
