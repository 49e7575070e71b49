"""Keeping the incident table and its daily and yearly counts current from the raw feed.

The landed feed is read with Structured Streaming's file source. Each micro-batch is
applied in ``foreachBatch``:

1. its invalid deliveries are written to the quarantine table as version ``batch id + 1``;
2. it is merged by id into the newest stored incident version older than the batch,
   and the result is written as version ``batch id + 1``;
3. the rows that merge removed and added are turned into count deltas, which are
   added to the previous versions of the per-(state, county, year) and per-(state,
   date) count tables.

Every write of batch ``k`` is version ``k + 1`` of its table and is computed only from
older versions. When a run stops after writing but before the stream commits the batch,
the restarted run replays ``k``: versions already complete are kept as they are and
missing ones are written, so nothing is lost, counted twice or deleted. Progress lives
in the stream's checkpoint folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wreckon.config import DEFAULT, ReportConfig
from wreckon.plans.maintenance import read_stored_incidents, upsert_batch
from wreckon.plans.prepare import quarantine_invalid_accidents
from wreckon.schemas import INCIDENT_COLUMNS, RAW_SCHEMA
from wreckon.session import fresh_folder
from wreckon.sources.snapshots import latest_before, read_all_versions, read_latest, read_version, write_version
from wreckon.sources.tables import Tables, table_path

COUNT_TABLES = {
    "county_year_counts": (["state", "county", "year"], T.StructType([
        T.StructField("state", T.StringType()), T.StructField("county", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("n", T.LongType()),
    ])),
    "daily_state_counts": (["state", "date"], T.StructType([
        T.StructField("state", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()), T.StructField("severe", T.LongType()),
    ])),
}


def _measures(name: str, sign: int) -> list[F.Column]:
    one = F.lit(sign).cast("bigint")
    if name == "daily_state_counts":
        severe = F.when(F.col("severity").isin(3, 4), one).otherwise(F.lit(0).cast("bigint"))
        return [one.alias("n"), severe.alias("severe")]
    return [one.alias("n")]


def apply_count_delta(spark: SparkSession, root: str, name: str, removed: DataFrame, added: DataFrame, version: int) -> None:
    """Add the change's deltas to the previous version of a count table."""
    keys, schema = COUNT_TABLES[name]
    measures = [f.name for f in schema.fields if f.name not in keys]
    delta = removed.select(*keys, *_measures(name, -1)).unionByName(added.select(*keys, *_measures(name, 1)))
    base_version = latest_before(spark, root, version)
    if base_version is None:
        base = spark.createDataFrame([], schema)
    else:
        base = read_version(spark, root, base_version, schema)
    summed = base.unionByName(delta).groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    write_version(summed.where(F.col("n") != 0).select(*[f.name for f in schema.fields]), root, version)


class IncidentSync:
    """The ``foreachBatch`` function of the incident stream, bound to its output folder."""

    def __init__(self, spark: SparkSession, tables: Tables, out_root: str, state: str | None, counts: tuple[str, ...]):
        self.spark = spark
        self.tables = tables
        self.out_root = out_root.rstrip("/")
        self.state = state
        self.counts = counts

    def path(self, name: str) -> str:
        return posixpath.join(self.out_root, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        scoped = batch if self.state is None else batch.where(F.col("state") == self.state)
        write_version(quarantine_invalid_accidents(scoped), self.path("quarantine"), version)
        removed, added = upsert_batch(self.spark, self.path("incidents"), scoped, self.tables, version, self.state)
        for name in self.counts:
            apply_count_delta(self.spark, self.path(name), name, removed, added, version)


def file_source_glob(path: str) -> str:
    """A glob that matches exactly one landed file, so the file stream source (which
    watches folders) can follow it; folders are returned unchanged."""
    if path.rstrip("/").endswith(".parquet"):
        head = path.rstrip("/")
        return f"{head[:-1]}[{head[-1]}]"
    return path


def run_incident_stream(
    spark: SparkSession,
    source: str,
    tables: Tables,
    out_root: str,
    checkpoint: str,
    state: str | None = DEFAULT.state,
    counts: tuple[str, ...] = (),
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every delivery available under ``source`` and stop (``availableNow``).

    Re-running with the same ``checkpoint`` continues where the last run stopped.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(file_source_glob(source))
    sync = IncidentSync(spark, tables, out_root, state, counts)
    query = (
        stream.writeStream.foreachBatch(sync)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_incidents(spark: SparkSession, out_root: str) -> DataFrame:
    df = read_stored_incidents(spark, posixpath.join(out_root.rstrip("/"), "incidents"))
    if df is None:
        raise RuntimeError(f"no incident version under {out_root}")
    return df.select(*INCIDENT_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Every quarantined delivery of every batch so far."""
    return read_all_versions(spark, posixpath.join(out_root.rstrip("/"), "quarantine"))


def read_counts(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    _, schema = COUNT_TABLES[name]
    df = read_latest(spark, posixpath.join(out_root.rstrip("/"), name), schema)
    return spark.createDataFrame([], schema) if df is None else df


# Jobs over the landed tables under ``root``.


def _run(spark: SparkSession, root: str, state: str | None, counts: tuple[str, ...]) -> str:
    out = fresh_folder(spark, "incident-stream")
    t = Tables(spark, root)
    run_incident_stream(spark, table_path(root, "accidents_raw"), t, out, f"{out}/_checkpoint", state, counts)
    return out


def stream_prepare_incidents_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return read_stream_incidents(spark, _run(spark, root, cfg.state, ()))


def stream_county_year_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return read_counts(spark, _run(spark, root, None, ("county_year_counts",)), "county_year_counts")


def stream_daily_state_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return read_counts(spark, _run(spark, root, None, ("daily_state_counts",)), "daily_state_counts")
