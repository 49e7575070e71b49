"""Keeping the stored incident table current: merging newly landed deliveries by id, and
writing the CSV hand-off file.

``upsert_batch`` applies a batch to the stored, merge-on-read table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wreckon.config import DEFAULT, ReportConfig
from wreckon.plans.prepare import enrich, report_incidents, split_latest
from wreckon.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, STORED_SCHEMA, VERSION_COLUMNS
from wreckon.session import fresh_folder
from wreckon.sources.code_pages import event_code_table
from wreckon.sources.holidays import holiday_calendar
from wreckon.sources.snapshots import committed_versions, read_version, read_versions, write_version
from wreckon.sources.tables import Tables

STORED_COLUMNS = [*INCIDENT_COLUMNS, *VERSION_COLUMNS]


def stored_schema() -> T.StructType:
    return STORED_SCHEMA


def delta_schema() -> T.StructType:
    return T.StructType(
        [*stored_schema().fields, T.StructField("_valid", T.BooleanType()), T.StructField("_layer", T.LongType())]
    )


# The stored incident table, merge-on-read.
#
# ``<root>/base`` holds compacted snapshots and ``<root>/deltas`` one write-once folder
# per applied batch with that batch's latest delivery per id: valid deliveries enriched,
# invalid ones as a marker (keys and version only). The current table is the latest
# delivery per (state, id) over the newest base and the deltas after it, keeping ids
# whose latest delivery is valid; a batch therefore costs a write of its own rows, not a
# rewrite of the table. ``compact_incidents`` folds the deltas into a new base.


def _base_root(root: str) -> str:
    return f"{root.rstrip('/')}/base"


def _delta_root(root: str) -> str:
    return f"{root.rstrip('/')}/deltas"


def delivery_rows(
    batch: DataFrame, tables: Tables, state: str | None = DEFAULT.state
) -> DataFrame:
    """A batch's latest delivery per ``(state, id)`` as stored rows with ``_valid``."""
    rows = enrich(
        split_latest(batch, state),
        event_code_table(tables.code_pages),
        holiday_calendar(tables.holiday_dates),
        tables.weather_classes,
        [*VERSION_COLUMNS, "_reason"],
    ).withColumn("_valid", F.col("_reason").isNull())
    keys = {"state", "id", *VERSION_COLUMNS}
    return rows.select(*[c if c in keys else F.when(F.col("_valid"), F.col(c)).alias(c) for c in STORED_COLUMNS], "_valid")


def table_layers(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame | None:
    """Base and delta rows visible at version ``as_of`` (all versions when None), with
    ``_valid`` and the ``_layer`` (version) each row came from."""
    bases = [v for v in committed_versions(spark, _base_root(root)) if as_of is None or v <= as_of]
    base_v = bases[-1] if bases else None
    parts = []
    if base_v is not None:
        base = read_version(spark, _base_root(root), base_v, delta_schema())
        parts.append(base.select(*STORED_COLUMNS, "_valid", F.lit(base_v).cast("long").alias("_layer")))
    deltas = [
        v for v in committed_versions(spark, _delta_root(root))
        if (base_v is None or v > base_v) and (as_of is None or v <= as_of)
    ]
    if deltas:
        parts.append(read_versions(spark, _delta_root(root), deltas, delta_schema()).select(*STORED_COLUMNS, "_valid", "_layer"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_state(layers: DataFrame) -> DataFrame:
    """Latest delivery per ``(state, id)`` across layers, valid or not. Of equally late ones
    the first applied stays, as :func:`upsert_batch` tells the count tables."""
    w = Window.partitionBy("state", "id").orderBy(
        F.col("ingested_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(), F.col("_layer")
    )
    return layers.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_incidents(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame | None:
    """The stored incident table (with delivery versions) as of a version."""
    layers = table_layers(spark, root, as_of)
    if layers is None:
        return None
    return latest_state(layers).where(F.col("_valid")).select(*STORED_COLUMNS)


def upsert_batch(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    tables: Tables,
    version: int,
    state: str | None = DEFAULT.state,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``batch`` to the stored table as delta ``version`` (write-once: re-running a
    version that is complete leaves it as it is).

    Returns the ``(removed, added)`` incident rows of the change, for incremental
    aggregates: a batch delivery wins when it is newer than the id's latest stored
    delivery; then the stored row (if valid) is removed and the delivery (if valid)
    added. Only stored rows of the batch's ids are shuffled to find them.
    """
    rows = delivery_rows(batch, tables, state).withColumn("_layer", F.lit(version).cast("long"))
    write_version(rows, _delta_root(table_root), version, ["year"])
    new = read_version(spark, _delta_root(table_root), version, delta_schema())
    layers = table_layers(spark, table_root, version - 1)
    if layers is None:
        return new.where(F.lit(False)).select(*STORED_COLUMNS), new.where(F.col("_valid")).select(*STORED_COLUMNS)
    keys = new.select("state", "id").distinct()
    prev = latest_state(layers.join(keys, ["state", "id"], "left_semi"))
    pv = prev.select("state", "id", F.struct(*VERSION_COLUMNS).alias("_pver"), F.col("_valid").alias("_pvalid"))
    nv = new.select("state", "id", F.struct(*VERSION_COLUMNS).alias("_nver"))
    wins = nv.join(pv, ["state", "id"], "left").where(F.col("_pver").isNull() | (F.col("_nver") > F.col("_pver")))
    winning = wins.select("state", "id")
    removed = prev.where(F.col("_valid")).join(winning, ["state", "id"], "left_semi").select(*STORED_COLUMNS)
    added = new.where(F.col("_valid")).join(winning, ["state", "id"], "left_semi").select(*STORED_COLUMNS)
    return removed, added


def compact_incidents(spark: SparkSession, table_root: str) -> int | None:
    """Write each id's latest delivery as a new base at the newest delta version; later reads
    start from it. Invalid ones stay as markers, so that an older delivery applied again
    can't bring a removed id back. Returns that version (None when there is nothing to compact)."""
    versions = committed_versions(spark, _delta_root(table_root))
    if not versions:
        return None
    current = latest_state(table_layers(spark, table_root, versions[-1]))
    write_version(current.select(*STORED_COLUMNS, "_valid"), _base_root(table_root), versions[-1], ["year"])
    return versions[-1]


def write_base(deliveries: DataFrame, table_root: str, version: int = 0) -> str:
    """Store the rows of :func:`delivery_rows` as the first base."""
    return write_version(deliveries.select(*STORED_COLUMNS, "_valid"), _base_root(table_root), version, ["year"])


def read_stored_incidents(spark: SparkSession, table_root: str) -> DataFrame | None:
    return current_incidents(spark, table_root)


# CSV hand-off file.

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_incidents_csv(incidents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the incident table as header-row CSV: NULL as ``NA``, fields with commas,
    quotes or line breaks quoted with inner quotes doubled, booleans as TRUE/FALSE.

    By default an existing ``path`` is an error rather than replaced."""
    cols = []
    for field in INCIDENT_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        cols.append(c.alias(field.name))
    incidents.select(*cols).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INCIDENT_SCHEMA).options(**CSV_OPTIONS).csv(path)


# Jobs over the landed tables under ``root``.

DEFAULT_CUTOFF = datetime(2019, 1, 1)


def upsert_accidents_job(
    spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the table prepared from deliveries before ``cutoff``, merge the later
    deliveries into it by id, and return the merged table."""
    t = Tables(spark, root)
    table_root = fresh_folder(spark, "incident-table")
    before = t.accidents_raw.where(F.col("ingested_at") < F.lit(cutoff))
    after = t.accidents_raw.where(F.col("ingested_at") >= F.lit(cutoff))
    write_base(delivery_rows(before, t, cfg.state), table_root, 0)
    upsert_batch(spark, table_root, after, t, 1, cfg.state)
    return read_stored_incidents(spark, table_root).select(*INCIDENT_COLUMNS)


def export_incidents_csv_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write the prepared table as CSV and return what reading the files back gives."""
    out = fresh_folder(spark, "incidents-csv")
    export_incidents_csv(report_incidents(Tables(spark, root), cfg), out)
    return read_incidents_csv(spark, out)
