"""Landing CSV files of the accident feed in the typed raw table.

The files are followed with Structured Streaming's file source: its checkpoint remembers which
ones have landed, so a run takes only those that came since the last one. Every record is read
with the declared schema. One that has too few or too many fields, or a value that doesn't fit
its column, goes as a whole to the table of rejected records, with the file it came from.

Fields may hold line breaks, so a file can't be split and is read by one task: a large feed
should come as many files.

Both tables are written once per micro-batch, under the batch's number. A batch that is
replayed after an interruption finds what it has written and neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wreckon.schemas import RAW_SCHEMA
from wreckon.sources.csv_io import CSV_READ_OPTIONS
from wreckon.sources.snapshots import read_all_versions, write_version

RECORD = "_record"
REJECTED_SCHEMA = T.StructType([T.StructField("record", T.StringType()), T.StructField("path", T.StringType())])


def csv_feed(spark: SparkSession, folder: str, schema: T.StructType, files_at_once: int | None = None) -> DataFrame:
    """A stream of the CSV records landed in ``folder``, with the whole text of malformed ones in
    ``_record`` and each record's file in ``path``.

    A file whose header doesn't name the schema's columns in order stops the stream.
    """
    reader = spark.readStream.options(**CSV_READ_OPTIONS, mode="PERMISSIVE", enforceSchema="false")
    reader = reader.option("columnNameOfCorruptRecord", RECORD).schema(T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())]))
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", str(files_at_once))
    return reader.csv(folder).select("*", F.col("_metadata.file_path").alias("path"))


def land_csv_feed(
    spark: SparkSession, folder: str, raw_table: str, rejected_table: str, checkpoint: str, files_at_once: int | None = None
) -> None:
    """Land every file of ``folder`` that ``checkpoint`` doesn't know yet, then stop.

    ``NA`` is a missing value; all other text is kept as it is, quoted empty text included.
    """
    columns = RAW_SCHEMA.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # parsed once for both tables
        try:
            write_version(batch.where(F.col(RECORD).isNull()).select(*columns), raw_table, batch_id)
            rejected = batch.where(F.col(RECORD).isNotNull())
            write_version(rejected.select(F.col(RECORD).alias("record"), "path"), rejected_table, batch_id)
        finally:
            batch.unpersist()

    stream = csv_feed(spark, folder, RAW_SCHEMA, files_at_once).writeStream.foreachBatch(write)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    found = read_all_versions(spark, table, schema)
    return spark.createDataFrame([], schema) if found is None else found


def read_landed(spark: SparkSession, raw_table: str) -> DataFrame:
    """All well-formed records landed so far, repeated ones included."""
    return _read(spark, raw_table, RAW_SCHEMA)


def read_rejected(spark: SparkSession, rejected_table: str) -> DataFrame:
    """``record`` and ``path`` of all malformed records so far."""
    return _read(spark, rejected_table, REJECTED_SCHEMA)
