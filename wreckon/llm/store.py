"""Reading corpus tables and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.session import fresh_folder


# Spark hands rows to Python in batches of 10,000, which is too many for rows that are texts.
ROWS_PER_BATCH = 500
# Spark then deletes a query's shuffle files when the query ends, not when memory runs short.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep_batches_small(spark: SparkSession) -> None:
    """Bound the memory that texts on their way to Python take, in the JVM and in workers."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, ROWS_PER_BATCH)


def tidy(task: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable:
    """A ``mapInPandas`` function that gives its memory back to the system once a task is done.

    Spark keeps several Python workers per core for later stages. What each of them once needed
    would otherwise stay taken, and add up over the stages of a pipeline.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from task(frames)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of earlier steps,
    and lets Spark plan later joins with the table's true size. What was shuffled for the
    table is deleted once it is written.
    """
    return _written(df, fresh_folder(df.sparkSession, purpose))


@contextmanager
def short_lived(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored`, whose tables are deleted after the ``with`` block.

    All of them lie in one new folder that is made here and that nothing else uses.
    """
    folder = fresh_folder(spark, purpose)
    try:
        yield lambda df, name: _written(df, f"{folder}/{name}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    keep_batches_small(df.sparkSession)
    before = df.sparkSession.conf.get(CLEANUP, "false")
    df.sparkSession.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def own_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` by name, to select from a frame that has more. Names may hold dots."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
