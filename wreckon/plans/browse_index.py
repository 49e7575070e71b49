"""A stored place for every incident in each sort order that a browsing user can pick.

Rows are sorted across the cluster by range partitioning. A row's place is its place within its
partition plus the rows of its order in the partitions before, so no state is ever sorted in
one task, however many incidents it has. The index is stored by state and sort order with its
rows in place, so a page at any depth reads only a few row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.plans.prepare import prepare_from
from wreckon.session import fresh_folder, written
from wreckon.sources.tables import Tables

SORT_COLUMNS = ["county", "city", "street", "severity", "start_ts", "weather_condition", "event_description"]
# monotonically_increasing_id counts a partition's rows from this multiple of its number.
PARTITION_STEP = 1 << 33


def _sortable(name: str) -> Column:
    """The column as text that sorts by code point as the column itself does."""
    return F.lpad(F.col(name).cast("string"), 10, "0") if name == "severity" else F.col(name).cast("string")


def incident_browse_index(incidents: DataFrame) -> DataFrame:
    """``state, sort_column, id, position``: each incident's place, from 1, among those of its
    state in ascending order of each of :data:`SORT_COLUMNS`; ties by id, NULL last."""
    orders = F.array(*[F.struct(F.lit(c).alias("sort_column"), _sortable(c).alias("value")) for c in SORT_COLUMNS])
    rows = incidents.select("state", "id", F.inline(orders))
    order = ["state", "sort_column", F.col("value").asc_nulls_last(), "id"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.select("state", "sort_column", "id", F.monotonically_increasing_id().alias("place")), "sorted-incidents")

    part = F.floor(F.col("place") / PARTITION_STEP).alias("part")
    keys = ["state", "sort_column"]
    parts = placed.groupBy(*keys, part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*keys, "part", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    found = placed.select("*", part).join(starts, [*keys, "part"])
    return found.select(*keys, "id", (F.col("place") + F.col("shift")).alias("position"))


def write_browse_index(incidents: DataFrame, path: str) -> None:
    """Store the index in the new folder ``path``, by state and sort column and in order of position."""
    index = incident_browse_index(incidents)
    spread = index.repartitionByRange("state", "sort_column", "position").sortWithinPartitions("state", "sort_column", "position")
    spread.write.partitionBy("state", "sort_column").parquet(path)


def read_browse_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "state string, sort_column string, id string, position bigint"
    return spark.read.schema(schema).parquet(path).select("state", "sort_column", "id", "position")


def browse_page(incidents: DataFrame, index: DataFrame, state: str, sort_column: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """The incidents at places ``offset + 1`` to ``offset + limit`` of one sort order, with their
    ``position``. Only the page's ids are looked up among the incidents."""
    if sort_column not in SORT_COLUMNS:
        raise ValueError(f"unknown sort column {sort_column!r}; expected one of {SORT_COLUMNS}")
    page = index.where(
        (F.col("state") == state) & (F.col("sort_column") == sort_column) & F.col("position").between(offset + 1, offset + limit)
    )
    return incidents.where(F.col("state") == state).join(page.select("id", "position"), "id").orderBy("position")


def incident_browse_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the index of all states' incidents in a fresh shared folder and return it."""
    path = fresh_folder(spark, "browse-index")
    write_browse_index(prepare_from(Tables(spark, root), None), path)
    return read_browse_index(spark, path)
