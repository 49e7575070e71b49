"""The traffic event code list, extracted from stored copies of its web page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.text import all_matches, cell_text, first_match

TABLE_RE = r"(?is)<table(?:\s[^>]*)?>(.*?)</table>"
ROW_RE = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr>"
CELL_RE = r"(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>"


def html_table_extract(pages: DataFrame, html_col: str = "html", skip_rows: int = 1) -> DataFrame:
    """Cells of each row of the first table of every page, minus its first ``skip_rows`` rows.

    Returns the page columns plus ``row_pos`` (1-based among kept rows) and ``cells``
    (raw cell HTML). Regular expressions cover flat tables with closed cells.
    """
    rows = all_matches(first_match(F.col(html_col), TABLE_RE), ROW_RE)
    exploded = pages.select("*", F.posexplode(rows).alias("_pos", "_row"))
    return (
        exploded.where(F.col("_pos") >= skip_rows)
        .withColumn("row_pos", (F.col("_pos") - skip_rows + 1).cast("int"))
        .withColumn("cells", all_matches(F.col("_row"), CELL_RE))
        .drop("_pos", "_row")
    )


def latest_page_with_table(code_pages: DataFrame) -> DataFrame:
    """The one stored page with the greatest ``fetched_at`` among pages holding a table
    (the greatest ``page_id`` among pages fetched at the same time)."""
    return code_pages.where(F.col("html").contains("<table")).agg(
        F.max_by("html", F.struct("fetched_at", "page_id")).alias("html")
    ).where(F.col("html").isNotNull())


def event_code_table(code_pages: DataFrame) -> DataFrame:
    """``tmc int, event_description string``: the first two cells of the code table's rows.

    Only the newest page that has a table is read; its header row is dropped and later
    tables are ignored. ``row_pos`` keeps the row order of the page.
    """
    rows = html_table_extract(latest_page_with_table(code_pages))
    return rows.select(
        F.try_element_at("cells", F.lit(1)).alias("_c0"),
        F.try_element_at("cells", F.lit(2)).alias("_c1"),
        "row_pos",
    ).select(
        cell_text(F.col("_c0")).try_cast("int").alias("tmc"),
        cell_text(F.col("_c1")).alias("event_description"),
        "row_pos",
    )


def code_lookup(codes: DataFrame) -> DataFrame:
    """One description per code (the first listed), keyed by the code as a double so it
    matches the feed's decimal ``tmc`` (``201.0``)."""
    return (
        codes.where(F.col("tmc").isNotNull())
        .groupBy("tmc")
        .agg(F.min_by("event_description", "row_pos").alias("event_description"))
        .select(F.col("tmc").cast("double").alias("_code"), "event_description")
    )
