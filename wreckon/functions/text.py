"""Text cleaning for stored web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named entities decoded in cell text, with their replacements; ``&amp;`` goes last so
# that an escaped entity such as ``&amp;lt;`` decodes once, to ``&lt;``.
HTML_ENTITIES = [("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "), ("&amp;", "&")]


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def decode_entities(c: Column) -> Column:
    for entity, text in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(text))
    return c


def squish(c: Column) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def cell_text(c: Column) -> Column:
    """Visible text of an HTML table cell."""
    return squish(decode_entities(strip_tags(c)))


def first_match(c: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; NULL when there is none."""
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def all_matches(c: Column, pattern: str) -> Column:
    """Group 1 of every match of ``pattern``, in order."""
    return F.regexp_extract_all(c, F.lit(pattern), 1)
