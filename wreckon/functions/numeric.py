"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_grouped_number(text: Column) -> Column:
    """Whole number from text with thousands commas (``'1,098,785'``); NULL when not a number."""
    return F.regexp_replace(text, ",", "").try_cast("bigint")


def round_significant(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` significant digits, half to even; 0 stays 0 and NULL stays NULL."""
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    up = F.pow(F.lit(10.0), scale)
    down = F.pow(F.lit(10.0), -scale)
    return (
        F.when(x == 0, F.lit(0.0))
        .when(scale >= 0, F.rint(x * up) / up)
        .otherwise(F.rint(x / down) * down)
    )


def safe_log10(x: Column) -> Column:
    """Base-10 logarithm; NULL for zero or negative input."""
    return F.when(x > 0, F.log10(x.cast("double")))
