"""Display labels built with Spark's own formatting functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(x: Column) -> Column:
    """Whole number with comma thousands separators, rounded half to even ('1,234')."""
    return F.when(x.isNotNull(), F.format_number(x.cast("double"), 0))


def percent_label(key: Column, share: Column) -> Column:
    """``'<key> (<share x 100, two decimals>%)'``, for example ``'2 (60.00%)'``."""
    pct = F.format_number(F.bround(share * 100, 2), 2)
    return F.when(share.isNotNull(), F.concat(key.cast("string"), F.lit(" ("), pct, F.lit("%)")))
