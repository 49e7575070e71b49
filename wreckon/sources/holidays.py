"""Holiday date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holiday_calendar(holiday_dates: DataFrame, date_col: str = "holiday_date") -> DataFrame:
    """One row per distinct ``(state, holiday_date)``: repeated rows and a date listed
    under two names collapse; ``(observed)`` dates are kept as given."""
    return (
        holiday_dates.select("state", F.to_date(date_col).alias("holiday_date"))
        .where(F.col("state").isNotNull() & F.col("holiday_date").isNotNull())
        .distinct()
    )
