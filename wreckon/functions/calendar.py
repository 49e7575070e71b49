"""Calendar columns derived from zoneless local wall-clock text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Category orders used for ordinals.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DAY_TYPES = ["Weekday", "Weekend", "Public Holiday"]


def parse_local_time(text: Column) -> Column:
    """The first 19 characters as a ``TIMESTAMP_NTZ`` if they form a real
    ``yyyy-MM-dd HH:mm:ss`` wall-clock time, else NULL.

    Built from its parts, so the result does not depend on the session time zone: a
    time inside a daylight-saving gap keeps its hour.
    """
    s = F.substring(text, 1, 19)

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    sec = part(18, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(s.rlike(TIME_PATTERN) & (sec < 60), ts)


def weekday_name(date: Column) -> Column:
    """English weekday name."""
    return F.date_format(date, "EEEE")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(date).isin(1, 7)


def day_type(is_holiday: Column, weekend: Column) -> Column:
    """A public holiday wins over a weekend; everything else is a weekday."""
    return (
        F.when(is_holiday, F.lit("Public Holiday"))
        .when(weekend, F.lit("Weekend"))
        .otherwise(F.lit("Weekday"))
    )


def level_ordinal(value: Column, levels: list[str]) -> Column:
    """1-based position of ``value`` in ``levels``; NULL when it is not a level."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), value), F.lit(0)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zoneless time to another, whatever the session time zone."""

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400 + of_day(end) - of_day(start)
