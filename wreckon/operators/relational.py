"""Grouping, reshaping, ranking and sharing operators over incident-shaped tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.config import ReportConfig


def in_period(df: DataFrame, cfg: ReportConfig, period: str) -> DataFrame:
    """Incidents of one period: a year, or all configured years."""
    years = cfg.years_of(period)
    return df.where(F.col("year").isin(years))


def slice_incidents(
    df: DataFrame, cfg: ReportConfig, period: str, county: str | None = None, severity: int | None = None
) -> DataFrame:
    """One state's incidents of a period, optionally of one county and one severity.

    All predicates are plain equality or ``IN`` filters, so they reach a year-partitioned
    table as partition filters and the Parquet reader as pushed filters.
    """
    out = in_period(df.where(F.col("state") == cfg.state), cfg, period)
    if county is not None:
        out = out.where(F.col("county") == county)
    if severity is not None:
        out = out.where(F.col("severity") == severity)
    return out


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    cfg: ReportConfig,
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key with one zero-filled column per year and measure, plus an
    all-years total column per measure.

    With a single measure the columns are named by the year (``'2016'``) and the total
    label; with several, ``'<year>_<measure>'``. Rows whose keys never occur in the
    years are absent. The fact side is aggregated once, with partial aggregation
    before the shuffle; the pivot turns per-(key, year) groups into columns.
    """
    aggs = aggs or {"n": F.count(F.lit(1))}
    years = list(cfg.years)
    scoped = df.where(F.col("year").isin(years))
    wide = scoped.groupBy(*keys).pivot("year", years).agg(*[c.alias(name) for name, c in aggs.items()])
    names = list(aggs)
    if len(names) == 1:
        cols = {(str(y), names[0]): str(y) for y in years}
    else:
        cols = {(str(y), m): f"{y}_{m}" for y in years for m in names}
    wide = wide.fillna(0, subset=list(cols.values()))
    for m in names:
        total = sum((F.col(cols[(str(y), m)]) for y in years), F.lit(0).cast("bigint"))
        tname = cfg.all_years_label if len(names) == 1 else f"{cfg.all_years_label}_{m}"
        wide = wide.withColumn(tname, total)
    return wide


def period_counts(
    df: DataFrame,
    keys: Sequence[str],
    cfg: ReportConfig,
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Dense ``keys x period`` measures: every key seen in the configured years gets a
    row for each year and for the all-years period, zero when it has no incident."""
    aggs = aggs or {"n": F.count(F.lit(1))}
    wide = pivot_years(df, keys, cfg, aggs)
    names = list(aggs)
    if len(names) == 1:
        return wide.unpivot(list(keys), cfg.periods, "period", names[0])
    period_structs = [
        F.struct(
            F.lit(p).alias("period"),
            *[F.col(f"{p}_{m}").alias(m) for m in names],
        )
        for p in cfg.periods
    ]
    return wide.select(*keys, F.explode(F.array(*period_structs)).alias("_p")).select(
        *keys, "_p.*"
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Grouped row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_within(measure: str, partition: Sequence[str]) -> Column:
    """A value over its group's total; NULL when the total is 0."""
    return F.try_divide(F.col(measure).cast("double"), F.sum(measure).over(Window.partitionBy(*partition)))


def dense_rank_desc(measure: str, partition: Sequence[str]) -> Column:
    """Dense rank by descending ``measure`` within ``partition``; a NULL measure has no rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return F.when(F.col(measure).isNotNull(), F.dense_rank().over(w)).cast("int")


def rate_per(n: Column, base: Column, scale: float = 1000.0) -> Column:
    """Incidents per ``scale`` people or vehicles, multiplying first; NULL for a NULL or
    zero base."""
    return F.try_divide(n * F.lit(scale), F.nullif(base.cast("double"), F.lit(0.0)))


def unpivot_flags(df: DataFrame, keys: Sequence[str], flags: Sequence[str], measure: str) -> DataFrame:
    """Rows of ``keys, feature, present, measure`` from one boolean column per feature."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("present")) for f in flags])
    )
    return df.select(*keys, measure, stacked.alias("_f")).select(*keys, "_f.feature", "_f.present", measure)
