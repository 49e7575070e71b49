"""Residents and registered vehicles per county: the denominators of every rate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.numeric import parse_grouped_number, round_significant
from wreckon.sources.tables import Tables

log = logging.getLogger(__name__)

VEHICLE_MEASURES = ["autos", "trucks", "trlrs", "misc", "total"]
NON_COUNTY_ROWS = ["OUT OF STATE"]

# Age bands over the census age groups (1 = 0-4 years ... 18 = 85+); group 0 is the total.
AGE_BANDS = [("Children", 1, 4), ("Young Adults", 5, 9), ("Middle Age", 10, 13), ("Elderly", 14, 18)]


def _vehicle_pairs(vehicle_counts: DataFrame, population: DataFrame) -> DataFrame:
    """Sheet rows (by ``row_no``) paired with the state's sorted population names."""
    sheet = vehicle_counts.where(~F.col("counties").isin(NON_COUNTY_ROWS)).dropDuplicates(["state", "row_no"])
    sheet = sheet.withColumn("_pos", F.row_number().over(Window.partitionBy("state").orderBy("row_no")))
    names = population.select("state", F.col("ctyname").alias("county")).where(F.col("county").isNotNull()).distinct()
    names = names.withColumn("_pos", F.row_number().over(Window.partitionBy("state").orderBy("county")))
    pairs = sheet.join(names, ["state", "_pos"], "full")
    distance = F.levenshtein(F.upper("counties"), F.upper("county"))
    return pairs.withColumn(
        "_problem",
        F.when(F.col("counties").isNull(), F.lit("population name without a sheet row"))
        .when(F.col("county").isNull(), F.lit("sheet row without a population name"))
        .when(distance > 1, F.concat(F.lit("names too far apart: "), F.col("counties"), F.lit(" / "), F.col("county"))),
    )


def vehicle_pairing_failures(vehicle_counts: DataFrame, population: DataFrame) -> DataFrame:
    """``state, problem``: why a state's sheet cannot be paired with its county names."""
    pairs = _vehicle_pairs(vehicle_counts, population)
    return pairs.where(F.col("_problem").isNotNull()).groupBy("state").agg(
        F.min("_problem").alias("problem"), F.count(F.lit(1)).alias("bad_pairs")
    )


def vehicle_counts_clean(vehicle_counts: DataFrame, population: DataFrame) -> DataFrame:
    """Numeric vehicle counts per ``(state, county)``.

    The typed sheet's names are replaced, row by row in file order, with the state's
    sorted population names; this repairs case and one-letter typos. A state whose
    rows and names differ in number, or whose paired names are more than one edit
    apart, is left out entirely (see :func:`vehicle_pairing_failures`).
    """
    pairs = _vehicle_pairs(vehicle_counts, population)
    bad = pairs.where(F.col("_problem").isNotNull()).select("state").distinct()
    good = pairs.join(bad, "state", "left_anti")
    return good.select(
        "state", "county", *[parse_grouped_number(F.col(m)).alias(m) for m in VEHICLE_MEASURES]
    )


def county_population_totals(population: DataFrame) -> DataFrame:
    """Per ``(state, county)``: half the sum of all rows (total row plus bands) and the total row."""
    return population.groupBy("state", F.col("ctyname").alias("county")).agg(
        (F.sum("tot_pop") / F.lit(2.0)).alias("pop_half_sum"),
        F.max(F.when(F.col("agegrp") == 0, F.col("tot_pop"))).alias("pop_total"),
    )


def county_demographics(population: DataFrame, vehicles_clean: DataFrame, state: str = DEFAULT.state) -> DataFrame:
    """Population, elderly (groups 14-18), children (groups 1-3) and vehicles per county,
    with their fractions of the population at two significant digits."""
    pop = population.where(F.col("state") == state)
    agg = pop.groupBy(F.col("ctyname").alias("county")).agg(
        F.max((F.col("agegrp") == 0).cast("int")).alias("_has_total"),
        F.max(F.when(F.col("agegrp") == 0, F.col("tot_pop"))).alias("population"),
        F.sum(F.when(F.col("agegrp").between(14, 18), F.col("tot_pop"))).alias("elderly"),
        F.sum(F.when(F.col("agegrp").between(1, 3), F.col("tot_pop"))).alias("children"),
    ).where(F.col("_has_total") == 1)
    veh = vehicles_clean.where(F.col("state") == state).select("county", F.col("total").alias("vehicles"))
    out = agg.join(veh, "county", "left")

    def frac(c: str):
        return round_significant(F.try_divide(F.col(c).cast("double"), F.col("population").cast("double")))

    return out.select(
        "county",
        F.col("population").cast("bigint").alias("population"),
        F.col("elderly").cast("bigint").alias("elderly"),
        F.col("children").cast("bigint").alias("children"),
        F.col("vehicles").cast("bigint").alias("vehicles"),
        frac("elderly").alias("pct_elderly"),
        frac("children").alias("pct_children"),
        frac("vehicles").alias("pct_vehicles"),
    )


def age_band_population(population: DataFrame, state: str = DEFAULT.state) -> DataFrame:
    """Residents per county in four age bands (group 0, the total, is in none)."""
    band = F.lit(None).cast("string")
    ordinal = F.lit(None).cast("int")
    for i, (name, lo, hi) in reversed(list(enumerate(AGE_BANDS, start=1))):
        inside = F.col("agegrp").between(lo, hi)
        band = F.when(inside, F.lit(name)).otherwise(band)
        ordinal = F.when(inside, F.lit(i)).otherwise(ordinal)
    return (
        population.where(F.col("state") == state)
        .select(F.col("ctyname").alias("county"), band.alias("age_band"), ordinal.alias("ordinal"), "tot_pop")
        .where(F.col("age_band").isNotNull())
        .groupBy("county", "age_band", "ordinal")
        .agg(F.sum("tot_pop").cast("bigint").alias("population"))
    )


def gender_population(population: DataFrame, state: str = DEFAULT.state) -> DataFrame:
    """Male and female residents per county, from the total (group 0) row."""
    total = population.where((F.col("state") == state) & (F.col("agegrp") == 0))
    per = total.groupBy(F.col("ctyname").alias("county")).agg(
        F.max("tot_male").alias("Male"), F.max("tot_female").alias("Female")
    )
    return per.unpivot(["county"], ["Male", "Female"], "gender", "population").select(
        "county", "gender", F.col("population").cast("bigint").alias("population")
    )


def period_fanout(rates: DataFrame) -> DataFrame:
    """``county, f``: how many rate rows each county carries (one per period)."""
    return rates.groupBy("county").agg(F.count(F.lit(1)).alias("f"))


def age_band_population_literal(population: DataFrame, rates: DataFrame, state: str = DEFAULT.state) -> DataFrame:
    """Age-band residents multiplied by the county's number of period rows (1 without any):
    the legacy figure of a population joined to every period row of its county."""
    fan = period_fanout(rates)
    bands = age_band_population(population, state)
    return bands.join(fan, "county", "left").select(
        "county", "age_band", "ordinal",
        (F.col("population") * F.coalesce(F.col("f"), F.lit(1))).cast("bigint").alias("population"),
    )


def gender_population_literal(population: DataFrame, rates: DataFrame, state: str = DEFAULT.state) -> DataFrame:
    """Male and female sums over all of a county's rows, total row included, times the
    county's number of period rows (1 without any)."""
    per = population.where(F.col("state") == state).groupBy(F.col("ctyname").alias("county")).agg(
        F.sum("tot_male").alias("Male"), F.sum("tot_female").alias("Female")
    )
    fan = period_fanout(rates)
    long = per.unpivot(["county"], ["Male", "Female"], "gender", "population")
    return long.join(fan, "county", "left").select(
        "county", "gender",
        (F.col("population") * F.coalesce(F.col("f"), F.lit(1))).cast("bigint").alias("population"),
    )


def vehicle_counts_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the vehicle sheet; states that cannot be paired are logged as errors."""
    t = Tables(spark, root)
    for row in vehicle_pairing_failures(t.vehicle_counts, t.county_population).collect():
        log.error("vehicle sheet of %s rejected (%d bad pairs): %s", row.state, row.bad_pairs, row.problem)
    return vehicle_counts_clean(t.vehicle_counts, t.county_population)


def county_population_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return county_population_totals(Tables(spark, root).county_population)


def county_demographics_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return county_demographics(t.county_population, vehicle_counts_clean(t.vehicle_counts, t.county_population), cfg.state)


def age_band_population_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return age_band_population(Tables(spark, root).county_population, cfg.state)


def gender_population_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gender_population(Tables(spark, root).county_population, cfg.state)
