"""County incident rates per resident and per vehicle, their ranks and the overview reports.

The incident table is aggregated once to ``(state, county, year)`` counts with partial
aggregation before the shuffle; everything after that works on counties x periods rows,
a few thousand at most, so the joins to the population and vehicle dimensions are
broadcasts and the rank windows run on that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.config import DEFAULT, ReportConfig
from wreckon.functions.labels import thousands
from wreckon.functions.numeric import safe_log10
from wreckon.operators.relational import dense_rank_desc, period_counts, pivot_years, rate_per
from wreckon.plans.demographics import vehicle_counts_clean
from wreckon.plans.prepare import report_incidents
from wreckon.sources.tables import Tables

RATE_COLUMNS = ["county", "period", "n", "population", "vehicles", "pop_rate", "veh_rate", "rank"]


def state_population_half_sum(population: DataFrame) -> DataFrame:
    """``state, county, population``: half the sum of all of a county's rows."""
    return population.groupBy("state", F.col("ctyname").alias("county")).agg(
        (F.sum("tot_pop") / F.lit(2.0)).alias("population")
    )


def county_rates_by_state(
    incidents: DataFrame,
    population: DataFrame,
    vehicles_clean: DataFrame,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Dense ``(state, county, period)`` counts with both rates and the resident-rate rank
    within each state and period. Counties are those with an incident in the years."""
    counts = period_counts(incidents, ["state", "county"], cfg)
    pop = state_population_half_sum(population)
    veh = vehicles_clean.select("state", "county", F.col("total").alias("vehicles"))
    joined = counts.join(pop, ["state", "county"], "left").join(veh, ["state", "county"], "left")
    rated = joined.select(
        "state", "county", "period",
        F.col("n").cast("bigint").alias("n"),
        F.col("population").cast("double").alias("population"),
        F.col("vehicles").cast("bigint").alias("vehicles"),
        rate_per(F.col("n"), F.col("population")).alias("pop_rate"),
        rate_per(F.col("n"), F.col("vehicles")).alias("veh_rate"),
    )
    return rated.withColumn("rank", dense_rank_desc("pop_rate", ["state", "period"]))


def county_rates(
    incidents: DataFrame,
    population: DataFrame,
    vehicles_clean: DataFrame,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """The flagship table for ``cfg.state``: county, period, n, population, vehicles,
    pop_rate, veh_rate, rank."""
    scoped = incidents.where(F.col("state") == cfg.state)
    pop = population.where(F.col("state") == cfg.state)
    veh = vehicles_clean.where(F.col("state") == cfg.state)
    return county_rates_by_state(scoped, pop, veh, cfg).select(*RATE_COLUMNS)


def county_ranking(rates: DataFrame, period: str) -> DataFrame:
    return rates.where(F.col("period") == period).select("county", "rank")


def county_distribution(rates: DataFrame, period: str) -> DataFrame:
    """Counties of one period ordered by resident rate (NULL last, then name)."""
    one = rates.where(F.col("period") == period)
    order = Window.partitionBy("period").orderBy(F.col("pop_rate").desc_nulls_last(), F.col("county"))
    return one.select(
        F.row_number().over(order).cast("int").alias("position"),
        "county", "n",
        safe_log10(F.col("n")).alias("log10_n"),
        "pop_rate", "veh_rate",
        (F.col("pop_rate") * 5000).alias("pop_rate_x5000"),
        (F.col("veh_rate") * 5000).alias("veh_rate_x5000"),
    )


def county_kpis(rates: DataFrame, period: str) -> DataFrame:
    """Scorecard labels: counts with thousands separators, rates rounded up, rank out
    of all counties of the table.

    The rates table is dense (every county has a row in every period), so the number of
    counties is the row count of the period, taken in the same pass with a window.
    """
    one = rates.where(F.col("period") == period)
    n_counties = F.count(F.lit(1)).over(Window.partitionBy("period"))

    def per_1000(c: str, unit: str):
        return F.when(
            F.col(c).isNotNull(), F.concat(F.ceil(F.col(c)).cast("string"), F.lit(f"/1,000 {unit}"))
        )

    return one.select(
        "county",
        thousands(F.col("n")).alias("n_label"),
        thousands(F.col("population")).alias("population_label"),
        thousands(F.col("vehicles")).alias("vehicles_label"),
        per_1000("pop_rate", "people").alias("pop_rate_label"),
        per_1000("veh_rate", "vehicles").alias("veh_rate_label"),
        F.when(
            F.col("rank").isNotNull(),
            F.concat(F.col("rank").cast("string"), F.lit("/"), n_counties.cast("string")),
        ).alias("rank_label"),
    )


def severe_rates_by_county(
    incidents: DataFrame, population: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Severe incidents (severity 3-4) per 1,000 residents per county and period, ranked."""
    scoped = incidents.where(F.col("state") == cfg.state)
    aggs = {
        "n": F.count(F.lit(1)),
        "severe_n": F.count(F.when(F.col("severity").isin(3, 4), F.lit(1))),
    }
    counts = period_counts(scoped, ["county"], cfg, aggs)
    pop = state_population_half_sum(population.where(F.col("state") == cfg.state)).drop("state")
    out = counts.join(pop, "county", "left").select(
        "county", "period",
        F.col("n").cast("bigint").alias("n"),
        F.col("severe_n").cast("bigint").alias("severe_n"),
        F.try_divide(F.col("severe_n").cast("double"), F.nullif(F.col("n"), F.lit(0))).alias("severe_share"),
        rate_per(F.col("severe_n"), F.col("population")).alias("severe_rate"),
    )
    return out.withColumn("severe_rank", dense_rank_desc("severe_rate", ["period"]))


VEHICLE_TYPES = {"autos": "autos", "trucks": "trucks", "trailers": "trlrs", "other": "misc"}


def county_vehicle_type_rates(
    incidents: DataFrame, vehicles_clean: DataFrame, cfg: ReportConfig = DEFAULT, period: str | None = None
) -> DataFrame:
    """Incidents per 1,000 registered vehicles of each type (autos, trucks, trailers,
    other) per county with incidents in the period: four rows per county, with a NULL
    count and rate where the sheet has none."""
    period = period or cfg.all_years_label
    scoped = incidents.where((F.col("state") == cfg.state) & F.col("year").isin(cfg.years_of(period)))
    counts = scoped.groupBy("county").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    veh = vehicles_clean.where(F.col("state") == cfg.state).select("county", *VEHICLE_TYPES.values()).unpivot(["county"], list(VEHICLE_TYPES.values()), "_col", "vehicles")
    types = F.array(*[F.struct(F.lit(k).alias("vehicle_type"), F.lit(v).alias("_col")) for k, v in VEHICLE_TYPES.items()])
    out = counts.select("county", "n", F.inline(types)).join(veh, ["county", "_col"], "left")
    return out.select(
        "county", "vehicle_type", "n",
        F.col("vehicles").cast("bigint").alias("vehicles"), rate_per(F.col("n"), F.col("vehicles")).alias("rate"),
    )


def county_year_pivot(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per county with a count column per year and the all-years total."""
    wide = pivot_years(incidents.where(F.col("state") == cfg.state), ["county"], cfg)
    return wide.select(
        "county",
        *[F.col(str(y)).cast("bigint").alias(f"n_{y}") for y in cfg.years],
        F.col(cfg.all_years_label).cast("bigint").alias("n_total"),
    )


def report_dimensions(incidents: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Selector values: the periods in order, then the counties with incidents by name."""
    scoped = incidents.where((F.col("state") == cfg.state) & F.col("year").isin(list(cfg.years)))
    counties = scoped.select("county").distinct()
    county_rows = counties.select(
        F.lit("county").alias("kind"),
        F.col("county").alias("value"),
        F.row_number().over(Window.partitionBy(F.lit("county")).orderBy("county")).cast("int").alias("position"),
    )
    periods = counties.sparkSession.createDataFrame(
        [("period", p, i) for i, p in enumerate(cfg.periods, start=1)], "kind string, value string, position int"
    )
    return periods.unionByName(county_rows)


def state_period_summary(
    incidents: DataFrame,
    raw_states: DataFrame,
    population: DataFrame,
    vehicles_clean: DataFrame,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Per state and period: incidents, counties with incidents, residents, vehicles and
    both rates. Every state of the feed gets all periods, zero when it has none."""
    per_county = period_counts(incidents, ["state", "county"], cfg)
    per_state = per_county.groupBy("state", "period").agg(
        F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, F.lit(1))).alias("counties")
    )
    periods = F.explode(F.array(*[F.lit(p) for p in cfg.periods])).alias("period")
    domain = raw_states.select("state").distinct().select("state", periods)
    pop = population.where(F.col("agegrp") == 0).groupBy("state").agg(F.sum("tot_pop").alias("population"))
    veh = vehicles_clean.groupBy("state").agg(F.sum("total").alias("vehicles"))
    out = domain.join(per_state, ["state", "period"], "left").join(pop, "state", "left").join(veh, "state", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "state", "period", n.alias("n"),
        F.coalesce(F.col("counties"), F.lit(0)).cast("bigint").alias("counties"),
        F.col("population").cast("bigint").alias("population"),
        F.col("vehicles").cast("bigint").alias("vehicles"),
        rate_per(n, F.col("population")).alias("pop_rate"),
        rate_per(n, F.col("vehicles")).alias("veh_rate"),
    )


# Jobs over the landed tables under ``root``.


def _rates_for(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    t = Tables(spark, root)
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return county_rates(report_incidents(t, cfg), t.county_population, vehicles, cfg)


def county_rates_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return _rates_for(spark, root, cfg)


def county_rates_all_states_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return county_rates_by_state(report_incidents(t, cfg, all_states=True), t.county_population, vehicles, cfg).select(
        "state", *RATE_COLUMNS
    )


def county_ranking_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, period: str | None = None) -> DataFrame:
    return county_ranking(_rates_for(spark, root, cfg), period or cfg.all_years_label)


def county_distribution_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, period: str | None = None) -> DataFrame:
    return county_distribution(_rates_for(spark, root, cfg), period or cfg.all_years_label)


def county_kpis_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, period: str | None = None) -> DataFrame:
    return county_kpis(_rates_for(spark, root, cfg), period or cfg.all_years_label)


def severe_rates_by_county_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return severe_rates_by_county(report_incidents(t, cfg), t.county_population, cfg)


def county_year_pivot_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return county_year_pivot(report_incidents(Tables(spark, root), cfg), cfg)


def county_vehicle_type_rates_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return county_vehicle_type_rates(report_incidents(t, cfg), vehicles, cfg)


def report_dimensions_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return report_dimensions(report_incidents(Tables(spark, root), cfg), cfg)


def state_period_summary_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    vehicles = vehicle_counts_clean(t.vehicle_counts, t.county_population)
    return state_period_summary(report_incidents(t, cfg, all_states=True), t.accidents_raw, t.county_population, vehicles, cfg)
