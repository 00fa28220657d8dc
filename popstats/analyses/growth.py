"""Population size and growth: nation, regions, states, counties, tracts and metros.

All county-based totals sum POP100 over distinct county records (level 050);
sums skip NULLs and a sum with no values is NULL. Per-year columns come from
conditional sums in one aggregate rather than a pivot, so no extra job is
run to discover the pivot values and the plan has one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.functions.formatting import percent_text, thousands
from popstats.functions.measures import exact_quotient, growth_rounded, pct_change, ratio, region_name
from popstats.layouts import LEVEL_METRO, LEVEL_TRACT, LEVEL_VOTING_DISTRICT, TERRITORY_STATE, YEARS
from popstats.operators.lookups import with_county_names, with_state_names
from popstats.operators.periods import with_prior
from popstats.operators.ranking import top_k_per_group, with_position
from popstats.operators.records import counties, level_records
from popstats.sources.tables import AREA_COUNTS, COUNTY_NAMES, STATE_CODES, on_tables


def _outside_territory() -> F.Column:
    return ~F.col("STATE").eqNullSafe(F.lit(TERRITORY_STATE))


def _year_sum(measure: str, year: int) -> F.Column:
    return F.sum(F.when(F.col("YEAR") == year, F.col(measure)))


def _present(year: int) -> F.Column:
    return F.max(F.when(F.col("YEAR") == year, F.lit(True)))


def county_totals(area: DataFrame, keys: list[str], measures: dict[str, str], where=None) -> DataFrame:
    """Sums of measures over distinct county records grouped by ``keys``."""
    recs = counties(area, [*keys, *measures.values()], where)
    return recs.groupBy(*keys).agg(*[F.sum(c).alias(out) for out, c in measures.items()])


def national_population(area: DataFrame) -> DataFrame:
    """Total county population per census year, the territory included."""
    totals = county_totals(area, ["YEAR"], {"total_population": "POP100"})
    return totals.select(F.col("YEAR").alias("year"), "total_population")


def national_growth(area: DataFrame) -> DataFrame:
    """National population of the three censuses without the territory, with growth per decade."""
    recs = counties(area, ["STATE", "POP100"], _outside_territory())
    wide = recs.agg(*[_year_sum("POP100", y).alias(f"population_{y}") for y in YEARS])
    return wide.select(
        "population_2000",
        "population_2010",
        "population_2020",
        growth_rounded("population_2010", "population_2000").alias("growth_2000_2010"),
        growth_rounded("population_2020", "population_2010").alias("growth_2010_2020"),
    )


def state_growth(area: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State populations built from counties for the three censuses, with growth per decade.

    Only states with county rows in all three censuses are listed.
    """
    recs = counties(area, ["STATE", "POP100"], _outside_territory())
    wide = (
        recs.groupBy(F.col("STATE").alias("state"))
        .agg(
            *[_year_sum("POP100", y).alias(f"population_{y}") for y in YEARS],
            *[_present(y).alias(f"in_{y}") for y in YEARS],
        )
        .where(F.col("in_2000") & F.col("in_2010") & F.col("in_2020"))
    )
    named = with_state_names(wide, state_codes, "state", "state_name")
    return named.select(
        "state",
        "state_name",
        "population_2000",
        "population_2010",
        "population_2020",
        growth_rounded("population_2010", "population_2000").alias("growth_2000_2010"),
        growth_rounded("population_2020", "population_2010").alias("growth_2010_2020"),
    )


def county_growth(area: DataFrame, county_names: DataFrame) -> DataFrame:
    """Named county populations of the three censuses, with growth per decade.

    Counties need a row in every census and an entry in the county lookup.
    """
    recs = counties(area, ["STATE", "COUNTY", "POP100"], _outside_territory())
    wide = (
        recs.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county"))
        .agg(
            *[_year_sum("POP100", y).alias(f"population_{y}") for y in YEARS],
            *[_present(y).alias(f"in_{y}") for y in YEARS],
        )
        .where(F.col("in_2000") & F.col("in_2010") & F.col("in_2020"))
    )
    named = with_county_names(wide, county_names, "state", "county", how="inner")
    return named.select(
        "state",
        "county",
        "state_name",
        "county_name",
        "population_2000",
        "population_2010",
        "population_2020",
        growth_rounded("population_2010", "population_2000").alias("growth_2000_2010"),
        growth_rounded("population_2020", "population_2010").alias("growth_2010_2020"),
    )


def _region_totals(area: DataFrame) -> DataFrame:
    totals = county_totals(
        area, ["YEAR", "REGION"], {"total_population": "POP100"}, F.col("REGION").isNotNull()
    )
    return totals.select(
        F.col("YEAR").alias("year"),
        F.col("REGION").alias("region"),
        region_name("REGION").alias("region_name"),
        "total_population",
    )


def region_population(area: DataFrame) -> DataFrame:
    """Population per census region and year, summed from county rows."""
    return _region_totals(area)


def region_growth(area: DataFrame) -> DataFrame:
    """Regional population with the prior census population and unrounded percentage growth."""
    totals = with_prior(_region_totals(area), ["region"], "year", "total_population", "prior_population")
    return totals.select(
        "year",
        "region",
        "region_name",
        "prior_population",
        "total_population",
        pct_change("total_population", "prior_population").alias("growth_pct"),
    )


def region_growth_report(area: DataFrame) -> DataFrame:
    """Regional growth as display text: '1,234,567', '12.35%', and 'na' where undefined."""
    totals = with_prior(_region_totals(area), ["region"], "year", "total_population", "prior_population")
    growth = F.round(
        exact_quotient((F.col("total_population") - F.col("prior_population")) * F.lit(100), "prior_population"),
        2,
    )
    return totals.select(
        "year",
        "region",
        "region_name",
        thousands("prior_population").alias("prior_population"),
        thousands("total_population").alias("total_population"),
        percent_text(growth).alias("percentage_growth"),
    )


def state_net_change(area: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per state and census: population, prior population, net change and percentage change."""
    totals = county_totals(
        area, ["STATE", "YEAR"], {"total_population": "POP100"}, F.col("STATE").isNotNull()
    ).select(F.col("STATE").alias("state"), F.col("YEAR").alias("year"), "total_population")
    w = Window.partitionBy("state").orderBy("year")
    with_prev = totals.withColumns(
        {
            "prior_population": F.lag("total_population").over(w),
            "_prior_year": F.lag("year").over(w),
        }
    )
    change = F.when(F.col("_prior_year").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.col("total_population") - F.col("prior_population")
    )
    out = with_prev.withColumn("population_change", change)
    named = with_state_names(out, state_codes, "state", "state_name")
    return named.select(
        "state",
        "state_name",
        "year",
        "prior_population",
        "total_population",
        "population_change",
        (ratio("population_change", "prior_population") * F.lit(100.0)).alias("pct_change"),
    )


def population_rollup(area: DataFrame) -> DataFrame:
    """Population and housing units rolled up county -> state -> region -> nation per census.

    Records are first summed per county (a small table), then rolled up, so
    the rollup's expanded rows are counted per county rather than per record.
    """
    recs = counties(area, ["REGION", "STATE", "COUNTY", "POP100", "HU100"])
    per_county = recs.groupBy("YEAR", "REGION", "STATE", "COUNTY").agg(
        F.sum("POP100").alias("population"), F.sum("HU100").alias("housing_units")
    )
    rolled = (
        per_county.rollup("YEAR", "REGION", "STATE", "COUNTY")
        .agg(
            F.sum("population").alias("population"),
            F.sum("housing_units").alias("housing_units"),
            F.count_distinct(F.struct("STATE", "COUNTY")).alias("counties"),
            F.grouping_id().alias("_gid"),
        )
        .where(F.col("_gid") < 8)
    )
    level = (
        F.when(F.col("_gid") == 0, "county")
        .when(F.col("_gid") == 1, "state")
        .when(F.col("_gid") == 3, "region")
        .otherwise("nation")
    )
    return rolled.select(
        F.col("YEAR").alias("year"),
        level.alias("geo_level"),
        F.col("REGION").alias("region"),
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        "population",
        "housing_units",
        "counties",
    )


def _county_year_wide(area: DataFrame, measure: str, years: tuple[int, ...]) -> DataFrame:
    recs = counties(area, ["STATE", "COUNTY", measure], F.col("YEAR").isin(*years))
    return recs.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).agg(
        *[_year_sum(measure, y).alias(f"v_{y}") for y in years]
    )


def county_growth_top10(area: DataFrame, k: int = 10) -> DataFrame:
    """Ten fastest-growing and ten fastest-shrinking counties from 2010 to 2020.

    Both lists come from one scan: each county appears once per direction and
    a per-direction top-k keeps k rows per partition before the shuffle.
    """
    wide = _county_year_wide(area, "POP100", (2010, 2020)).where(
        (F.col("v_2010") > 0) & F.col("v_2020").isNotNull()
    )
    base = wide.select(
        "state",
        "county",
        F.col("v_2010").alias("pop_2010"),
        F.col("v_2020").alias("pop_2020"),
        pct_change("v_2020", "v_2010").alias("growth_pct"),
    )
    both = base.withColumn("direction", F.explode(F.array(F.lit("growth"), F.lit("decline"))))
    signed = F.when(F.col("direction") == "growth", -F.col("growth_pct")).otherwise(F.col("growth_pct"))
    ranked = top_k_per_group(both, k, ["direction"], [signed.asc(), F.col("state").asc(), F.col("county").asc()])
    return ranked.select("direction", F.col("rank").cast("int"), "state", "county", "pop_2010", "pop_2020", "growth_pct")


def state_population_rank_change(area: DataFrame) -> DataFrame:
    """States ranked by county-based population per census, with the change of rank."""
    totals = county_totals(area, ["STATE", "YEAR"], {"population": "POP100"}).where(
        F.col("population").isNotNull()
    )
    ranked = with_position(totals, ["YEAR"], [F.col("population").desc(), F.col("STATE").asc()], "pop_rank")
    with_prev = with_prior(ranked, ["STATE"], "YEAR", "pop_rank", "_prev_rank")
    return with_prev.select(
        F.col("STATE").alias("state"),
        F.col("YEAR").alias("year"),
        "population",
        "pop_rank",
        (F.col("_prev_rank") - F.col("pop_rank")).cast("int").alias("rank_change"),
    )


def county_share_of_state(area: DataFrame) -> DataFrame:
    """Each county's share of its state's county population and its rank in the state."""
    per_county = county_totals(area, ["STATE", "COUNTY", "YEAR"], {"pop100": "POP100"})
    state_w = Window.partitionBy("STATE", "YEAR")
    with_state = per_county.withColumn("state_population", F.sum("pop100").over(state_w))
    ranked = with_position(
        with_state,
        ["STATE", "YEAR"],
        [F.col("pop100").desc_nulls_last(), F.col("COUNTY").asc()],
        "rank_in_state",
    )
    return ranked.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("YEAR").alias("year"),
        "pop100",
        "state_population",
        ratio("pop100", "state_population").alias("share"),
        "rank_in_state",
    )


def county_decline_by_state(area: DataFrame) -> DataFrame:
    """Per state and decade, the counties compared and those that lost population."""
    wide = _county_year_wide(area, "POP100", YEARS)
    periods = F.explode(
        F.array(
            F.struct(F.lit("2000-2010").alias("period"), F.col("v_2000").alias("a"), F.col("v_2010").alias("b")),
            F.struct(F.lit("2010-2020").alias("period"), F.col("v_2010").alias("a"), F.col("v_2020").alias("b")),
        )
    )
    pairs = wide.select("state", periods.alias("p")).select("state", "p.*").where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    return pairs.groupBy("state", "period").agg(
        F.count(F.lit(1)).alias("counties_compared"),
        F.count(F.when(F.col("b") < F.col("a"), F.lit(1))).alias("counties_declined"),
    )


def state_concentration_index(area: DataFrame) -> DataFrame:
    """Herfindahl index of each state's population over its counties, per census."""
    per_county = county_totals(area, ["STATE", "COUNTY", "YEAR"], {"pop": "POP100"}).where(
        F.col("pop").isNotNull()
    )
    # sum((p / T)^2) = sum(p^2) / T^2, so one aggregate suffices and no
    # state total has to be joined back to its counties.
    agg = per_county.groupBy("STATE", "YEAR").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("pop").alias("_total"),
        F.sum(F.col("pop").cast("double") * F.col("pop").cast("double")).alias("_sq"),
    )
    total = F.col("_total").cast("double")
    return agg.select(
        F.col("STATE").alias("state"),
        F.col("YEAR").alias("year"),
        "counties",
        F.try_divide(F.col("_sq"), total * total).alias("hhi"),
    )


def population_projection_2030(area: DataFrame) -> DataFrame:
    """2030 population of each county from a least-squares line through its census populations.

    The fit uses closed-form sums (n, sum x, sum y, sum xy, sum x^2) in one
    aggregate, with years centred on 2010 to keep the sums well conditioned.
    """
    per_year = county_totals(area, ["STATE", "COUNTY", "YEAR"], {"pop": "POP100"}).where(
        F.col("pop").isNotNull()
    )
    x = (F.col("YEAR") - F.lit(2010)).cast("double")
    y = F.col("pop").cast("double")
    fit = per_year.groupBy("STATE", "COUNTY").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    ).where(F.col("n") >= 2)
    n = F.col("n").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    with_slope = fit.withColumn("slope_per_year", slope)
    intercept = (F.col("sy") - F.col("slope_per_year") * F.col("sx")) / n
    at_2030 = intercept + F.col("slope_per_year") * F.lit(20.0)
    projected = F.round(at_2030.cast("decimal(38,6)"), 0).cast("bigint")
    return with_slope.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("n").cast("int").alias("years_used"),
        "slope_per_year",
        F.greatest(projected, F.lit(0).cast("bigint")).alias("projected_2030"),
    )


def tract_growth(area: DataFrame) -> DataFrame:
    """Population change of census tracts present in both 2010 and 2020."""
    recs = level_records(area, LEVEL_TRACT, ["STATE", "COUNTY", "TRACT", "POP100"], F.col("YEAR").isin(2010, 2020))
    wide = recs.groupBy(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county"), F.col("TRACT").alias("tract")
    ).agg(_year_sum("POP100", 2010).alias("pop_2010"), _year_sum("POP100", 2020).alias("pop_2020"))
    both = wide.where(F.col("pop_2010").isNotNull() & F.col("pop_2020").isNotNull())
    return both.select(
        "state",
        "county",
        "tract",
        "pop_2010",
        "pop_2020",
        (F.col("pop_2020") - F.col("pop_2010")).alias("change"),
        pct_change("pop_2020", "pop_2010").alias("growth_pct"),
    )


def cbsa_growth(area: DataFrame) -> DataFrame:
    """Population change of metro and micro areas from 2010 to 2020."""
    recs = level_records(area, LEVEL_METRO, ["CBSA", "MEMI", "POP100"], F.col("YEAR").isin(2010, 2020))
    wide = recs.groupBy(F.col("CBSA").alias("cbsa")).agg(
        _year_sum("POP100", 2010).alias("pop_2010"),
        _year_sum("POP100", 2020).alias("pop_2020"),
        F.coalesce(
            F.max(F.when(F.col("YEAR") == 2020, F.col("MEMI"))),
            F.max(F.when(F.col("YEAR") == 2010, F.col("MEMI"))),
        ).alias("memi"),
    )
    return wide.select(
        "cbsa",
        "memi",
        "pop_2010",
        "pop_2020",
        (F.col("pop_2020") - F.col("pop_2010")).alias("change"),
        pct_change("pop_2020", "pop_2010").alias("growth_pct"),
    )


def vtd_population_deviation(area: DataFrame) -> DataFrame:
    """Deviation of each voting district's population from its state's mean district, per census."""
    recs = level_records(area, LEVEL_VOTING_DISTRICT, ["STATE", "COUNTY", "VTD", "POP100"])
    districts = recs.groupBy("STATE", "COUNTY", "VTD", "YEAR").agg(F.sum("POP100").alias("pop100")).where(
        F.col("pop100").isNotNull()
    )
    # The state mean is a small aggregate joined back on (STATE, YEAR) rather
    # than a window over all of a state's districts in one task.
    means = districts.groupBy(F.col("STATE").alias("m_state"), F.col("YEAR").alias("m_year")).agg(
        F.avg(F.col("pop100").cast("double")).alias("state_mean")
    )
    cond = F.col("STATE").eqNullSafe(F.col("m_state")) & (F.col("YEAR") == F.col("m_year"))
    joined = districts.join(means, cond)
    return joined.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("VTD").alias("vtd"),
        F.col("YEAR").alias("year"),
        "pop100",
        "state_mean",
        (F.try_divide(F.col("pop100") - F.col("state_mean"), F.col("state_mean")) * F.lit(100.0)).alias(
            "deviation_pct"
        ),
    )


national_population_job = on_tables(national_population, AREA_COUNTS)
national_growth_job = on_tables(national_growth, AREA_COUNTS)
state_growth_job = on_tables(state_growth, AREA_COUNTS, STATE_CODES)
county_growth_job = on_tables(county_growth, AREA_COUNTS, COUNTY_NAMES)
region_population_job = on_tables(region_population, AREA_COUNTS)
region_growth_job = on_tables(region_growth, AREA_COUNTS)
region_growth_report_job = on_tables(region_growth_report, AREA_COUNTS)
state_net_change_job = on_tables(state_net_change, AREA_COUNTS, STATE_CODES)
population_rollup_job = on_tables(population_rollup, AREA_COUNTS)
county_growth_top10_job = on_tables(county_growth_top10, AREA_COUNTS)
state_population_rank_change_job = on_tables(state_population_rank_change, AREA_COUNTS)
county_share_of_state_job = on_tables(county_share_of_state, AREA_COUNTS)
county_decline_by_state_job = on_tables(county_decline_by_state, AREA_COUNTS)
state_concentration_index_job = on_tables(state_concentration_index, AREA_COUNTS)
population_projection_2030_job = on_tables(population_projection_2030, AREA_COUNTS)
tract_growth_job = on_tables(tract_growth, AREA_COUNTS)
cbsa_growth_job = on_tables(cbsa_growth, AREA_COUNTS)
vtd_population_deviation_job = on_tables(vtd_population_deviation, AREA_COUNTS)
