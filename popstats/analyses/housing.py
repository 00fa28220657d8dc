"""Housing units, occupancy and vacancy, group quarters and metro membership.

Housing cells (H001) and HU100 are not published for 2000; they stay NULL
there, so every rate of 2000 is NULL rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.functions.measures import decade, percent, ratio, round_half_up, sum_all
from popstats.layouts import GROUP_QUARTERS, LEVEL_BLOCK_GROUP, LEVEL_COUNTY, LEVEL_COUNTY_URBAN_RURAL, LEVEL_STATE
from popstats.operators.periods import with_prior
from popstats.operators.ranking import top_k, top_k_per_group
from popstats.operators.records import counties, distinct_records, level_records
from popstats.sources.tables import AREA_COUNTS, on_tables


def housing_occupancy(area: DataFrame) -> DataFrame:
    """Per record with a state: total, occupied and vacant shares, unit gap, decade and ratio."""
    recs = distinct_records(
        area.select("YEAR", "STUSAB", "LOGRECNO", "SUMLEV", "STATE", "H0010002", "H0010003", "HU100").where(
            F.col("STATE").isNotNull()
        )
    )
    total = F.col("H0010002") + F.col("H0010003")
    return recs.select(
        "YEAR",
        "STUSAB",
        "LOGRECNO",
        "SUMLEV",
        total.alias("total_housing"),
        percent("H0010002", total).alias("occupied_pct"),
        percent("H0010003", total).alias("vacant_pct"),
        (F.col("HU100") - total).alias("housing_diff"),
        decade("YEAR").alias("decade"),
        ratio("H0010002", "H0010003").alias("occupied_vacant_ratio"),
    )


def housing_trend(area: DataFrame) -> DataFrame:
    """Per state and decade: county population and change, mean occupied/vacant ratio and change,
    and the state record's housing values.

    County and state records are read in one scan and reduced in one
    aggregate with conditional sums, so no join is needed.
    """
    recs = level_records(
        area, (LEVEL_STATE, LEVEL_COUNTY), ["STATE", "POP100", "HU100", "H0010002", "H0010003"]
    ).where(F.col("STATE").isNotNull())
    is_county = F.col("SUMLEV") == LEVEL_COUNTY
    is_state = F.col("SUMLEV") == LEVEL_STATE
    per = recs.groupBy("STATE", decade("YEAR").alias("decade")).agg(
        F.max(F.when(is_county, F.lit(True))).alias("_has_county"),
        F.sum(F.when(is_county, F.col("POP100"))).alias("population"),
        F.avg(F.when(is_county, ratio("H0010002", "H0010003"))).alias("_m"),
        F.max(F.when(is_state, F.lit(True))).alias("_has_state"),
        F.sum(F.when(is_state, F.col("POP100"))).alias("_s_pop"),
        F.sum(F.when(is_state, F.col("HU100"))).alias("_s_hu"),
        F.sum(F.when(is_state, F.col("H0010002"))).alias("_s_occ"),
        F.sum(F.when(is_state, F.col("H0010003"))).alias("_s_vac"),
    ).where(F.col("_has_county"))
    w = Window.partitionBy("STATE").orderBy("decade")
    total = F.col("_s_occ") + F.col("_s_vac")
    return per.select(
        F.col("STATE").alias("state"),
        "decade",
        F.col("_s_pop").alias("pop100"),
        total.alias("total_housing_units"),
        percent("_s_occ", total).alias("housing_occupied_pct"),
        percent("_s_vac", total).alias("housing_vacant_pct"),
        (F.col("_s_hu") - total).alias("total_vs_calc_housing_diff"),
        "population",
        F.coalesce(F.col("population") - F.lag("population").over(w), F.lit(0).cast("bigint")).alias(
            "population_change"
        ),
        F.round(F.col("_m"), 2).alias("avg_housing_ratio"),
        F.coalesce(F.col("_m") - F.lag("_m").over(w), F.lit(0.0)).alias("housing_ratio_change"),
    )


def _state_and_nation(area: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Sums over county records per (STUSAB, YEAR) and for the nation as geo 'US'."""
    recs = counties(area, list(measures.values()))
    rolled = (
        recs.rollup("YEAR", "STUSAB")
        .agg(*[F.sum(c).alias(out) for out, c in measures.items()], F.grouping_id().alias("_gid"))
        .where(F.col("_gid") < 2)
    )
    geo = F.when(F.col("_gid") == 1, F.lit("US")).otherwise(F.col("STUSAB"))
    return rolled.select(geo.alias("geo"), F.col("YEAR").alias("year"), *measures.keys())


def housing_units_change(area: DataFrame) -> DataFrame:
    """Housing units per state and for the nation per census, with change from the previous census."""
    sums = _state_and_nation(area, {"housing_units": "HU100"})
    with_prev = with_prior(sums, ["geo"], "year", "housing_units", "_prev")
    return with_prev.select("geo", "year", "housing_units", (F.col("housing_units") - F.col("_prev")).alias("change"))


def persons_per_housing_unit(area: DataFrame) -> DataFrame:
    """Persons per housing unit per state and for the nation in each census."""
    sums = _state_and_nation(area, {"population": "POP100", "housing_units": "HU100"})
    return sums.select(
        "geo", "year", "population", "housing_units", ratio("population", "housing_units").alias("persons_per_unit")
    )


def county_housing_change_top10(area: DataFrame, k: int = 10) -> DataFrame:
    """Ten counties with the largest absolute change in housing units from 2010 to 2020."""
    recs = counties(area, ["STATE", "COUNTY", "HU100"], F.col("YEAR").isin(2010, 2020))
    wide = recs.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).agg(
        F.sum(F.when(F.col("YEAR") == 2010, F.col("HU100"))).alias("hu_2010"),
        F.sum(F.when(F.col("YEAR") == 2020, F.col("HU100"))).alias("hu_2020"),
    ).where(F.col("hu_2010").isNotNull() & F.col("hu_2020").isNotNull())
    changed = wide.withColumn("change", F.col("hu_2020") - F.col("hu_2010"))
    best = top_k(changed, k, [F.abs(F.col("change")).desc(), F.col("state").asc(), F.col("county").asc()])
    return best.select(F.col("rank").cast("int"), "state", "county", "hu_2010", "hu_2020", "change")


def urban_rural_population(area: DataFrame, level: str = LEVEL_COUNTY_URBAN_RURAL) -> DataFrame:
    """Urban and rural population per state and census from the urban/rural county parts."""
    recs = level_records(area, level, ["UR", "POP100"], F.col("UR").isNotNull())
    sums = recs.groupBy("STUSAB", "UR", "YEAR").agg(F.sum("POP100").alias("population"))
    return sums.select(
        F.col("STUSAB").alias("stusab"), F.col("UR").alias("ur"), F.col("YEAR").alias("year"), "population"
    )


def state_urbanization_change(area: DataFrame, level: str = LEVEL_COUNTY_URBAN_RURAL) -> DataFrame:
    """Urban share of each state's population per census and its change from the previous census.

    Urban and rural populations are summed from the urban ('U') and rural
    ('R') county parts. A side with no parts counts as 0. The share is NULL
    when no part of a side has a known population, and when both sides are 0.
    The previous census is the latest earlier one the state has. The window
    runs on one row per state and census, after the partial aggregate.
    """
    recs = level_records(area, level, ["UR", "POP100"], F.col("UR").isin("U", "R"))
    sums = recs.groupBy(F.col("STUSAB").alias("stusab"), F.col("YEAR").alias("year")).agg(
        F.sum(F.when(F.col("UR") == "U", F.col("POP100"))).alias("urban_population"),
        F.sum(F.when(F.col("UR") == "R", F.col("POP100"))).alias("rural_population"),
        F.bool_or(F.col("UR") == "U").alias("has_urban"),
        F.bool_or(F.col("UR") == "R").alias("has_rural"),
    )
    urban = F.when(F.col("has_urban"), F.col("urban_population")).otherwise(0)
    rural = F.when(F.col("has_rural"), F.col("rural_population")).otherwise(0)
    shared = sums.withColumn("urban_share", ratio(urban, urban + rural))
    with_prev = with_prior(shared, ["stusab"], "year", "urban_share", "prior_urban_share")
    return with_prev.select(
        "stusab",
        "year",
        "urban_population",
        "rural_population",
        "urban_share",
        "prior_urban_share",
        (F.col("urban_share") - F.col("prior_urban_share")).alias("share_change"),
    )


def urban_rural_vacancy(area: DataFrame, level: str = LEVEL_COUNTY_URBAN_RURAL) -> DataFrame:
    """Vacancy rate of housing in urban and rural parts per census."""
    recs = level_records(area, level, ["UR", "H0010001", "H0010003"], F.col("UR").isNotNull())
    sums = recs.groupBy("UR", "YEAR").agg(
        F.sum("H0010003").alias("vacant_units"), F.sum("H0010001").alias("total_units")
    )
    return sums.select(
        F.col("UR").alias("ur"),
        F.col("YEAR").alias("year"),
        "vacant_units",
        "total_units",
        ratio("vacant_units", "total_units").alias("vacancy_rate"),
    )


def metro_status_vacancy(area: DataFrame) -> DataFrame:
    """Housing vacancy of counties by metro ('1'), micro ('2') or outside ('9') status per census."""
    recs = counties(area, ["STATE", "COUNTY", "MEMI", "H0010001", "H0010003"], F.col("MEMI").isNotNull())
    sums = recs.groupBy("MEMI", "YEAR").agg(
        F.count_distinct(F.struct("STATE", "COUNTY")).alias("counties"),
        F.sum("H0010003").alias("vacant_units"),
        F.sum("H0010001").alias("total_units"),
    )
    return sums.select(
        F.col("MEMI").alias("memi"),
        F.col("YEAR").alias("year"),
        "counties",
        "vacant_units",
        "total_units",
        ratio("vacant_units", "total_units").alias("vacancy_rate"),
    )


def housing_vacancy_top10(area: DataFrame, k: int = 10) -> DataFrame:
    """Ten counties with the highest housing vacancy rate per census."""
    recs = counties(area, ["STATE", "COUNTY", "H0010001", "H0010003"])
    sums = recs.groupBy("STATE", "COUNTY", "YEAR").agg(
        F.sum("H0010003").alias("vacant"), F.sum("H0010001").alias("total")
    ).where((F.col("total") > 0) & F.col("vacant").isNotNull())
    rated = sums.withColumn("vacancy_rate", ratio("vacant", "total"))
    best = top_k_per_group(
        rated, k, ["YEAR"], [F.col("vacancy_rate").desc(), F.col("STATE").asc(), F.col("COUNTY").asc()]
    )
    return best.select(
        F.col("YEAR").alias("year"),
        F.col("rank").cast("int"),
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        "vacant",
        "total",
        "vacancy_rate",
    )


def urbanized_area_population(area: DataFrame) -> DataFrame:
    """Population, housing units and block groups of each urban area per census."""
    recs = level_records(area, LEVEL_BLOCK_GROUP, ["UA", "POP100", "HU100"], F.col("UA").isNotNull())
    sums = recs.groupBy("UA", "YEAR").agg(
        F.sum("POP100").alias("population"),
        F.sum("HU100").alias("housing_units"),
        F.count(F.lit(1)).alias("block_groups"),
    )
    return sums.select(F.col("UA").alias("ua"), F.col("YEAR").alias("year"), "population", "housing_units", "block_groups")


def group_quarters_share(area: DataFrame) -> DataFrame:
    """Group-quarters counts and their share of population per state, where published."""
    cells = [c for _, c in GROUP_QUARTERS]
    recs = counties(area, ["POP100", *cells])
    any_set = F.greatest(*[F.col(c).isNotNull() for c in cells])
    sums = recs.groupBy("STUSAB", "YEAR").agg(
        *[F.sum(c).alias(n) for n, c in GROUP_QUARTERS],
        F.sum("POP100").alias("population"),
        F.max(any_set).alias("_published"),
    ).where(F.col("_published"))
    return sums.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        *[n for n, _ in GROUP_QUARTERS],
        "population",
        *[ratio(n, "population").alias(f"{n}_share") for n, _ in GROUP_QUARTERS],
    )


def group_quarters_top10(area: DataFrame, year: int = 2020, k: int = 10) -> DataFrame:
    """Ten counties with the most people in the four group-quarters types in one census."""
    cells = [c for _, c in GROUP_QUARTERS]
    recs = counties(area, ["STATE", "COUNTY", "POP100", *cells], F.col("YEAR") == year)
    sums = recs.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).agg(
        *[F.sum(c).alias(c) for c in cells], F.sum("POP100").alias("pop")
    )
    gq = sums.withColumn("group_quarters", sum_all(cells)).where(F.col("group_quarters").isNotNull())
    best = top_k(gq, k, [F.col("group_quarters").desc(), F.col("state").asc(), F.col("county").asc()])
    return best.select(
        F.col("rank").cast("int"), "state", "county", "group_quarters", ratio("group_quarters", "pop").alias("share")
    )


def metro_population_share(area: DataFrame) -> DataFrame:
    """Population of counties inside a metro/micro or combined area against the rest, per census."""
    recs = counties(area, ["POP100", "CBSA", "CSA", "MEMI"])
    inside = F.col("CBSA").isNotNull() | F.col("CSA").isNotNull()
    sums = recs.groupBy("YEAR").agg(
        F.sum(F.when(inside, F.col("POP100"))).alias("_in"),
        F.sum(F.when(~inside, F.col("POP100"))).alias("_out"),
        F.max(F.col("MEMI").isNotNull()).alias("_published"),
    )
    published = F.col("_published")
    inside_pop = F.when(published, F.col("_in"))
    outside_pop = F.when(published, F.col("_out"))
    return sums.select(
        F.col("YEAR").alias("year"),
        inside_pop.alias("inside_population"),
        outside_pop.alias("outside_population"),
        ratio(inside_pop, inside_pop + outside_pop).alias("inside_share"),
    )


housing_occupancy_job = on_tables(housing_occupancy, AREA_COUNTS)
housing_trend_job = on_tables(housing_trend, AREA_COUNTS)
housing_units_change_job = on_tables(housing_units_change, AREA_COUNTS)
persons_per_housing_unit_job = on_tables(persons_per_housing_unit, AREA_COUNTS)
county_housing_change_top10_job = on_tables(county_housing_change_top10, AREA_COUNTS)
urban_rural_population_job = on_tables(urban_rural_population, AREA_COUNTS)
urban_rural_vacancy_job = on_tables(urban_rural_vacancy, AREA_COUNTS)
state_urbanization_change_job = on_tables(state_urbanization_change, AREA_COUNTS)
metro_status_vacancy_job = on_tables(metro_status_vacancy, AREA_COUNTS)
housing_vacancy_top10_job = on_tables(housing_vacancy_top10, AREA_COUNTS)
urbanized_area_population_job = on_tables(urbanized_area_population, AREA_COUNTS)
group_quarters_share_job = on_tables(group_quarters_share, AREA_COUNTS)
group_quarters_top10_job = on_tables(group_quarters_top10, AREA_COUNTS)
metro_population_share_job = on_tables(metro_population_share, AREA_COUNTS)
