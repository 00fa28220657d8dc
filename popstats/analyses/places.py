"""Cities and congressional districts.

Places and districts have a table of their own, with the same record key and
count cells as the combined table. Incorporated places (cities, towns,
villages) have a class code beginning with 'C'; the others are areas named
for the census only, without a government.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.analyses.composition import COMPOSITION_CELLS, composition, exploded, sums_of
from popstats.functions.measures import diversity_index, percent, sum_all
from popstats.layouts import (
    ADULT_MULTIRACE_CELLS,
    ADULT_SINGLE_RACE_CELLS,
    LEVEL_CONGRESSIONAL_DISTRICT,
    LEVEL_PLACE,
    LEVEL_PLACE_IN_COUNTY,
    RACE_GROUPS,
)
from popstats.operators.lookups import with_area_names
from popstats.operators.periods import with_prior
from popstats.operators.ranking import first_per_group, top_k_per_group
from popstats.operators.records import level_records
from popstats.sources.tables import PLACE_DISTRICT_COUNTS, PLACE_NAMES, on_tables


def incorporated_places(places: DataFrame, cells: list[str]) -> DataFrame:
    """Cells of every incorporated place summed per (state, place, year)."""
    recs = level_records(places, LEVEL_PLACE, ["STATE", "PLACE", "PLACECC", *cells]).where(
        F.col("STATE").isNotNull() & F.col("PLACE").isNotNull() & F.col("PLACECC").startswith("C")
    )
    keys = [F.col(c).alias(c.lower()) for c in ("STATE", "PLACE", "YEAR")]
    return recs.groupBy(*keys).agg(*sums_of(cells))


def _with_place_names(facts: DataFrame, place_names: DataFrame) -> DataFrame:
    return with_area_names(facts, place_names, {"fips_state": "state", "fips_place": "place"}, "place_name")


def place_population(places: DataFrame, place_names: DataFrame) -> DataFrame:
    """Population of each incorporated place per census and its growth since the place's census before."""
    sums = incorporated_places(places, ["POP100"]).withColumnRenamed("POP100", "population")
    compared = with_prior(sums, ["state", "place"], "year", "population", "previous_population")
    change = F.col("population") - F.col("previous_population")
    return _with_place_names(compared, place_names).select(
        "state",
        "place",
        "year",
        "place_name",
        "population",
        "previous_population",
        change.alias("change"),
        percent(change, "previous_population").alias("growth_pct"),
    )


def city_diversity_top10(places: DataFrame, place_names: DataFrame, k: int = 10) -> DataFrame:
    """The k most racially diverse cities per census, among all residents and among adults."""
    groups = [cell for _, cell in RACE_GROUPS]
    sums = incorporated_places(
        places, ["P0010001", *groups, "P0030001", *ADULT_SINGLE_RACE_CELLS, *ADULT_MULTIRACE_CELLS]
    )
    adults = [*ADULT_SINGLE_RACE_CELLS, sum_all(list(ADULT_MULTIRACE_CELLS))]
    rows = [
        {"ages": F.lit("all"), "diversity_index": diversity_index(groups, "P0010001")},
        {"ages": F.lit("adult"), "diversity_index": diversity_index(adults, "P0030001")},
    ]
    scored = exploded(sums, ["state", "place", "year"], rows).where(F.col("diversity_index").isNotNull())
    order = [F.col("diversity_index").desc(), F.col("state").asc(), F.col("place").asc()]
    best = top_k_per_group(scored, k, ["year", "ages"], order)
    return _with_place_names(best, place_names).select(
        "year", "ages", F.col("rank").cast("int"), "state", "place", "place_name", "diversity_index"
    )


def congressional_district_race(places: DataFrame) -> DataFrame:
    """Race groups and their Hispanic members in each congressional district, for all ages and adults.

    Districts are drawn anew for every census, so years are not compared.
    """
    recs = level_records(places, LEVEL_CONGRESSIONAL_DISTRICT, ["STATE", "CD", *COMPOSITION_CELLS]).where(
        F.col("STATE").isNotNull() & F.col("CD").isNotNull()
    )
    keys = ["state", "cd", "year"]
    sums = recs.groupBy(*[F.col(k.upper()).alias(k) for k in keys]).agg(*sums_of(COMPOSITION_CELLS))
    return composition(sums, keys, ("all", "adult")).select(
        *keys, "ages", "race_group", "population", "share", "hispanic", "share_of_hispanic", "hispanic_share"
    )


def county_largest_place(places: DataFrame, place_names: DataFrame) -> DataFrame:
    """The most populous place in each county per census; everything comes from that place's one record.

    Only the people who live in the county count. Unincorporated places take
    part; ties go to the lower place code.
    """
    codes = ["STATE", "COUNTY", "PLACE"]
    placed = F.concat(*codes).isNotNull()
    recs = level_records(places, LEVEL_PLACE_IN_COUNTY, [*codes, "PLACECC", "POP100", "HU100", "AREALAND"], placed)
    order = [F.col("POP100").desc_nulls_last(), F.col("PLACE").asc(), F.col("LOGRECNO").asc()]
    largest = first_per_group(recs, ["STATE", "COUNTY", "YEAR"], order).select(
        *[F.col(c).alias(c.lower()) for c in ("STATE", "COUNTY", "YEAR", "PLACE")],
        F.col("PLACECC").alias("place_class"),
        F.col("POP100").alias("population"),
        F.col("HU100").alias("housing_units"),
        F.col("AREALAND").alias("land_area"),
    )
    return _with_place_names(largest, place_names).select(
        "state", "county", "year", "place", "place_name", "place_class", "population", "housing_units", "land_area"
    )


place_population_job = on_tables(place_population, PLACE_DISTRICT_COUNTS, PLACE_NAMES)
city_diversity_top10_job = on_tables(city_diversity_top10, PLACE_DISTRICT_COUNTS, PLACE_NAMES)
congressional_district_race_job = on_tables(congressional_district_race, PLACE_DISTRICT_COUNTS)
county_largest_place_job = on_tables(county_largest_place, PLACE_DISTRICT_COUNTS, PLACE_NAMES)
