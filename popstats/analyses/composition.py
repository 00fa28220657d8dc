"""Race groups and their Hispanic members by area and age.

Tables P1 and P3 count the race groups among everybody and among adults, P2
and P4 those of them who are not Hispanic. Hispanic members and minors are
therefore differences, taken from the sums of an area, never from its single
records: a cell missing in one record then costs only that record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import ratio, sum_all
from popstats.layouts import (
    ADULT_MULTIRACE_CELLS,
    ADULT_SINGLE_RACE_CELLS,
    HISPANIC_ADULTS_CELL,
    LEVEL_COUNTY,
    LEVEL_COUNTY_URBAN_RURAL,
    LEVEL_TRACT,
    NON_HISPANIC_ADULT_CELLS,
    NON_HISPANIC_RACE_CELLS,
    RACE_GROUPS,
)
from popstats.operators.lookups import with_area_names
from popstats.operators.ranking import top_k_per_group
from popstats.operators.records import counties, level_records
from popstats.sources.tables import AREA_COUNTS, COUNTY_NAMES, on_tables

ALL_CELLS = ["P0010001", "P0020002", *[c for _, c in RACE_GROUPS], *NON_HISPANIC_RACE_CELLS]
ADULT_CELLS = [
    "P0030001",
    HISPANIC_ADULTS_CELL,
    *ADULT_SINGLE_RACE_CELLS,
    *ADULT_MULTIRACE_CELLS,
    *[c for _, c in NON_HISPANIC_ADULT_CELLS],
]
COMPOSITION_CELLS = [*ALL_CELLS, *ADULT_CELLS]

# Minority groups whose spread is compared with that of non-Hispanic white people.
SEGREGATION_GROUPS = {"black": "P0020006", "asian": "P0020008", "hispanic": "P0020002"}
NON_HISPANIC_WHITE_CELL = "P0020005"


def sums_of(cells: Sequence[str]) -> list[Column]:
    """One sum per cell under the cell's own name; NULLs are skipped."""
    return [F.sum(c).alias(c) for c in cells]


def exploded(df: DataFrame, keys: Sequence[str], rows: list[dict[str, Column]]) -> DataFrame:
    """One output row per entry of ``rows`` for every input row, beside the keys."""
    entries = F.array(*[F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows])
    return df.select(*keys, F.explode(entries).alias("_row")).select(*keys, "_row.*")


def composition(sums: DataFrame, keys: Sequence[str], ages: Sequence[str] = ("all", "adult", "minor")) -> DataFrame:
    """Population and Hispanic members of each race group from an area's summed cells.

    Adds ``ages``, ``race_group``, ``population``, ``hispanic``, their shares
    ``share`` and ``share_of_hispanic``, and ``hispanic_share``, that of all
    Hispanics in the population. A missing cell makes what depends on it NULL.
    """
    everybody = [F.col(c) for _, c in RACE_GROUPS]
    hispanics = [F.col(c) - F.col(n) for (_, c), n in zip(RACE_GROUPS, NON_HISPANIC_RACE_CELLS)]
    adults = [F.col(c) for c in ADULT_SINGLE_RACE_CELLS] + [sum_all(list(ADULT_MULTIRACE_CELLS))]
    hispanic_adults = [F.col(c) - F.col(n) for c, (_, n) in zip(ADULT_SINGLE_RACE_CELLS, NON_HISPANIC_ADULT_CELLS)]
    hispanic_adults.append(F.col(HISPANIC_ADULTS_CELL) - sum_all(hispanic_adults))
    counts = {
        "all": [*everybody, *hispanics, F.col("P0010001"), F.col("P0020002")],
        "adult": [*adults, *hispanic_adults, F.col("P0030001"), F.col(HISPANIC_ADULTS_CELL)],
    }
    counts["minor"] = [whole - adult for whole, adult in zip(counts["all"], counts["adult"])]
    groups = len(RACE_GROUPS)
    rows = [
        {
            "ages": F.lit(age),
            "race_group": F.lit(name),
            "population": counts[age][i],
            "hispanic": counts[age][groups + i],
            "_total": counts[age][-2],
            "_hispanics": counts[age][-1],
        }
        for age in ages
        for i, (name, _) in enumerate(RACE_GROUPS)
    ]
    return exploded(sums, keys, rows).select(
        *keys,
        "ages",
        "race_group",
        "population",
        ratio("population", "_total").alias("share"),
        "hispanic",
        ratio("hispanic", "_hispanics").alias("share_of_hispanic"),
        ratio("_hispanics", "_total").alias("hispanic_share"),
    )


def race_composition_by_area(area: DataFrame) -> DataFrame:
    """Race groups and their Hispanic members by state, region, county, urban or rural part and metro status.

    One scan serves all five breakdowns: each record is counted in every area
    it belongs to and summed there before the shuffle.
    """
    codes = ["STATE", "REGION", "COUNTY", "MEMI", "UR"]
    recs = level_records(area, (LEVEL_COUNTY, LEVEL_COUNTY_URBAN_RURAL), [*codes, *COMPOSITION_CELLS])
    county, part = (F.col("SUMLEV") == level for level in (LEVEL_COUNTY, LEVEL_COUNTY_URBAN_RURAL))
    areas = {
        "state": F.when(county, F.col("STATE")),
        "region": F.when(county, F.col("REGION")),
        "county": F.when(county, F.concat("STATE", "COUNTY")),
        "metro_status": F.when(county, F.col("MEMI")),
        "urban_rural": F.when(part, F.col("UR")),
    }
    rows = [{"breakdown": F.lit(name), "area": code} for name, code in areas.items()]
    placed = exploded(recs, ["YEAR", *COMPOSITION_CELLS], rows).where(F.col("area").isNotNull())
    keys = ["breakdown", "area", "year"]
    sums = placed.withColumnRenamed("YEAR", "year").groupBy(*keys).agg(*sums_of(COMPOSITION_CELLS))
    return composition(sums, keys).drop("hispanic_share")


def county_group_leaders(area: DataFrame, county_names: DataFrame, k: int = 10) -> DataFrame:
    """The k leading counties of each race and Hispanic group per census, by count and by share."""
    cells = [*ALL_CELLS, "P0020003", *ADULT_CELLS]
    recs = counties(area, ["STATE", "COUNTY", *cells]).where(F.col("STATE").isNotNull() & F.col("COUNTY").isNotNull())
    sums = recs.groupBy("STATE", "COUNTY", "YEAR").agg(*sums_of(cells))
    adults = [F.col(c) for c in ADULT_SINGLE_RACE_CELLS] + [sum_all(list(ADULT_MULTIRACE_CELLS))]
    counted = [("all", name, F.col(cell), "P0010001") for name, cell in RACE_GROUPS]
    counted += [("adult", name, cell, "P0030001") for (name, _), cell in zip(RACE_GROUPS, adults)]
    counted += [
        ("all", "hispanic", F.col("P0020002"), "P0010001"),
        ("all", "non_hispanic", F.col("P0020003"), "P0010001"),
        ("adult", "hispanic", F.col(HISPANIC_ADULTS_CELL), "P0030001"),
        ("adult", "non_hispanic", F.col("P0030001") - F.col(HISPANIC_ADULTS_CELL), "P0030001"),
    ]
    rows = [
        {"ages": F.lit(ages), "group_name": F.lit(group), "measure": F.lit(measure), "value": value}
        for ages, group, count, total in counted
        for measure, value in (("count", count.cast("double")), ("share", ratio(count, total)))
    ]
    values = exploded(sums, ["STATE", "COUNTY", "YEAR"], rows).where(F.col("value").isNotNull())
    best = top_k_per_group(
        values,
        k,
        ["YEAR", "ages", "group_name", "measure"],
        [F.col("value").desc(), F.col("STATE").asc(), F.col("COUNTY").asc()],
    )
    named = with_area_names(best, county_names, {"fips_state": "STATE", "fips_county": "COUNTY"}, "county_name")
    return named.select(
        F.col("YEAR").alias("year"),
        "ages",
        "group_name",
        "measure",
        F.col("rank").cast("int"),
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        "county_name",
        "value",
    )


def metro_segregation(area: DataFrame) -> DataFrame:
    """Dissimilarity of minority groups and white residents over the tracts of each metro or micro area.

    The index is the share of either group that would have to move for both
    to be spread alike: 0 for the same spread, 1 when no tract is shared. The
    areas' totals are joined back to the tracts, so no area is gathered in
    one task.
    """
    cells = [NON_HISPANIC_WHITE_CELL, *SEGREGATION_GROUPS.values()]
    recs = level_records(area, LEVEL_TRACT, ["CBSA", *cells]).where(F.col("CBSA").isNotNull())
    named = recs.select(
        F.col("CBSA").alias("cbsa"),
        F.col("YEAR").alias("year"),
        F.col(NON_HISPANIC_WHITE_CELL).alias("white"),
        *SEGREGATION_GROUPS.values(),
    )
    rows = [{"minority": F.lit(name), "members": F.col(cell)} for name, cell in SEGREGATION_GROUPS.items()]
    tracts = exploded(named, ["cbsa", "year", "white"], rows).where(
        F.col("white").isNotNull() & F.col("members").isNotNull()
    )
    keys = ["cbsa", "year", "minority"]
    totals = tracts.groupBy(*keys).agg(
        F.sum("members").alias("minority_population"),
        F.sum("white").alias("white_population"),
        F.count(F.lit(1)).alias("tracts"),
    )
    apart = F.abs(ratio("members", "minority_population") - ratio("white", "white_population"))
    spread = tracts.join(totals, keys).groupBy(*keys, "minority_population", "white_population", "tracts")
    return spread.agg((F.sum(apart) / 2).alias("dissimilarity"))


race_composition_by_area_job = on_tables(race_composition_by_area, AREA_COUNTS)
county_group_leaders_job = on_tables(county_group_leaders, AREA_COUNTS, COUNTY_NAMES)
metro_segregation_job = on_tables(metro_segregation, AREA_COUNTS)
