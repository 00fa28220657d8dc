"""Racial and ethnic composition: trends, shares, diversity and leaders.

The seven race groups are the single-race cells of table P1 plus two or
more races; Hispanic origin comes from table P2 and adults from P3 and P4.
Group columns are summed per area first; shares and indices are computed
from the sums, so the expensive part of every query is one partial
aggregate over the pruned scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import diversity_index, pct_change, ratio, sum_all
from popstats.layouts import (
    ADULT_MULTIRACE_CELLS,
    ADULT_SINGLE_RACE_CELLS,
    HISPANIC_ADULTS_CELL,
    LEVEL_METRO,
    LEVEL_METRO_STATE_PART,
    LEVEL_TRACT,
    LEVEL_VOTING_DISTRICT,
    NON_HISPANIC_ADULT_CELLS,
    NON_HISPANIC_RACE_CELLS,
    RACE_GROUPS,
)
from popstats.operators.lookups import with_county_names
from popstats.operators.periods import with_pct_changes, with_prior
from popstats.operators.ranking import top_k, top_k_per_group
from popstats.operators.records import counties, level_records, states
from popstats.sources.tables import AREA_COUNTS, COUNTY_NAMES, on_tables

GROUP_NAMES = [name for name, _ in RACE_GROUPS]
GROUP_CELLS = [cell for _, cell in RACE_GROUPS]


def _sums(cells: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in dict.fromkeys(cells)]


def _unpivot(df: DataFrame, keys: list[str], items: list[tuple[str, Column, Column]], names: tuple[str, ...]) -> DataFrame:
    """Turn several (label, value, extra) column pairs into rows via one ``explode``."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(label).alias(names[0]), a.alias(names[1]), b.alias(names[2])) for label, a, b in items])
    )
    return df.select(*keys, rows.alias("_u")).select(*keys, "_u.*")


def state_race_trend(area: DataFrame) -> DataFrame:
    """Population and the seven race groups per state and census, with percentage change."""
    recs = states(area, ["POP100", *GROUP_CELLS])
    sums = recs.groupBy("STUSAB", "YEAR").agg(
        F.sum("POP100").alias("pop100"), *[F.sum(c).alias(n) for n, c in RACE_GROUPS]
    )
    measures = ["pop100", *GROUP_NAMES]
    changed = with_pct_changes(sums, ["STUSAB"], "YEAR", {m: f"{m}_pct_change" for m in measures})
    return changed.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        *measures,
        *[f"{m}_pct_change" for m in measures],
    )


def county_diversity_top10(area: DataFrame, county_names: DataFrame, k: int = 10) -> DataFrame:
    """Ten most racially diverse counties per census year (Gini-Simpson index), with names."""
    recs = counties(area, ["STATE", "COUNTY", "P0010001", *GROUP_CELLS])
    scored = recs.select(
        "YEAR", "STUSAB", "STATE", "COUNTY", diversity_index(GROUP_CELLS, "P0010001").alias("diversity_index")
    ).where(F.col("diversity_index").isNotNull())
    best = top_k_per_group(
        scored, k, ["YEAR"], [F.col("diversity_index").desc(), F.col("STATE").asc(), F.col("COUNTY").asc()]
    )
    named = with_county_names(best, county_names, "STATE", "COUNTY")
    return named.select(
        F.col("YEAR").alias("year"),
        F.col("rank").cast("int"),
        F.col("STUSAB").alias("stusab"),
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        "state_name",
        "county_name",
        "diversity_index",
    )


def metro_race_distribution(area: DataFrame) -> DataFrame:
    """Mean racial shares of metro/micro areas and their state parts per level, MEMI and year."""
    recs = level_records(area, (LEVEL_METRO, LEVEL_METRO_STATE_PART), ["MEMI", "P0010001", *GROUP_CELLS])
    agg = recs.groupBy("SUMLEV", "MEMI", "YEAR").agg(
        *[F.avg(ratio(c, "P0010001")).alias(f"avg_{n}_share") for n, c in RACE_GROUPS],
        F.count(F.when(F.col("P0010001") > 0, F.lit(1))).alias("areas"),
    )
    return agg.select(
        F.col("SUMLEV").alias("sumlev"),
        F.col("MEMI").alias("memi"),
        F.col("YEAR").alias("year"),
        *[f"avg_{n}_share" for n in GROUP_NAMES],
        "areas",
    )


def adult_minor_race(area: DataFrame) -> DataFrame:
    """Race group counts and shares among adults and minors per state and census."""
    cells = ["P0010001", "P0030001", *GROUP_CELLS, *ADULT_SINGLE_RACE_CELLS, *ADULT_MULTIRACE_CELLS]
    sums = states(area, cells).groupBy("STUSAB", "YEAR").agg(*_sums(cells))
    adult_cols = [F.col(c) for c in ADULT_SINGLE_RACE_CELLS] + [sum_all(list(ADULT_MULTIRACE_CELLS))]
    items = []
    for (name, all_cell), adult in zip(RACE_GROUPS, adult_cols):
        items.append((f"adult|{name}", adult, F.col("P0030001")))
        items.append((f"minor|{name}", F.col(all_cell) - adult, F.col("P0010001") - F.col("P0030001")))
    rows = _unpivot(sums, ["STUSAB", "YEAR"], items, ("label", "population", "total"))
    parts = F.split(F.col("label"), r"\|")
    return rows.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        parts.getItem(0).alias("age_group"),
        parts.getItem(1).alias("race_group"),
        "population",
        ratio("population", "total").alias("share"),
    )


def race_share(area: DataFrame) -> DataFrame:
    """National count and share of each race group per census, for all ages and for adults."""
    cells = ["P0010001", "P0030001", *GROUP_CELLS, *ADULT_SINGLE_RACE_CELLS, *ADULT_MULTIRACE_CELLS]
    sums = counties(area, cells).groupBy("YEAR").agg(*_sums(cells))
    adult_cols = [F.col(c) for c in ADULT_SINGLE_RACE_CELLS] + [sum_all(list(ADULT_MULTIRACE_CELLS))]
    items = []
    for (name, all_cell), adult in zip(RACE_GROUPS, adult_cols):
        items.append((f"all|{name}", F.col(all_cell), F.col("P0010001")))
        items.append((f"adult|{name}", adult, F.col("P0030001")))
    rows = _unpivot(sums, ["YEAR"], items, ("label", "population", "total"))
    parts = F.split(F.col("label"), r"\|")
    return rows.select(
        F.col("YEAR").alias("year"),
        parts.getItem(0).alias("ages"),
        parts.getItem(1).alias("race_group"),
        "population",
        ratio("population", "total").alias("share"),
    )


def hispanic_by_race(area: DataFrame) -> DataFrame:
    """Hispanic population of each race group nationally, as a share of the group and of all Hispanics."""
    cells = ["P0020002", *GROUP_CELLS, *NON_HISPANIC_RACE_CELLS]
    sums = counties(area, cells).groupBy("YEAR").agg(*_sums(cells))
    items = [
        (name, F.col(all_cell), F.col(all_cell) - F.col(nh_cell))
        for (name, all_cell), nh_cell in zip(RACE_GROUPS, NON_HISPANIC_RACE_CELLS)
    ]
    rows = _unpivot(sums.withColumnRenamed("P0020002", "_hispanic"), ["YEAR", "_hispanic"], items,
                    ("race_group", "group_population", "hispanic_population"))
    return rows.select(
        F.col("YEAR").alias("year"),
        "race_group",
        "group_population",
        "hispanic_population",
        ratio("hispanic_population", "group_population").alias("share_of_group"),
        ratio("hispanic_population", "_hispanic").alias("share_of_hispanic"),
    )


def hispanic_share_trend(area: DataFrame) -> DataFrame:
    """Hispanic share of each state's county population per census and its change in points."""
    sums = counties(area, ["P0020002", "P0010001"]).groupBy("STUSAB", "YEAR").agg(
        F.sum("P0020002").alias("hispanic"), F.sum("P0010001").alias("population")
    )
    shares = sums.withColumn("hispanic_share_pct", ratio("hispanic", "population") * F.lit(100.0))
    with_prev = with_prior(shares, ["STUSAB"], "YEAR", "hispanic_share_pct", "_prev")
    return with_prev.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        "hispanic",
        "population",
        "hispanic_share_pct",
        (F.col("hispanic_share_pct") - F.col("_prev")).alias("change_points"),
    )


def multiracial_share(area: DataFrame) -> DataFrame:
    """Share of people of two or more races per state and for the nation ('US'), per census."""
    recs = counties(area, ["P0010009", "POP100"])
    rolled = (
        recs.rollup("YEAR", "STUSAB")
        .agg(
            F.sum("P0010009").alias("multiracial"),
            F.sum("POP100").alias("population"),
            F.grouping_id().alias("_gid"),
        )
        .where(F.col("_gid") < 2)
    )
    geo = F.when(F.col("_gid") == 1, F.lit("US")).otherwise(F.col("STUSAB"))
    return rolled.select(
        geo.alias("geo"),
        F.col("YEAR").alias("year"),
        "multiracial",
        "population",
        ratio("multiracial", "population").alias("share"),
    )


def voting_district_race(area: DataFrame) -> DataFrame:
    """Hispanic and non-Hispanic single-race adult shares of each voting district's population."""
    cells = ["POP100", HISPANIC_ADULTS_CELL, *[c for _, c in NON_HISPANIC_ADULT_CELLS]]
    recs = level_records(area, LEVEL_VOTING_DISTRICT, ["STATE", "COUNTY", "VTD", *cells])
    sums = recs.groupBy("STATE", "COUNTY", "VTD", "YEAR").agg(*_sums(cells))
    return sums.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("VTD").alias("vtd"),
        F.col("YEAR").alias("year"),
        F.col("POP100").alias("pop100"),
        ratio(HISPANIC_ADULTS_CELL, "POP100").alias("hispanic_adult_share"),
        *[ratio(c, "POP100").alias(f"{n}_adult_share") for n, c in NON_HISPANIC_ADULT_CELLS],
    )


def voting_age_population(area: DataFrame) -> DataFrame:
    """Voting-age population and the minority share of adults per voting district and census."""
    cells = ["POP100", "P0030001", "P0040005"]
    recs = level_records(area, LEVEL_VOTING_DISTRICT, ["STATE", "COUNTY", "VTD", *cells])
    sums = recs.groupBy("STATE", "COUNTY", "VTD", "YEAR").agg(*_sums(cells))
    return sums.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("VTD").alias("vtd"),
        F.col("YEAR").alias("year"),
        F.col("POP100").alias("pop100"),
        F.col("P0030001").alias("adults"),
        ratio("P0030001", "POP100").alias("adult_share"),
        ratio(F.col("P0030001") - F.col("P0040005"), "P0030001").alias("minority_adult_share"),
    )


def group_leaders(area: DataFrame) -> DataFrame:
    """Per race group and census, the state with the largest count and the one with the largest share."""
    cells = ["P0010001", *GROUP_CELLS]
    sums = counties(area, cells).groupBy("STUSAB", "YEAR").agg(*_sums(cells))
    items = []
    for name, cell in RACE_GROUPS:
        items.append((f"{name}|count", F.col(cell).cast("double"), F.lit(None).cast("double")))
        items.append((f"{name}|share", ratio(cell, "P0010001"), F.lit(None).cast("double")))
    rows = _unpivot(sums, ["STUSAB", "YEAR"], items, ("label", "value", "_unused")).where(
        F.col("value").isNotNull()
    )
    best = top_k_per_group(rows, 1, ["YEAR", "label"], [F.col("value").desc(), F.col("STUSAB").asc()])
    parts = F.split(F.col("label"), r"\|")
    return best.select(
        F.col("YEAR").alias("year"),
        parts.getItem(0).alias("race_group"),
        parts.getItem(1).alias("measure"),
        F.col("STUSAB").alias("stusab"),
        "value",
    )


def _county_sums(area: DataFrame, cells: list[str], where=None) -> DataFrame:
    recs = counties(area, ["STATE", "COUNTY", *cells], where)
    return recs.groupBy("STATE", "COUNTY", "YEAR").agg(*_sums(cells))


def majority_minority_counties(area: DataFrame) -> DataFrame:
    """Counties where non-Hispanic white people are less than half the population, per census."""
    sums = _county_sums(area, ["POP100", "P0020005"])
    share = ratio("P0020005", "POP100")
    return sums.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("YEAR").alias("year"),
        F.col("POP100").alias("pop100"),
        F.col("P0020005").alias("nh_white"),
        share.alias("nh_white_share"),
    ).where(F.col("nh_white_share") < 0.5)


def dominant_group_by_county(area: DataFrame) -> DataFrame:
    """The largest race group of each county per census, with its count and share.

    ``greatest`` over (count, -position, name) structs picks the largest
    count and, on a tie, the group listed first, in one expression.
    """
    sums = _county_sums(area, ["P0010001", *GROUP_CELLS])
    complete = sums.where(F.col("P0010001") > 0)
    for c in GROUP_CELLS:
        complete = complete.where(F.col(c).isNotNull())
    best = F.greatest(
        *[
            F.struct(F.col(c).alias("n"), F.lit(-i).alias("pos"), F.lit(name).alias("group"))
            for i, (name, c) in enumerate(RACE_GROUPS)
        ]
    )
    picked = complete.withColumn("_best", best)
    return picked.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("YEAR").alias("year"),
        F.col("_best.group").alias("dominant_group"),
        F.col("_best.n").alias("group_population"),
        ratio("_best.n", "P0010001").alias("group_share"),
    )


def state_diversity_index(area: DataFrame) -> DataFrame:
    """Racial diversity index of each state per census from its state record."""
    cells = ["P0010001", *GROUP_CELLS]
    sums = states(area, cells).groupBy("STUSAB", "YEAR").agg(*_sums(cells))
    return sums.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        diversity_index(GROUP_CELLS, "P0010001").alias("diversity_index"),
    )


def diversity_change_top10(area: DataFrame, k: int = 10) -> DataFrame:
    """Ten counties whose diversity index rose most from 2010 to 2020."""
    cells = ["P0010001", *GROUP_CELLS]
    sums = _county_sums(area, cells, F.col("YEAR").isin(2010, 2020))
    scored = sums.select("STATE", "COUNTY", "YEAR", diversity_index(GROUP_CELLS, "P0010001").alias("d"))
    wide = scored.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).agg(
        F.max(F.when(F.col("YEAR") == 2010, F.col("d"))).alias("diversity_2010"),
        F.max(F.when(F.col("YEAR") == 2020, F.col("d"))).alias("diversity_2020"),
    ).where(F.col("diversity_2010").isNotNull() & F.col("diversity_2020").isNotNull())
    changed = wide.withColumn("change", F.col("diversity_2020") - F.col("diversity_2010"))
    best = top_k(changed, k, [F.col("change").desc(), F.col("state").asc(), F.col("county").asc()])
    return best.select(F.col("rank").cast("int"), "state", "county", "diversity_2010", "diversity_2020", "change")


def minor_share_by_county(area: DataFrame) -> DataFrame:
    """Share of people under 18 in each county per census."""
    sums = _county_sums(area, ["P0010001", "P0030001"])
    minors = F.col("P0010001") - F.col("P0030001")
    return sums.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("YEAR").alias("year"),
        F.col("P0010001").alias("pop100"),
        F.col("P0030001").alias("adults"),
        minors.alias("minors"),
        ratio(minors, "P0010001").alias("minor_share"),
    )


state_race_trend_job = on_tables(state_race_trend, AREA_COUNTS)
county_diversity_top10_job = on_tables(county_diversity_top10, AREA_COUNTS, COUNTY_NAMES)
metro_race_distribution_job = on_tables(metro_race_distribution, AREA_COUNTS)
adult_minor_race_job = on_tables(adult_minor_race, AREA_COUNTS)
race_share_job = on_tables(race_share, AREA_COUNTS)
hispanic_by_race_job = on_tables(hispanic_by_race, AREA_COUNTS)
hispanic_share_trend_job = on_tables(hispanic_share_trend, AREA_COUNTS)
multiracial_share_job = on_tables(multiracial_share, AREA_COUNTS)
voting_district_race_job = on_tables(voting_district_race, AREA_COUNTS)
voting_age_population_job = on_tables(voting_age_population, AREA_COUNTS)
group_leaders_job = on_tables(group_leaders, AREA_COUNTS)
majority_minority_counties_job = on_tables(majority_minority_counties, AREA_COUNTS)
dominant_group_by_county_job = on_tables(dominant_group_by_county, AREA_COUNTS)
def tract_diversity_change(area: DataFrame, k: int = 3) -> DataFrame:
    """The k tracts of each county whose diversity index moved most from 2010 to 2020.

    Tracts are matched across the two censuses by their (STATE, COUNTY,
    TRACT) codes, so a tract must have a record with all three codes in both
    years; a renumbered tract is not matched. Group counts are summed per
    tract and year in one partial aggregate, the index is computed from the
    sums, and the per-county selection keeps only k rows per task before
    its shuffle, so a county with very many tracts costs no single task more
    than its share.
    """
    cells = ["P0010001", *GROUP_CELLS]
    recs = level_records(area, LEVEL_TRACT, ["STATE", "COUNTY", "TRACT", *cells], F.col("YEAR").isin(2010, 2020)).where(
        F.col("STATE").isNotNull() & F.col("COUNTY").isNotNull() & F.col("TRACT").isNotNull()
    )
    sums = recs.groupBy(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county"), F.col("TRACT").alias("tract")
    ).agg(*[F.sum(F.when(F.col("YEAR") == y, F.col(c))).alias(f"{c}_{y}") for y in (2010, 2020) for c in cells])

    def index(year: int) -> Column:
        return diversity_index([f"{c}_{year}" for c in GROUP_CELLS], f"P0010001_{year}")

    scored = sums.select("state", "county", "tract", index(2010).alias("diversity_2010"), index(2020).alias("diversity_2020"))
    changed = scored.where(F.col("diversity_2010").isNotNull() & F.col("diversity_2020").isNotNull()).withColumn(
        "change", F.col("diversity_2020") - F.col("diversity_2010")
    )
    best = top_k_per_group(changed, k, ["state", "county"], [F.abs(F.col("change")).desc(), F.col("tract").asc()])
    return best.select(
        "state", "county", F.col("rank").cast("int"), "tract", "diversity_2010", "diversity_2020", "change"
    )


def county_age_structure_change(area: DataFrame) -> DataFrame:
    """Change of each county's adult share from 2010 to 2020, beside its state's change.

    The adult share is adults (P0030001) over total population (P0010001).
    Counties are matched across censuses by (STATE, COUNTY) and need a
    share in both years. The state's shares come from all of its county
    records of each year, summed in a small aggregate that is joined back
    on the state code, so no state's counties are gathered in one task.
    """
    cells = ["P0010001", "P0030001"]
    recs = counties(area, ["STATE", "COUNTY", *cells], F.col("YEAR").isin(2010, 2020)).where(
        F.col("STATE").isNotNull() & F.col("COUNTY").isNotNull()
    )
    year_sums = [F.sum(F.when(F.col("YEAR") == y, F.col(c))).alias(f"{c}_{y}") for y in (2010, 2020) for c in cells]
    per_county = recs.groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).agg(*year_sums)
    per_state = per_county.groupBy(F.col("state").alias("s_state")).agg(
        *[F.sum(f"{c}_{y}").alias(f"s_{c}_{y}") for y in (2010, 2020) for c in cells]
    )

    def share(prefix: str, year: int) -> Column:
        return ratio(f"{prefix}P0030001_{year}", f"{prefix}P0010001_{year}")

    scored = per_county.select(
        "state", "county", share("", 2010).alias("adult_share_2010"), share("", 2020).alias("adult_share_2020")
    ).where(F.col("adult_share_2010").isNotNull() & F.col("adult_share_2020").isNotNull())
    states_scored = per_state.select("s_state", (share("s_", 2020) - share("s_", 2010)).alias("state_change"))
    joined = scored.join(states_scored, scored["state"] == states_scored["s_state"], "left")
    change = F.col("adult_share_2020") - F.col("adult_share_2010")
    return joined.select(
        "state",
        "county",
        "adult_share_2010",
        "adult_share_2020",
        change.alias("change"),
        "state_change",
        (change - F.col("state_change")).alias("change_vs_state"),
    )


state_diversity_index_job = on_tables(state_diversity_index, AREA_COUNTS)
diversity_change_top10_job = on_tables(diversity_change_top10, AREA_COUNTS)
minor_share_by_county_job = on_tables(minor_share_by_county, AREA_COUNTS)
tract_diversity_change_job = on_tables(tract_diversity_change, AREA_COUNTS)
county_age_structure_change_job = on_tables(county_age_structure_change, AREA_COUNTS)
