"""Census tracts compared across redrawn boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.functions.measures import percent
from popstats.layouts import LEVEL_TRACT
from popstats.operators.components import linked_groups
from popstats.operators.records import level_records
from popstats.sources.tables import AREA_COUNTS, TRACT_RELATIONSHIP, on_tables


def tract_counts(area: DataFrame, year: int) -> DataFrame:
    """Population and housing units of each tract of one census, by its 11-digit code."""
    recs = level_records(area, LEVEL_TRACT, ["STATE", "COUNTY", "TRACT", "POP100", "HU100"], F.col("YEAR") == year)
    return (
        recs.select(F.concat("STATE", "COUNTY", "TRACT").alias("tract"), "POP100", "HU100")
        .where(F.col("tract").isNotNull())
        .groupBy("tract")
        .agg(F.sum("POP100").alias(f"pop_{year}"), F.sum("HU100").alias(f"housing_{year}"))
    )


def land_shares(relationship: DataFrame) -> DataFrame:
    """The share of each 2010 tract's land that lies in each 2020 tract; equal shares where no part has land."""
    parts = relationship.select(
        F.col("GEOID_TRACT_10").alias("tract_2010"),
        F.col("GEOID_TRACT_20").alias("tract_2020"),
        F.col("AREALAND_PART").alias("land"),
    ).distinct()
    of_tract = Window.partitionBy("tract_2010")
    total = F.sum("land").over(of_tract)
    share = F.when(total > 0, F.coalesce("land", F.lit(0)) / total).otherwise(1 / F.count(F.lit(1)).over(of_tract))
    return parts.select("tract_2010", "tract_2020", share.alias("share"))


def tract_change_2020_boundaries(area: DataFrame, relationship: DataFrame) -> DataFrame:
    """Population and housing change of tracts from 2010 to 2020, the 2010 counts restated on 2020 boundaries.

    A 2010 tract's people and housing are spread by land area, and its shares
    add up to one, so none are created or lost.
    """
    before, after = tract_counts(area, 2010), tract_counts(area, 2020)
    restated = (
        land_shares(relationship)
        .join(before.withColumnRenamed("tract", "tract_2010"), "tract_2010")
        .groupBy(F.col("tract_2020").alias("tract"))
        .agg(*[F.sum(F.col(c) * F.col("share")).alias(c) for c in ("pop_2010", "housing_2010")])
    )
    pop_change = F.col("pop_2020") - F.col("pop_2010")
    return after.join(restated, "tract", "left").select(
        "tract",
        "pop_2010",
        "pop_2020",
        pop_change.alias("pop_change"),
        percent(pop_change, "pop_2010").alias("pop_growth_pct"),
        "housing_2010",
        "housing_2020",
        (F.col("housing_2020") - F.col("housing_2010")).alias("housing_change"),
    )


def tract_comparable_groups(area: DataFrame, relationship: DataFrame) -> DataFrame:
    """The smallest groups of tracts that cover the same ground in 2010 and 2020, with the counts of both years.

    Tracts were split, merged and renumbered, so a code may name other ground
    in each census. Tracts that share land belong together, and so do those
    linked through others; nothing is estimated, unlike counts spread by area.
    """
    overlaps = relationship.select(
        F.concat(F.lit("2010:"), "GEOID_TRACT_10").alias("before"), F.concat(F.lit("2020:"), "GEOID_TRACT_20").alias("after")
    )
    members = linked_groups(overlaps, "before", "after").select(
        "group", F.substring("member", 1, 4).alias("census"), F.substring("member", 6, 100).alias("tract")
    )
    before, after = (
        members.where(F.col("census") == str(year))
        .join(tract_counts(area, year), "tract", "left")
        .groupBy("group")
        .agg(
            F.array_sort(F.collect_list("tract")).alias(f"tracts_{year}"),
            *[F.sum(f"{count}_{year}").alias(f"{count}_{year}") for count in ("pop", "housing")],
        )
        for year in (2010, 2020)
    )
    pop_change = F.col("pop_2020") - F.col("pop_2010")
    return before.join(after, "group").select(
        F.col("tracts_2020")[0].alias("group_id"),
        "tracts_2010",
        "tracts_2020",
        "pop_2010",
        "pop_2020",
        pop_change.alias("pop_change"),
        percent(pop_change, "pop_2010").alias("pop_growth_pct"),
        "housing_2010",
        "housing_2020",
    )


tract_change_2020_boundaries_job = on_tables(tract_change_2020_boundaries, AREA_COUNTS, TRACT_RELATIONSHIP)
tract_comparable_groups_job = on_tables(tract_comparable_groups, AREA_COUNTS, TRACT_RELATIONSHIP)
