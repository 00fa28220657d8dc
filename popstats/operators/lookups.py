"""Lookup tables and the joins that attach names to codes.

Joins are on codes, never on names, and names are added last, after the
facts have been aggregated down to one row per area.

No lookup is broadcast by a hint: the planner broadcasts it only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks the
real size at run time, and beyond that the join is a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import as_int_code


def state_lookup(state_codes: DataFrame) -> DataFrame:
    """One row per state code: ``lk_state_int``, ``lk_state``, ``lk_stusab``, ``lk_state_name`` (trimmed)."""
    return (
        state_codes.select(
            as_int_code("state").alias("lk_state_int"),
            F.col("state").alias("lk_state"),
            F.col("stusab").alias("lk_stusab"),
            F.trim(F.col("state_name")).alias("lk_state_name"),
        )
        .where(F.col("lk_state_int").isNotNull())
        .dropDuplicates(["lk_state_int"])
    )


def county_lookup(county_names: DataFrame) -> DataFrame:
    """One row per (state, county) code pair, keyed by the codes as integers.

    Codes are compared as integers so an unpadded '7' matches '007'. Copies
    of a pair are identical, so any one is kept.
    """
    return (
        county_names.select(
            as_int_code("fips_state").alias("lk_state_int"),
            as_int_code("fips_county").alias("lk_county_int"),
            F.col("state_name").alias("lk_state_name"),
            F.col("county_name").alias("lk_county_name"),
        )
        .where(F.col("lk_state_int").isNotNull() & F.col("lk_county_int").isNotNull())
        .dropDuplicates(["lk_state_int", "lk_county_int"])
    )


def with_state_names(
    facts: DataFrame,
    state_codes: DataFrame,
    state_col: str = "state",
    name_col: str = "state_name",
    how: str = "left",
) -> DataFrame:
    """Attach the trimmed state name by state code (compared as integers)."""
    lookup = state_lookup(state_codes).select("lk_state_int", "lk_state_name")
    joined = facts.join(lookup, as_int_code(state_col) == F.col("lk_state_int"), how)
    return joined.withColumnRenamed("lk_state_name", name_col).drop("lk_state_int")


def with_county_names(
    facts: DataFrame,
    county_names: DataFrame,
    state_col: str = "state",
    county_col: str = "county",
    how: str = "left",
    state_name_col: str = "state_name",
    county_name_col: str = "county_name",
) -> DataFrame:
    """Attach county and state names from the county lookup.

    ``how='left'`` keeps unnamed counties with NULL names; ``how='inner'``
    drops them.
    """
    lookup = county_lookup(county_names)
    cond = (as_int_code(state_col) == F.col("lk_state_int")) & (
        as_int_code(county_col) == F.col("lk_county_int")
    )
    joined = facts.join(lookup, cond, how)
    return (
        joined.withColumnRenamed("lk_state_name", state_name_col)
        .withColumnRenamed("lk_county_name", county_name_col)
        .drop("lk_state_int", "lk_county_int")
    )


def without_county_names(facts: DataFrame, county_names: DataFrame, state_col: str, county_col: str) -> DataFrame:
    """Rows whose (state, county) pair has no lookup entry (anti join)."""
    lookup = county_lookup(county_names).select("lk_state_int", "lk_county_int")
    cond = (as_int_code(state_col) == F.col("lk_state_int")) & (
        as_int_code(county_col) == F.col("lk_county_int")
    )
    return facts.join(lookup, cond, "left_anti")


def with_area_names(facts: DataFrame, names: DataFrame, codes: dict[str, str], name_col: str) -> DataFrame:
    """Attach ``name_col`` of a lookup, matching its code columns (keys of ``codes``) with those of the facts.

    Codes are compared as integers. Of several names for one area the first
    by code point is taken; areas without a name stay, with NULL.
    """
    keys = {code: f"_lk_{code}" for code in codes}
    lookup = (
        names.select(*[as_int_code(c).alias(k) for c, k in keys.items()], name_col)
        .groupBy(*keys.values())
        .agg(F.min(name_col).alias(name_col))
    )
    same = [as_int_code(facts[fact_code]) == lookup[keys[code]] for code, fact_code in codes.items()]
    return facts.join(lookup, same, "left").drop(*keys.values())
