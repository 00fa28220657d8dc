"""Lookups of states, counties and places delivered as CSV files."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.sources.tables import COUNTY_NAMES, PLACE_NAMES, STATE_CODES, read_csv_lookup

# Level: file, columns of state, code and name, length of the code.
LOOKUP_FILES = {
    "state": (STATE_CODES, "state", "state", "state_name", 2),
    "county": (COUNTY_NAMES, "fips_state", "fips_county", "county_name", 3),
    "place": (PLACE_NAMES, "fips_state", "fips_place", "place_name", 5),
}


def padded(code: str, length: int) -> Column:
    """A code without surrounding spaces, filled up with leading zeros; a longer one stays."""
    bare = F.trim(code)
    return F.when(F.length(bare) < length, F.lpad(bare, length, "0")).otherwise(bare)


def import_lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """One clean table of codes and names from the CSV files in ``folder``: ``level``, ``state``, ``code``, ``name``.

    Entries whose codes agree once padded become one, with the first name by
    code point; an empty name is NULL.
    """
    levels = [
        read_csv_lookup(spark, f"{folder}/{file}.csv").select(
            F.lit(level).alias("level"),
            padded(state, 2).alias("state"),
            padded(code, length).alias("code"),
            F.nullif(F.trim(name), F.lit("")).alias("name"),
        )
        for level, (file, state, code, name, length) in LOOKUP_FILES.items()
    ]
    return functools.reduce(DataFrame.unionByName, levels).groupBy("level", "state", "code").agg(F.min("name").alias("name"))
