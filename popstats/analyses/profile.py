"""State profiles: one summary row per state and census.

A profile sums the county records of a state (so a state whose own state
record is missing or inconsistent still gets figures from its counties) and
derives occupancy, land area, density and composition from those sums. All
inputs are totalled in one partial aggregate over the pruned county scan;
the shuffle carries one small row per (state, census) and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import diversity_index, percent, ratio, square_miles
from popstats.layouts import RACE_GROUPS
from popstats.operators.records import counties
from popstats.sources.tables import AREA_COUNTS, on_tables

_GROUP_CELLS = [cell for _, cell in RACE_GROUPS]

# Columns summed per state and census.
_SUMMED = [
    "POP100",
    "HU100",
    "H0010001",
    "H0010002",
    "AREALAND",
    "P0010001",
    "P0020002",
    "P0020005",
    "P0030001",
    *_GROUP_CELLS,
]


def state_profile(area: DataFrame) -> DataFrame:
    """Population, housing, occupancy, land, density and composition per state and census."""
    sums = (
        counties(area, _SUMMED)
        .groupBy("STUSAB", "YEAR")
        .agg(*[F.sum(c).alias(c) for c in _SUMMED])
    )
    land_sq_miles = square_miles("AREALAND")
    return sums.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").cast("int").alias("year"),
        F.col("POP100").cast("bigint").alias("population"),
        F.col("HU100").cast("bigint").alias("housing_units"),
        percent("H0010002", "H0010001").alias("occupied_pct"),
        land_sq_miles.alias("land_sq_miles"),
        ratio("POP100", land_sq_miles).alias("density"),
        ratio("P0020002", "P0010001").alias("hispanic_share"),
        ratio("P0020005", "P0010001").alias("nh_white_share"),
        ratio("P0030001", "P0010001").alias("adult_share"),
        diversity_index(_GROUP_CELLS, "P0010001").alias("diversity_index"),
    )


state_profile_job = on_tables(state_profile, AREA_COUNTS)
