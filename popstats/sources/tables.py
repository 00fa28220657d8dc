"""Readers for the stored tables of one data folder.

A data folder (``root``) holds one Parquet dataset per table:
``area_counts`` (the combined table), the raw ``geo_lines`` and
``segment_lines``, places and congressional districts in
``place_district_counts``, the overlaps of 2010 and 2020 tracts in
``tract_relationship``, and the lookups ``county_names``, ``place_names``,
``state_codes`` and ``column_allowlist``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREA_COUNTS = "area_counts"
GEO_LINES = "geo_lines"
SEGMENT_LINES = "segment_lines"
COUNTY_NAMES = "county_names"
STATE_CODES = "state_codes"
COLUMN_ALLOWLIST = "column_allowlist"
PLACE_DISTRICT_COUNTS = "place_district_counts"
PLACE_NAMES = "place_names"
TRACT_RELATIONSHIP = "tract_relationship"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def on_tables(fn: Callable[..., DataFrame], *names: str) -> Callable[[SparkSession, str], DataFrame]:
    """Turn ``fn(table, ...)`` into a job of ``(spark, root)`` that reads the named tables."""

    @functools.wraps(fn)
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(*(read_table(spark, root, n) for n in names))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Run ``{fn.__name__}`` on the tables {', '.join(names)} of the folder ``root``.\n\n{fn.__doc__ or ''}"
    return job


def read_csv_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup delivered as a header CSV, every column as text.

    No type inference: codes such as '01' or '007' keep their leading zeros,
    and joins compare codes as the facts store them. Quoted fields may hold
    commas, line breaks and doubled quotes.
    """
    options = {"header": True, "inferSchema": False, "encoding": "UTF-8", "multiLine": True, "escape": '"'}
    return spark.read.options(**options).csv(path)
