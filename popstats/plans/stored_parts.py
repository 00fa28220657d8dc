"""Parsed raw records in tables bucketed by their link key, for builds that run again and again.

A new choice of columns needs a new combined table, but not a new parse of
the raw lines. The geography records and each count segment are parsed once,
with every published field, into tables that are bucketed alike. A build then
reads only the columns it keeps and joins bucket by bucket, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popstats.layouts import ALL_GEO_FIELDS, segment_cells
from popstats.plans.combine import (
    LINK_KEY,
    allowlist_entries,
    combined_view,
    geography_part,
    join_parts,
    kept_columns,
    segment_part,
)
from popstats.session import fresh_output
from popstats.sources.tables import COLUMN_ALLOWLIST, GEO_LINES, SEGMENT_LINES, read_table

GEOGRAPHY = "geography"
SEGMENTS = {number: f"segment_{number}" for number in (1, 2, 3)}


def save_parts(
    spark: SparkSession,
    geo_lines: DataFrame,
    segment_lines: DataFrame,
    database: str,
    location: str,
    buckets: int | None = None,
) -> None:
    """Parse the raw lines into bucketed tables of ``database``, replacing those of an earlier run.

    Each table holds a link key once. Blocks are left out, and with them their
    counts, which are most of the segment lines. Every bucket is one file;
    choose ``buckets`` so that a file is a few hundred MB, by default it is
    the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def save(records: DataFrame, name: str) -> None:
        writer = records.write.mode("overwrite").bucketBy(buckets, *LINK_KEY).sortBy(*LINK_KEY)
        writer.saveAsTable(f"`{database}`.`{name}`")

    def dealt(records: DataFrame) -> DataFrame:
        # Dealt out as the buckets are, so that neither the next steps nor the writer move a row again.
        return records.repartition(buckets, *LINK_KEY).dropDuplicates(LINK_KEY)

    save(dealt(geography_part(geo_lines, ALL_GEO_FIELDS)), GEOGRAPHY)
    wanted = spark.table(f"`{database}`.`{GEOGRAPHY}`").select(*LINK_KEY)
    for number, name in SEGMENTS.items():
        records = dealt(segment_part(segment_lines, number, segment_cells(number, 2020)))
        save(records.join(wanted, LINK_KEY, "left_semi"), name)


def linked_parts(spark: SparkSession, database: str, kept: list[str]) -> DataFrame:
    """The combined table with the columns ``kept``, from the tables that ``save_parts`` wrote."""

    def segment(number: int, cells: list[str]) -> DataFrame:
        return spark.table(f"`{database}`.`{SEGMENTS[number]}`").select(*LINK_KEY, *cells)

    fields = [c for c in kept if c in ALL_GEO_FIELDS and c not in LINK_KEY]
    return join_parts(spark.table(f"`{database}`.`{GEOGRAPHY}`").select(*LINK_KEY, *fields), segment, kept)


def combine_stored_parts_job(spark: SparkSession, root: str, database: str = "census_parts") -> DataFrame:
    """Parse the raw lines of ``root`` into bucketed tables and link the allow-listed columns from them."""
    geo, segments = read_table(spark, root, GEO_LINES), read_table(spark, root, SEGMENT_LINES)
    save_parts(spark, geo, segments, database, fresh_output(spark, f"{database}_db"))
    kept = kept_columns(allowlist_entries(read_table(spark, root, COLUMN_ALLOWLIST)))
    return combined_view(linked_parts(spark, database, kept), kept)
