"""Column selection, extracts, consolidation, CSV export and catalog tables.

These jobs read or write the stored combined table. Results are returned as
the data read back from what was written, so a caller sees exactly what a
later reader would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from popstats.layouts import LEVEL_BLOCK
from popstats.plans.combine import allowlist_entries
from popstats.session import fresh_output, work_dir
from popstats.sources.parquet import scan_dataset, scan_year
from popstats.sources.sinks import read_csv_text, save_tables, write_compacted, write_csv, write_parquet
from popstats.sources.tables import (
    AREA_COUNTS,
    COLUMN_ALLOWLIST,
    COUNTY_NAMES,
    STATE_CODES,
    read_table,
    table_path,
)

DEFAULT_EXTRACT = ("FILEID", "STUSAB", "LOGRECNO", "YEAR", "SUMLEV")


def _typed_map(df: DataFrame, columns: list[str], kind: str) -> F.Column:
    if not columns:
        return F.create_map().cast(f"map<string,{kind}>")
    return F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c).cast(kind) for c in columns]))


def map_view(df: DataFrame, apart: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """``apart`` columns as they are, then ``fields`` (other text columns) and ``cells`` (other whole numbers)."""
    present = df.columns
    names = [c for c in (order or present) if c in present and c not in apart]
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in names if isinstance(types[c], StringType)]
    numbers = [c for c in names if isinstance(types[c], (LongType, IntegerType))]
    return df.select(
        *apart, _typed_map(df, text, "string").alias("fields"), _typed_map(df, numbers, "bigint").alias("cells")
    )


def project_allowlist(area: DataFrame, column_allowlist: DataFrame) -> DataFrame:
    """Keep the allow-listed columns in list order; unknown entries are ignored.

    Entries are trimmed and matched exactly (case matters); a repeated entry
    keeps its first position.
    """
    matched = allowlist_entries(column_allowlist, area.columns)
    kept = area.select(*matched)
    types = {f.name: f.dataType for f in kept.schema.fields}
    text = [c for c in matched if isinstance(types[c], StringType)]
    numbers = [c for c in matched if isinstance(types[c], (LongType, IntegerType))]
    return kept.select(
        F.array(*[F.lit(c) for c in matched]).alias("names"),
        _typed_map(kept, text, "string").alias("fields"),
        _typed_map(kept, numbers, "bigint").alias("cells"),
    )


def validate_columns(available: Sequence[str], names: Sequence[str]) -> list[str]:
    """Trim the chosen names and check them against the table's columns before any data is read."""
    chosen = [n.strip(" ") for n in names]
    if not chosen:
        raise ValueError("no columns chosen for the extract")
    unknown = [n for n in chosen if n not in available]
    if unknown:
        raise ValueError(f"unknown columns for the extract: {unknown}")
    return chosen


def extract_columns(
    spark: SparkSession, area: DataFrame, output_path: str, names: Sequence[str] = DEFAULT_EXTRACT
) -> DataFrame:
    """Write the chosen columns of non-block rows as Parquet and read them back.

    The level filter applies whether or not SUMLEV is among the chosen
    columns; stored repeats are kept.
    """
    chosen = validate_columns(area.columns, names)
    rows = area.where(F.col("SUMLEV").isNotNull() & (F.col("SUMLEV") != LEVEL_BLOCK)).select(*chosen)
    write_parquet(rows, output_path)
    return spark.read.parquet(output_path).select(*chosen)


def consolidate_years(spark: SparkSession, root: str, output_path: str, max_files: int = 100) -> DataFrame:
    """Merge ``YEAR=`` folders into one flat dataset of at most ``max_files`` files, restoring YEAR.

    ``coalesce`` merges input partitions without a shuffle; the file count
    bound comes from the downstream reporting tools.
    """
    merged = scan_dataset(spark, root).withColumn("YEAR", F.col("YEAR").cast("int"))
    write_compacted(merged, output_path, max_files)
    return spark.read.parquet(output_path)


def parquet_to_csv(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Re-export a stored Parquet table as a header CSV folder; fails if the target exists."""
    write_csv(spark.read.parquet(source_path), target_path)
    return read_csv_text(spark, target_path)


def catalog_tables(spark: SparkSession, database: str, location: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Save tables as managed tables of ``database`` and report the rows read back from each."""
    save_tables(spark, database, location, tables)
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def project_allowlist_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed columns of the combined table of ``root``."""
    return project_allowlist(read_table(spark, root, AREA_COUNTS), read_table(spark, root, COLUMN_ALLOWLIST))


def extract_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Default extract of the combined table of ``root`` into the work folder."""
    return extract_columns(spark, read_table(spark, root, AREA_COUNTS), fresh_output(spark, "extract"))


def parquet_to_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The combined table of ``root`` exported as CSV into a new work folder, read back as text."""
    source = table_path(root, AREA_COUNTS)
    columns = spark.read.parquet(source).columns
    back = parquet_to_csv(spark, source, fresh_output(spark, "csv_export"))
    return map_view(back, ["YEAR", "STUSAB", "LOGRECNO"], columns).drop("cells")


def catalog_tables_job(spark: SparkSession, root: str, database: str = "census") -> DataFrame:
    """Save the combined table and both lookups of ``root`` as managed tables."""
    location = fresh_output(spark, f"{database}_db")
    tables = {name: read_table(spark, root, name) for name in (AREA_COUNTS, STATE_CODES, COUNTY_NAMES)}
    return catalog_tables(spark, database, location, tables)


def scan_parquet_year(spark: SparkSession, root: str, year: int = 2010) -> DataFrame:
    """One census year of a combined table stored by ``YEAR=`` folders, as STUSAB, LOGRECNO and value maps."""
    rows = scan_year(spark, root, year)
    return map_view(rows, ["STUSAB", "LOGRECNO"])


def consolidated_view(df: DataFrame) -> DataFrame:
    """A consolidated table as YEAR, STUSAB, LOGRECNO and value maps of the other columns."""
    return map_view(df, ["YEAR", "STUSAB", "LOGRECNO"])


__all__ = [
    "catalog_tables",
    "consolidate_years",
    "extract_columns",
    "map_view",
    "parquet_to_csv",
    "project_allowlist",
    "scan_parquet_year",
    "validate_columns",
    "work_dir",
]
