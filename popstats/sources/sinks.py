"""Writers for Parquet datasets, CSV reports and catalog tables.

Writes go through Spark's file commit protocol: task output is staged and
only published when the job commits, so a failed or restarted job never
leaves half a dataset behind. Partitioned writes use dynamic partition
overwrite, so re-running a load replaces exactly the partitions it writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet dataset with one file per task."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("YEAR", "STUSAB"), cluster_by: Sequence[str] = ()
) -> None:
    """Write Parquet folders by ``by``; only the partitions present in ``df`` are replaced.

    Rows are clustered by the partition columns with a ``rebalance`` hint:
    adaptive execution then splits a folder holding a large share of the
    rows (one big state) over several tasks and merges small folders, so
    file sizes stay even and each task writes few folders. ``cluster_by``
    orders the rows inside each file, so Parquet row-group statistics on
    those columns become narrow and a filter pushed into a later scan skips
    whole row groups. That sort also satisfies the writer's own ordering on
    the partition columns, so it takes the place of the writer's sort.
    """
    clustered = df.hint("rebalance", *by)
    if cluster_by:
        clustered = clustered.sortWithinPartitions(*by, *cluster_by)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_compacted(df: DataFrame, path: str, max_files: int) -> None:
    """Write at most ``max_files`` files without a shuffle (``coalesce``)."""
    df.coalesce(max_files).write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, failing if the target exists.

    Values are written exactly: no trimming of surrounding spaces, NULL as
    an empty field, and a header line in every file.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv_file(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small result as one header CSV file, sorted by ``order`` with NULLs first.

    The file is written beside its target and then takes its place in one
    step, so readers see the old report or the new one, never a part.
    """
    staged = f"{path}.{uuid.uuid4().hex}"
    write_csv(df.repartition(1).sortWithinPartitions(*order), staged)
    spark = df.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(staged)
    files = folder.getFileSystem(conf)
    replace = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(replace, 1)
    options[0] = replace.OVERWRITE
    written = files.globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(written, hadoop.Path(path), options)
    files.delete(folder, True)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder with every field as text."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result and read it back, cutting its lineage.

    ``path`` must be on storage every executor can reach (see
    ``popstats.session.work_dir``).
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_tables(spark: SparkSession, database: str, location: str, tables: dict[str, DataFrame]) -> None:
    """Save DataFrames as managed tables of ``database``, overwriting; the database is created when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
