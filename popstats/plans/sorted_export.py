"""Export of a table sorted by a measure, as files that can be read in order.

Spark deals the records out by ranges of the whole sort order, ties included,
and each range becomes one file. No task ever holds more than its range,
however many records share a value. A small table beside the files lists the
bounds of each, so a reader who wants the largest areas opens the first file
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstats.layouts import RECORD_KEY
from popstats.operators.records import distinct_records
from popstats.session import fresh_output
from popstats.sources.tables import AREA_COUNTS, read_table


def export_sorted(
    records: DataFrame, path: str, measure: str, ties: Sequence[str] = RECORD_KEY, files: int | None = None
) -> None:
    """Write ``records`` under ``path``, largest ``measure`` first, NULLs last, ties by the columns ``ties``.

    ``files`` defaults to the session's number of shuffle partitions. A rerun
    replaces the earlier files and their bounds.
    """
    spark = records.sparkSession
    order = [F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in ties]]
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    records.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{path}/records")
    # File names begin with the number of their range.
    written = spark.read.parquet(f"{path}/records").select(F.col("_metadata.file_name").alias("file"), measure)
    sizes = written.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"), F.min(measure).alias("lowest"), F.max(measure).alias("highest")
    )
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bounds = sizes.withColumn("first_position", F.coalesce(F.sum("records").over(before), F.lit(0)) + 1)
    bounds.coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")


def read_bounds(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its number of records, lowest and highest measure and first position."""
    return spark.read.parquet(f"{path}/bounds")


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """The exported records with their ``position`` over all files, from 1."""
    records = spark.read.parquet(f"{path}/records")
    placed = records.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("_row"))
    first = read_bounds(spark, path).select("file", "first_position")
    return placed.join(first, "file").select((F.col("first_position") + F.col("_row")).alias("position"), *records.columns)


def export_areas_by_population_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the combined table of ``root`` by population into the work folder and read its order back."""
    path = fresh_output(spark, "areas_by_population")
    export_sorted(distinct_records(read_table(spark, root, AREA_COUNTS)), path, "POP100")
    return read_sorted(spark, path).select("position", "YEAR", "STUSAB", "LOGRECNO", "SUMLEV", "POP100")
