"""Readers for stored combined-table datasets.

A dataset root may be flat or split into ``YEAR=`` (and ``STUSAB=``)
folders. Reading the root and filtering on ``YEAR`` prunes folders at
planning time, so reading one census never lists or opens the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_dataset(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read a dataset root, discovering partition folders.

    Pass ``schema`` to fix the partition column types; otherwise a folder
    value such as ``STATE=01`` would be inferred as the integer 1.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def scan_year(spark: SparkSession, root: str, year: int, schema: StructType | None = None) -> DataFrame:
    """Rows of one census year from a dataset stored by ``YEAR=`` folders, without the YEAR column.

    The filter on the partition column prunes the other years' folders; an
    absent year gives an empty result.
    """
    df = scan_dataset(spark, root, schema)
    return df.where(F.col("YEAR") == F.lit(year)).drop("YEAR")


def scan_glob(spark: SparkSession, root: str, pattern: str, schema: StructType | None = None) -> DataFrame:
    """The rows of the files under ``root`` whose path matches ``pattern``, folder values as columns.

    Files that don't match are not listed, let alone read. Pass ``schema`` to
    fix the types of the folder columns. No match gives no rows.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{root.rstrip('/')}/{pattern}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema or scan_dataset(spark, root).schema)
