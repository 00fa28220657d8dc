"""Streaming readers for tables stored as Parquet files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` of the folder ``root`` as a stream of new files.

    A file stream source needs a directory and a fixed schema: the schema is
    taken from the stored table, and a glob under ``root`` selects the
    table whether it is a single file or a folder of files.
    """
    base = root.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # '[t]' makes the path a glob, so the source lists it instead of
    # treating a single file as the base directory.
    return reader.parquet(f"{base}/{name}.parque[t]")
