"""Reader of the text files as delivered: one geography file and up to three count segments per state and census.

Files are read by Spark's text source, which keeps a line's bytes as they
are, so Latin-1 names survive. Only a line feed ends a line. Kinds are told
apart by file name, whatever folders the files lie in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import GEO_LAYOUT_2010, GEO_LAYOUT_2020, SEGMENT_LINK_FIELDS, fixed_positions
from popstats.sources.raw import LATIN_1, file_year
from popstats.sources.sinks import materialize
from popstats.sources.tables import GEO_LINES, SEGMENT_LINES, table_path

GEO_FILES = "*geo[0-9][0-9][0-9][0-9].pl"
SEGMENT_FILES = "*0000[0-9][0-9][0-9][0-9][0-9].pl"


def _lines(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """Every line of the matching files: ``file_name`` and the line's bytes as ``record``."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", files)
    return reader.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").cast("binary").alias("record")
    )


def _number(text: Column) -> Column:
    """Digits as a number; NULL when absent or anything else."""
    digits = F.trim(text)
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def delivered_geo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all geography files under ``folder``, numbered by the record number they hold."""
    text = F.decode("record", LATIN_1)
    start, width = fixed_positions(GEO_LAYOUT_2010)["LOGRECNO"]
    field = F.try_element_at(F.split(text, r"\|", -1), F.lit(GEO_LAYOUT_2020.index("LOGRECNO") + 1))
    number = F.when(file_year() == 2020, field).otherwise(F.substring(text, start, width))
    return _lines(spark, folder, GEO_FILES).select("file_name", _number(number).alias("line_no"), "record")


def delivered_segment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all count-segment files under ``folder``, numbered by the record number they hold."""
    separator = F.when(file_year() == 2020, F.lit(r"\|")).otherwise(F.lit(","))
    fields = F.split(F.decode("record", LATIN_1), separator, -1)
    number = F.try_element_at(fields, F.lit(SEGMENT_LINK_FIELDS.index("LOGRECNO") + 1))
    lines = _lines(spark, folder, SEGMENT_FILES)
    return lines.select("file_name", _number(number).alias("line_no"), F.col("record").cast("string").alias("record"))


def import_delivered_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Store the delivered files under ``folder`` as the two tables of raw lines in the data folder ``root``.

    Returns the stored lines of both, with the table each went to as ``source``.
    """
    found = {GEO_LINES: delivered_geo_lines(spark, folder), SEGMENT_LINES: delivered_segment_lines(spark, folder)}
    stored = [
        materialize(spark, lines, table_path(root, name)).select(
            F.lit(name).alias("source"), "file_name", "line_no", F.col("record").cast("binary").alias("record")
        )
        for name, lines in found.items()
    ]
    return stored[0].unionByName(stored[1])
