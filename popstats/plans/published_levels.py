"""One table of all published levels, from tables whose columns differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.operators.records import stack_by_name
from popstats.plans.exports import map_view
from popstats.session import fresh_output
from popstats.sources.sinks import materialize
from popstats.sources.tables import AREA_COUNTS, PLACE_DISTRICT_COUNTS, read_table


def published_levels(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all ``tables`` with the name of theirs as ``source``.

    Columns are matched by name, and one that a table lacks is NULL in its
    rows. Values and repeats stay as stored.
    """
    return stack_by_name([table.select(F.lit(name).alias("source"), "*") for name, table in tables.items()])


def combine_published_levels_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the combined table and the places and districts of ``root`` as one table and read it back."""
    tables = {name: read_table(spark, root, name) for name in (AREA_COUNTS, PLACE_DISTRICT_COUNTS)}
    stacked = materialize(spark, published_levels(tables), fresh_output(spark, "published_levels"))
    return map_view(stacked, ["source", "YEAR", "STUSAB", "LOGRECNO"])
