"""A national summary kept up to date as state deliveries arrive.

Every slice (one census year of one state) has a stored partial result: its
sums, its maximum and its set of metro codes. A delivery replaces the partial
results of its slices and touches no other; the summary is put together from
the partial results alone, never from records. A set of codes can be merged
without counting a metro area twice that spans several states, which a stored
count could not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import LEVEL_COUNTY, RECORD_KEY
from popstats.operators.records import distinct_records
from popstats.sources.sinks import write_partitioned

PARTIALS = (
    "YEAR int, STUSAB string, counties long, population long, housing_units long, largest_county long, "
    "metro_codes array<string>"
)


def slice_partials(records: DataFrame) -> DataFrame:
    """One partial result per slice in ``records``; a slice without counties gets an empty one, which clears an earlier."""
    county = F.col("SUMLEV") == LEVEL_COUNTY
    used = ["POP100", "HU100", "CBSA"]
    # Records of other levels shrink to one row per slice.
    rows = records.select(
        "YEAR", "STUSAB", F.when(county, F.col("LOGRECNO")).alias("LOGRECNO"), *[F.when(county, F.col(c)).alias(c) for c in used]
    )
    return (
        distinct_records(rows)
        .groupBy(*RECORD_KEY[:2])
        .agg(
            F.count("LOGRECNO").alias("counties"),
            F.sum("POP100").alias("population"),
            F.sum("HU100").alias("housing_units"),
            F.max("POP100").alias("largest_county"),
            F.collect_set("CBSA").alias("metro_codes"),
        )
    )


def deliver(records: DataFrame, store: str) -> None:
    """Put the slices of a delivery into the store, each in place of its earlier delivery.

    The order in which slices arrive doesn't matter, nor does delivering one
    again; a delivery stopped midway can be repeated.
    """
    write_partitioned(slice_partials(records), store)


def national_summary(spark: SparkSession, store: str) -> DataFrame:
    """Population, housing units, largest county and number of metro areas per census, from the stored partial results."""
    partials = spark.read.schema(PARTIALS).parquet(store).where("counties > 0")
    sums = partials.groupBy("YEAR").agg(
        F.sum("population").alias("population"),
        F.sum("housing_units").alias("housing_units"),
        F.max("largest_county").alias("largest_county"),
    )
    codes = partials.select("YEAR", F.explode("metro_codes").alias("code")).groupBy("YEAR")
    metros = codes.agg(F.count_distinct("code").alias("metro_areas"))
    return sums.join(metros, "YEAR", "left").select(
        F.col("YEAR").alias("year"),
        "population",
        "housing_units",
        "largest_county",
        F.coalesce("metro_areas", F.lit(0)).alias("metro_areas"),
    )
