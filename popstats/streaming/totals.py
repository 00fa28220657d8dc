"""Running county-based population totals per state and census over a stream of records.

Records are de-duplicated on (YEAR, STUSAB, LOGRECNO) in the streaming state
store, which is partitioned by that key across the cluster, and then summed
per (STUSAB, YEAR). The checkpoint keeps the offsets and both states, so a
restarted query resumes exactly where it stopped: no record is lost or
counted twice. Each micro-batch rewrites the complete, small result table.

A micro-batch has a fixed cost, as every state partition is read and written,
so the files that are there go into one batch rather than into one each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import LEVEL_COUNTY, RECORD_KEY
from popstats.session import fresh_output
from popstats.sources.tables import AREA_COUNTS
from popstats.streaming.sources import read_stream


def state_totals_stream(records: DataFrame) -> DataFrame:
    """Streaming aggregate: population and distinct county records per state and census."""
    county = (
        records.where(F.col("SUMLEV") == LEVEL_COUNTY)
        .select(*RECORD_KEY, "POP100")
        .dropDuplicates(list(RECORD_KEY))
    )
    return county.groupBy("STUSAB", "YEAR").agg(
        F.sum("POP100").alias("population"), F.count(F.lit(1)).alias("county_records")
    )


def run_state_totals(
    spark: SparkSession, records: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> DataFrame:
    """Run the running totals into ``output_path`` and return the latest result.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running until stopped by the caller.
    """
    totals = state_totals_stream(records)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if not available_now:
        return totals
    query.awaitTermination()
    return spark.read.parquet(output_path).select(
        F.col("STUSAB").alias("stusab"), F.col("YEAR").alias("year"), "population", "county_records"
    )


def streaming_state_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Running state totals over the combined table of ``root`` read as a stream."""
    base = fresh_output(spark, "state_totals_stream")
    records = read_stream(spark, root, AREA_COUNTS)
    return run_state_totals(spark, records, f"{base}/result", f"{base}/checkpoint")
