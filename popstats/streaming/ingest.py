"""Streaming ingest of raw geography and segment lines into the combined table.

Lines of both kinds arrive in any order, so a segment line may come before its
geography line, or long after it. A record is linked by the batch that brings
its last part; until then its lines wait in a keyed state. Each micro-batch
reads its own lines and those that wait, never the records linked before, so a
state's files may come in as many small batches as they like.

A batch replayed after a stop starts from the state that the batch before it
left and replaces what it had written itself, and the stream's checkpoint
remembers which lines it has seen. No line is lost, and none counts twice.

A record of 2020 may have a third segment or none, which only the end of the
deliveries can tell. It waits as well, and readers of the table see it with
those cells NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import YEARS
from popstats.plans.combine import (
    LINK_KEY,
    allowlist_entries,
    combined_view,
    kept_columns,
    level_order,
    link_records,
)
from popstats.session import fresh_output
from popstats.sources.raw import decoded_geo_lines, geo_field, segment_link_fields, segment_parts
from popstats.sources.sinks import materialize, write_partitioned
from popstats.sources.tables import COLUMN_ALLOWLIST, GEO_LINES, SEGMENT_LINES, read_table
from popstats.streaming.sources import read_stream

LINES = "file_name string, line_no long, geo_record binary, segment_record string"
WAITING = f"{LINES}, year int, segment int, FILEID string, STUSAB string, LOGRECNO long"
RECORDS = ["geo_record", "segment_record"]


def line_stream(geo: DataFrame, segments: DataFrame) -> DataFrame:
    """Both kinds of lines as one stream or table."""
    place = ["file_name", "line_no"]
    return geo.select(*place, F.col("record").alias("geo_record")).unionByName(
        segments.select(*place, F.col("record").alias("segment_record")), allowMissingColumns=True
    )


def with_link_key(lines: DataFrame) -> DataFrame:
    """Lines of known censuses with their segment (0 for geography) and the key that links them.

    A line that lacks a part of the key never links and is left out.
    """
    geo = lines.where("geo_record IS NOT NULL").withColumn("record", F.col("geo_record"))
    segments = lines.where("segment_record IS NOT NULL").withColumn("record", F.col("segment_record"))
    place = ["file_name", "line_no", *RECORDS, "year"]
    keyed = (
        decoded_geo_lines(geo, *RECORDS)
        .select(*place, F.lit(0).alias("segment"), *[geo_field(c, True) for c in ("FILEID", "STUSAB", "LOGRECNO")])
        .unionByName(segment_parts(segments, *RECORDS).select(*place, "segment", *segment_link_fields()))
    )
    return keyed.where(F.col("year").isin(*YEARS)).dropna(subset=[*LINK_KEY, "segment"])


def linked(lines: DataFrame, kept: list[str]) -> DataFrame:
    """The records that ``lines`` make up, as a build from these lines alone would link them."""

    def of(column: str) -> DataFrame:
        return lines.where(F.col(column).isNotNull()).select("file_name", "line_no", F.col(column).alias("record"))

    return link_records(of("geo_record"), of("segment_record"), kept)


def link_batch(spark: SparkSession, arrived: DataFrame, kept: list[str], path: str, batch_id: int) -> None:
    """Link what the lines of one batch complete, and leave the other lines waiting for the next.

    Two places take turns in holding the state, so a batch never writes where
    it reads and can be repeated. Lines of a complete block record leave the
    state too, though blocks aren't kept.
    """
    slot = batch_id % 2
    lines = with_link_key(arrived)
    if batch_id:
        lines = lines.unionByName(spark.read.schema(WAITING).parquet(f"{path}/waiting/{1 - slot}"))
    lines = materialize(spark, lines, f"{path}/lines/{slot}")
    parts = lines.groupBy(*LINK_KEY).agg(F.bit_or(F.expr("shiftleft(1, segment)")).alias("parts"))
    whole = parts.where("parts & 7 = 7 AND (year < 2020 OR parts & 8 = 8)").select(*LINK_KEY)
    records = linked(lines.join(whole, LINK_KEY, "left_semi"), kept).withColumn("batch", F.lit(batch_id))
    write_partitioned(records, f"{path}/combined", ("YEAR", "STUSAB", "batch"), cluster_by=level_order(kept))
    lines.join(whole, LINK_KEY, "left_anti").write.mode("overwrite").parquet(f"{path}/waiting/{slot}")
    spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("overwrite").parquet(f"{path}/done/{slot}")


def read_ingested(spark: SparkSession, path: str, kept: list[str]) -> DataFrame:
    """The combined table as of the last finished batch, with the records that wait for a third segment."""
    done = spark.read.schema("id long").option("recursiveFileLookup", True).parquet(f"{path}/done")
    last = done.agg(F.max("id")).first()[0]
    waiting = linked(spark.read.schema(WAITING).parquet(f"{path}/waiting/{last % 2}"), kept)
    schema = waiting.withColumn("batch", F.lit(0)).schema
    table = spark.read.schema(schema).parquet(f"{path}/combined").where(F.col("batch") <= last)
    return table.select(*kept).unionByName(waiting)


def run_ingest(
    spark: SparkSession,
    geo_stream: DataFrame,
    segment_stream: DataFrame,
    kept: list[str],
    path: str,
    available_now: bool = True,
):
    """Start the ingest into ``path``; with ``available_now`` process what is there, wait, and stop.

    The same ``path`` continues where the last run stopped. Which lines have
    come is kept in Spark's state store; for long streams choose the RocksDB
    provider, which keeps it on disk.
    """
    writer = (
        line_stream(geo_stream, segment_stream)
        .dropDuplicates(["file_name", "line_no"])
        .writeStream.foreachBatch(lambda batch, batch_id: link_batch(spark, batch, kept, path, batch_id))
        .option("checkpointLocation", f"{path}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_raw_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines of ``root`` into a combined table in the work folder and read it back."""
    path = fresh_output(spark, "raw_ingest_stream")
    kept = kept_columns(allowlist_entries(read_table(spark, root, COLUMN_ALLOWLIST)))
    run_ingest(spark, read_stream(spark, root, GEO_LINES), read_stream(spark, root, SEGMENT_LINES), kept, path)
    return combined_view(read_ingested(spark, path, kept), kept)
