"""Mix sources to target weights by systematic sampling.

Each document of a source is due the same number of copies, the source's
target over its size. These expected copies are summed up along the source's
documents, a random offset is added, and a document is emitted once for each
whole number that the sum crosses. Documents are lined up by size, so the
words taken differ from the target by about one document's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, stored
from popstats.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of ``monotonically_increasing_id`` below the partition number.
ROW_BITS = 33


def word_count(text: str) -> Column:
    """The number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to a table of one row per source with its ``source_size``.

    The sources, by code point with null last, get ``weights`` in turn and
    share ``share`` times the whole size. No target exceeds ``most`` times its
    source's size; what is left over goes to the other sources by weight. A
    source reaches its limit the sooner, the smaller its size is beside its
    weight. So one pass in that order finds the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    level = (F.col("whole") * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    leveled = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("whole", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", level)
        .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    )
    rest = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    target = F.when(F.col("open"), rest["level"] * F.col("weight")).otherwise(F.col("limit"))
    return leveled.select("source", "source_size", target.alias("target"))


def mixture(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words) of every row.

    The offset comes from the source's name and ``seed``, and ties in size are
    ordered by id, so a rerun takes the same copies. A null text has size 0.
    Rows that repeat an id are separate documents. Other columns than
    ``doc_id``, ``source`` and ``text`` are ignored.
    """
    sized = documents.select("doc_id", "source", word_count("text").alias("size"))
    order = ["source", "size", "doc_id"]
    lined = sized.repartitionByRange(*order).sortWithinPartitions(*order)
    lined = stored(lined.withColumn("place", F.monotonically_increasing_id()), "mixing_order")
    part = F.shiftright("place", ROW_BITS).alias("part")
    stretches = lined.groupBy("source", part).agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.min("place").alias("first")
    )
    sizes = stretches.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 16)) / float(1 << 16)
    named = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")
    plan = (
        stretches.withColumn("rank", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
        .join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("name", "part", "rank", "source_size", "target", offset.alias("offset"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = (F.col("place") + F.col("rank")) * rate + F.col("offset")
    after = (F.col("place") + F.col("rank") + 1) * rate + F.col("offset")
    return (
        lined.withColumn("own", part)
        .join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("own") == F.col("part")))
        .withColumn("copies", F.floor(after) - F.floor(before))
        .select(
            "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
        )
    )


def mixed(documents: DataFrame, **options: object) -> DataFrame:
    """The rows of the mix with the columns of ``documents``: a document taken twice is there twice.

    Rows that share an id are each taken as often as the one taken most.
    """
    copies = mixture(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.where("copies > 0").toDF("taken_id", "taken_copies")
    numbers = F.sequence(F.lit(1), F.col("taken_copies").cast("int"))
    taken = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("taken_copies", F.explode(numbers)).select(documents.columns)


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    return mixture(read_table(spark, root, DOCUMENTS))
