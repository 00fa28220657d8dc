"""Groups of areas that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.session import fresh_output
from popstats.sources.sinks import materialize


def linked_groups(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``member`` and ``group`` for every value in the columns ``a`` and ``b`` of ``pairs``.

    Two values are in one group if a chain of pairs links them; ``group`` is
    its smallest value. Each round hangs the neighbours of a value on the
    smallest one among them, first the larger neighbours, then the smaller
    ones, until every group is a star around its smallest value. Rounds grow
    with the logarithm of the longest chain. Minima are written before they
    are joined, so Spark can split the join at a value with very many links.
    Pairs that lack a value link nothing.
    """
    spark = pairs.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return materialize(spark, df, fresh_output(spark, "linked_groups"))

    both = pairs.select(F.col(a).alias("high"), F.col(b).alias("low")).dropna()
    stars = kept(both.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct())
    before = None
    while (now := stars.select(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()) != before:
        before = now
        either = stars.union(stars.select("low", "high")).toDF("value", "near")
        smallest = kept(either.groupBy("value").agg(F.least(F.min("near"), "value").alias("smallest")))
        larger = either.where("near > value").join(smallest, "value").select("near", "smallest").distinct()
        links = kept(larger.toDF("high", "low").where("high <> low"))
        smallest = kept(links.groupBy("high").agg(F.min("low").alias("smallest")))
        smaller = links.join(smallest, "high").where("low <> smallest").select("low", "smallest")
        stars = kept(smaller.union(smallest).toDF("high", "low").distinct())
    alone = both.select(F.explode(F.array("high", "low")).alias("member")).distinct()
    return alone.join(stars.toDF("member", "group"), "member", "left").select("member", F.coalesce("group", "member").alias("group"))
