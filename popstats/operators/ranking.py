"""Ranked selections: top-k overall, top-k per group and ranks.

Global top-k uses ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those meet in the final task. Per-group top-k filters ``row_number() <= k``,
which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
a group holding a third of the rows still sends only k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The k first rows by ``order`` (which must end in a unique tie-break), ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The k first rows of each group, ranked 1..k within it."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group by ``order`` (``max_by`` style, one pass)."""
    return top_k_per_group(df, 1, group, order, "_pos").drop("_pos")


def with_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str, dense: bool = False
) -> DataFrame:
    """Competition rank (1 + number of rows ordered strictly before) within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(w).cast("int"))


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Row position 1, 2, ... within each group by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int"))
