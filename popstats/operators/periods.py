"""Comparisons between censuses of the same area.

Each helper adds columns computed over a window partitioned by the area key
and ordered by the period. The previous value is that of the latest earlier
period the area has, so an area missing one census is compared with the one
before. The windows run after aggregation, on one row per area and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.functions.measures import pct_change


def _window(keys: Sequence[str], period: str):
    return Window.partitionBy(*keys).orderBy(F.col(period).asc())


def with_prior(df: DataFrame, keys: Sequence[str], period: str, measure: str, out: str) -> DataFrame:
    """Add ``out`` = the measure in the area's previous period (NULL in its first)."""
    return df.withColumn(out, F.lag(measure, 1).over(_window(keys, period)))


def with_priors(df: DataFrame, keys: Sequence[str], period: str, measures: dict[str, str]) -> DataFrame:
    """Add several previous-period columns over one shared window (one sort)."""
    w = _window(keys, period)
    return df.withColumns({out: F.lag(m, 1).over(w) for m, out in measures.items()})


def with_pct_changes(
    df: DataFrame, keys: Sequence[str], period: str, measures: dict[str, str]
) -> DataFrame:
    """Add ``out`` = percentage change from the previous period for each measure.

    NULL in the first period and when the previous value is NULL or 0.
    """
    w = _window(keys, period)
    return df.withColumns({out: pct_change(F.col(m), F.lag(m, 1).over(w)) for m, out in measures.items()})


def with_delta(
    df: DataFrame, keys: Sequence[str], period: str, measure: str, out: str, first: int | None = 0
) -> DataFrame:
    """Add ``out`` = measure - previous measure; ``first`` fills the area's first period.

    Only the first period is filled: a NULL measure in a later period (not
    published) still gives a NULL difference.
    """
    w = _window(keys, period)
    delta = F.col(measure) - F.lag(measure, 1).over(w)
    if first is not None:
        delta = F.when(F.row_number().over(w) == 1, F.lit(first)).otherwise(delta)
    return df.withColumn(out, delta)
