"""Record-level operators on the combined table.

The combined table holds counts already totalled at many overlapping
summary levels, so every sum first picks one level. Records may be stored
more than once; copies share (YEAR, STUSAB, LOGRECNO) and are identical, so
one copy per key is kept before anything is summed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.layouts import LEVEL_BLOCK, RECORD_KEY


def at_levels(df: DataFrame, *levels: str) -> DataFrame:
    """Keep rows of the given summary levels, compared as text.

    A string comparison is pushed into the Parquet scan; a numeric cast of
    the code would not be, and would fail on codes such as '61C'.
    """
    if len(levels) == 1:
        return df.where(F.col("SUMLEV") == F.lit(levels[0]))
    return df.where(F.col("SUMLEV").isin(*levels))


def without_blocks(df: DataFrame) -> DataFrame:
    """Drop block records; rows without a level are dropped too."""
    return df.where(F.col("SUMLEV").isNotNull() & (F.col("SUMLEV") != F.lit(LEVEL_BLOCK)))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per stored record (YEAR, STUSAB, LOGRECNO).

    Copies of a record share its key and are identical, so de-duplicating
    whole rows keeps exactly one row per key. ``distinct`` over the
    projected columns is a hash aggregate with a map-side partial step: a
    record stored many times collapses before the shuffle, and the shuffle
    key is the fine-grained record, so no state or level pins one task.
    (Keeping the first of each text column by key instead would fall back
    to a sort-based aggregate that sorts every row twice.)
    """
    return df.distinct()


def level_records(
    area: DataFrame,
    levels: str | Iterable[str],
    columns: Iterable[str],
    where=None,
) -> DataFrame:
    """Distinct records of some levels with only the needed columns.

    Projection and the level filter come first so that the scan reads only
    these columns and skips row groups of other levels.
    """
    levels = (levels,) if isinstance(levels, str) else tuple(levels)
    wanted = list(dict.fromkeys([*RECORD_KEY, "SUMLEV", *columns]))
    df = at_levels(area.select(*wanted), *levels)
    if where is not None:
        df = df.where(where)
    return distinct_records(df)


def counties(area: DataFrame, columns: Iterable[str], where=None) -> DataFrame:
    """Distinct county records (level 050) with the needed columns."""
    return level_records(area, "050", columns, where)


def states(area: DataFrame, columns: Iterable[str], where=None) -> DataFrame:
    """Distinct state records (level 040) with the needed columns."""
    return level_records(area, "040", columns, where)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, repeats kept; a column some tables lack is NULL there.

    Census years publish different columns (2000 has no housing cells), so
    yearly tables are combined by name rather than by position.
    """
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
