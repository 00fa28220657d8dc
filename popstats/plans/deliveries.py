"""What a new delivery of a table changed.

Both versions are reduced to a key and a fingerprint per record, which is all
that is shuffled to find the differences. Whole records are fetched only for
those that changed, to name their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstats.layouts import RECORD_KEY
from popstats.session import fresh_output
from popstats.sources.sinks import materialize


def fingerprint(columns: Sequence[str]) -> Column:
    """96 bits of a record's values. Hashes skip NULLs, so which values are NULL is hashed as well."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(missing, *columns).alias("a"), F.hash(*columns, missing).alias("b"))


def delivery_changes(old: DataFrame, new: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record that isn't the same in both: its key, ``change`` and ``changed_columns``.

    ``change`` is 'added', 'removed' or 'changed'. NULL equals NULL, and text
    differs by case and spaces too. Order and repeats of rows don't matter.
    Both versions have the same columns, in any order.
    """
    spark, key = old.sparkSession, list(key)
    others = sorted(c for c in old.columns if c not in key)

    def marked(df: DataFrame, side: str) -> DataFrame:
        return df.select(*key, fingerprint(others).alias(side))

    both = marked(old, "old").unionByName(marked(new, "new"), allowMissingColumns=True)
    found = both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("NOT (old <=> new)")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = materialize(spark, found.select(*key, change.alias("change")), fresh_output(spark, "delivery_changes"))
    changed = found.where("change = 'changed'").select(*key)

    def values(df: DataFrame, side: str) -> DataFrame:
        return df.join(changed, key, "left_semi").dropDuplicates(key).select(*key, F.struct(*others).alias(side))

    differs = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in others]
    named = (
        values(old, "before")
        .join(values(new, "after"), key)
        .select(*key, F.lit("changed").alias("change"), F.array_compact(F.array(*differs)).alias("changed_columns"))
    )
    rest = found.where("change <> 'changed'").withColumn("changed_columns", F.array().cast("array<string>"))
    return named.unionByName(rest)


def change_counts(changes: DataFrame, by: Sequence[str] = ("YEAR", "STUSAB")) -> DataFrame:
    """Added, removed and changed records per slice."""
    kinds = ("added", "removed", "changed")
    return changes.groupBy(*by).agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
