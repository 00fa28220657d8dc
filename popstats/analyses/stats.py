"""Distribution statistics over counties: quantiles, distinct counts and clusters.

Exact quantiles use a two-pass selection: an approximate quantile summary
(a mergeable sketch, built map-side) brackets each target rank in a narrow
value interval, and a second pass counts the values below the interval and
ranks only the few values inside it. No year's values ever meet in one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.layouts import RACE_GROUPS
from popstats.operators.records import counties
from popstats.session import fresh_output
from popstats.sources.sinks import materialize
from popstats.sources.tables import AREA_COUNTS, on_tables

QUANTILES = ("0.25", "0.5", "0.75", "0.9")


def _county_values(area: DataFrame) -> DataFrame:
    return counties(area, ["POP100"]).where(F.col("POP100").isNotNull()).select("YEAR", F.col("POP100").alias("v"))


def _quantile_rows(quantiles: tuple[str, ...]) -> F.Column:
    return F.explode(F.array(*[F.lit(Decimal(q)) for q in quantiles])).alias("quantile")


def county_population_quantiles(
    area: DataFrame, quantiles: tuple[str, ...] = QUANTILES, accuracy: int = 100_000
) -> DataFrame:
    """Exact lower-nearest-rank quantiles of county population per census.

    For q and n values, the answer is the k-th smallest value with
    k = ceil(q * n), computed in exact decimal arithmetic.
    """
    vals = _county_values(area)
    slack = 3.0 / accuracy
    probes = sorted({min(1.0, max(0.0, float(q) + d)) for q in quantiles for d in (-slack, slack)})
    summary = vals.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in probes]), accuracy).alias("probe_values"),
    )
    # One row per (year, quantile) with the target rank and a bracket [lo, hi]
    # that is guaranteed to contain the k-th value: the sketch's rank error is
    # at most n / accuracy, and the probes sit 3 n / accuracy away from q.
    targets = summary.select("YEAR", "n", "probe_values", _quantile_rows(quantiles))
    k = F.ceil(F.col("n").cast("decimal(20,0)") * F.col("quantile")).cast("bigint")
    lo_idx = {q: probes.index(min(1.0, max(0.0, float(q) - slack))) for q in quantiles}
    hi_idx = {q: probes.index(min(1.0, max(0.0, float(q) + slack))) for q in quantiles}

    def pick(indexes):
        expr = None
        for q, i in indexes.items():
            cond = F.col("quantile") == F.lit(Decimal(q))
            val = F.col("probe_values").getItem(i)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr

    brackets = targets.select(
        F.col("YEAR").alias("t_year"),
        "quantile",
        F.greatest(k, F.lit(1).cast("bigint")).alias("k"),
        pick(lo_idx).alias("lo"),
        pick(hi_idx).alias("hi"),
    )
    # The bracket table has one row per (year, quantile): a fixed, tiny size.
    joined = vals.join(F.broadcast(brackets), F.col("YEAR") == F.col("t_year"))
    below = joined.groupBy("t_year", "quantile", "k").agg(
        F.count(F.when(F.col("v") < F.col("lo"), F.lit(1))).alias("below")
    )
    # Values inside the bracket are counted per distinct value first (a
    # partial aggregate before the shuffle), so a value repeated by a third of
    # all rows is one row here. The distinct values inside a bracket span at
    # most a few n / accuracy ranks, which bounds the running sum below.
    inside = (
        joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("t_year", "quantile", "v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy("t_year", "quantile").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, ["t_year", "quantile"]).withColumn(
        "_upto", F.sum("_c").over(running) + F.col("below")
    )
    answer = ranked.where((F.col("_upto") - F.col("_c") < F.col("k")) & (F.col("k") <= F.col("_upto")))
    return answer.select(
        F.col("t_year").alias("year"), F.col("quantile").cast("double").alias("quantile"), F.col("v").alias("value")
    )


def approx_county_population_quantiles(
    area: DataFrame, quantiles: tuple[str, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate county population quantiles per census; rank error at most n / accuracy."""
    vals = _county_values(area)
    qs = [float(q) for q in quantiles]
    summary = vals.groupBy("YEAR").agg(
        F.percentile_approx("v", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values")
    )
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value")))
    return summary.select(F.col("YEAR").alias("year"), rows.alias("r")).select(
        "year", F.col("r.quantile").alias("quantile"), F.col("r.value").alias("value")
    )


def approx_distinct_areas(area: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """Approximate distinct (STUSAB, LOGRECNO) areas per census year and level.

    One HyperLogLog sketch of ``2 ** sketch_bits`` registers per group. It is
    exact while a group has few areas and within a percent beyond that.
    """
    known = F.col("STUSAB").isNotNull() & F.col("LOGRECNO").isNotNull()
    sketch = F.hll_sketch_agg(F.xxhash64("STUSAB", "LOGRECNO"), sketch_bits)
    return (
        area.where(known)
        .groupBy(F.col("YEAR").alias("year"), F.col("SUMLEV").alias("sumlev"))
        .agg(F.hll_sketch_estimate(sketch).alias("areas"))
    )


SHARE_COLS = [f"s_{name}" for name, _ in RACE_GROUPS]


def _assignment(centers: list[list[float]]) -> F.Column:
    """Index of the nearest center by squared distance; ties go to the lower index."""
    options = []
    for i, center in enumerate(centers):
        dist = None
        for col, c in zip(SHARE_COLS, center):
            term = F.pow(F.col(col) - F.lit(float(c)), F.lit(2.0))
            dist = term if dist is None else dist + term
        options.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.least(*options).getField("i") if len(options) > 1 else options[0].getField("i")


def county_race_clusters(area: DataFrame, k: int = 5, year: int = 2020) -> DataFrame:
    """Group counties into k clusters by racial composition (Lloyd's k-means).

    Centers start at the points of the first k counties by (STATE, COUNTY).
    Each iteration is one Spark job: assignments are a column expression over
    the current k centers, and the new centers (k rows) come back to the
    driver together with whether any assignment changed. It ends when none
    does. The points are stored once and read by every iteration.
    """
    cells = [c for _, c in RACE_GROUPS]
    recs = counties(area, ["STATE", "COUNTY", "P0010001", *cells], F.col("YEAR") == year)
    for c in ["P0010001", *cells]:
        recs = recs.where(F.col(c).isNotNull())
    recs = recs.where(F.col("P0010001") > 0)
    sums = recs.groupBy("STATE", "COUNTY").agg(*[F.sum(c).alias(c) for c in ["P0010001", *cells]])
    points = sums.select(
        "STATE",
        "COUNTY",
        *[(F.col(c).cast("double") / F.col("P0010001").cast("double")).alias(s) for c, s in zip(cells, SHARE_COLS)],
    )
    spark = area.sparkSession
    points = materialize(spark, points, fresh_output(spark, "county_race_points"))

    first = points.orderBy("STATE", "COUNTY").limit(k).collect()
    centers = [[row[s] for s in SHARE_COLS] for row in first]
    if not centers:
        return points.select(
            F.col("STATE").alias("state"), F.col("COUNTY").alias("county"),
            F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"),
        ).limit(0)

    previous = None
    while True:
        current = _assignment(centers)
        stats = points.withColumn("_c", current)
        changed = (current != _assignment(previous)) if previous is not None else F.lit(True)
        rows = (
            stats.withColumn("_changed", changed)
            .groupBy("_c")
            .agg(*[F.avg(s).alias(s) for s in SHARE_COLS], F.max("_changed").alias("_changed"))
            .collect()
        )
        any_change = any(r["_changed"] for r in rows)
        if not any_change:
            break
        previous = centers
        centers = [list(c) for c in centers]
        for r in rows:
            centers[r["_c"]] = [r[s] for s in SHARE_COLS]

    final = _assignment(centers)
    center_cols = [F.array(*[F.lit(float(v)) for v in c]) for c in centers]
    chosen = F.element_at(F.array(*center_cols), final + 1) if len(center_cols) > 1 else center_cols[0]
    dist = None
    for j, s in enumerate(SHARE_COLS):
        term = F.pow(F.col(s) - chosen.getItem(j), F.lit(2.0))
        dist = term if dist is None else dist + term
    return points.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        final.cast("int").alias("cluster"),
        F.sqrt(dist).alias("distance"),
    )


county_population_quantiles_job = on_tables(county_population_quantiles, AREA_COUNTS)
approx_county_population_quantiles_job = on_tables(approx_county_population_quantiles, AREA_COUNTS)
approx_distinct_areas_job = on_tables(approx_distinct_areas, AREA_COUNTS)
county_race_clusters_job = on_tables(county_race_clusters, AREA_COUNTS)
