"""A linear model of county growth, fitted from sums that one pass over the counties gives."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import pct_change, percent, ratio, square_miles
from popstats.operators.records import counties
from popstats.sources.tables import AREA_COUNTS, on_tables

GROWTH_FACTORS = ("density", "vacancy_pct", "minority_pct", "adult_pct")
RESULT = "term string, coefficient double, standard_error double, r_squared double, counties long"


def least_squares(rows: DataFrame, outcome: str, factors: tuple[str, ...]) -> DataFrame:
    """Ordinary least squares with an intercept: one row per term.

    ``coefficient``, ``standard_error``, and the same ``r_squared`` and number of rows
    (``counties``) in each. Means and covariances are all that reaches the
    driver; Spark keeps them relative to running means, so large values lose
    no digits. Rows with a missing value are left out. The doubles are NULL if
    there are no more rows than terms or the terms depend on each other.
    """
    columns = [*factors, outcome]
    k = len(factors)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    known = rows.select(*columns).dropna()
    sums = known.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
    ).first()
    n, spark = sums["n"], rows.sparkSession
    terms = ["intercept", *factors]
    unknown = spark.createDataFrame([(t, None, None, None, n) for t in terms], RESULT)
    if n <= k + 1:
        return unknown
    spread = np.zeros((k + 1, k + 1))
    for (a, b), value in zip(pairs, sums["covariances"]):
        i, j = columns.index(a), columns.index(b)
        spread[i, j] = spread[j, i] = value
    scale = np.sqrt(np.diag(spread)[:k])
    if not scale.all():
        return unknown
    alike = spread[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike).min() < 1e-10:
        return unknown
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    slopes = inverse @ spread[:k, k]
    means = np.array(sums["means"])
    total = spread[k, k]
    residual = max(0.0, total - slopes @ spread[:k, k])
    variance = residual * n / (n - k - 1)
    errors = [variance / n * (1 + means[:k] @ inverse @ means[:k]), *(variance / n * np.diag(inverse))]
    found = [means[k] - slopes @ means[:k], *slopes]
    explained = 1 - residual / total if total else None
    return spark.createDataFrame(
        [(t, float(c), math.sqrt(e), None if explained is None else float(explained), n) for t, c, e in zip(terms, found, errors)],
        RESULT,
    )


def county_growth_factors(area: DataFrame) -> DataFrame:
    """Growth of each county from 2010 to 2020 in percent, with its density, vacancy, minorities and adults in 2010."""
    cells = ["POP100", "AREALAND", "H0010001", "H0010003", "P0010001", "P0020005", "P0030001"]
    placed = F.col("STATE").isNotNull() & F.col("COUNTY").isNotNull() & F.col("YEAR").isin(2010, 2020)
    recs = counties(area, ["STATE", "COUNTY", *cells], placed)
    before = [F.sum(F.when(F.col("YEAR") == 2010, F.col(c))).alias(c) for c in cells]
    later = F.sum(F.when(F.col("YEAR") == 2020, F.col("POP100"))).alias("later")
    sums = recs.groupBy("STATE", "COUNTY").agg(*before, later)
    return sums.select(
        "STATE",
        "COUNTY",
        pct_change("later", "POP100").alias("growth_pct"),
        ratio("POP100", square_miles("AREALAND")).alias("density"),
        percent("H0010003", "H0010001").alias("vacancy_pct"),
        percent(F.col("P0010001") - F.col("P0020005"), "P0010001").alias("minority_pct"),
        percent("P0030001", "P0010001").alias("adult_pct"),
    )


def county_growth_drivers(area: DataFrame) -> DataFrame:
    """How far density, housing vacancy and composition in 2010 explain the growth of counties to 2020."""
    return least_squares(county_growth_factors(area), "growth_pct", GROWTH_FACTORS)


county_growth_drivers_job = on_tables(county_growth_drivers, AREA_COUNTS)
