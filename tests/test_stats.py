"""Distribution statistics against plain-Python answers on small built tables."""

import math
import random
from decimal import Decimal

import pytest

from popstats.analyses import stats

COLUMNS = "YEAR int, STUSAB string, LOGRECNO bigint, SUMLEV string, POP100 bigint"


def nearest_rank(values, q):
    values = sorted(values)
    k = max(1, math.ceil(len(values) * Decimal(q)))
    return values[k - 1]


def county_rows(values_by_year):
    rows = []
    for year, values in values_by_year.items():
        for i, v in enumerate(values):
            rows.append((year, "ZZ", i + 1, "050", v))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_with_heavy_ties(spark, seed):
    rnd = random.Random(seed)
    # One value held by more than a third of the rows, a long tail, NULLs,
    # a one-row year and a year of identical values.
    big = [500] * 700 + [rnd.randint(0, 10_000) for _ in range(1300)] + [None] * 50
    values_by_year = {2000: big, 2010: [42], 2020: [7] * 300}
    rows = county_rows(values_by_year)
    # Rows of another level and a stored copy of a county record must not count.
    rows.append((2000, "ZZ", 999_999, "040", 10**9))
    rows.append(rows[0])
    area = spark.createDataFrame(rows, COLUMNS)

    got = {(r.year, r.quantile): r.value for r in stats.county_population_quantiles(area, accuracy=100).collect()}
    want = {}
    for year, values in values_by_year.items():
        present = [v for v in values if v is not None]
        for q in stats.QUANTILES:
            want[(year, float(q))] = nearest_rank(present, q)
    assert got == want


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(7)
    values = [rnd.randint(0, 1_000_000) for _ in range(5000)]
    area = spark.createDataFrame(county_rows({2010: values}), COLUMNS)
    ordered = sorted(values)
    for r in stats.approx_county_population_quantiles(area, accuracy=1000).collect():
        low = ordered.index(r.value)
        high = len(ordered) - 1 - ordered[::-1].index(r.value)
        target = r.quantile * len(ordered)
        assert low - len(ordered) / 1000 - 1 <= target <= high + len(ordered) / 1000 + 1


def test_approx_distinct_areas_counts_small_groups_exactly(spark):
    rows = [(2020, "AA", i, "050", 1) for i in range(40)] + [(2020, "BB", i, "050", 1) for i in range(40)]
    rows += [(2020, "AA", 3, "050", 1)] * 5 + [(2020, None, 1, "050", 1)]
    area = spark.createDataFrame(rows, COLUMNS)
    out = {(r.year, r.sumlev): r.areas for r in stats.approx_distinct_areas(area).collect()}
    assert out == {(2020, "050"): 80}


def test_approx_distinct_areas_of_large_and_small_groups(spark):
    rows = [(2020, "AA", i, "050", 1) for i in range(90)] + [(2020, "AA", i, "140", 1) for i in range(20_000)]
    out = {r.sumlev: r.areas for r in stats.approx_distinct_areas(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert out["050"] == 90 and abs(out["140"] - 20_000) < 200
