"""Prior-period columns and first-per-group selection on small built tables."""

from pyspark.sql import functions as F

from popstats.operators.periods import with_delta, with_pct_changes, with_prior, with_priors
from popstats.operators.ranking import first_per_group, top_k_per_group

ROWS = [
    ("A", 2000, 100),
    ("A", 2010, 150),
    ("A", 2020, None),
    ("B", 2010, 0),
    ("B", 2020, 40),
    ("C", 2000, 10),
    ("C", 2020, 5),
]


def frame(spark):
    return spark.createDataFrame(ROWS, "area string, year int, pop bigint")


def by_key(df, *cols):
    return {(r.area, r.year): tuple(r[c] for c in cols) for r in df.collect()}


def test_prior_is_the_latest_earlier_period(spark):
    out = by_key(with_prior(frame(spark), ["area"], "year", "pop", "prior"), "prior")
    assert out == {
        ("A", 2000): (None,), ("A", 2010): (100,), ("A", 2020): (150,),
        ("B", 2010): (None,), ("B", 2020): (0,),
        ("C", 2000): (None,), ("C", 2020): (10,),
    }
    assert by_key(with_priors(frame(spark), ["area"], "year", {"pop": "prior"}), "prior") == out


def test_delta_fills_only_the_first_period(spark):
    out = by_key(with_delta(frame(spark), ["area"], "year", "pop", "delta"), "delta")
    assert out == {
        ("A", 2000): (0,), ("A", 2010): (50,), ("A", 2020): (None,),
        ("B", 2010): (0,), ("B", 2020): (40,),
        ("C", 2000): (0,), ("C", 2020): (-5,),
    }


def test_pct_change_is_null_for_a_zero_or_null_base(spark):
    out = by_key(with_pct_changes(frame(spark), ["area"], "year", {"pop": "pct"}), "pct")
    assert out == {
        ("A", 2000): (None,), ("A", 2010): (50.0,), ("A", 2020): (None,),
        ("B", 2010): (None,), ("B", 2020): (None,),
        ("C", 2000): (None,), ("C", 2020): (-50.0,),
    }


def test_first_and_top_k_per_group(spark):
    df = frame(spark).where(F.col("pop").isNotNull())
    first = {r.area: r.year for r in first_per_group(df, ["area"], [F.col("pop").desc(), F.col("year")]).collect()}
    assert first == {"A": 2010, "B": 2020, "C": 2000}
    top = top_k_per_group(df, 2, ["area"], [F.col("year").desc()]).collect()
    assert sorted((r.area, r.year, r["rank"]) for r in top) == [
        ("A", 2000, 2), ("A", 2010, 1), ("B", 2010, 2), ("B", 2020, 1), ("C", 2000, 2), ("C", 2020, 1)
    ]
