"""Sorted exports, deliveries, partial results, lookups from CSV and stacked levels."""

import os
from functools import cmp_to_key

import pytest
from pyspark.sql import functions as F

from popstats.plans.deliveries import change_counts, delivery_changes
from popstats.plans.national_summary import deliver, national_summary
from popstats.plans.published_levels import combine_published_levels_job, published_levels
from popstats.plans.sorted_export import export_sorted, read_bounds, read_sorted
from popstats.session import fresh_output
from popstats.sources.lookup_files import import_lookup_files
from popstats.sources.parquet import scan_glob
from popstats.sources.tables import read_table

AREA = "YEAR int, STUSAB string, LOGRECNO long, SUMLEV string, POP100 long, HU100 long, CBSA string"


def test_files_read_in_order_are_sorted(spark):
    rows = [(2000 + 10 * (i % 3), "AB", i, None if i % 11 == 0 else i * 7919 % 50) for i in range(500)]
    df = spark.createDataFrame(rows, "YEAR int, STUSAB string, LOGRECNO long, POP100 long").repartition(5)
    path = fresh_output(spark, "sorted")
    export_sorted(df.limit(20), path, "POP100", files=3)
    export_sorted(df, path, "POP100", files=7)  # Replaces the first.
    order = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[:3]))
    got = [tuple(r) for r in read_sorted(spark, path).orderBy("position").collect()]
    assert got == [(i, *r) for i, r in enumerate(order, 1)]
    bounds = read_bounds(spark, path).orderBy("first_position").collect()
    assert len(bounds) > 3 and [r["file"] for r in bounds] == sorted(r["file"] for r in bounds)
    for r in bounds:
        part = [x[3] for x in order[r["first_position"] - 1 :][: r["records"]] if x[3] is not None]
        assert (r["lowest"], r["highest"]) == (min(part, default=None), max(part, default=None))


def test_delivery_changes(spark):
    old = spark.createDataFrame(
        [(2020, "AB", 1, "x", 5, None), (2020, "AB", 1, "x", 5, None), (2020, "AB", 2, None, 5, 1), (2020, "AB", 3, "x", 5, 1),
         (2020, "CD", 1, "x", None, 7), (2010, "AB", 1, "x", 5, 1)],
        "YEAR int, STUSAB string, LOGRECNO long, NAME string, A long, B long",
    )
    new = spark.createDataFrame(
        [(1, 2, None, "AB", 2020, 5), (None, 1, "x", "AB", 2020, 5), (1, 3, "X ", "AB", 2020, 6), (None, 1, "x", "CD", 2020, 7),
         (1, 9, "x", "AB", 2010, 5)],
        "B long, LOGRECNO long, NAME string, STUSAB string, YEAR int, A long",
    )
    changes = delivery_changes(old, new)
    assert sorted(map(tuple, changes.collect())) == [
        (2010, "AB", 1, "removed", []),
        (2010, "AB", 9, "added", []),
        (2020, "AB", 3, "changed", ["A", "NAME"]),
        (2020, "CD", 1, "changed", ["A", "B"]),  # The value only moved to the next column.
    ]
    assert sorted(map(tuple, change_counts(changes).collect())) == [(2010, "AB", 1, 1, 0), (2020, "AB", 0, 0, 1), (2020, "CD", 0, 0, 1)]
    assert delivery_changes(old, old.union(old)).collect() == []


def summary(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary_follows_its_deliveries(spark):
    first = [(2020, "AB", 1, "050", 10, 1, "100"), (2020, "AB", 1, "050", 10, 1, "100"), (2020, "AB", 2, "050", 30, None, "200"),
             (2020, "AB", 3, "040", 999, 9, None), (2020, "CD", 1, "050", 5, 2, "100"), (2010, "CD", 1, "050", None, None, None)]
    store = fresh_output(spark, "summary")
    deliver(spark.createDataFrame(first, AREA), store)
    assert summary(national_summary(spark, store)) == [(2010, None, None, None, 0), (2020, 45, 3, 30, 2)]
    kept = set(spark.read.parquet(store).where("STUSAB = 'CD'").inputFiles())
    deliver(spark.createDataFrame([(2020, "AB", 7, "050", 1, 1, "300")], AREA), store)
    assert summary(national_summary(spark, store)) == [(2010, None, None, None, 0), (2020, 6, 3, 5, 2)]
    assert kept & set(spark.read.parquet(store).inputFiles())
    # A slice that no longer holds counties leaves the summary.
    deliver(spark.createDataFrame([(2020, "AB", 7, "040", 1, 1, "300")], AREA), store)
    assert summary(national_summary(spark, store)) == [(2010, None, None, None, 0), (2020, 5, 2, 5, 1)]


def test_lookup_files(spark, tmp_path):
    # Made-up names with everything that CSV has to quote.
    (tmp_path / "state_codes.csv").write_text('state,stusab,state_name,statens\n1,AB, Ab Land ,1\n02,CD,"C, ""D""",2\n')
    (tmp_path / "county_names.csv").write_text('fips_state,fips_county,state_name,county_name\n1,7,x,"Zwei\nZeilen"\n01,007,x,Añasco\n2,1234,x,""\n')
    (tmp_path / "place_names.csv").write_text("fips_state,fips_place,place_name\n01,00042,back\\slash\n")
    assert sorted(map(tuple, import_lookup_files(spark, str(tmp_path)).collect())) == [
        ("county", "01", "007", "Añasco"), ("county", "02", "1234", None), ("place", "01", "00042", "back\\slash"),
        ("state", "01", "01", "Ab Land"), ("state", "02", "02", 'C, "D"'),
    ]


def test_glob_reads_matching_files_only(spark):
    df = spark.createDataFrame([(2010, "XA", "01"), (2020, "XB", "02"), (2020, "AX", "03"), (2020, "xa", "04")], "YEAR int, STUSAB string, STATE string")
    path = fresh_output(spark, "folders")
    df.write.partitionBy("YEAR", "STUSAB").parquet(path)
    found = scan_glob(spark, path, "YEAR=*/STUSAB=X*/*.parquet", df.schema)
    assert sorted(map(tuple, found.select(df.columns).collect())) == [(2010, "XA", "01"), (2020, "XB", "02")]
    assert len(found.inputFiles()) == 2
    for schema in (None, df.schema):
        none = scan_glob(spark, path, "YEAR=*/STUSAB=Q*/*.parquet", schema)
        assert none.collect() == [] and set(none.columns) == set(df.columns)


def test_stacked_levels_keep_every_value(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = {name: read_table(spark, root, name) for name in ("area_counts", "place_district_counts")}
    stacked = published_levels(tables)
    for name, table in tables.items():
        part = stacked.where(F.col("source") == name)
        assert part.select(table.columns).exceptAll(table).isEmpty() and part.count() == table.count()
        for column in set(stacked.columns) - {*table.columns, "source"}:
            assert part.where(F.col(column).isNotNull()).isEmpty()
    view = combine_published_levels_job(spark, root)
    assert view.count() == stacked.count()
    sizes = view.select(F.size("fields").alias("f"), F.size("cells").alias("c")).distinct().collect()
    assert [tuple(r) for r in sizes] == [(18, 56)]


@pytest.mark.parametrize("seats,people", [(435, None), (7, [10, 10, 10]), (9, [7, 7, 2, 1]), (4, [3, 0, 1])])
def test_seats_are_won_by_exact_priorities(spark, seats, people):
    from popstats.analyses.apportionment import house_apportionment

    people = people or [(i * 7919 % 977 + 1) * 40_503 for i in range(50)]
    held = [1] * len(people)

    def before(a, b):
        """Negative if a has the higher priority: population squared over n (n + 1), as whole numbers."""
        x, y = (people[i] ** 2 * held[j] * (held[j] + 1) for i, j in ((a, b), (b, a)))
        return (y > x) - (x > y) or a - b

    for _ in range(seats - len(people)):
        held[min(range(len(people)), key=cmp_to_key(before))] += 1
    rows = [(2020, "AB", i, "040", n, f"{i + 1:02d}") for i, n in enumerate(people)]
    df = spark.createDataFrame(rows, "YEAR int, STUSAB string, LOGRECNO long, SUMLEV string, POP100 long, STATE string")
    got = {r["state"]: r["seats"] for r in house_apportionment(df, seats).where("state <> '72'").collect()}
    assert got == {f"{i + 1:02d}": n for i, n in enumerate(held)}
