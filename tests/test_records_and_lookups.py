"""Stacking yearly tables by name and reading CSV lookups as text."""

import os
import tempfile

from popstats.operators.records import stack_by_name
from popstats.sources.tables import read_csv_lookup


def test_stack_by_name_fills_missing_columns_and_keeps_repeats(spark):
    y2000 = spark.createDataFrame([(2000, "AA", 5), (2000, "AA", 5)], "YEAR int, STUSAB string, POP100 bigint")
    y2010 = spark.createDataFrame([(7, "BB", 2010, 9)], "HU100 bigint, STUSAB string, YEAR int, POP100 bigint")
    out = stack_by_name([y2000, y2010])
    assert out.columns == ["YEAR", "STUSAB", "POP100", "HU100"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(2000, "AA", 5, None), (2000, "AA", 5, None), (2010, "BB", 9, 7)], key=repr
    )


def test_csv_lookup_keeps_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("state,stusab,state_name\n01,AA,Alpha\n007,BB, Beta \n")
    rows = read_csv_lookup(spark, path).collect()
    assert [tuple(r) for r in rows] == [("01", "AA", "Alpha"), ("007", "BB", " Beta ")]
    assert dict(read_csv_lookup(spark, path).dtypes) == {"state": "string", "stusab": "string", "state_name": "string"}


def test_partition_codes_keep_leading_zeros_with_a_schema(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from popstats.sources.parquet import scan_dataset

    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "by_state")
    rows = spark.createDataFrame([("01", 5), ("72", 7)], "STATE string, POP100 bigint")
    rows.write.partitionBy("STATE").parquet(path)
    inferred = {r.STATE for r in scan_dataset(spark, path).collect()}
    assert inferred == {1, 72}
    schema = StructType([StructField("POP100", LongType()), StructField("STATE", StringType())])
    kept = {(r.STATE, r.POP100) for r in scan_dataset(spark, path, schema).collect()}
    assert kept == {("01", 5), ("72", 7)}
