"""Builds from parsed, bucketed records against a plain linker of the raw lines."""

import os
import tempfile

import pytest

import brute
from popstats.plans.combine import allowlist_entries, kept_columns
from popstats.plans.stored_parts import linked_parts, save_parts
from popstats.sources.tables import read_table


def by_key(df):
    rows = [r.asDict() for r in df.collect()]
    found = {(r["YEAR"], r["STUSAB"], r["LOGRECNO"]): r for r in rows}
    assert len(found) == len(rows), "a record is linked more than once"
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_builds_of_several_column_choices_join_without_a_shuffle(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    geo, segments = read_table(spark, root, "geo_lines"), read_table(spark, root, "segment_lines")
    # A second run with lines that came again replaces the tables of the first.
    for lines in (geo.limit(5), geo.union(geo)):
        save_parts(spark, lines, segments, "parts_test", tempfile.mkdtemp(prefix="parts-"), buckets=3)
    allowed = kept_columns(allowlist_entries(read_table(spark, root, "column_allowlist")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Small tables would be broadcast, which large ones can't be.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for kept in (allowed, kept_columns(["NAME", "SUMLEV", "P0030001"]), kept_columns(["COUNTY"])):
            built = linked_parts(spark, "parts_test", kept)
            plan = built._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert by_key(built) == brute.build_combined(root, kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
