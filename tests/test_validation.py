"""Raw line validation against plain-Python checks, and the quarantine split."""

import os
import tempfile

import pytest

import brute
from popstats.plans import validation


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reasons_match_python_checks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    geo = spark.read.parquet(f"{root}/geo_lines.parquet")
    segs = spark.read.parquet(f"{root}/segment_lines.parquet")
    path = tempfile.mkdtemp(prefix="checked-lines-")
    reasons = validation.validate_raw_lines(spark, geo, segs, path)
    got = {tuple(r) for r in reasons.collect()}
    assert got == brute.line_reasons(root)
    assert reasons.count() == len(got)
    # Clean lines are exactly the unflagged ones, unchanged.
    flagged = {(t, f, n) for t, f, n, _ in got}
    clean_geo = validation.checked_lines(spark, path, "geo_lines", flagged=False)
    assert clean_geo.columns == geo.columns
    expected_clean = [r for r in geo.collect() if ("geo_lines", r.file_name, r.line_no) not in flagged]
    assert sorted(map(tuple, clean_geo.collect())) == sorted(map(tuple, expected_clean))
    # Clean and quarantined lines together are the input, records included.
    for table, lines in (("geo_lines", geo), ("segment_lines", segs)):
        kept = validation.checked_lines(spark, path, table, flagged=False)
        quarantined = validation.checked_lines(spark, path, table, flagged=True)
        assert quarantined.where("size(reasons) = 0").count() == 0
        both = kept.union(quarantined.drop("reasons"))
        assert sorted(map(repr, both.collect())) == sorted(map(repr, lines.collect()))


def test_repeated_lines_without_keys_and_empty_tables(spark):
    # Lines made up for this test: one delivered twice without a number, one without a file name, one short.
    geo = spark.createDataFrame([], "file_name string, line_no bigint, record binary")
    rows = [("qa000022000.pl", None, "x"), ("qa000022000.pl", None, "x"), (None, 7, "y"), ("qa000022000.pl", 1, None)]
    segs = spark.createDataFrame(rows, "file_name string, line_no bigint, record string")
    path = tempfile.mkdtemp(prefix="checked-lines-")
    got = {tuple(r) for r in validation.validate_raw_lines(spark, geo, segs, path).collect()}
    assert ("segment_lines", "qa000022000.pl", None, "duplicate") in got
    assert ("segment_lines", None, 7, "unknown_year") in got
    assert validation.checked_lines(spark, path, "geo_lines", flagged=False).count() == 0
    both = [validation.checked_lines(spark, path, "segment_lines", flagged=x).drop("reasons") for x in (True, False)]
    assert sorted(map(repr, both[0].union(both[1]).collect())) == sorted(map(repr, segs.collect()))
