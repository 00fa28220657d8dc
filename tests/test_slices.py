"""Loading slices of the combined table again."""

import os

from pyspark.sql import functions as F

from popstats.plans import combine
from popstats.session import fresh_output


def test_slice_in_which_nothing_links_is_emptied_and_columns_keep_their_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    geo, segs, allowed = (
        spark.read.parquet(f"{root}/{t}.parquet") for t in ("geo_lines", "segment_lines", "column_allowlist")
    )
    kept = combine.kept_columns(combine.allowlist_entries(allowed))
    path = fresh_output(spark, "slices")
    slices = combine.delivered_slices(geo, segs)[:3]
    combine.load_slices(geo, segs, kept, path, slices)
    table = combine.read_combined(spark, path, kept)
    assert table.columns == kept

    def counts():
        rows = combine.read_combined(spark, path).groupBy("YEAR", "STUSAB").count().collect()
        return {(r["YEAR"], r["STUSAB"]): r["count"] for r in rows}

    before = counts()
    year, state = next(iter(before))
    without = segs.where(~F.col("file_name").contains("00002"))
    combine.load_slice(geo, without, kept, path, year, state)
    assert counts() == {k: n for k, n in before.items() if k != (year, state)}
    combine.load_slice(geo, segs, kept, path, year, state)
    assert counts() == before


def test_stray_records_leave_the_slice_of_their_state_as_it_is(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    geo, segs, allowed = (
        spark.read.parquet(f"{root}/{t}.parquet") for t in ("geo_lines", "segment_lines", "column_allowlist")
    )
    kept = combine.kept_columns(combine.allowlist_entries(allowed))
    path = fresh_output(spark, "stray")
    slices = [x for x in combine.delivered_slices(geo, segs) if x[0] == 2020][:2]
    combine.load_slices(geo, segs, kept, path, slices)

    def counts():
        rows = combine.read_combined(spark, path).groupBy("YEAR", "STUSAB").count().collect()
        return {(r["YEAR"], r["STUSAB"]): r["count"] for r in rows}

    before = counts()
    assert len(before) == 2
    # Every record of the first state also lies in the files of the second one.
    first, second = (state.lower() for _, state in slices)

    def with_strays(lines):
        strays = lines.where(F.col("file_name").startswith(first) & F.col("file_name").endswith("2020.pl"))
        return lines.union(strays.withColumn("file_name", F.concat(F.lit(second), F.substring("file_name", 3, 99))))

    some = geo.where(~F.col("file_name").startswith(first)).union(geo.where(F.col("file_name").startswith(first)).limit(3))
    combine.load_slice(with_strays(some), with_strays(segs), kept, path, *slices[1])
    assert counts() == before
