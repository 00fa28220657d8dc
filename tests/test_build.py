"""Building the combined table from raw lines: batch, rerun, slice by slice and streaming."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from popstats.plans import combine
from popstats.sources.tables import read_table
from popstats.streaming import ingest
from popstats.streaming.sources import read_stream


def table_rows(df, kept):
    """The table as {record key: row}; a key stored twice fails the test."""
    rows = df.select(*kept).collect()
    by_key = {(r["YEAR"], r["STUSAB"], r["LOGRECNO"]): {c: r[c] for c in kept} for r in rows}
    assert len(by_key) == len(rows), "a record key is stored more than once"
    return by_key


def build(spark, root, out):
    return combine.build_combined(
        spark,
        read_table(spark, root, "geo_lines"),
        read_table(spark, root, "segment_lines"),
        read_table(spark, root, "column_allowlist"),
        out,
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_matches_python_linker_and_reruns_cleanly(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="build-"), "combined")
    kept = build(spark, root, out)
    assert "POPDENS" not in kept and "p0010001" not in kept and "P0030001" in kept
    written = combine.read_combined(spark, out)
    assert set(written.columns) == set(kept)
    first = table_rows(written, kept)
    assert first == brute.build_combined(root, kept)
    assert glob.glob(f"{out}/YEAR=*/STUSAB=*/*.parquet")
    # A second run replaces the partitions and adds nothing.
    build(spark, root, out)
    assert table_rows(combine.read_combined(spark, out), kept) == first


def test_slices_loaded_one_by_one_twice_equal_the_build(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    geo, segs = read_table(spark, root, "geo_lines"), read_table(spark, root, "segment_lines")
    kept = combine.kept_columns(combine.allowlist_entries(read_table(spark, root, "column_allowlist")))
    out = os.path.join(tempfile.mkdtemp(prefix="slices-"), "combined")
    slices = combine.delivered_slices(geo, segs)
    # Reverse order, and the first slices delivered again at the end.
    for year, stusab in list(reversed(slices)) + slices[:3]:
        combine.load_slice(geo, segs, kept, out, year, stusab)
    assert table_rows(combine.read_combined(spark, out), kept) == brute.build_combined(root, kept)


def test_streaming_ingest_equals_build_and_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    kept = combine.kept_columns(combine.allowlist_entries(read_table(spark, root, "column_allowlist")))
    path = os.path.join(tempfile.mkdtemp(prefix="stream-"), "ingest")
    ingest.run_ingest(spark, read_stream(spark, root, "geo_lines"), read_stream(spark, root, "segment_lines"), kept, path)
    expected = brute.build_combined(root, kept)
    assert table_rows(ingest.read_ingested(spark, path, kept), kept) == expected
    # A restart with the same checkpoint finds no new input and changes nothing.
    ingest.run_ingest(spark, read_stream(spark, root, "geo_lines"), read_stream(spark, root, "segment_lines"), kept, path)
    assert table_rows(ingest.read_ingested(spark, path, kept), kept) == expected


def test_segment_before_geography_links_later(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    geo, segs = read_table(spark, root, "geo_lines"), read_table(spark, root, "segment_lines")
    kept = combine.kept_columns(combine.allowlist_entries(read_table(spark, root, "column_allowlist")))
    path = tempfile.mkdtemp(prefix="late-geo-")
    year, stusab = combine.delivered_slices(geo, segs)[0]
    geo_file, segment_files = combine.slice_files(year, stusab)
    lines = ingest.line_stream(geo, segs).dropDuplicates(["file_name", "line_no"])
    # Segments arrive first: nothing links yet.
    ingest.link_batch(spark, lines.where(lines.file_name.isin(segment_files)), kept, path, 0)
    assert not glob.glob(f"{path}/combined/YEAR=*")
    # Then the geography lines arrive and the slice links.
    ingest.link_batch(spark, lines.where(lines.file_name == geo_file), kept, path, 1)
    expected = {k: v for k, v in brute.build_combined(root, kept).items() if k[0] == year and k[1] == stusab}
    assert expected and table_rows(ingest.read_ingested(spark, path, kept), kept) == expected


def test_many_small_batches_read_no_linked_record_again(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    kept = combine.kept_columns(["SUMLEV", "POP100", "P0010001", "P0030001", "P0050003"])
    geo, segs = read_table(spark, root, "geo_lines"), read_table(spark, root, "segment_lines")
    expected = brute.build_combined(root, kept)
    year, stusab = max((k[:2] for k in expected if k[0] == 2020), key=lambda s: sum(k[:2] == s for k in expected))
    geo_file, segment_files = combine.slice_files(year, stusab)
    lines = ingest.line_stream(geo, segs).where(F.col("file_name").isin(geo_file, *segment_files))
    lines = lines.dropDuplicates(["file_name", "line_no"]).withColumn("at", F.col("line_no") + F.crc32("file_name") % 7)
    path, n = tempfile.mkdtemp(prefix="small-batches-"), 50
    parts = lines.withColumn("part", F.ntile(n).over(Window.orderBy("at", "file_name")) - 1).drop("at")
    parts.write.partitionBy("part").parquet(f"{path}/parts")
    seen = []
    for batch in range(n):
        arrived = spark.read.schema(ingest.LINES).parquet(f"{path}/parts/part={batch}")
        ingest.link_batch(spark, arrived, kept, path, batch)
        if batch in (7, 20):  # Stopped after its work and repeated.
            ingest.link_batch(spark, arrived, kept, path, batch)
        seen.append(spark.read.parquet(f"{path}/lines/{batch % 2}").count())
    want = {k: v for k, v in expected.items() if k[:2] == (year, stusab)}
    assert table_rows(ingest.read_ingested(spark, path, kept), kept) == want
    # What a batch reads doesn't grow with what has been linked: its own lines and the few that wait.
    assert max(seen[n // 2 :]) < lines.count() / 3


def test_written_files_are_ordered_by_level(spark, data_dir):
    import pyarrow.parquet as pq

    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="build-"), "combined")
    build(spark, root, out)
    files = glob.glob(f"{out}/YEAR=*/STUSAB=*/*.parquet")
    assert files
    for path in files:
        rows = pq.read_table(path, columns=["SUMLEV", "LOGRECNO"]).to_pylist()
        keys = [(r["SUMLEV"], r["LOGRECNO"]) for r in rows]
        assert keys == sorted(keys), path
