"""Raw line readers: literal lines with odd cases, and agreement with a plain-Python parser."""

import os

import pytest
from pyspark.sql import types as T

import brute
from popstats.sources import raw

GEO_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("record", T.BinaryType())]
)
SEG_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("record", T.StringType())]
)


def fixed_line(width: int, fields: dict[tuple[int, int], str]) -> str:
    chars = [" "] * width
    for (start, size), value in fields.items():
        value = value.ljust(size)[:size]
        chars[start - 1 : start - 1 + size] = list(value)
    return "".join(chars)


def test_fixed_width_latin1_name_keeps_later_fields(spark):
    # A made-up 2010 county record whose name has an accented letter.
    line = fixed_line(
        500,
        {(1, 6): "PLST", (7, 2): "QA", (9, 3): "050", (19, 7): "0000001", (28, 2): "01", (30, 3): "013",
         (199, 14): "00314000000000", (227, 90): "Doña Ana County", (319, 9): "000219561", (328, 9): "000090000"},
    )
    df = spark.createDataFrame([("qageo2010.pl", 1, line.encode("latin-1"))], GEO_SCHEMA)
    row = raw.scan_fixed_width(df).collect()[0]
    assert row.NAME == "Doña Ana County"
    assert row.POP100 == 219561
    assert row.HU100 == 90000
    assert row.AREALAND == 314_000_000_000
    assert row.LOGRECNO == 1 and row.STATE == "01" and row.COUNTY == "013"
    assert row.CBSA is None  # blank field


def test_fixed_width_short_line_and_2000_layout(spark):
    # A made-up 2000 record cut off before the population field.
    line = fixed_line(250, {(1, 6): "PLST", (7, 2): "QB", (9, 3): "040", (19, 7): "0000002", (30, 2): "02", (201, 90): "Short"})
    df = spark.createDataFrame([("qbgeo2000.pl", 2, line[:240].encode("latin-1"))], GEO_SCHEMA)
    row = raw.scan_fixed_width(df).collect()[0]
    assert row.year == 2000 and row.STATE == "02" and row.SUMLEV == "040"
    assert row.NAME == "Short"
    assert row.POP100 is None and row.HU100 is None and row.CBSA is None and row.MEMI is None


def test_delimited_short_line_and_large_area(spark):
    fields = [""] * 97
    fields[0], fields[1], fields[2], fields[7] = "PLST", "QC", "050", "7"
    fields[84], fields[87], fields[90] = "3140000000000", "Peñasco", "12"
    short = "|".join(fields[:89])  # ends after NAME: POP100 and HU100 are missing
    df = spark.createDataFrame(
        [("qcgeo2020.pl", 7, "|".join(fields).encode("latin-1")), ("qcgeo2020.pl", 8, short.encode("latin-1"))], GEO_SCHEMA
    )
    rows = sorted(raw.scan_geo_delimited(df).collect(), key=lambda r: r.line_no)
    assert rows[0].AREALAND == 3_140_000_000_000 and rows[0].NAME == "Peñasco" and rows[0].POP100 == 12
    assert rows[0].HU100 is None and rows[0].COUNTY is None
    assert rows[1].POP100 is None and rows[1].NAME == "Peñasco"


def test_segment_map_layouts(spark):
    seg1_2000 = ",".join(["PLST", "QA", "000", "01", "1"] + [str(i) for i in range(144)])
    seg2_2000 = ",".join(["PLST", "QA", "000", "02", "1"] + [str(i) for i in range(144)])
    seg2_2020 = "|".join(["PLST", "QA", "000", "02", "1"] + [str(i) for i in range(146)] + [""])
    seg3_2020 = "|".join(["PLST", "QA", "000", "03", "1", "99999999999"])
    df = spark.createDataFrame(
        [("qa000012000.pl", 1, seg1_2000), ("qa000022000.pl", 1, seg2_2000), ("qa000022020.pl", 1, seg2_2020),
         ("qa000032020.pl", 1, seg3_2020)],
        SEG_SCHEMA,
    )
    rows = {(r.year, r.segment): r for r in raw.scan_segment(df).collect()}
    assert len(rows[(2000, 1)].cells) == 144 and rows[(2000, 1)].cells["P0010003"] == 2
    assert "H0010001" not in rows[(2000, 2)].cells and len(rows[(2000, 2)].cells) == 144
    assert rows[(2020, 2)].cells["H0010002"] == 145 and rows[(2020, 2)].cells["H0010003"] is None
    assert rows[(2020, 3)].cells["P0050001"] == 99999999999 and rows[(2020, 3)].cells["P0050010"] is None
    assert rows[(2020, 3)].LOGRECNO == 1 and rows[(2020, 3)].CIFSN == "03"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_geo_scan_matches_python_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = {}
    for row in brute.read_rows(f"{root}/geo_lines.parquet"):
        parsed = brute.parse_geo(row["file_name"], row["record"])
        expected.setdefault((row["file_name"], row["line_no"]), []).append(parsed)
    got = {}
    for row in raw.scan_geo(spark.read.parquet(f"{root}/geo_lines.parquet")).collect():
        d = row.asDict()
        got.setdefault((d.pop("file_name"), d.pop("line_no")), []).append(d)
    assert got.keys() == expected.keys()
    for key in expected:
        assert sorted(map(repr, got[key])) == sorted(map(repr, expected[key])), key


@pytest.mark.parametrize("folder", ["odd"])
def test_segment_scan_matches_python_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    def canonical(d):
        return repr({**d, "cells": sorted(d["cells"].items()) if d["cells"] is not None else None})

    expected = sorted(
        canonical(brute.parse_segment(r["file_name"], r["record"])) for r in brute.read_rows(f"{root}/segment_lines.parquet")
    )
    got = []
    for row in raw.scan_segment(spark.read.parquet(f"{root}/segment_lines.parquet")).collect():
        d = row.asDict()
        d.pop("file_name"), d.pop("line_no")
        ordered = {"year": d["year"], "segment": d["segment"], "FILEID": d["FILEID"], "STUSAB": d["STUSAB"],
                   "CHARITER": d["CHARITER"], "CIFSN": d["CIFSN"], "LOGRECNO": d["LOGRECNO"], "cells": d["cells"]}
        got.append(canonical(ordered))
    assert sorted(got) == expected
