"""Delivered files, published reports and audits of raw geography records."""

import os

from popstats.layouts import GEO_LAYOUT_2010, GEO_LAYOUT_2020, fixed_positions
from popstats.plans.combine import link_records
from popstats.plans.geography import block_rollup_check, geography_field_coverage
from popstats.plans.reports import REPORTS, publish_reports, published_lines, report_path
from popstats.sources.delivered import import_delivered_files
from popstats.sources.tables import read_table


def line_2010(**fields) -> bytes:
    """A made-up fixed-width record with the given fields."""
    text = [" "] * 500
    for name, value in fields.items():
        start, width = fixed_positions(GEO_LAYOUT_2010)[name]
        text[start - 1 : start - 1 + width] = value.ljust(width)
    return "".join(text).encode("latin-1")


def line_2020(**fields) -> bytes:
    return "|".join(fields.get(name, "") for name in GEO_LAYOUT_2020).encode("latin-1")


def geo_table(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no long, record binary")


def test_delivered_bytes_survive_the_import(spark, tmp_path):
    geo = [line_2010(LOGRECNO="0000007", NAME="Cañón "), b"", b"short\r", line_2010(LOGRECNO="00000x7")]
    delivered = line_2020(LOGRECNO="0000012", NAME="Doña Ana")
    segment = b"PLST,QA,000,01,0000003,5,6 "
    for folder, name, lines in (
        ("2010/geo", "qageo2010.pl", geo),
        ("2020/geo", "qageo2020.pl", [delivered, delivered]),
        ("2010/seg", "qa000012010.pl", [segment]),
    ):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / name).write_bytes(b"".join(line + b"\n" for line in lines))
    got = import_delivered_files(spark, str(tmp_path), str(tmp_path / "tables"))
    found = sorted((r.source, r.file_name, r.line_no or -1, bytes(r.record)) for r in got.collect())
    numbers = [7, -1, -1, -1]
    want = [("geo_lines", "qageo2010.pl", n, line) for n, line in zip(numbers, geo)]
    want += [("geo_lines", "qageo2020.pl", 12, delivered)] * 2 + [("segment_lines", "qa000012010.pl", 3, segment)]
    assert found == sorted(want)


def test_blocks_are_summed_into_each_level_once(spark):
    codes = {"STATE": "01", "COUNTY": "003", "TRACT": "000100", "BLKGRP": "1"}
    block = line_2010(SUMLEV="750", POP100="000000005", **codes)
    lines = [
        ("qageo2010.pl", 1, block),
        ("qageo2010.pl", 1, block),
        ("qageo2010.pl", 2, block),
        ("qageo2010.pl", 3, line_2010(SUMLEV="050", POP100="000000012", STATE="01", COUNTY="003")),
        ("qageo2010.pl", 4, line_2010(SUMLEV="140", POP100="000000010", STATE="01", COUNTY="009")),
    ]
    got = {tuple(r) for r in block_rollup_check(geo_table(spark, lines)).collect()}
    assert got == {
        (2010, "050", "01003", 12, 10, 2, 2),
        (2010, "140", "01003000100", None, 10, 2, None),
        (2010, "150", "010030001001", None, 10, 2, None),
    }


def test_every_published_field_is_covered(spark):
    lines = [
        ("qageo2010.pl", 1, line_2010(SUMLEV="050", NAME="Ann")),
        ("qageo2010.pl", 2, line_2010(SUMLEV="050", NAME="Ann")[:230]),
        ("qageo2020.pl", 1, line_2020(SUMLEV="040", NAME="Bea")),
    ]
    rows = geography_field_coverage(geo_table(spark, lines)).collect()
    found = {(r.year, r.field): (r.sumlev, r.records, r.filled, r.distinct_values) for r in rows}
    assert len(rows) == len(found) == len(GEO_LAYOUT_2010) + len(GEO_LAYOUT_2020)
    assert found[2010, "NAME"] == ("050", 2, 2, 1)
    assert found[2010, "RESERVED"] == ("050", 2, 0, 0)
    assert found[2020, "NAME"] == ("040", 1, 1, 1)


def test_any_published_field_can_be_kept(spark):
    link = {"FILEID": "PLST", "STUSAB": "QA", "SUMLEV": "050", "LOGRECNO": "0000001"}
    geo = geo_table(
        spark,
        [
            ("qageo2010.pl", 1, line_2010(INTPTLAT="+32.5", **link)),
            ("qageo2020.pl", 1, line_2020(INTPTLAT="+33.5", GEOID="0500000US01003", **link)),
        ],
    )
    segments = [
        (f"qa0000{n}{year}.pl", 1, sep.join(["PLST", "QA", "000", f"0{n}", "0000001", "5"]))
        for year, sep in ((2010, ","), (2020, "|"))
        for n in (1, 2)
    ]
    segments = spark.createDataFrame(segments, "file_name string, line_no long, record string")
    got = link_records(geo, segments, ["YEAR", "INTPTLAT", "GEOID"]).collect()
    assert {tuple(r) for r in got} == {(2010, "+32.5", None), (2020, "+33.5", "0500000US01003")}


def test_reports_are_single_sorted_files_and_are_replaced(spark, data_dir, tmp_path):
    area, names = (read_table(spark, os.path.join(data_dir, "odd"), t) for t in ("area_counts", "county_names"))
    runs = []
    for _ in range(2):
        publish_reports(area, names, str(tmp_path))
        runs.append(published_lines(spark, str(tmp_path)).collect())
        assert sorted(p.name for p in tmp_path.iterdir() if p.suffix == ".csv") == sorted(f"{n}.csv" for n in REPORTS)
    assert runs[0] == runs[1]
    trend = [r for r in runs[0] if r.report == "state_race_trend"]
    assert [r.position for r in trend] == list(range(1, len(trend) + 1))
    assert [(r.area, r.year) for r in trend] == sorted((r.area, r.year) for r in trend)
    with open(report_path(str(tmp_path), "state_race_trend")) as lines:
        assert next(lines).startswith("stusab,year,pop100,white")
