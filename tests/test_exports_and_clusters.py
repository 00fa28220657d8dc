"""Allow-list projection, CSV export, county clusters and county name matching.

Each is checked against a plain-Python version or an exact round trip.
"""

import math
import os
import tempfile

import pytest

import brute
from popstats.analyses import stats
from popstats.plans import exports, validation

GROUPS = ["P0010003", "P0010004", "P0010005", "P0010006", "P0010007", "P0010008", "P0010009"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_allowlist_projection_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    area = spark.read.parquet(f"{root}/area_counts.parquet")
    allow = spark.read.parquet(f"{root}/column_allowlist.parquet")
    got = exports.project_allowlist(area, allow).collect()

    rows = brute.read_rows(f"{root}/area_counts.parquet")
    entries = sorted(brute.read_rows(f"{root}/column_allowlist.parquet"), key=lambda r: r["line_no"])
    names = []
    for e in entries:
        name = (e["entry"] or "").strip(" ")
        if name in area.columns and name not in names:
            names.append(name)
    text = {f.name for f in area.schema.fields if f.dataType.simpleString() == "string"}

    def projected(r):
        return (
            tuple(names),
            tuple(sorted((n, r[n]) for n in names if n in text)),
            tuple(sorted((n, r[n]) for n in names if n not in text)),
        )

    want = sorted((projected(r) for r in rows), key=repr)
    have = sorted(
        ((tuple(r.names), tuple(sorted(r.fields.items())), tuple(sorted(r.cells.items()))) for r in got),
        key=repr,
    )
    assert have == want


def test_csv_export_round_trips_and_refuses_an_existing_target(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    source = f"{root}/area_counts.parquet"
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    back = exports.parquet_to_csv(spark, source, target)
    original = spark.read.parquet(source)
    assert back.columns == original.columns

    def as_text(v):
        return None if v is None else str(v)

    want = sorted((tuple(as_text(v) for v in r.values()) for r in brute.read_rows(source)), key=repr)
    have = sorted((tuple(r) for r in back.collect()), key=repr)
    assert have == want
    with pytest.raises(Exception):
        exports.parquet_to_csv(spark, source, target)
    assert sorted((tuple(r) for r in spark.read.option("header", True).csv(target).collect()), key=repr) == want


def python_kmeans(points, k):
    keys = sorted(points)
    centers = [list(points[key]) for key in keys[:k]]

    def nearest(p):
        dists = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers]
        return min(range(len(centers)), key=lambda i: (dists[i], i))

    assign = None
    while True:
        new = {key: nearest(points[key]) for key in keys}
        if new == assign:
            break
        assign = new
        for i in range(len(centers)):
            members = [points[key] for key in keys if assign[key] == i]
            if members:
                centers[i] = [sum(col) / len(members) for col in zip(*members)]
    return {key: (assign[key], math.dist(points[key], centers[assign[key]])) for key in keys}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_match_python_lloyd(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    seen, sums = set(), {}
    for r in brute.read_rows(f"{root}/area_counts.parquet"):
        if r["SUMLEV"] != "050" or r["YEAR"] != 2020:
            continue
        rec = (r["YEAR"], r["STUSAB"], r["LOGRECNO"])
        if rec in seen:
            continue
        seen.add(rec)
        if r["P0010001"] is None or r["P0010001"] <= 0 or any(r[g] is None for g in GROUPS):
            continue
        acc = sums.setdefault((r["STATE"], r["COUNTY"]), [0] * 8)
        for i, c in enumerate(["P0010001", *GROUPS]):
            acc[i] += r[c]
    points = {key: [v / acc[0] for v in acc[1:]] for key, acc in sums.items()}
    want = python_kmeans(points, 5)

    area = spark.read.parquet(f"{root}/area_counts.parquet")
    got = {(r.state, r.county): (r.cluster, r.distance) for r in stats.county_race_clusters(area).collect()}
    assert set(got) == set(want)
    for key, (cluster, distance) in want.items():
        assert got[key][0] == cluster, key
        assert math.isclose(got[key][1], distance, rel_tol=1e-9, abs_tol=1e-12)


def geo_2020(stusab, state, county, name, sumlev="050"):
    """A pipe-delimited 2020 geography line with the given codes and name (made up for the test)."""
    fields = [""] * 97
    fields[0], fields[1], fields[2] = "PLST", stusab.upper(), sumlev
    fields[12], fields[14], fields[87] = state, county, name
    return "|".join(fields).encode("latin-1")


def test_county_names_match_despite_accents_case_and_kind_words(spark):
    # Invented names and codes for the test.
    lines = [
        ("zzgeo2020.pl", 1, geo_2020("zz", "35", "013", "Doña Ana County")),
        ("zzgeo2020.pl", 2, geo_2020("zz", "35", "014", "ST. CLAIR PARISH")),
        ("zzgeo2020.pl", 3, geo_2020("zz", "35", "015", "Lake County")),
        ("zzgeo2020.pl", 4, geo_2020("zz", "35", "016", "Hill County")),
        ("zzgeo2020.pl", 5, geo_2020("zz", "35", "017", "Nowhere County")),
        ("zzgeo2020.pl", 6, geo_2020("zz", "35", "018", "Tract 1", sumlev="140")),
    ]
    geo = spark.createDataFrame(lines, "file_name string, line_no bigint, record binary")
    lookup = spark.createDataFrame(
        [
            ("35", "13", "Zed", "Dona Ana"),
            ("35", "014", "Zed", "St Clair"),
            ("35", "015", "Zed", "Lake County"),
            ("35", "016", "Zed", "Dale County"),
            ("35", "116", "Zed", "Hill"),
            ("36", "117", "Yed", "Nowhere"),
        ],
        "fips_state string, fips_county string, state_name string, county_name string",
    )
    found = validation.county_name_reconciliation(geo, lookup).collect()
    got = {r.county: r.status for r in found}
    assert got == {"013": "normalized", "014": "normalized", "015": "exact", "016": "mismatch", "017": "missing"}
    assert {r.county: r.county_by_name for r in found if r.county_by_name} == {"016": "116"}
