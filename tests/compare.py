"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ("area_counts", "county_names", "state_codes", "column_allowlist", "geo_lines", "segment_lines",
          "place_district_counts", "place_names", "tract_relationship")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_names, spark_rows, ref_names, ref_rows, limit=5) -> list[str]:
    problems = []
    if list(spark_names) != list(ref_names):
        problems.append(f"columns differ: {spark_names} vs {ref_names}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   ref {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, folder: str, sql: str) -> list[str]:
    rows = [tuple(r) for r in spark_df.collect()]
    names, ref = duck_rows(folder, sql)
    return diff(spark_df.columns, rows, names, ref)
