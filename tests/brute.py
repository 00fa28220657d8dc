"""Plain-Python parsers of raw lines, used as an independent check of the Spark readers."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from popstats.layouts import GEO_FIELDS, GEO_NUMERIC, SEGMENT_LINK_FIELDS, segment_cells


def file_year(name: str):
    m = re.search(r"(\d{4})\.pl$", name)
    return int(m.group(1)) if m else None


def _number(text):
    text = (text or "").strip(" ")
    return int(text) if text.isdigit() else None


def parse_geo(file_name: str, record: bytes, strip_delimited: bool = False) -> dict:
    year = file_year(file_name)
    text = record.decode("latin-1")
    out = {"year": year}
    parts = text.split("|") if year == 2020 else None
    for name, (p2000, p2010, p2020) in GEO_FIELDS.items():
        if year == 2020:
            raw = parts[p2020 - 1] if p2020 <= len(parts) else None
            strip = strip_delimited
        else:
            pos = p2000 if year == 2000 else p2010
            raw = None if pos is None else text[pos[0] - 1 : pos[0] - 1 + pos[1]]
            strip = True
        if name in GEO_NUMERIC:
            out[name] = None if raw is None else _number(raw)
        else:
            value = None if raw is None else (raw.strip(" ") if strip else raw)
            out[name] = value if value else None
    return out


def parse_segment(file_name: str, record: str) -> dict:
    year = file_year(file_name)
    seg = int(re.search(r"(\d)\d{4}\.pl$", file_name).group(1))
    parts = record.split("|" if year == 2020 else ",")
    out = {"year": year, "segment": seg}
    for i, name in enumerate(SEGMENT_LINK_FIELDS[:4]):
        v = parts[i].strip(" ") if i < len(parts) else ""
        out[name] = v or None
    out["LOGRECNO"] = _number(parts[4]) if len(parts) > 4 else None
    cells = {}
    for j, cell in enumerate(segment_cells(seg, year)):
        pos = 5 + j
        cells[cell] = _number(parts[pos]) if pos < len(parts) else None
    out["cells"] = cells
    return out


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def build_combined(folder: str, kept: list[str]) -> dict:
    """(YEAR, STUSAB, LOGRECNO) -> kept values, linked exactly as the build describes."""
    geo = {}
    for row in read_rows(f"{folder}/geo_lines.parquet"):
        rec = parse_geo(row["file_name"], row["record"], strip_delimited=True)
        if rec["year"] not in (2000, 2010, 2020) or rec["SUMLEV"] in (None, "750"):
            continue
        geo[(rec["year"], rec["STUSAB"], rec["LOGRECNO"], rec["FILEID"])] = rec
    segs = {1: {}, 2: {}, 3: {}}
    for row in read_rows(f"{folder}/segment_lines.parquet"):
        rec = parse_segment(row["file_name"], row["record"])
        if rec["year"] not in (2000, 2010, 2020):
            continue
        segs[rec["segment"]][(rec["year"], rec["STUSAB"], rec["LOGRECNO"], rec["FILEID"])] = rec["cells"]
    out = {}
    for key, rec in geo.items():
        if key not in segs[1] or key not in segs[2]:
            continue
        cells = {**segs[1][key], **segs[2][key], **segs[3].get(key, {})}
        values = {}
        for name in kept:
            if name == "YEAR":
                values[name] = key[0]
            elif name in rec:
                values[name] = rec[name]
            else:
                values[name] = cells.get(name)
        out[(key[0], key[1], key[2])] = values
    return out


def line_reasons(folder: str) -> set[tuple]:
    """(table, file_name, line_no, reason) found by plain-Python checks of every raw line."""
    from popstats.layouts import GEO_FIELDS_2020, GEO_RECORD_LENGTH, segment_field_count

    def bad(text):
        t = (text or "").strip(" ")
        return t != "" and not t.isdigit()

    found = set()
    geo_rows = read_rows(f"{folder}/geo_lines.parquet")
    seen = {}
    for row in geo_rows:
        key = (row["file_name"], row["line_no"])
        seen[key] = seen.get(key, 0) + 1
        year, rec = file_year(row["file_name"]), row["record"]
        out = []
        if year not in (2000, 2010, 2020):
            out.append("unknown_year")
        text = rec.decode("latin-1")
        if year in (2000, 2010):
            if len(rec) < GEO_RECORD_LENGTH[year]:
                out.append("short_line")
            raws = []
            for name in GEO_NUMERIC:
                pos = GEO_FIELDS[name][0 if year == 2000 else 1]
                if pos:
                    raws.append(text[pos[0] - 1 : pos[0] - 1 + pos[1]])
            logrec = text[18:25]
        elif year == 2020:
            parts = text.split("|")
            if len(parts) < GEO_FIELDS_2020:
                out.append("short_line")
            raws = [parts[GEO_FIELDS[n][2] - 1] if GEO_FIELDS[n][2] <= len(parts) else "" for n in GEO_NUMERIC]
            logrec = parts[7] if len(parts) >= 8 else ""
        else:
            raws, logrec = [], ""
        if any(bad(r) for r in raws):
            out.append("bad_number")
        n = _number(logrec)
        if n is not None and n != row["line_no"]:
            out.append("logrecno_mismatch")
        found.update(("geo_lines", *key, r) for r in out)
    found.update(("geo_lines", *k, "duplicate") for k, c in seen.items() if c > 1)
    seen = {}
    for row in read_rows(f"{folder}/segment_lines.parquet"):
        key = (row["file_name"], row["line_no"])
        seen[key] = seen.get(key, 0) + 1
        year = file_year(row["file_name"])
        m = re.search(r"(\d)\d{4}\.pl$", row["file_name"])
        seg = int(m.group(1)) if m else None
        parts = row["record"].split("|" if year == 2020 else ",")
        out = []
        if year not in (2000, 2010, 2020):
            out.append("unknown_year")
        elif seg in (1, 2, 3) and len(parts) < segment_field_count(seg, year):
            out.append("short_line")
        if any(bad(p) for p in parts[4:]):
            out.append("bad_number")
        if any(p.strip(" ") == "" for p in parts[5:]):
            out.append("blank_count")
        n = _number(parts[4]) if len(parts) > 4 else None
        if n is not None and n != row["line_no"]:
            out.append("logrecno_mismatch")
        found.update(("segment_lines", *key, r) for r in out)
    found.update(("segment_lines", *k, "duplicate") for k, c in seen.items() if c > 1)
    return found
