"""Distributed readers for raw geography and count-segment lines.

Raw lines arrive as rows of (file_name, line_no, record). The census year,
state and segment number are encoded in the file name. Geography records are
Latin-1 bytes: fixed width in 2000 and 2010, pipe-delimited in 2020. Segment
records are comma-separated before 2020 and pipe-separated in 2020.

Every field is cut with native expressions (``decode``, ``substring``,
``split``, ``try_element_at``) in one projection, so the parse runs inside
whole-stage code generation, unused fields are never materialised and no
Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstats.sources.tables import GEO_LINES, SEGMENT_LINES, on_tables
from popstats.layouts import (
    ALL_GEO_FIELDS,
    FILE_YEAR_PATTERN,
    GEO_FIELDS,
    GEO_NUMERIC,
    SEGMENT_LINK_FIELDS,
    YEARS,
    segment_cells,
)

LATIN_1 = "ISO-8859-1"
GEO_COLUMNS = list(GEO_FIELDS)


def file_year(file_name: Column | str = "file_name") -> Column:
    """The census year: the four digits before '.pl' in the file name (NULL if absent)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, FILE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def segment_number(file_name: Column | str = "file_name") -> Column:
    """The segment number: the digit before the year in '<stusab>0000<n><year>.pl'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digit = F.regexp_extract(c, r"(\d)\d{4}\.pl$", 1)
    return F.when(digit != "", digit.cast("int"))


# Field expressions are written as SQL text and parsed once per field by
# ``F.expr``: a wide layout then costs one call into the JVM per field while
# the plan is built, instead of one per operator. The result is the same
# native expression tree.


def _sql_text(raw: str, strip: bool) -> str:
    """A text field; NULL when blank (after removing surrounding spaces if ``strip``)."""
    return f"nullif(trim({raw}), '')" if strip else f"nullif({raw}, '')"


def _sql_number(raw: str) -> str:
    """A whole number; the cast ignores surrounding whitespace, and blank or non-numeric text is NULL."""
    return f"try_cast({raw} AS BIGINT)"


def _sql_part(position: int, parts: str = "_parts") -> str:
    """The field at a 1-based position of a split line; NULL beyond its end."""
    return f"try_element_at({parts}, {position})"


def geo_field(name: str, strip_delimited: bool = False) -> Column:
    """One geography field for any year, typed: numbers as bigint, codes and names as text.

    Reads the columns ``year``, ``_text`` (the decoded line) and ``_parts``
    (the split 2020 line) of ``decoded_geo_lines``. Fixed-width fields lose
    surrounding spaces; a field past the end of a short line is ''.
    """
    pos2000, pos2010, pos2020 = ALL_GEO_FIELDS[name]
    numeric = name in GEO_NUMERIC

    def finish(raw: str, strip: bool) -> str:
        return _sql_number(raw) if numeric else _sql_text(raw, strip)

    branches = []
    if pos2020 is not None:
        branches.append(f"WHEN year = 2020 THEN {finish(_sql_part(pos2020), strip_delimited)}")
    if pos2010 is not None:
        branches.append(f"WHEN year = 2010 THEN {finish(f'substring(_text, {pos2010[0]}, {pos2010[1]})', True)}")
    if pos2000 is not None:
        branches.append(f"WHEN year = 2000 THEN {finish(f'substring(_text, {pos2000[0]}, {pos2000[1]})', True)}")
    kind = "BIGINT" if numeric else "STRING"
    return F.expr(f"CAST(CASE {' '.join(branches)} END AS {kind})").alias(name)


def decoded_geo_lines(geo_lines: DataFrame, *keep: str) -> DataFrame:
    """Geography lines with the year, the Latin-1 text, for 2020 the split fields, and the columns ``keep``."""
    text = F.decode(F.col("record"), LATIN_1)
    year = file_year("file_name")
    parts = F.when(year == 2020, F.split(text, r"\|", -1))
    return geo_lines.select("file_name", "line_no", year.alias("year"), text.alias("_text"), parts.alias("_parts"), *keep)


def scan_geo(geo_lines: DataFrame, fields: list[str] | None = None, strip_delimited: bool = False) -> DataFrame:
    """Typed geography fields of every line; repeats are kept.

    Fixed-width fields lose surrounding spaces; delimited 2020 fields are kept
    as written unless ``strip_delimited``. Blank fields and fields beyond the
    end of a short line are NULL. Fields a year lacks are NULL.
    """
    fields = fields or GEO_COLUMNS
    return decoded_geo_lines(geo_lines).select(
        "file_name",
        "line_no",
        "year",
        *[geo_field(name, strip_delimited) for name in fields],
    )


def scan_fixed_width(geo_lines: DataFrame) -> DataFrame:
    """2000 and 2010 fixed-width geography lines as typed named fields."""
    years = file_year("file_name")
    return scan_geo(geo_lines.where(years.isin(2000, 2010)))


def scan_geo_delimited(geo_lines: DataFrame) -> DataFrame:
    """2020 pipe-delimited geography lines as typed named fields, values as written."""
    return scan_geo(geo_lines.where(file_year("file_name") == 2020))


def segment_parts(segment_lines: DataFrame, *keep: str) -> DataFrame:
    """Segment lines with year, segment number, the split field array and the columns ``keep``."""
    year = file_year("file_name")
    sep = F.when(year == 2020, F.lit(r"\|")).otherwise(F.lit(","))
    parts = F.split(F.col("record"), sep, -1)
    return segment_lines.select(
        "file_name", "line_no", year.alias("year"), segment_number("file_name").alias("segment"), parts.alias("_parts"), *keep
    )


def _layout_names() -> Column:
    """Cell names of the line's layout (from ``segment`` and ``year``) as an array; NULL for an unknown layout."""
    branches = []
    for seg in (1, 2, 3):
        for yr in YEARS:
            names = ", ".join(f"'{n}'" for n in segment_cells(seg, yr))
            branches.append(f"WHEN segment = {seg} AND year = {yr} THEN array({names})")
    return F.expr(f"CASE {' '.join(branches)} END")


def cell_value(position: int, parts: str = "_parts") -> Column:
    """A count cell at a 1-based field position: bigint, NULL when blank, absent or not a number."""
    return F.expr(_sql_number(_sql_part(position, parts)))


def segment_link_fields() -> list[Column]:
    """FILEID, STUSAB and LOGRECNO of a split segment line."""
    return [_link_text(1).alias("FILEID"), _link_text(2).alias("STUSAB"), cell_value(len(SEGMENT_LINK_FIELDS)).alias("LOGRECNO")]


def _link_text(position: int) -> Column:
    return F.expr(_sql_text(_sql_part(position), True))


def scan_segment(segment_lines: DataFrame) -> DataFrame:
    """Count-segment lines of all years with the link fields and a map of typed cells.

    The map holds exactly the cell names of the line's layout; cells that
    are blank or missing from a short line map to NULL.
    """
    base = segment_parts(segment_lines)
    link = [_link_text(i + 1).alias(name) for i, name in enumerate(SEGMENT_LINK_FIELDS[:4])]
    offset = len(SEGMENT_LINK_FIELDS)
    # The cells follow the link fields in layout order: slice exactly as many
    # fields as the layout names and cast them in one array cast. A short line
    # yields a shorter array, which arrays_zip pads with NULLs. Everything
    # here is a native expression, so the parse keeps whole-stage codegen.
    values = F.slice(F.col("_parts"), F.lit(offset + 1), F.size(F.col("_names"))).try_cast("array<bigint>")
    with_names = base.withColumn("_names", _layout_names())
    return with_names.select(
        "file_name",
        "line_no",
        "year",
        "segment",
        *link,
        cell_value(offset).alias("LOGRECNO"),
        F.when(F.col("_names").isNotNull(), F.map_from_entries(F.arrays_zip(F.col("_names"), values))).alias("cells"),
    )


def segment_records(segment_lines: DataFrame, segment: int, cells: list[str]) -> DataFrame:
    """Link fields and the requested cells of one segment as flat bigint columns.

    Only the requested cells are cut, so a build that keeps a few columns
    never materialises the other cells. A cell the line's year does not
    publish (H001 in 2000) is NULL, as is every cell of a line of an
    unknown year. Years that place a cell at the same position share one
    branch.
    """
    base = segment_parts(segment_lines).where(F.col("segment") == segment)
    offset = len(SEGMENT_LINK_FIELDS)
    cols = []
    for cell in cells:
        years_at: dict[int, list[int]] = {}
        for yr in YEARS:
            layout = segment_cells(segment, yr)
            if cell in layout:
                years_at.setdefault(offset + layout.index(cell) + 1, []).append(yr)
        branches = " ".join(
            f"WHEN year IN ({', '.join(map(str, yrs))}) THEN {_sql_number(_sql_part(pos))}"
            for pos, yrs in years_at.items()
        )
        expr = f"CASE {branches} END" if branches else "NULL"
        cols.append(F.expr(f"CAST({expr} AS BIGINT)").alias(cell))
    return base.select(
        "file_name",
        "line_no",
        "year",
        *segment_link_fields(),
        *cols,
    )


scan_fixed_width_job = on_tables(scan_fixed_width, GEO_LINES)
scan_geo_delimited_job = on_tables(scan_geo_delimited, GEO_LINES)
scan_segment_job = on_tables(scan_segment, SEGMENT_LINES)
