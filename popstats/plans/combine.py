"""Build the combined table from raw lines: parse, prune, drop blocks, link, tag, write.

Records of one census year link 1:1 across the geography file and the count
segments on (FILEID, STUSAB, LOGRECNO). Each input is parsed with only the
kept columns, de-duplicated on the link key (lines delivered twice count
once) and then joined. The de-duplication already hash-partitions every
input on the link key, so the joins reuse that partitioning: three inputs,
three shuffles, and no key that a single large state could pin to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import ALL_GEO_FIELDS, GEO_NUMERIC, LEVEL_BLOCK, YEARS, all_cell_names, segment_cells
from popstats.session import fresh_output
from popstats.sources.raw import file_year, scan_geo, segment_records
from popstats.sources.sinks import write_partitioned
from popstats.sources.tables import COLUMN_ALLOWLIST, GEO_LINES, SEGMENT_LINES, read_table

LINK_KEY = ["year", "STUSAB", "LOGRECNO", "FILEID"]
TABLE_KEY = ["YEAR", "STUSAB", "LOGRECNO"]


def allowlist_entries(column_allowlist: DataFrame, known: Iterable[str] | None = None) -> list[str]:
    """Allow-list entries naming a known column, in line order, first occurrence kept.

    Entries lose surrounding spaces and must name a column exactly (case
    matters); ``known`` defaults to every field the raw readers produce.
    Matching and de-duplication run on the executors, so the driver
    receives at most one row per known column however long the list is.
    """
    names = list(dict.fromkeys(known if known is not None else parsed_field_names()))
    firsts = (
        column_allowlist.select(F.trim(F.col("entry")).alias("name"), "line_no")
        .where(F.col("name").isin(*names))
        .groupBy("name")
        .agg(F.min("line_no").alias("first_line"))
        .collect()
    )
    # Entries without a line number sort first, as in an ascending sort.
    ordered = sorted(firsts, key=lambda r: (r["first_line"] is not None, r["first_line"] or 0, r["name"]))
    return [r["name"] for r in ordered]


def parsed_field_names() -> list[str]:
    """Every field the raw readers can produce: geography fields, count cells and YEAR."""
    return [*ALL_GEO_FIELDS, *all_cell_names(), "YEAR"]


def kept_columns(entries: Iterable[str]) -> list[str]:
    """Entries that name a parsed field exactly (case matters), with the table key always present."""
    known = set(parsed_field_names())
    kept = [e for e in entries if e in known]
    for key in TABLE_KEY:
        if key not in kept:
            kept.append(key)
    return kept


def is_text_field(name: str) -> bool:
    return name in ALL_GEO_FIELDS and name not in GEO_NUMERIC


def geography_part(geo_lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """The link key, the level and some ``fields`` of each geography record that isn't a block."""
    needed = list(dict.fromkeys(["FILEID", "STUSAB", "LOGRECNO", "SUMLEV", *fields]))
    return (
        scan_geo(geo_lines.where(file_year("file_name").isin(*YEARS)), needed, strip_delimited=True)
        .where(F.col("SUMLEV").isNotNull() & (F.col("SUMLEV") != LEVEL_BLOCK))
        .drop("file_name", "line_no")
    )


def segment_part(segment_lines: DataFrame, segment: int, cells: list[str]) -> DataFrame:
    """The link key and some ``cells`` of each record of one segment."""
    known = segment_lines.where(file_year("file_name").isin(*YEARS))
    return segment_records(known, segment, cells).drop("file_name", "line_no")


def join_parts(geo: DataFrame, segment: Callable[[int, list[str]], DataFrame], kept: list[str]) -> DataFrame:
    """Geography records with their counts, the columns ``kept`` in order.

    ``segment`` gives the records of a segment with the cells asked for. Both
    sides hold a link key once. Segments 1 and 2 are required; the cells of
    segment 3 are NULL when the record is absent.
    """
    joined = geo
    for number, how in ((1, "inner"), (2, "inner"), (3, "left")):
        layout = set(segment_cells(number, 2020))
        cells = [c for c in kept if c in layout]
        if cells or how == "inner":
            joined = joined.join(segment(number, cells), LINK_KEY, how)
    present = set(joined.columns)
    out = []
    for name in kept:
        if name == "YEAR":
            out.append(F.col("year").cast("int").alias("YEAR"))
        elif name in present:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast("string" if is_text_field(name) else "bigint").alias(name))
    return joined.select(*out)


def link_records(geo_lines: DataFrame, segment_lines: DataFrame, kept: list[str]) -> DataFrame:
    """One row per non-block geography record with segment 1 and 2 records of its year.

    Segment 3 is optional: its cells are NULL when the record is absent.
    Unknown years are rejected. Output columns are ``kept`` in order.
    """
    geo = geography_part(geo_lines, [c for c in kept if c in ALL_GEO_FIELDS])

    def segment(number: int, cells: list[str]) -> DataFrame:
        return segment_part(segment_lines, number, cells).dropDuplicates(LINK_KEY)

    return join_parts(geo.dropDuplicates(LINK_KEY), segment, kept)


def level_order(kept: Sequence[str]) -> list[str]:
    """Row order inside each written file: by summary level, then record number.

    Analyses filter on one level; with the rows of a level together, the
    Parquet row groups of other levels are skipped by their statistics.
    """
    return [c for c in ("SUMLEV", "LOGRECNO") if c in kept]


def combined_view(table: DataFrame, kept: list[str]) -> DataFrame:
    """The combined table as (YEAR, STUSAB, LOGRECNO, fields, cells) maps for comparison.

    ``fields`` maps every other kept text field to its value and ``cells``
    every other kept numeric field, NULL values included.
    """
    others = [c for c in kept if c not in TABLE_KEY]
    text = [c for c in others if is_text_field(c)]
    numbers = [c for c in others if not is_text_field(c)]

    def as_map(cols: list[str], kind: str):
        if not cols:
            return F.create_map().cast(f"map<string,{kind}>")
        return F.map_from_arrays(
            F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c).cast(kind) for c in cols])
        )

    return table.select(
        F.col("YEAR").cast("int").alias("YEAR"),
        F.col("STUSAB").cast("string").alias("STUSAB"),
        F.col("LOGRECNO").cast("bigint").alias("LOGRECNO"),
        as_map(text, "string").alias("fields"),
        as_map(numbers, "bigint").alias("cells"),
    )


def read_combined(spark: SparkSession, path: str, kept: Sequence[str] = ()) -> DataFrame:
    """Read a combined table written by ``build_combined`` (YEAR and STUSAB from the folders).

    The columns come in the order of ``kept``; without it, the folder columns come last.
    """
    return spark.read.option("basePath", path).parquet(path).select(*(kept or ["*"]))


def build_combined(
    spark: SparkSession,
    geo_lines: DataFrame,
    segment_lines: DataFrame,
    column_allowlist: DataFrame,
    output_path: str,
) -> list[str]:
    """Parse, link and write the combined table partitioned by YEAR and STUSAB.

    Re-running replaces the written partitions, so a restart after a stop
    never duplicates rows. Returns the kept columns in allow-list order.
    """
    kept = kept_columns(allowlist_entries(column_allowlist))
    write_partitioned(link_records(geo_lines, segment_lines, kept), output_path, cluster_by=level_order(kept))
    return kept


def build_combined_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the combined table from the raw lines of ``root`` into the work folder and read it back."""
    output = fresh_output(spark, "combined")
    kept = build_combined(
        spark,
        read_table(spark, root, GEO_LINES),
        read_table(spark, root, SEGMENT_LINES),
        read_table(spark, root, COLUMN_ALLOWLIST),
        output,
    )
    return combined_view(read_combined(spark, output, kept), kept)


def slice_files(year: int, stusab: str) -> tuple[str, list[str]]:
    """Raw file names of one (year, state) slice: the geography file and the three segments."""
    code = stusab.lower()
    return f"{code}geo{year}.pl", [f"{code}0000{n}{year}.pl" for n in (1, 2, 3)]


def delivered_slices(geo_lines: DataFrame, segment_lines: DataFrame) -> list[tuple[int, str]]:
    """The (year, state) slices present in the raw lines, from their file names.

    At most one slice per state and census year, so the list is small.
    """
    names = geo_lines.select("file_name").union(segment_lines.select("file_name")).distinct()
    found = names.select(
        file_year("file_name").alias("year"),
        F.upper(F.regexp_extract("file_name", r"^([a-zA-Z]{2})", 1)).alias("stusab"),
    ).where(F.col("year").isin(*YEARS) & (F.col("stusab") != "")).distinct()
    return sorted((r["year"], r["stusab"]) for r in found.collect())


def in_slices(slices: list[tuple[int, str]]) -> Column:
    """Whether a record of the combined table belongs to one of some (year, state) slices."""
    return F.struct(F.col("YEAR").cast("int"), F.col("STUSAB").cast("string")).isin(
        *[F.struct(F.lit(year), F.lit(stusab)) for year, stusab in slices]
    )


def load_slices(
    geo_lines: DataFrame,
    segment_lines: DataFrame,
    kept: list[str],
    table_path: str,
    slices: list[tuple[int, str]],
) -> None:
    """Load (year, state) slices, replacing only their partitions of the table.

    The file-name filter is pushed into the Parquet scans of the raw lines,
    so only the files of these slices are read. Loading a slice twice leaves
    the table unchanged, and a load stopped midway publishes nothing, so it
    can simply be run again. A slice in which nothing links any more is
    replaced by an empty one. Records of other slices that strayed into these
    files are left out, as they would replace the whole slice they belong to.
    """
    if not slices:
        return
    geo_files, segment_files = [], []
    for year, stusab in slices:
        geo_file, seg_files = slice_files(year, stusab)
        geo_files.append(geo_file)
        segment_files.extend(seg_files)
    geo = geo_lines.where(F.col("file_name").isin(*geo_files))
    segs = segment_lines.where(F.col("file_name").isin(*segment_files))
    before = slice_data_files(geo_lines.sparkSession, table_path, slices)
    loaded = link_records(geo, segs, kept).where(in_slices(slices))
    write_partitioned(loaded, table_path, cluster_by=level_order(kept))
    empty_stale_slices(geo_lines.sparkSession, table_path, slices, before)


def slice_data_files(spark: SparkSession, table_path: str, slices: list[tuple[int, str]]) -> dict[str, tuple[int, str]]:
    """The data files of some slices of a stored table, with the slice of each; none if there is no table yet."""
    try:
        table = read_combined(spark, table_path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return {}
    files = table.where(in_slices(slices)).select("YEAR", "STUSAB", "_metadata.file_path").distinct()
    return {r["file_path"]: (r["YEAR"], r["STUSAB"]) for r in files.collect()}


def empty_stale_slices(
    spark: SparkSession, table_path: str, slices: list[tuple[int, str]], before: dict[str, tuple[int, str]]
) -> None:
    """Overwrite with no rows the slices whose files from before a load are still there.

    A dynamic overwrite replaces only the folders that receive rows.
    """
    after = slice_data_files(spark, table_path, slices)
    for year, stusab in {after[f] for f in before.keys() & after.keys()}:
        none = read_combined(spark, table_path).drop("YEAR", "STUSAB").limit(0)
        none.write.mode("overwrite").parquet(f"{table_path}/YEAR={year}/STUSAB={stusab}")


def load_slice(
    geo_lines: DataFrame, segment_lines: DataFrame, kept: list[str], table_path: str, year: int, stusab: str
) -> None:
    """Load one (year, state) slice, replacing only that partition of the table."""
    load_slices(geo_lines, segment_lines, kept, table_path, [(year, stusab)])


def incremental_state_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered slice of ``root`` into a table in the work folder and read it back.

    All delivered slices are loaded by one job; each replaces its own
    partition exactly as a one-slice load would.
    """
    geo = read_table(spark, root, GEO_LINES)
    segs = read_table(spark, root, SEGMENT_LINES)
    kept = kept_columns(allowlist_entries(read_table(spark, root, COLUMN_ALLOWLIST)))
    table = fresh_output(spark, "combined_incremental")
    load_slices(geo, segs, kept, table, delivered_slices(geo, segs))
    return combined_view(read_combined(spark, table, kept), kept)
