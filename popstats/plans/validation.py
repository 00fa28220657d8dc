"""Checks of raw lines: layout validation with quarantine, segment linkage, county names.

Each check is a column expression over the parsed line, so one pass over
the lines produces every reason; the reasons are exploded into rows and
flagged lines are written to a quarantine table while the others pass on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.layouts import (
    GEO_FIELDS,
    GEO_FIELDS_2020,
    GEO_NUMERIC,
    GEO_RECORD_LENGTH,
    LEVEL_COUNTY,
    YEARS,
    segment_field_count,
)
from popstats.operators.lookups import county_lookup
from popstats.functions.measures import as_int_code
from popstats.session import fresh_output
from popstats.sources.raw import file_year, scan_geo, segment_number
from popstats.sources.sinks import materialize
from popstats.sources.tables import COUNTY_NAMES, GEO_LINES, SEGMENT_LINES, read_table

DIGITS = r"^[0-9]+$"
#: Geography lines are kept as delivered bytes, segment lines as text.
RECORD_TYPES = {GEO_LINES: "binary", SEGMENT_LINES: "string"}


def _bad_number(text: Column) -> Column:
    """Not blank and not all digits after trimming spaces."""
    t = F.trim(text)
    return (t != "") & ~t.rlike(DIGITS)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the reason names whose check is true (a NULL check counts as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``line_no`` of the lines delivered more than once.

    The count is an aggregate with a map-side partial step, so a line
    delivered very many times costs one counter per task.
    """
    counted = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return counted.where(F.col("_copies") > 1).select("file_name", "line_no")


def geo_line_reasons(geo_lines: DataFrame) -> DataFrame:
    """geo_lines rows with an array ``reasons`` of the per-line layout checks they fail.

    Per-line checks need no shuffle; deliveries of the same line twice are
    found separately by ``_repeated_lines``.
    """
    text = F.decode(F.col("record"), "ISO-8859-1")
    year = file_year("file_name")
    decoded = geo_lines.select(
        "file_name",
        "line_no",
        "record",
        F.octet_length("record").alias("_bytes"),
        year.alias("year"),
        text.alias("_text"),
        F.when(year == 2020, F.split(text, r"\|", -1)).alias("_parts"),
    )
    year = F.col("year")
    short = (
        F.when(year == 2000, F.col("_bytes") < GEO_RECORD_LENGTH[2000])
        .when(year == 2010, F.col("_bytes") < GEO_RECORD_LENGTH[2010])
        .when(year == 2020, F.size(F.col("_parts")) < GEO_FIELDS_2020)
    )
    raw_numbers = []
    for name in GEO_NUMERIC:
        pos2000, pos2010, pos2020 = GEO_FIELDS[name]
        expr = F.when(year == 2020, F.try_element_at(F.col("_parts"), F.lit(pos2020)))
        if pos2010:
            expr = expr.when(year == 2010, F.substring(F.col("_text"), *pos2010))
        if pos2000:
            expr = expr.when(year == 2000, F.substring(F.col("_text"), *pos2000))
        raw_numbers.append(expr)
    bad_number = F.greatest(*[_bad_number(F.coalesce(r, F.lit(""))) for r in raw_numbers])
    logrecno = F.trim(raw_numbers[GEO_NUMERIC.index("LOGRECNO")]).try_cast("bigint")
    checks = [
        ("unknown_year", ~F.coalesce(year.isin(*YEARS), F.lit(False))),
        ("short_line", short),
        ("bad_number", bad_number),
        ("logrecno_mismatch", logrecno.isNotNull() & (logrecno != F.col("line_no"))),
    ]
    return decoded.select("file_name", "line_no", "record", _reasons(checks).alias("reasons"))


# The numeric part of a segment record (LOGRECNO and the cells): fields of
# optional spaces around optional digits. Possessive quantifiers keep the
# match linear in the line length.
NUMERIC_FIELDS = r"^ *+[0-9]*+ *+(?:{sep} *+[0-9]*+ *+)*+$"
# An empty cell: a separator followed by another separator or the line end.
EMPTY_CELL = r"{sep} *+(?={sep}|$)"


def segment_line_reasons(segment_lines: DataFrame) -> DataFrame:
    """segment_lines rows with an array ``reasons`` of the per-line layout checks they fail.

    Number and blank-cell checks are one regular expression over the line
    each, not one per cell.
    """
    year = file_year("file_name")
    seg = segment_number("file_name")
    is_pipe = year == 2020
    record = F.col("record")
    # Split off the four text link fields; the rest is LOGRECNO and the cells.
    head = F.split(record, F.when(is_pipe, F.lit(r"\|")).otherwise(F.lit(",")), 6)
    base = segment_lines.select(
        "file_name",
        "line_no",
        "record",
        year.alias("year"),
        seg.alias("segment"),
        F.size(F.split(record, F.when(is_pipe, F.lit(r"\|")).otherwise(F.lit(",")), -1)).alias("_fields"),
        F.try_element_at(head, F.lit(5)).alias("_logrecno"),
        F.when(F.size(head) >= 5, F.regexp_replace(record, F.when(is_pipe, F.lit(r"^([^|]*\|){4}")).otherwise(F.lit(r"^([^,]*,){4}")), ""))
        .alias("_numbers"),
    )
    expected = None
    for s_ in (1, 2, 3):
        for y in YEARS:
            cond = (F.col("segment") == s_) & (F.col("year") == y)
            n = F.lit(segment_field_count(s_, y))
            expected = F.when(cond, n) if expected is None else expected.when(cond, n)
    numbers = F.col("_numbers")
    pipe = F.col("year") == 2020
    bad_number = F.when(pipe, ~numbers.rlike(NUMERIC_FIELDS.format(sep=r"\|"))).otherwise(
        ~numbers.rlike(NUMERIC_FIELDS.format(sep=","))
    )
    blank = F.when(pipe, numbers.rlike(EMPTY_CELL.format(sep=r"\|"))).otherwise(numbers.rlike(EMPTY_CELL.format(sep=",")))
    logrecno = F.trim(F.col("_logrecno")).try_cast("bigint")
    checks = [
        ("unknown_year", ~F.coalesce(F.col("year").isin(*YEARS), F.lit(False))),
        ("short_line", F.col("_fields") < expected),
        ("bad_number", bad_number),
        ("blank_count", blank),
        ("logrecno_mismatch", logrecno.isNotNull() & (logrecno != F.col("line_no"))),
    ]
    return base.select("file_name", "line_no", "record", _reasons(checks).alias("reasons"))


def checked_lines(spark: SparkSession, path: str, table: str, flagged: bool) -> DataFrame:
    """The quarantined or the clean lines of one table that ``validate_raw_lines`` wrote to ``path``.

    Quarantined lines have their ``reasons`` beside them; clean lines are as they were delivered.
    """
    schema = "file_name string, line_no bigint, record {}, reasons array<string>, flagged boolean"
    lines = spark.read.schema(schema.format(RECORD_TYPES[table])).parquet(f"{path}/{table}")
    return lines.where(F.col("flagged") == flagged).drop("flagged", *([] if flagged else ["reasons"]))


def validate_raw_lines(spark: SparkSession, geo_lines: DataFrame, segment_lines: DataFrame, path: str) -> DataFrame:
    """Check all raw lines and write each to the quarantined or the clean part of ``path``.

    Each table is read twice: its keys, to find repeated lines, and then its
    whole lines, which are checked and written once. Repeated keys are read
    back from files of known size, so the planner broadcasts them while they
    are few and the raw lines are never shuffled; when they are many the join
    becomes a sort-merge join instead. Returns the reasons, one row per
    flagged line and reason; ``checked_lines`` reads the lines.
    """
    reasons = []
    for table, lines, checked in (
        (GEO_LINES, geo_lines, geo_line_reasons(geo_lines)),
        (SEGMENT_LINES, segment_lines, segment_line_reasons(segment_lines)),
    ):
        repeated = materialize(spark, _repeated_lines(lines), f"{path}/repeated/{table}").alias("repeated")
        same_line = [F.col(f"checked.{key}").eqNullSafe(F.col(f"repeated.{key}")) for key in ("file_name", "line_no")]
        # A line without a number still needs a mark of its own to show that it was found.
        joined = checked.alias("checked").join(repeated.withColumn("_repeated", F.lit(True)), same_line, "left")
        found = F.when(F.col("_repeated"), F.array_append("reasons", F.lit("duplicate"))).otherwise(F.col("reasons"))
        whole = joined.select("checked.file_name", "checked.line_no", "record", found.alias("reasons"))
        whole.withColumn("flagged", F.size("reasons") > 0).write.partitionBy("flagged").parquet(f"{path}/{table}")
        reasons.append(
            checked_lines(spark, path, table, flagged=True).select(
                F.lit(table).alias("table"), "file_name", "line_no", F.explode("reasons").alias("reason")
            )
        )
    return reasons[0].unionByName(reasons[1]).distinct()


def raw_line_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw lines of ``root``; quarantined and clean lines go to the work folder."""
    return validate_raw_lines(
        spark,
        read_table(spark, root, GEO_LINES),
        read_table(spark, root, SEGMENT_LINES),
        fresh_output(spark, "checked_lines"),
    )


def segment_link_audit(geo_lines: DataFrame, segment_lines: DataFrame) -> DataFrame:
    """Per year and state: geography records lacking segments and segment records lacking geography.

    Geography and segment record keys are tagged and unioned, then reduced
    once per record key and once per (year, state): two aggregations and no
    join, at every level including blocks.
    """
    geo = scan_geo(geo_lines, ["STUSAB", "LOGRECNO"]).select(
        "year", "STUSAB", "LOGRECNO", F.lit(True).alias("g"), *[F.lit(False).alias(f"s{i}") for i in (1, 2, 3)]
    )
    year = file_year("file_name")
    # Only the first five fields are needed: a split with a limit leaves the
    # cells uncut.
    head = F.split("record", F.when(year == 2020, F.lit(r"\|")).otherwise(F.lit(",")), 6)
    parts = segment_lines.select(year.alias("year"), segment_number("file_name").alias("segment"), head.alias("_parts"))
    seg = parts.select(
        "year",
        F.nullif(F.trim(F.try_element_at("_parts", F.lit(2))), F.lit("")).alias("STUSAB"),
        F.trim(F.try_element_at("_parts", F.lit(5))).try_cast("bigint").alias("LOGRECNO"),
        F.lit(False).alias("g"),
        *[(F.col("segment") == i).alias(f"s{i}") for i in (1, 2, 3)],
    )
    keys = geo.unionByName(seg).where(
        F.col("year").isNotNull() & F.col("STUSAB").isNotNull() & F.col("LOGRECNO").isNotNull()
    )
    records = keys.groupBy("year", "STUSAB", "LOGRECNO").agg(
        F.max("g").alias("g"), F.max("s1").alias("s1"), F.max("s2").alias("s2"), F.max("s3").alias("s3")
    )
    per = records.groupBy("year", "STUSAB").agg(
        F.count(F.when(F.col("g"), F.lit(1))).alias("geo_records"),
        F.count(F.when(F.col("g") & ~F.col("s1"), F.lit(1))).alias("missing_segment1"),
        F.count(F.when(F.col("g") & ~F.col("s2"), F.lit(1))).alias("missing_segment2"),
        F.count(F.when(F.col("g") & ~F.col("s3"), F.lit(1))).alias("_missing3"),
        F.count(F.when(~F.col("g"), F.lit(1))).alias("orphan_segment_records"),
    )
    return per.select(
        F.col("year").cast("int").alias("year"),
        F.col("STUSAB").alias("stusab"),
        "geo_records",
        "missing_segment1",
        "missing_segment2",
        F.when(F.col("year") == 2020, F.col("_missing3")).alias("missing_segment3"),
        "orphan_segment_records",
    )


def segment_link_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Segment linkage audit of the raw lines of ``root``."""
    return segment_link_audit(read_table(spark, root, GEO_LINES), read_table(spark, root, SEGMENT_LINES))


# Accented Latin-1 letters and their unaccented forms, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿÑñÇçÐð"
UNACCENTED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOOooooooUUUUuuuuYyyNnCcDd"

# Letters that stand for two plain ones.
DOUBLE_LETTERS = {"æ": "ae", "œ": "oe", "ß": "ss", "þ": "th"}

# Name endings that say what kind of county equivalent an area is.
COUNTY_SUFFIXES = ("county", "parish", "borough", "census area", "municipio", "municipality", "city and borough", "city")


def normalized_name(name: Column) -> Column:
    """Lower case, accents removed, punctuation to spaces, a trailing kind word removed.

    Lower-casing comes first, so an upper-case letter whose lower-case form
    is in the accent table (such as 'Ÿ') is handled too.
    """
    plain = F.translate(F.lower(name), ACCENTED, UNACCENTED)
    for letter, plain_letters in DOUBLE_LETTERS.items():
        plain = F.replace(plain, F.lit(letter), F.lit(plain_letters))
    plain = F.trim(F.regexp_replace(plain, r"[^a-z0-9]+", " "))
    suffix = "|".join(s.replace(" ", r"\s+") for s in COUNTY_SUFFIXES)
    return F.trim(F.regexp_replace(plain, rf"\s+({suffix})$", ""))


def county_name_reconciliation(geo_lines: DataFrame, county_names: DataFrame) -> DataFrame:
    """Match county names of raw geography records to the county lookup, per county and year.

    ``status`` is 'exact' when the names are equal, 'normalized' when they
    agree after removing case, accents and the kind word ('County',
    'Parish', ...), 'mismatch' when they still differ and 'missing' when the
    lookup has no entry for the codes. For these two, ``county_by_name`` is
    the code under which the lookup has that name in the same state, as
    codes change from census to census; the smallest if there are several.
    """
    geo = scan_geo(geo_lines, ["SUMLEV", "STATE", "COUNTY", "NAME"], strip_delimited=True).where(
        F.col("SUMLEV") == LEVEL_COUNTY
    )
    names = geo.groupBy(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county"), F.col("year")
    ).agg(F.min("NAME").alias("geo_name"))
    lookup = county_lookup(county_names)
    joined = names.join(
        lookup,
        (as_int_code("state") == F.col("lk_state_int")) & (as_int_code("county") == F.col("lk_county_int")),
        "left",
    )
    geo_norm = normalized_name(F.col("geo_name"))
    lk_norm = normalized_name(F.col("lk_county_name"))
    status = (
        F.when(F.col("lk_county_name").isNull(), "missing")
        .when(F.col("geo_name") == F.col("lk_county_name"), "exact")
        .when(geo_norm == lk_norm, "normalized")
        .otherwise("mismatch")
    )
    by_name = lookup.groupBy(
        F.col("lk_state_int").alias("_state"), normalized_name(F.col("lk_county_name")).alias("_key")
    ).agg(F.min("lk_county_int").alias("_county"))
    joined = joined.withColumn("status", status).join(
        by_name,
        F.col("status").isin("missing", "mismatch") & (as_int_code("state") == F.col("_state")) & (geo_norm == F.col("_key")),
        "left",
    )
    return joined.select(
        "state",
        "county",
        "year",
        "geo_name",
        F.col("lk_county_name").alias("lookup_name"),
        geo_norm.alias("geo_key"),
        lk_norm.alias("lookup_key"),
        "status",
        F.lpad(F.col("_county").cast("string"), 3, "0").alias("county_by_name"),
    )


def county_name_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """County name reconciliation of the raw geography lines of ``root``."""
    return county_name_reconciliation(read_table(spark, root, GEO_LINES), read_table(spark, root, COUNTY_NAMES))
