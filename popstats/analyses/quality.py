"""Data-quality audits of the combined table.

These jobs look for what the analyses must defend against: records stored
twice, cells that break the published identities, levels that disagree,
counties missing from a census and codes the lookups cannot name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.functions.measures import sum_all
from popstats.layouts import LEVEL_COUNTY, LEVEL_STATE, RACE_GROUPS, RECORD_KEY, YEARS
from popstats.operators.lookups import without_county_names
from popstats.operators.records import at_levels, counties, distinct_records
from popstats.session import fresh_output
from popstats.sources.sinks import materialize
from popstats.sources.tables import AREA_COUNTS, COUNTY_NAMES, on_tables


def duplicate_record_audit(area: DataFrame) -> DataFrame:
    """Records (YEAR, STUSAB, LOGRECNO) stored more than once, and whether the copies are identical.

    Keys are counted first, on the key columns alone. Only the rows of
    repeated keys are then compared, by the smallest and largest whole row of
    each key, so a key with very many copies costs one buffer per task. Struct ordering
    treats NULL fields as equal values, so "identical" means equal in every
    column with NULL equal to NULL.
    """
    others = [c for c in area.columns if c not in RECORD_KEY]
    row = F.struct(*others)
    repeated = area.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # Stored, as a small table is then joined without moving the records.
    spark = area.sparkSession
    repeated = materialize(spark, repeated, fresh_output(spark, "repeated_records"))
    same = F.lit(True)
    for name in RECORD_KEY:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    rows = area.join(repeated.select(*[F.col(c).alias(f"_{c}") for c in RECORD_KEY], "copies"), same)
    grouped = rows.groupBy(*RECORD_KEY, "copies").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.select(
        *RECORD_KEY, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def level_profile(area: DataFrame) -> DataFrame:
    """Stored rows, distinct records, population and missing populations per year and level."""
    # Copies of a record are identical, so level and population may be part of its key.
    per_record = area.groupBy(*RECORD_KEY, "SUMLEV", "POP100").agg(F.count(F.lit(1)).alias("copies"))
    out = per_record.groupBy("YEAR", "SUMLEV").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("POP100").alias("population"),
        F.count(F.when(F.col("POP100").isNull(), F.lit(1))).alias("null_population"),
    )
    return out.select(F.col("YEAR").alias("year"), F.col("SUMLEV").alias("sumlev"), "rows", "records", "population", "null_population")


def column_null_profile(area: DataFrame) -> DataFrame:
    """NULL counts of every column per census year, from one aggregate over the table."""
    columns = [c for c in area.columns if c != "YEAR"]
    counts = area.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_set_{i}") for i, c in enumerate(columns)]
    )
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_set_{i}").alias("set")) for i, c in enumerate(columns)])
    )
    rows = counts.select("YEAR", "_rows", entries.alias("e"))
    nulls = F.col("_rows") - F.col("e.set")
    return rows.select(
        F.col("YEAR").alias("year"),
        F.col("e.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        nulls.alias("nulls"),
        F.try_divide(nulls.cast("double"), F.col("_rows").cast("double")).alias("null_share"),
    )


def cell_consistency_audit(area: DataFrame) -> DataFrame:
    """Records whose counts break published identities between cells; one row per failed check."""
    cells = ["P0010001", *[c for _, c in RACE_GROUPS], "P0020002", "P0020003", "P0030001",
             "H0010001", "H0010002", "H0010003", "HU100"]
    recs = distinct_records(area.select(*RECORD_KEY, "SUMLEV", *cells))
    checks = [
        ("race_total", sum_all([c for _, c in RACE_GROUPS]), F.col("P0010001"), False),
        ("hispanic_split", F.col("P0020002") + F.col("P0020003"), F.col("P0010001"), False),
        ("housing_split", F.col("H0010002") + F.col("H0010003"), F.col("H0010001"), False),
        ("housing_units", F.col("H0010001"), F.col("HU100"), False),
        ("adults_within_total", F.col("P0010001"), F.col("P0030001"), True),
    ]
    entries = []
    for name, expected, actual, only_larger in checks:
        failed = actual > expected if only_larger else actual != expected
        entries.append(
            F.struct(
                F.lit(name).alias("check"),
                expected.cast("bigint").alias("expected"),
                actual.cast("bigint").alias("actual"),
                failed.alias("failed"),
            )
        )
    exploded = recs.select(*RECORD_KEY, "SUMLEV", F.explode(F.array(*entries)).alias("c"))
    # A comparison with a NULL operand is NULL, so skipped checks drop here.
    return exploded.where(F.col("c.failed")).select(
        *RECORD_KEY, "SUMLEV", F.col("c.check").alias("check"), F.col("c.expected").alias("expected"),
        F.col("c.actual").alias("actual"),
    )


def county_name_coverage(area: DataFrame, county_names: DataFrame) -> DataFrame:
    """Counties of the data that the county lookup cannot name, with the years they appear in."""
    spans = at_levels(area.select("SUMLEV", "STATE", "COUNTY", "YEAR"), LEVEL_COUNTY).groupBy(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county")
    ).agg(F.min("YEAR").alias("first_year"), F.max("YEAR").alias("last_year"))
    return without_county_names(spans, county_names, "state", "county")


def area_presence_audit(area: DataFrame) -> DataFrame:
    """Counties missing from one or more of the three censuses."""
    seen = at_levels(area.select("SUMLEV", "STATE", "COUNTY", "YEAR"), LEVEL_COUNTY).groupBy(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county")
    ).agg(*[F.coalesce(F.max(F.col("YEAR") == y), F.lit(False)).alias(f"in_{y}") for y in YEARS])
    return seen.where(~(F.col("in_2000") & F.col("in_2010") & F.col("in_2020")))


def level_reconciliation(area: DataFrame) -> DataFrame:
    """Per state and census: largest record, state record and county sum of POP100, and whether they agree."""
    recs = distinct_records(
        area.select(*RECORD_KEY, "SUMLEV", "STATE", "POP100").where(F.col("STATE").isNotNull())
    )
    sums = recs.groupBy("STUSAB", "YEAR").agg(
        F.max("POP100").alias("max_pop100"),
        F.sum(F.when(F.col("SUMLEV") == LEVEL_STATE, F.col("POP100"))).alias("state_row_pop100"),
        F.sum(F.when(F.col("SUMLEV") == LEVEL_COUNTY, F.col("POP100"))).alias("county_sum"),
    )
    return sums.select(
        F.col("STUSAB").alias("stusab"),
        F.col("YEAR").alias("year"),
        "max_pop100",
        "state_row_pop100",
        "county_sum",
        (F.col("state_row_pop100") == F.col("county_sum")).alias("matches"),
    )


duplicate_record_audit_job = on_tables(duplicate_record_audit, AREA_COUNTS)
level_profile_job = on_tables(level_profile, AREA_COUNTS)
column_null_profile_job = on_tables(column_null_profile, AREA_COUNTS)
cell_consistency_audit_job = on_tables(cell_consistency_audit, AREA_COUNTS)
county_name_coverage_job = on_tables(county_name_coverage, AREA_COUNTS, COUNTY_NAMES)
area_presence_audit_job = on_tables(area_presence_audit, AREA_COUNTS)
level_reconciliation_job = on_tables(level_reconciliation, AREA_COUNTS)
