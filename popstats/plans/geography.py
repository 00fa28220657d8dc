"""Audits of the raw geography records: what they fill in and whether their levels add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstats.layouts import (
    GEO_LAYOUT_2000,
    GEO_LAYOUT_2010,
    GEO_LAYOUT_2020,
    LEVEL_BLOCK,
    LEVEL_BLOCK_GROUP,
    LEVEL_COUNTY,
    LEVEL_TRACT,
    fixed_positions,
)
from popstats.sources.raw import decoded_geo_lines, scan_geo
from popstats.sources.tables import GEO_LINES, on_tables

LAYOUTS = {2000: GEO_LAYOUT_2000, 2010: GEO_LAYOUT_2010, 2020: GEO_LAYOUT_2020}

# The codes that make up an area of each level that blocks add up to.
BLOCK_PARENTS = {
    LEVEL_BLOCK_GROUP: ("STATE", "COUNTY", "TRACT", "BLKGRP"),
    LEVEL_TRACT: ("STATE", "COUNTY", "TRACT"),
    LEVEL_COUNTY: ("STATE", "COUNTY"),
}


def block_rollup_check(geo_lines: DataFrame) -> DataFrame:
    """Published population of block groups, tracts and counties beside the sum of their blocks.

    Every record is counted once for each area it belongs to, a block for
    three, and summed there before the shuffle. A line delivered twice counts
    once; a record lacking a code of a level is left out at that level.
    """
    fields = ["SUMLEV", "STATE", "COUNTY", "TRACT", "BLKGRP", "POP100"]
    recs = scan_geo(geo_lines, fields, strip_delimited=True).where(F.col("SUMLEV").isin(LEVEL_BLOCK, *BLOCK_PARENTS))
    is_block = F.col("SUMLEV") == LEVEL_BLOCK
    areas = F.array(
        *[
            F.struct(F.lit(level).alias("level"), F.when(is_block | (F.col("SUMLEV") == level), F.concat(*codes)).alias("area"))
            for level, codes in BLOCK_PARENTS.items()
        ]
    )
    placed = recs.distinct().select("year", is_block.alias("is_block"), "POP100", F.explode(areas).alias("_a"))
    sums = (
        placed.where(F.col("_a.area").isNotNull())
        .groupBy("year", F.col("_a.level").alias("sumlev"), F.col("_a.area").alias("area"))
        .agg(
            F.sum(F.when(~F.col("is_block"), F.col("POP100"))).alias("published"),
            F.sum(F.when(F.col("is_block"), F.col("POP100"))).alias("block_sum"),
            F.count_if("is_block").alias("blocks"),
        )
    )
    return sums.withColumn("difference", F.col("published") - F.col("block_sum"))


def _raw_values(year: int) -> str:
    """SQL text of the raw values of every published field of a census, in record order."""
    if year == 2020:
        return f"transform(sequence(1, {len(GEO_LAYOUT_2020)}), i -> try_element_at(_parts, i))"
    positions = fixed_positions(LAYOUTS[year]).values()
    starts, widths = (", ".join(str(p[i]) for p in positions) for i in (0, 1))
    return f"zip_with(array({starts}), array({widths}), (s, w) -> substring(_text, s, w))"


def geography_field_coverage(geo_lines: DataFrame) -> DataFrame:
    """Records, filled values and different values of every published geography field per census and level.

    Values are counted per field and text first, so that a field with the
    same value everywhere costs one row per task.
    """
    names = {year: [entry.split(":")[0] for entry in layout] for year, layout in LAYOUTS.items()}

    def by_year(texts: dict[int, str]) -> str:
        return f"CASE {' '.join(f'WHEN year = {year} THEN {text}' for year, text in texts.items())} END"

    raw = by_year({year: _raw_values(year) for year in LAYOUTS})
    level = by_year({year: f"_values[{fields.index('SUMLEV')}]" for year, fields in names.items()})
    field = by_year({year: f"array({', '.join(map(repr, fields))})" for year, fields in names.items()})
    lines = decoded_geo_lines(geo_lines.select("file_name", "line_no", "record").distinct())
    split = lines.select("year", F.expr(f"transform({raw}, v -> nullif(trim(v), ''))").alias("_values"))
    cells = split.select("year", F.expr(level).alias("sumlev"), F.posexplode("_values").alias("_pos", "_value"))
    counted = cells.groupBy("year", "sumlev", "_pos", "_value").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.groupBy("year", "sumlev", "_pos")
        .agg(
            F.sum("n").alias("records"),
            F.coalesce(F.sum(F.when(F.col("_value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("_value").alias("distinct_values"),
        )
        .select("year", "sumlev", F.expr(f"({field})[_pos]").alias("field"), "records", "filled", "distinct_values")
    )


block_rollup_check_job = on_tables(block_rollup_check, GEO_LINES)
geography_field_coverage_job = on_tables(geography_field_coverage, GEO_LINES)
