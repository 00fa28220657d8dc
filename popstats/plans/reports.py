"""Finished analyses published as sorted CSV reports, one file each, for a dashboard."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstats.analyses.area import land_water_change_top10, land_water_profile
from popstats.analyses.race import county_diversity_top10, metro_race_distribution, state_race_trend
from popstats.session import fresh_output
from popstats.sources.sinks import read_csv_text, write_csv_file
from popstats.sources.tables import AREA_COUNTS, COUNTY_NAMES, read_table

# The order of each report's lines, and the columns that name the area of a line.
REPORTS = {
    "state_race_trend": (["stusab", "year"], ["stusab"]),
    "county_diversity_top10": (["year", "rank"], ["state", "county"]),
    "metro_race_distribution": (["sumlev", "memi", "year"], ["sumlev", "-", "memi"]),
    "land_water_profile": (["stusab", "year"], ["stusab"]),
    "land_water_change_top10": (["rank"], ["stusab"]),
}


def report_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def publish_reports(area: DataFrame, county_names: DataFrame, folder: str) -> None:
    """Write every report into ``folder``; each file replaces that of the run before in one step."""
    results = {
        "state_race_trend": state_race_trend(area),
        "county_diversity_top10": county_diversity_top10(area, county_names),
        "metro_race_distribution": metro_race_distribution(area),
        "land_water_profile": land_water_profile(area),
        "land_water_change_top10": land_water_change_top10(area),
    }
    for name, (order, _) in REPORTS.items():
        write_csv_file(results[name], report_path(folder, name), order)


def published_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Position, census and area of every data line of the published reports, read from their files."""
    found = []
    for name, (_, area) in REPORTS.items():
        lines = read_csv_text(spark, report_path(folder, name))
        parts = [F.coalesce(F.col(c), F.lit("")) if c in lines.columns else F.lit(c) for c in area]
        # A report holds a few lines per state at most, so one task numbers them.
        position = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
        year = F.col("year") if "year" in lines.columns else F.lit(None)
        found.append(
            lines.select(
                F.lit(name).alias("report"),
                position.alias("position"),
                year.cast("int").alias("year"),
                (F.concat(*parts) if len(parts) > 1 else F.col(area[0])).alias("area"),
            )
        )
    return functools.reduce(DataFrame.unionByName, found)


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reports on the tables of ``root`` in the work folder and list their lines."""
    folder = fresh_output(spark, "reports")
    publish_reports(read_table(spark, root, AREA_COUNTS), read_table(spark, root, COUNTY_NAMES), folder)
    return published_lines(spark, folder)
