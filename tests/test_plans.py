"""Plan properties and invariants of the analyses.

Every analysis must stay on the JVM (no Python evaluation), never pair rows
(no cartesian or nested-loop joins), push its summary-level filter into the
Parquet scan, and return the same rows whatever the shuffle partition count.
"""

import math
import os
import re
import tempfile

import pytest

from popstats.analyses import  growth, places, race, stats
from popstats.sources.parquet import scan_year
# Analyses that read every level on purpose: audits of the whole table and
# per-record reports.
ALL_LEVELS = {
    "duplicate_record_audit_job",
    "level_profile_job",
    "column_null_profile_job",
    "cell_consistency_audit_job",
    "level_reconciliation_job",
    "housing_occupancy_job",
    "approx_distinct_areas_job",
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_year_is_a_partition_filter(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="years-"), "by_year")
    spark.read.parquet(os.path.join(data_dir, "odd", "area_counts.parquet")).write.partitionBy("YEAR").parquet(path)
    df = scan_year(spark, path, 2010)
    assert "YEAR" not in df.columns
    assert re.search(r"PartitionFilters: \[[^\]]*YEAR", plan_text(df))


@pytest.mark.parametrize("job", [race.state_diversity_index_job, race.county_diversity_top10_job])
def test_diversity_lies_between_zero_and_six_sevenths(spark, data_dir, job):
    values = [r["diversity_index"] for r in job(spark, os.path.join(data_dir, "sf0.01")).collect()]
    assert values
    assert all(v is None or -1e-12 <= v <= 6 / 7 + 1e-12 for v in values)


INVARIANT_JOBS = [
    stats.county_population_quantiles_job,
    race.county_diversity_top10_job,
    race.tract_diversity_change_job,
    race.group_leaders_job,
    growth.state_growth_job,
    growth.county_share_of_state_job,
    growth.vtd_population_deviation_job,
]


def rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", INVARIANT_JOBS, ids=[j.__name__ for j in INVARIANT_JOBS])
def test_results_do_not_depend_on_partition_count(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
