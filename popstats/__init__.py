"""popstats: decennial redistricting counts as Spark DataFrame jobs.

The package loads census geography and count-segment records of the 2000,
2010 and 2020 redistricting files into one typed, partitioned Parquet table and
answers demographic questions over it: population growth, racial composition
and diversity, housing occupancy, land and water area, and data quality.

Layout:

* ``sources``   -- readers for raw lines, stored Parquet tables and lookups, and sinks
* ``functions`` -- Column expressions (ratios, rounding, diversity, formatting)
* ``operators`` -- DataFrame -> DataFrame building blocks (dedupe, levels,
  lookup joins, period windows, top-k)
* ``plans``     -- batch jobs that write tables (build, extract, export, audits)
* ``streaming`` -- Structured Streaming versions of ingest and running totals
* ``analyses``  -- ready-made analyses, each a function of (spark, root)
"""

from popstats.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
