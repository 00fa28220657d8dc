"""Session construction and the shared work folder.

Jobs that write intermediate or final tables put them under the folder named
by ``spark.checkpoint.dir``: on a cluster that is a shared file system every
executor can reach. Only a local-mode session that has no such setting gets a
fresh private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "popstats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the census jobs.

    Adaptive execution coalesces small shuffle outputs and splits skewed join
    partitions at run time, so one state holding a large share of the rows
    does not pin a single task. ``shuffle_partitions`` is the upper bound AQE
    starts from; size it for the largest stage (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediates and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private folder is created and registered
    as the checkpoint directory; on a cluster an unset value is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs that write"
        )
    local = tempfile.mkdtemp(prefix="popstats-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, unused path under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), f"{job}-{uuid.uuid4().hex}")
