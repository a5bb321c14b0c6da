"""Session helpers: the shared scratch folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins from
# measured sizes and splits skewed shuffle partitions; the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

# Shuffles begin in at least this many parts. Up to 200, map tasks write parts without holding rows in memory.
FIRST_PARTS = 200
_FIRST_PARTS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles_by_data(spark: SparkSession) -> None:
    """Let the number of tasks after a shuffle follow its size, not ``spark.sql.shuffle.partitions`` alone.

    Adaptive execution only merges small parts, so with few of them a task gets more rows than it can sort in memory
    once tables grow. This session's shuffles begin in many parts from now on; a setting of more is kept.
    """
    set_already = [int(spark.conf.get(name, None) or 0) for name in (_FIRST_PARTS_CONF, "spark.sql.shuffle.partitions")]
    spark.conf.set(_FIRST_PARTS_CONF, str(max(FIRST_PARTS, *set_already)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only a
    local-mode session without one gets a fresh temporary folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="shopsnap-")
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's warehouse or objects, under the shared folder."""
    return f"{checkpoint_dir(spark)}/shopsnap-runs/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "shopsnap") -> SparkSession:
    """A local session configured for the jobs (tests and single-machine runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
