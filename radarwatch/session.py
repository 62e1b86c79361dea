"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Split the partitions of a hot observation although what follows the join could reuse them.
SPLIT_HOT_KEYS = ("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")

# What a task of a large write may hold. A fact row takes many times more memory in a sort than in a
# compressed shuffle or a Parquet file, so these are far below Spark's defaults.
SMALL_TASKS: dict[str, str] = {
    SPLIT_HOT_KEYS[0]: SPLIT_HOT_KEYS[1],
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "4m",  # two files at most
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "500",
}

# Options of files that hold many rows: about a third smaller than with Spark's default compression. Similar
# rows take few bytes, so the rows of a file are limited too: whoever reads and sorts them holds them at full size.
COMPACT_FILES: dict[str, str] = {"compression": "zstd", "maxRecordsPerFile": "200000"}

# Settings every job assumes: UTC wall-clock times, adaptive execution with skew splitting.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SPLIT_HOT_KEYS[0]: SPLIT_HOT_KEYS[1],
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "radarwatch", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (plus `extra`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let what is written inside run in tasks of bounded size, so that more rows make more tasks and not
    larger ones: sorts stay in memory. The session has its own settings back afterwards."""
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write lineage cuts and work tables below it. On a cluster it must be set, since a
    machine-local folder would be lost with its executor. Only a local-mode session (one
    machine, where local disk is shared by every task) without the setting gets a fresh
    temporary folder, which is then recorded as the session's checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    import tempfile
    path = tempfile.mkdtemp(prefix="radarwatch-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one job's work tables."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once into the shared folder and read it back, so later steps don't compute it again
    and a lost executor costs a reread only."""
    path = work_dir(df.sparkSession, purpose)
    with small_tasks(df.sparkSession):
        df.write.options(**COMPACT_FILES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop FileSystem of its scheme."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
