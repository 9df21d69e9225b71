"""Spark session defaults and the shared work folder.

Jobs read every setting they depend on from the session they are given.
`get_session` only fills in sensible defaults for a local run; on a cluster
the launcher's settings win because `getOrCreate` returns the existing
session unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.  Adaptive execution turns
# small sort-merge joins into broadcast joins at run time (after measuring the
# real shuffle size), coalesces tiny partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "jobscope", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with this package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the folder must be set by whoever launches the job, since it
    has to be visible to every executor.  Only a local session gets a fresh
    private folder when the setting is missing; the setting cannot change once
    the session runs, so that folder is registered with the Spark context.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        root = tempfile.mkdtemp(prefix="jobscope-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes started in this block delete their shuffle files when they end.

    Otherwise those stay on disk until the Spark driver collects garbage, so a job
    that stores several tables holds the shuffles of all of them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage: a lost executor re-reads the stored rows instead
    of recomputing the whole chain, and a table used by several branches of a
    plan is computed once.  It also gives the optimizer the real stored size,
    so a later join broadcasts the table only when it is truly small and
    otherwise shuffles both sides, with adaptive skew handling.  The folder is
    removed when the session's JVM ends, and what was shuffled to write it at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with shuffles_dropped(spark):
        df.select("*").write.mode("overwrite").parquet(path)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(stored)
    return spark.read.parquet(path)
