"""Shared storage locations taken from the Spark session.

Intermediate tables, landing copies and streaming progress must live in
storage every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="stationflow-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


# Locations handed out by this process; nothing else is ever removed.
_OWN: set[str] = set()


def _remove(target: JavaObject, settings: JavaObject) -> None:
    target.getFileSystem(settings).delete(target, True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused location under the shared folder for one run of one job.

    Results may read from it for as long as the process lives; what was
    written there is removed when the process ends.
    """
    root = shared_dir(spark).rstrip("/")
    path = f"{root}/stationflow/{purpose}-{uuid.uuid4().hex[:12]}"
    _OWN.add(path)
    atexit.register(_remove, spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a location from ``scratch_path`` that nothing reads any more."""
    if path in _OWN:
        _OWN.remove(path)
        _remove(spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())


def stored(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    With ``folders``, rows are laid out by these columns, and a filter on them
    reads only its own folders.

    Cuts the lineage: later steps prune its columns, and a lost executor
    costs a read instead of everything before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(prefix: str) -> str:
    """A catalog identifier not used by any earlier run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
