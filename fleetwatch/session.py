"""Session settings and the shared working folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Keys K of every snapshot table: one statistics snapshot of one database.
SNAPSHOT_KEY = ("connection_id", "snapshot_ts")


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All timestamps are UTC instants; date, hour and weekday parts are taken in
    UTC, so the session zone is fixed to UTC.  Adaptive execution re-plans joins
    and coalesces small shuffle partitions at run time, and splits skewed join
    partitions (one hot connection can hold a large share of the snapshots).  JSON
    objects may repeat a key; the last value counts.  Streams keep their state in RocksDB,
    on disk and not on the heap.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``; every job
    writes its tables and stream checkpoints below it.  Only when the session
    has no such folder (a local session, as in tests) is one created here and
    registered as the checkpoint folder.
    """
    root = _checkpoint_root(spark)
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fleetwatch-")
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return f"{root.rstrip('/')}/fleetwatch/{job}-{uuid.uuid4().hex[:12]}"
