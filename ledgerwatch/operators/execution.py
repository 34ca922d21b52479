"""Execution helpers: size-checked broadcasts, checkpoints, scratch folders.

A dimension is broadcast only after a bounded count proves it small; otherwise
the join stays a shuffle join, where adaptive execution splits skewed keys.
Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``; a local folder is made only for a local master that
names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count broadcast to every executor, unless the session overrides
# it with ``ledgerwatch.broadcast.maxRows``.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get("ledgerwatch.broadcast.maxRows", str(DEFAULT_BROADCAST_MAX_ROWS)))


def is_bounded(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted with a limit.

    The count stops after ``max_rows + 1`` rows, so proving a large table large
    costs no full scan.  It is repeated on every call, as tables grow.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def dimension(df: DataFrame, bounded: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if its size is proven small, else leave it."""
    ok = is_bounded(df) if bounded is None else bounded
    return F.broadcast(df) if ok else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    master without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def for_one_action(df: DataFrame) -> DataFrame:
    """``df`` with shuffle files that Spark removes as soon as one action on it ends.

    Otherwise they stay until the driver happens to collect garbage, so a long
    job would keep those of all its steps on disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*")  # a DataFrame takes the setting when it is made
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and cut its lineage.

    Used where a plan is read twice and both reads must see the same rows in
    the same partitions, and to make a long job restartable after an executor
    is lost.  Nothing of the shuffles behind it stays on disk.
    """
    checkpoint_dir(df.sparkSession)
    return for_one_action(df).checkpoint(eager=True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for job output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
