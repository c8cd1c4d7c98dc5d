"""Session settings the jobs rely on.

All timestamps are UTC instants and every day/week/month bucket is taken in
UTC, so the session time zone is pinned. Adaptive execution stays on so that
shuffle partitions coalesce and skewed join partitions split at run time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "callscope") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, job tables and lineage cuts live below it.
    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting is required, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="callscope-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint root, unique to this run."""
    root = checkpoint_root(spark)
    base = os.path.join(root, "callscope")
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_COUNTER)}-{os.urandom(4).hex()}")


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()


def reuse(df):
    """Materialise ``df`` once as a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate result (e.g. the current run of every call)
    feeds several branches of a plan: the expensive shuffle runs once, the
    branches read the written files, and lineage is cut so a lost executor
    re-reads files instead of recomputing the shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
