"""Session helpers: a tuned SparkSession and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cinetally") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are interpreted in UTC; adaptive execution coalesces small shuffle
    partitions, splits skewed join partitions and turns a join into a broadcast only
    when a side's measured size is under 32 MB.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Broadcast only sides whose size was measured at run time: static estimates
        # of compressed, filtered scans can be far below the real size.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        # Stream state may outgrow an executor's memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system folder; the jobs write
    staged tables, stream checkpoints and reports below it. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        folder = tempfile.mkdtemp(prefix="cinetally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the shared folder, unique per call."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "cinetally", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(rows):
    """A reliable checkpoint of ``rows`` in the shared folder (cuts the lineage).

    The rows are cached while the checkpoint is written, so they are computed once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows.persist()
    try:
        return rows.checkpoint(eager=True)
    finally:
        rows.unpersist()
