"""Session settings and the shared folder where the warehouse writes tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for the warehouse's plans: adaptive execution re-plans
# joins from runtime sizes (small dimensions become broadcast joins only when
# they are measured small), splits skewed join partitions (one listing holds a
# tenth of the calendar) and coalesces tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "roomledger") -> SparkSession:
    """The running session, unchanged, or else a new one with the warehouse's recommended settings.

    ``master`` and ``shuffle_partitions`` are left to Spark's own settings unless given.
    ``checkpoint_dir`` is used only where the session names no
    ``spark.checkpoint.dir`` of its own: on a cluster the cluster's shared
    folder always stands; a local run passes one.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        conf = RECOMMENDED_CONF | {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
        if master:
            conf["spark.master"] = master
        if shuffle_partitions:
            conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir and not named:
        # spark.checkpoint.dir cannot change in a running session; the
        # context's checkpoint folder can, and checkpoint_dir() reads it.
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the warehouse writes its tables to that shared folder")
    return folder.rstrip("/")


def warehouse_root(spark: SparkSession, label: str = "warehouse") -> str:
    """A new, unique folder under the checkpoint folder for one warehouse run."""
    return f"{checkpoint_dir(spark)}/roomledger/{label}-{uuid.uuid4().hex[:12]}"
