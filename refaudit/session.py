"""Session settings and the shared working folder for materialised intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins at runtime, coalesces small shuffle
# partitions and splits skewed ones (one referrer holds a tenth of all referrals).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for large clusters (on the order of 100 TB of input): start shuffles wide and let
# AQE coalesce them to ~256 MB partitions, split scans at 256 MB, and split a skewed
# shuffle partition once it is 4x the median and over 512 MB.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str = "local[*]", app: str = "refaudit", extra: dict[str, str] | None = None, cluster: bool = False
) -> SparkSession:
    """A session with the settings the jobs rely on; ``cluster=True`` adds large-cluster sizing."""
    builder = SparkSession.builder.master(master).appName(app)
    sizing = CLUSTER_CONF if cluster else {}
    for k, v in {**RECOMMENDED_CONF, **sizing, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Uses the session's checkpoint folder or ``spark.checkpoint.dir``. Only a local
    session without one (tests, a laptop) gets a private temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so a clear error asks for the
    setting instead.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    d = checkpoint_dir(spark)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="refaudit-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's written outputs."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps then read only the columns they need, and a lost executor costs a reread
    instead of the whole lineage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
