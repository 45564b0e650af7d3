"""Spark session defaults and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate
tables use the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private temporary folder; on a
cluster the setting is required, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the next step (an aggregate on
    # the join key) then needs one more shuffle: a straggler task holding a
    # hot seller's lines costs more than that shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "storeflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs rely on.

    Timestamps in the data are naive, so the session time zone is pinned to
    UTC; adaptive execution handles partition sizing and skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only locally.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). A local-mode session without it gets a fresh
    temporary folder; any other master must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeflow-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return it read back, so that later steps don't compute it again.

    Unlike a checkpoint it is compressed, is read by column, and has a size that Spark knows when it plans a join.
    Ids in hexadecimal digits take half the space under zstd that they take under Spark's default.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
