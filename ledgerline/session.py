"""Session settings the jobs are tuned for, and lake/checkpoint locations read from the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that keep the retail jobs efficient on a large cluster: adaptive execution
# re-plans joins from measured sizes, splits skewed join partitions (one bulk account
# holds a large share of all orders) and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Joins whose measured side is small become broadcast joins at run time.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Remove checkpoint files of frames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Session setting naming the root folder of the lake zones.
LAKE_ROOT_CONF = "spark.ledgerline.lake.root"


def builder_with_defaults(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context if needed.

    The folder comes from the context or from ``spark.checkpoint.dir``; the library never
    invents one, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder of all lakes: ``spark.ledgerline.lake.root``, or a folder beside the checkpoints.

    Both are shared by all executors. It is an error if neither is configured. A session's own
    checkpoints lie in a subfolder that no later session sees, so the folder above it is used: tables
    and logs that outlast a run are found again by the next session.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    shared = configured.rstrip("/") if configured else checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/ledgerline"
