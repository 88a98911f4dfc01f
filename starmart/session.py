"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings a warehouse job wants on any cluster: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed join
# partitions (one reseller customer carries a tenth of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up on first use.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is
    always used when present. Only when nothing is configured does this fall
    back to a ``_checkpoints`` folder inside the session's warehouse folder.
    On a cluster that must be shared storage; a local one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Packs order lines into about three quarters of what Spark's default needs.
COMPRESSION = "zstd"


def stored_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, derived now and written to a new folder inside the checkpoint folder.

    Parquet packs them into a fraction of what ``checkpoint`` writes, and
    later steps read only the columns they need.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Rows that one task sorts or sums: about 250 MB of order lines.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int | None) -> int:
    """The session's number of shuffle partitions, or more, so that a task's share of ``rows`` doesn't grow with them."""
    return max(shuffle_partitions(spark), -(-(rows or 0) // ROWS_PER_TASK))


def dealt_by(df: DataFrame, columns: Sequence[str], rows: int | None) -> DataFrame:
    """``df`` with rows equal in ``columns`` in one partition; ``rows``, an upper bound if known, sets how many there are."""
    # Without a number of its own, adaptive execution merges partitions by their packed size, which lets
    # millions of rows into one task. Only rows that one task may take anyway are left to it.
    many = (rows or 0) > ROWS_PER_TASK
    return df.repartition(*([partitions_for(df.sparkSession, rows)] if many else []), *columns)
