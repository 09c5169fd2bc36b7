"""Session settings the jobs rely on, and the shared folder for their scratch data."""

from __future__ import annotations

import uuid

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Event times are UTC wall-clock times; every parse and date part assumes it.
# The adaptive settings let Spark re-plan joins at run time, split skewed join and
# rebalance partitions (one sensor can carry a tenth of all lines) and coalesce
# small shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings above to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def drop_sized_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let several tasks write the few days that one drop touches.

    A rebalanced write fills each task up to this size, so with Spark's default one task
    would write all of them while the other cores wait.
    """
    return session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep lineage-cutting and scratch data there because every executor can
    reach it; a machine-local temporary folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/rigsight/{name}-{uuid.uuid4().hex[:12]}"
