"""Parquet write modes of the lake.

Day-partitioned writes first rebalance rows on the day columns. With adaptive
execution on, Spark splits a day that is too large for one task into several
files and merges small days, so a day never lands in one oversized task and a
task does not scatter tiny files over every day folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rigsight.schemas import DAY_COLUMNS
from rigsight.session import session_setting


def rebalance_days(df: DataFrame) -> DataFrame:
    """Group rows of a day together for the write, split into evenly sized tasks."""
    return df.hint("rebalance", *DAY_COLUMNS)


def _write_few_days(df: DataFrame, path: str, mode: str) -> None:
    """Write rows that no join or grouping precedes, such as those of one drop.

    Most of the time goes into opening and closing a file for each day, so the days are dealt
    to all cores however small they are. Days too large for one task are still split.
    """
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        dealt = df.hint("rebalance", spark.sparkContext.defaultParallelism, *DAY_COLUMNS)
        dealt.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_COLUMNS).parquet(path)


def append_few_days(df: DataFrame, path: str) -> None:
    """As ``append_by_day``, for the rows of one drop."""
    _write_few_days(df, path, "append")


def overwrite_few_days(df: DataFrame, path: str) -> None:
    """As ``overwrite_touched_days``, for the rows of a short window."""
    _write_few_days(df, path, "overwrite")


def append_parquet(df: DataFrame, path: str) -> None:
    """Add rows to an unpartitioned dataset; a rerun adds them again."""
    df.write.mode("append").parquet(path)


def append_by_day(df: DataFrame, path: str) -> None:
    """Add rows under ``year=/month=/day=`` folders; a rerun adds them again."""
    rebalance_days(df).write.mode("append").partitionBy(*DAY_COLUMNS).parquet(path)


def overwrite_all_days(df: DataFrame, path: str) -> None:
    """Replace a whole day-partitioned dataset."""
    (
        rebalance_days(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*DAY_COLUMNS)
        .parquet(path)
    )


def overwrite_touched_days(df: DataFrame, path: str) -> None:
    """Replace only the day folders that ``df`` has rows for; other days keep their files."""
    (
        rebalance_days(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DAY_COLUMNS)
        .parquet(path)
    )


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset, such as the change set handed to the publish."""
    df.write.mode("overwrite").parquet(path)


def overwrite_change_set(df: DataFrame, path: str) -> None:
    """Replace the change set that the serving merge reads."""
    overwrite_parquet(df, path)


__all__ = [
    "append_by_day",
    "append_few_days",
    "append_parquet",
    "overwrite_all_days",
    "overwrite_change_set",
    "overwrite_few_days",
    "overwrite_parquet",
    "overwrite_touched_days",
    "rebalance_days",
]
