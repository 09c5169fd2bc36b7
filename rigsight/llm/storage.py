"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rigsight.session import scratch_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder under ``spark.checkpoint.dir`` and read back.

    What follows is computed from the files, so a lost executor costs only its running
    tasks, and values such as row numbers stay as they are.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
