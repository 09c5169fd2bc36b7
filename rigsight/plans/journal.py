"""A small append-only journal of job progress, kept as empty marker files in the lake.

Each completed step is one file, ``<job>/<run_id>.<step>``. A file system creates a
file whole or not at all, so after a stop the journal tells exactly which steps
finished and a restart can skip them. Reading or adding a step runs no Spark job.
Run ids and steps are used as file names: ids hold no slash or colon, steps no dot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rigsight.sources.lake import folder_names, hadoop_path


def record(spark: SparkSession, path: str, job: str, run_id: str, step: str) -> None:
    """Add one finished step."""
    files, marker = hadoop_path(spark, f"{path}/{job}/{run_id}.{step}")
    files.create(marker, True).close()


def steps_done(spark: SparkSession, path: str, job: str) -> set[tuple[str, str]]:
    """``(run_id, step)`` pairs recorded for ``job``."""
    names = (name.rpartition(".") for name in folder_names(spark, f"{path}/{job}"))
    return {(run_id, step) for run_id, _, step in names}
