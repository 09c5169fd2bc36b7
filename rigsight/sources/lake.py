"""Reads of the Parquet lake: whole datasets and recent event days."""

from __future__ import annotations

import datetime as dt

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.functions.parsing import day_of


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A whole dataset; partition columns come back from the folder names."""
    return spark.read.schema(schema).parquet(path)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so reading it runs nothing."""
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def scan_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A whole dataset, or no rows when nothing has been written to ``path`` yet."""
    if has_data_files(spark, path):
        return scan_parquet(spark, path, schema)
    return no_rows(spark, schema)


def window_bounds(run_date: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last event day of a lookback of ``days`` days ending on ``run_date``."""
    if days < 1:
        raise ValueError("a lookback window covers at least one day")
    return run_date - dt.timedelta(days=days - 1), run_date


def day_folders(path: str, run_date: dt.date, days: int) -> list[str]:
    """Folders of the event days in a lookback, whether or not they exist."""
    first, _ = window_bounds(run_date, days)
    dates = (first + dt.timedelta(days=n) for n in range(days))
    return [f"{path}/year={date.year}/month={date.month}/day={date.day}" for date in dates]


def scan_recent_days(
    spark: SparkSession, path: str, schema: StructType, run_date: dt.date, days: int = 3
) -> DataFrame:
    """Rows of the event days ``run_date - (days - 1)`` to ``run_date``.

    Only the folders of those days are listed; days with no folder are simply absent.
    """
    lo, hi = window_bounds(run_date, days)
    folders = ",".join(folder[len(path) + 1 :] for folder in day_folders(path, run_date, days))
    try:
        rows = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{{{folders}}}")
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return no_rows(spark, schema)
    return rows.where(day_of().between(lo, hi))


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and ``path`` as it takes it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist.

    They come over from the JVM in one text, since a call for each name adds up in long journals.
    """
    files, folder = hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    found = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(folder))
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(found)[1:-1]
    # each name follows the folder's path, which no name can hold
    start = f"{files.makeQualified(folder).toString().rstrip('/')}/"
    return listed.removeprefix(start).split(f",{start}") if listed else []


def data_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if it doesn't exist."""
    files, folder = hadoop_path(spark, path)
    return files.getContentSummary(folder).getLength() if files.exists(folder) else 0


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a dataset holds committed data files (a bare folder does not count).

    The listing stops at the first one.
    """
    files, root = hadoop_path(spark, path)
    if not files.exists(root):
        return False
    start = len(files.makeQualified(root).toString())
    found = files.listFiles(root, True)
    while found.hasNext():
        inside = found.next().getPath().toString()[start:]
        if not any(part.startswith(("_", ".")) for part in inside.split("/")):
            return True
    return False
