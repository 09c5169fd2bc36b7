"""Scans of raw files: a JSON array, a CSV with a header, and plain text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A drop folder is named for its arrival date; the last such folder in a path counts,
# so a drop file may itself be a folder of part files.
DROP_FOLDER_PATTERN = r".*/(\d{4}-\d{2}-\d{2})/"


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per element of a multi-line JSON array, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose first line names the columns; every value stays text.

    No schema is passed on purpose: an explicit CSV schema binds by position, while
    the header binds by name, whatever the column order of the file.
    """
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a column named ``value``."""
    return spark.read.text(path)


def drop_date_of_file() -> Column:
    """The arrival date named by the folder of the file a row came from."""
    return F.to_date(F.regexp_extract(F.col("_metadata.file_path"), DROP_FOLDER_PATTERN, 1))
