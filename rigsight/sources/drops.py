"""Raw daily drops, read either from landed tables or from raw files.

A drop is what arrives on one day: lines of the failure log and, on some days, the
sensor-to-equipment list and the equipment register. Jobs read drops through a
``DropSource`` so the same job runs over either form:

- ``LandedTables``: three Parquet tables (``log_lines``, ``sensor_links``,
  ``equipment_drops``) with a ``drop_date`` column, as a landing process leaves
  them. Filters on ``drop_date`` reach the Parquet scan.
- ``LandedFolders``: the same three tables landed drop by drop, one
  ``drop_date=<date>`` folder per drop under ``<root>/<table>/``, as a stream of
  arrivals leaves them. A filter on ``drop_date`` prunes folders.
- ``RawFiles``: folders ``<root>/<yyyy-MM-dd>/`` holding the log as text, the
  sensor list as CSV with a header and the register as one JSON array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.schemas import (
    EQUIPMENT_DROPS_SCHEMA,
    LOG_LINES_SCHEMA,
    RAW_EQUIPMENT_SCHEMA,
    SENSOR_LINKS_SCHEMA,
)
from rigsight.sources.lake import folder_names, has_data_files, no_rows, path_is_missing
from rigsight.sources.files import (
    drop_date_of_file,
    scan_csv_header,
    scan_json_array,
    scan_text_lines,
)

# File names inside one raw drop folder.
RAW_LOG_FILE = "equipment_failure_sensors.txt"
RAW_SENSORS_FILE = "equipment_sensors.csv"
RAW_EQUIPMENT_FILE = "equipment.json"


def _drop_filter(on: dt.date | None, through: dt.date | None) -> Column:
    cond = F.lit(True)
    if on is not None:
        cond = cond & (F.col("drop_date") == F.lit(on))
    if through is not None:
        cond = cond & (F.col("drop_date") <= F.lit(through))
    return cond


class DropSource:
    """Where a job finds the raw drops."""

    def log_lines(self, on: dt.date | None = None, through: dt.date | None = None) -> DataFrame:
        """``line_id, drop_date, value`` for one drop, the drops up to a date, or all."""
        raise NotImplementedError

    def sensor_links(self, on: dt.date | None = None, through: dt.date | None = None) -> DataFrame:
        """``drop_date, sensor_id, equipment_id``, all as text except the date."""
        raise NotImplementedError

    def equipment_rows(
        self, on: dt.date | None = None, through: dt.date | None = None
    ) -> DataFrame:
        """``drop_date, equipment_id, group_name, name``, one row per register element."""
        raise NotImplementedError

    def may_carry_lists(self, on: dt.date) -> bool:
        """False if a drop is known to have no sensor list and no register, without reading any."""
        return True

    def drop_dates(self, through: dt.date | None = None) -> list[dt.date]:
        """Every arrival date, ascending. The list has one entry per day, never per row."""
        dates = (
            self.log_lines(through=through)
            .select("drop_date")
            .unionByName(self.sensor_links(through=through).select("drop_date"))
            .unionByName(self.equipment_rows(through=through).select("drop_date"))
            .distinct()
            .orderBy("drop_date")
        )
        return [row.drop_date for row in dates.collect()]


class LandedTables(DropSource):
    """Drops landed as three Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _table(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def log_lines(self, on=None, through=None) -> DataFrame:
        return self._table("log_lines", LOG_LINES_SCHEMA).where(_drop_filter(on, through))

    def sensor_links(self, on=None, through=None) -> DataFrame:
        return self._table("sensor_links", SENSOR_LINKS_SCHEMA).where(_drop_filter(on, through))

    def equipment_rows(self, on=None, through=None) -> DataFrame:
        return self._table("equipment_drops", EQUIPMENT_DROPS_SCHEMA).where(
            _drop_filter(on, through)
        )


class LandedFolders(DropSource):
    """Drops landed one folder per drop: ``<root>/<table>/drop_date=<date>/<files>``.

    A table no drop has carried yet reads as empty. One drop is read from its own folder
    without listing the others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _rows(self, name: str, schema: StructType, on: dt.date | None, through: dt.date | None) -> DataFrame:
        path = f"{self.folder}/{name}"
        part = path if on is None else f"{path}/drop_date={on.isoformat()}"
        if not has_data_files(self.spark, part):
            return no_rows(self.spark, schema)
        rows = self.spark.read.schema(schema).option("basePath", path).parquet(part)
        return rows.where(_drop_filter(on, through))

    def log_lines(self, on=None, through=None) -> DataFrame:
        return self._rows("log_lines", LOG_LINES_SCHEMA, on, through)

    def sensor_links(self, on=None, through=None) -> DataFrame:
        return self._rows("sensor_links", SENSOR_LINKS_SCHEMA, on, through)

    def equipment_rows(self, on=None, through=None) -> DataFrame:
        return self._rows("equipment_drops", EQUIPMENT_DROPS_SCHEMA, on, through)

    def may_carry_lists(self, on: dt.date) -> bool:
        tables = ("sensor_links", "equipment_drops")
        return any(has_data_files(self.spark, f"{self.folder}/{table}/drop_date={on.isoformat()}") for table in tables)

    def drop_dates(self, through=None) -> list[dt.date]:
        """Every arrival date, ascending, from the names of the folders."""
        names = {
            name
            for table in ("log_lines", "sensor_links", "equipment_drops")
            for name in folder_names(self.spark, f"{self.folder}/{table}")
            if name.startswith("drop_date=")
        }
        dates = sorted(dt.date.fromisoformat(name.partition("=")[2]) for name in names)
        return [date for date in dates if through is None or date <= through]


class RawFiles(DropSource):
    """Drops as raw files in date-named folders under ``root``.

    Every drop brings a log, so a missing one is an error; a drop without a sensor
    list or register contributes no rows of that kind. Raw
    text lines carry no id, so ``line_id`` is NULL here.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _paths(self, name: str, on: dt.date | None) -> str:
        folder = on.isoformat() if on is not None else "*"
        return f"{self.root}/{folder}/{name}"

    def log_lines(self, on=None, through=None) -> DataFrame:
        lines = scan_text_lines(self.spark, self._paths(RAW_LOG_FILE, on))
        return lines.select(
            F.lit(None).cast("bigint").alias("line_id"),
            drop_date_of_file().alias("drop_date"),
            "value",
        ).where(_drop_filter(on, through))

    def sensor_links(self, on=None, through=None) -> DataFrame:
        try:
            rows = scan_csv_header(self.spark, self._paths(RAW_SENSORS_FILE, on))
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            # Most drops carry no sensor list.
            return no_rows(self.spark, SENSOR_LINKS_SCHEMA)
        return rows.select(
            drop_date_of_file().alias("drop_date"),
            F.col("sensor_id"),
            F.col("equipment_id"),
        ).where(_drop_filter(on, through))

    def equipment_rows(self, on=None, through=None) -> DataFrame:
        try:
            rows = scan_json_array(
                self.spark, self._paths(RAW_EQUIPMENT_FILE, on), RAW_EQUIPMENT_SCHEMA
            )
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            # Most drops carry no register.
            return no_rows(self.spark, EQUIPMENT_DROPS_SCHEMA)
        return rows.select(
            drop_date_of_file().alias("drop_date"), "equipment_id", "group_name", "name"
        ).where(_drop_filter(on, through))


def scan_dated_drop(spark: SparkSession, root: str, run_date: dt.date, source: str) -> DataFrame:
    """One arrival date's raw file of ``source`` (``log``, ``sensors`` or ``equipment``).

    Other drops under ``root`` are not read.
    """
    files = RawFiles(spark, root)
    readers = {"log": files.log_lines, "sensors": files.sensor_links, "equipment": files.equipment_rows}
    if source not in readers:
        raise ValueError(f"unknown drop source {source!r}")
    return readers[source](on=run_date)
