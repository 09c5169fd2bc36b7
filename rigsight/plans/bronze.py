"""Bronze jobs: raw drops to typed Parquet, one day at a time or all at once.

Bronze is at-least-once: a rerun of a daily ingest appends the same rows again,
and the silver build absorbs the repeats (whole-row distinct on a full build, one
row per key on an incremental one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from rigsight.functions.ids import read_int_id
from rigsight.functions.parsing import (
    TimeFormat,
    add_date_parts,
    day_of,
    keep_valid_events,
    parse_sensor_log,
)
from rigsight.operators.audits import rejected_lines
from rigsight.operators.merge import union_slices
from rigsight.plans import removals
from rigsight.plans.layout import Lake
from rigsight.schemas import (
    BRONZE_EQUIPMENT_SCHEMA,
    BRONZE_FAILURES_SCHEMA,
    BRONZE_SENSORS_SCHEMA,
    EVENT_COLUMNS,
)
from rigsight.sinks import (
    append_few_days,
    append_parquet,
    overwrite_all_days,
    overwrite_parquet,
)
from rigsight.sources.drops import DropSource
from rigsight.sources.lake import (
    day_folders,
    has_data_files,
    no_rows,
    scan_parquet,
    scan_parquet_or_empty,
    scan_recent_days,
    window_bounds,
)

QUARANTINE_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("value", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("drop_date", DateType(), True),
    ]
)


def bronze_failure_rows(lines: DataFrame, extra_formats: tuple[TimeFormat, ...] = ()) -> DataFrame:
    """Log lines to bronze rows: parse, keep lines with time and sensor, add day parts.

    Every kept line counts as a failure whatever its severity; repeated lines give
    repeated rows. A late or future-dated line lands on its own event day.
    """
    events = keep_valid_events(parse_sensor_log(lines, extra_formats=extra_formats))
    return add_date_parts(events).select(*EVENT_COLUMNS, "year", "month", "day")


def bronze_sensor_rows(links: DataFrame) -> DataFrame:
    """Raw sensor-list rows to bronze: the owner stays text, the sensor id is read as int."""
    return links.select("equipment_id", read_int_id("sensor_id").alias("sensor_id"))


def bronze_equipment_rows(register_rows: DataFrame) -> DataFrame:
    """Register elements to bronze, values unchanged and repeats kept."""
    return register_rows.select("equipment_id", "group_name", "name")


def read_bronze_failures(spark: SparkSession, lake: Lake) -> DataFrame:
    """All bronze failures, ingested by daily runs or by the stream."""
    paths = [path for path in (lake.bronze_failures, lake.streamed_failures) if has_data_files(spark, path)]
    if not paths:
        return no_rows(spark, BRONZE_FAILURES_SCHEMA)
    return union_slices(scan_parquet(spark, path, BRONZE_FAILURES_SCHEMA) for path in paths)


def read_recent_failures(spark: SparkSession, lake: Lake, run_date: dt.date, days: int) -> DataFrame:
    """Bronze failures of the event days in a lookback."""
    recent = scan_recent_days(spark, lake.bronze_failures, BRONZE_FAILURES_SCHEMA, run_date, days)
    if not has_data_files(spark, lake.streamed_failures):
        return recent
    # the stream's own list of files says which of them count
    streamed = scan_parquet(spark, lake.streamed_failures, BRONZE_FAILURES_SCHEMA)
    return union_slices([recent, streamed.where(day_of().between(*window_bounds(run_date, days)))])


def has_recent_failures(spark: SparkSession, lake: Lake, run_date: dt.date, days: int) -> bool:
    """Whether a lookback holds any bronze failure: a day has files only if it has rows."""
    folders = (day_folders(root, run_date, days) for root in (lake.bronze_failures, lake.streamed_failures))
    return any(has_data_files(spark, day) for days_of_root in folders for day in days_of_root)


def read_bronze_sensors(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze sensors; empty until a drop has carried a sensor list."""
    return scan_parquet_or_empty(spark, lake.bronze_sensors, BRONZE_SENSORS_SCHEMA)


def read_bronze_equipment(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze equipment; empty until a drop has carried a register."""
    return scan_parquet_or_empty(spark, lake.bronze_equipment, BRONZE_EQUIPMENT_SCHEMA)


def ingest_log(
    spark: SparkSession,
    lake: Lake,
    drops: DropSource,
    run_date: dt.date,
    extra_formats: tuple[TimeFormat, ...] = (),
) -> DataFrame:
    """Append one drop's kept log lines to bronze failures, partitioned by event day.

    Returns the appended rows, computed from the same drop (not a re-read of
    bronze, which also holds earlier drops).
    """
    removals.before_ingest(spark, lake, on=run_date)
    rows = bronze_failure_rows(drops.log_lines(on=run_date), extra_formats)
    append_few_days(rows, lake.bronze_failures)
    return rows


def _append_if_any(rows: DataFrame, path: str) -> bool:
    """Append rows unless there are none; whether there were any."""
    found = not rows.isEmpty()
    if found:
        append_parquet(rows, path)
    return found


def ingest_sensors(spark: SparkSession, lake: Lake, drops: DropSource, run_date: dt.date) -> DataFrame:
    """Append one drop's sensor list to bronze sensors; nothing is filtered.

    Most drops carry no sensor list; then nothing is written.
    """
    removals.before_ingest(spark, lake, on=run_date)
    rows = bronze_sensor_rows(drops.sensor_links(on=run_date))
    _append_if_any(rows, lake.bronze_sensors)
    return rows


def ingest_equipment(spark: SparkSession, lake: Lake, drops: DropSource, run_date: dt.date) -> DataFrame:
    """Append one drop's register to bronze equipment, one row per element.

    Most drops carry no register; then nothing is written.
    """
    removals.before_ingest(spark, lake, on=run_date)
    rows = bronze_equipment_rows(drops.equipment_rows(on=run_date))
    _append_if_any(rows, lake.bronze_equipment)
    return rows


def ingest_lists(spark: SparkSession, lake: Lake, drops: DropSource, run_date: dt.date) -> bool:
    """Ingest one drop's register and sensor list; whether it carried either."""
    removals.before_ingest(spark, lake, on=run_date)
    if not drops.may_carry_lists(run_date):
        return False
    register = _append_if_any(bronze_equipment_rows(drops.equipment_rows(on=run_date)), lake.bronze_equipment)
    links = _append_if_any(bronze_sensor_rows(drops.sensor_links(on=run_date)), lake.bronze_sensors)
    return register or links


def rebuild_bronze_failures(
    spark: SparkSession, lake: Lake, drops: DropSource, through: dt.date | None = None
) -> DataFrame:
    """Replace bronze failures with every drop (up to ``through``) parsed at once.

    Equals appending each drop once with ``ingest_log``, in one job.
    """
    removals.before_ingest(spark, lake, through=through)
    overwrite_all_days(bronze_failure_rows(drops.log_lines(through=through)), lake.bronze_failures)
    return read_bronze_failures(spark, lake)


def rebuild_bronze_sensors(
    spark: SparkSession, lake: Lake, drops: DropSource, through: dt.date | None = None
) -> DataFrame:
    """Replace bronze sensors with every sensor list received (up to ``through``)."""
    removals.before_ingest(spark, lake, through=through)
    overwrite_parquet(bronze_sensor_rows(drops.sensor_links(through=through)), lake.bronze_sensors)
    return read_bronze_sensors(spark, lake)


def rebuild_bronze_equipment(
    spark: SparkSession, lake: Lake, drops: DropSource, through: dt.date | None = None
) -> DataFrame:
    """Replace bronze equipment with every register received (up to ``through``)."""
    removals.before_ingest(spark, lake, through=through)
    overwrite_parquet(
        bronze_equipment_rows(drops.equipment_rows(through=through)), lake.bronze_equipment
    )
    return read_bronze_equipment(spark, lake)


def rebuild_bronze(
    spark: SparkSession, lake: Lake, drops: DropSource, through: dt.date | None = None
) -> None:
    """All three bronze datasets from the drops up to ``through`` (all when None)."""
    rebuild_bronze_equipment(spark, lake, drops, through)
    rebuild_bronze_failures(spark, lake, drops, through)
    rebuild_bronze_sensors(spark, lake, drops, through)


def quarantine_rejected_lines(spark: SparkSession, lake: Lake, drops: DropSource) -> DataFrame:
    """Write every log line that validation drops, with the reason, to the quarantine.

    Together with bronze failures this accounts for every received line once, so no
    line is lost silently. The dataset is partitioned by drop date.
    """
    parsed = parse_sensor_log(drops.log_lines(), keep=("line_id", "drop_date", "value"))
    rejected = rejected_lines(parsed)
    (
        rejected.hint("rebalance", "drop_date")
        .write.mode("overwrite")
        .partitionBy("drop_date")
        .parquet(lake.quarantine_lines)
    )
    return spark.read.schema(QUARANTINE_LINES_SCHEMA).parquet(lake.quarantine_lines).select(
        "line_id", "drop_date", "value", "reason"
    )
