"""Alarm storms, kept current while log lines stream in.

Each batch adds its failures to a dataset by event day and counts the hours of the days
it touched again, from that dataset. Both steps give the same result when they are
repeated, so a batch replayed after a stop neither loses a failure nor counts one twice.

Storms follow from the hourly counts alone (``reliability.alarm_storms``) and are found
when they are read. So they are current after every batch, a late failure corrects them, and
a storm ends with its last stormy hour even if its group never sends anything again.

Failures are shuffled by group, sensor and time, and counted by hour before they are
grouped, so no task holds all failures of a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rigsight.functions.parsing import add_date_parts, day_of, event_date, extract_log_tokens, keep_valid_events, parse_sensor_log
from rigsight.operators.enrich import compact
from rigsight.operators.reliability import alarm_storms
from rigsight.plans.layout import Lake
from rigsight.schemas import DAY_COLUMNS
from rigsight.session import drop_sized_writes
from rigsight.sinks import append_by_day, overwrite_touched_days
from rigsight.sources.lake import scan_parquet, scan_parquet_or_empty
from rigsight.streaming.jobs import StaticDimensions, log_line_stream, run_stream

# A line counts if its failure happened on the day of its drop or this many days before.
MOST_DAYS_LATE = 2

_DAY = [StructField(name, IntegerType()) for name in DAY_COLUMNS]
ALARMS_SCHEMA = StructType(
    [StructField("group_name", StringType()), StructField("sensor_id", IntegerType()), StructField("timestamp", TimestampType()), *_DAY]
)
HOURLY_SCHEMA = StructType(
    [StructField("group_name", StringType()), StructField("hour", TimestampType()), StructField("failures", LongType()), *_DAY]
)


def prompt_failures(lines: DataFrame) -> DataFrame:
    """Failures of lines that tell the time of day and came within a few days, not dated ahead."""
    events = keep_valid_events(parse_sensor_log(lines, keep=("drop_date", "value")))
    has_clock = extract_log_tokens(F.col("value"))["time"].contains(":")
    return events.where(has_clock & F.datediff("drop_date", event_date()).between(0, MOST_DAYS_LATE))


def count_hours(spark: SparkSession, lake: Lake, first: dt.date, last: dt.date) -> None:
    """Replace the hourly counts of the event days from ``first`` to ``last`` by what the failures say."""
    failures = scan_parquet(spark, lake.alarms, ALARMS_SCHEMA).where(day_of().between(first, last))
    hours = (
        failures.select("group_name", "sensor_id", "timestamp")
        .distinct()
        .groupBy("group_name", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count("*").alias("failures"))
    )
    overwrite_touched_days(add_date_parts(hours, "hour"), lake.hourly_alarms)


def alarm_storm_stream(
    spark: SparkSession,
    lake: Lake,
    landing: str,
    dims: StaticDimensions,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Count the failures of each group and hour as log lines arrive; ``read_alarm_storms`` tells the storms."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        failures = prompt_failures(batch).select("timestamp", "sensor_id", "temperature", "vibration")
        alarms = compact(dims.enrich(failures).select("group_name", "sensor_id", "timestamp").distinct())
        alarms.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first, last = alarms.agg(F.min(event_date()), F.max(event_date())).first()
            if first is not None:
                append_by_day(add_date_parts(alarms), lake.alarms)
                count_hours(spark, lake, first, last)
        finally:
            alarms.unpersist()

    writer = (
        log_line_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    with drop_sized_writes(spark):
        return run_stream(writer, available_now)


def read_alarm_storms(spark: SparkSession, lake: Lake) -> DataFrame:
    """The storms in all failures streamed so far; the last one of a group may still go on."""
    hours = scan_parquet_or_empty(spark, lake.hourly_alarms, HOURLY_SCHEMA)
    return alarm_storms(hours.select("group_name", "hour", "failures"))
