"""Removing a drop from bronze in steps that survive a stop.

What remains of bronze is written aside first and then put in place. Every later write to
bronze first finishes a removal that was stopped in between, so nothing newer is lost. A
drop that comes again after its removal is noted, so that it can be removed again.

Removals of a drop are numbered: ``<drop date>#<number>`` in the journal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rigsight.functions.parsing import day_of
from rigsight.plans import journal
from rigsight.plans.layout import Lake
from rigsight.schemas import BRONZE_EQUIPMENT_SCHEMA, BRONZE_FAILURES_SCHEMA, BRONZE_SENSORS_SCHEMA, DAY_COLUMNS
from rigsight.sinks import overwrite_parquet, overwrite_touched_days
from rigsight.sources.lake import day_folders, scan_parquet

REMOVALS = "withdrawals"


def put_days(rows: DataFrame, days: list[dt.date], path: str) -> None:
    """Replace ``days`` of a day-partitioned dataset; those without rows become empty."""
    overwrite_touched_days(rows, path)
    # one entry per event day
    filled = {row.d for row in rows.select(day_of().alias("d")).distinct().collect()}
    for day in set(days) - filled:
        rows.drop(*DAY_COLUMNS).limit(0).write.mode("overwrite").parquet(*day_folders(path, day, 1))


def _numbers(spark: SparkSession, lake: Lake, step: str) -> dict[str, int]:
    """The latest removal of each drop date that reached ``step``."""
    found: dict[str, int] = {}
    for run_id, done in journal.steps_done(spark, lake.journal, REMOVALS):
        date, _, number = run_id.partition("#")
        if done == step:
            found[date] = max(int(number), found.get(date, 0))
    return found


def next_removal(spark: SparkSession, lake: Lake, drop_date: dt.date) -> str | None:
    """Id for removing a drop; None if it was removed and has not come again since."""
    date = drop_date.isoformat()
    removed = _numbers(spark, lake, "removed").get(date, 0)
    if removed and _numbers(spark, lake, "returned").get(date, 0) < removed:
        return None
    return f"{date}#{removed + 1}"


def prepare_removal(
    spark: SparkSession, lake: Lake, removal: str, failures: DataFrame, links: DataFrame, register: DataFrame, days: list[dt.date]
) -> None:
    """Write aside what is to remain: ``failures`` of ``days``, and both lists as a whole."""
    overwrite_parquet(failures, lake.scratch(f"removal/{removal}/failures"))
    overwrite_parquet(links, lake.scratch(f"removal/{removal}/sensors"))
    overwrite_parquet(register, lake.scratch(f"removal/{removal}/equipment"))
    overwrite_parquet(spark.createDataFrame([(day,) for day in days], "day date"), lake.scratch(f"removal/{removal}/days"))
    journal.record(spark, lake.journal, REMOVALS, removal, "prepared")


def finish_removal(spark: SparkSession, lake: Lake) -> None:
    """Put a prepared removal in place, if one is open."""
    removed = _numbers(spark, lake, "removed")
    for date, number in _numbers(spark, lake, "prepared").items():
        if number > removed.get(date, 0):
            aside = lake.scratch(f"removal/{date}#{number}")
            days = [row.day for row in spark.read.schema("day date").parquet(f"{aside}/days").collect()]
            put_days(scan_parquet(spark, f"{aside}/failures", BRONZE_FAILURES_SCHEMA), days, lake.bronze_failures)
            overwrite_parquet(scan_parquet(spark, f"{aside}/sensors", BRONZE_SENSORS_SCHEMA), lake.bronze_sensors)
            overwrite_parquet(scan_parquet(spark, f"{aside}/equipment", BRONZE_EQUIPMENT_SCHEMA), lake.bronze_equipment)
            journal.record(spark, lake.journal, REMOVALS, f"{date}#{number}", "removed")


def before_ingest(spark: SparkSession, lake: Lake, on: dt.date | None = None, through: dt.date | None = None) -> None:
    """Finish an open removal and note which removed drops come again: that of ``on``, or all up to ``through``."""
    finish_removal(spark, lake)
    for date, number in _numbers(spark, lake, "removed").items():
        if date == on.isoformat() if on else through is None or date <= through.isoformat():
            journal.record(spark, lake.journal, REMOVALS, f"{date}#{number}", "returned")
