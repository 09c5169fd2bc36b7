"""Daily failure counts per equipment and sensor, kept beside the serving table.

Reports that only need counts read this small table instead of all of serving. After a
merge, only the event days that the merge touched are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.parsing import event_date
from rigsight.plans import journal, snapshots
from rigsight.plans.layout import Lake
from rigsight.plans.serving import session_setting
from rigsight.sources.lake import has_data_files

SUMMARY = "summary"
SUMMARY_COLUMNS = ["event_date", "equipment_id", "sensor_id", "failure_count"]


def daily_counts(rows: DataFrame) -> DataFrame:
    """``failure_count`` per event day, equipment id and sensor; NULL ids form one group."""
    return rows.groupBy(event_date().alias("event_date"), "equipment_id", "sensor_id").agg(F.count("*").alias("failure_count"))


def read_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.table(lake.summary_table).select(*SUMMARY_COLUMNS)


def _write_days(spark: SparkSession, lake: Lake, rows: DataFrame, mode: str) -> None:
    """Replace the days that ``rows`` fall on (``dynamic``) or the whole summary (``static``)."""
    if not spark.catalog.tableExists(lake.summary_table):
        spark.sql(
            f"CREATE TABLE {lake.summary_table} (equipment_id STRING, sensor_id INT, failure_count BIGINT, event_date DATE) "
            f"USING parquet PARTITIONED BY (event_date) LOCATION '{lake.summary_location}'"
        )
        if has_data_files(spark, lake.summary_location):
            spark.catalog.recoverPartitions(lake.summary_table)
    counts = daily_counts(rows).select("equipment_id", "sensor_id", "failure_count", "event_date")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", mode):
        counts.hint("rebalance", "event_date").write.insertInto(lake.summary_table, overwrite=True)


def _counted(spark: SparkSession, lake: Lake, number: int) -> None:
    """Note the last write to serving that the summary takes in."""
    journal.record(spark, lake.journal, SUMMARY, str(number), "counted")


def _latest(live: snapshots.LiveDays) -> int:
    return max((found.written for found in live.values()), default=0)


def build_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count all of serving anew."""
    live = snapshots.live_days(spark, lake)
    _write_days(spark, lake, spark.table(lake.serving_table), "static")
    _counted(spark, lake, _latest(live))
    return read_summary(spark, lake)


def refresh_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bring the summary up to date with serving, however many writes came since it was counted.

    Only days written since then are counted again, and days that became empty are dropped.
    Doing so again changes nothing.
    """
    numbers = [int(number) for number, _ in journal.steps_done(spark, lake.journal, SUMMARY)]
    if not numbers or not spark.catalog.tableExists(lake.summary_table):
        return build_summary(spark, lake)
    live = snapshots.live_days(spark, lake)
    changed = [day for day, found in live.items() if found.written > max(numbers)]
    if changed:
        _write_days(spark, lake, spark.table(lake.serving_table).where(snapshots.on_days(changed)), "dynamic")
    # one entry per event day
    summed = spark.table(lake.summary_table).select("event_date").distinct().collect()
    for row in summed:
        if row.event_date not in live:
            spark.sql(
                f"INSERT OVERWRITE {lake.summary_table} PARTITION (event_date = DATE'{row.event_date}') "
                f"SELECT equipment_id, sensor_id, failure_count FROM {lake.summary_table} WHERE false"
            )
    _counted(spark, lake, max(numbers + [_latest(live)]))
    return read_summary(spark, lake)
