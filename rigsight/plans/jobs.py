"""Named jobs over a folder of landed tables, one function per job.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the landed raw
drops (``log_lines``, ``sensor_links``, ``equipment_drops``) and the current
serving contents (``failure_events``) as Parquet tables. Each returns a
DataFrame. Jobs that write do so in a fresh lake under the session's checkpoint
folder, with their own catalog namespaces, and return what they wrote as read
back from there.

The run date is the latest drop date in the log: the day's drop is the last one
received. Jobs that start from an earlier state (``run_daily_drop`` and friends)
first bring the lake to that state with the same bronze and silver jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.ids import read_int_id
from rigsight.functions.parsing import EXTRA_TIME_FORMATS, day_of, parse_sensor_log
from rigsight.operators import audits, reliability, reports
from rigsight.operators.enrich import dedup_by_key, dedup_events, dedup_rows, enrich_as_of_event, enrich_events
from rigsight.plans import bronze, corrections, daily, drift, readings, serving, silver, summary
from rigsight.plans.layout import Lake
from rigsight.schemas import EVENT_COLUMNS, SERVING_SCHEMA
from rigsight.session import configure, scratch_dir
from rigsight.sources.drops import LandedTables
from rigsight.sources.lake import window_bounds

BACKFILL_WINDOW_DAYS = 10
# The last event day that the given serving contents cover as a whole.
LAST_LOADED_DAY = dt.date(2024, 6, 29)
# The drop that ``withdraw_faulty_drop`` takes back.
FAULTY_DROP = dt.date(2024, 6, 17)


def serving_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents (``failure_events``) with the serving schema."""
    return spark.read.schema(SERVING_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/failure_events.parquet")


def _drops(spark: SparkSession, tables_dir: str) -> LandedTables:
    configure(spark)
    return LandedTables(spark, tables_dir)


def fresh_lake(spark: SparkSession, name: str) -> Lake:
    """A new, empty lake with its own catalog namespaces."""
    token = uuid.uuid4().hex[:10]
    return Lake(
        root=scratch_dir(spark, name),
        serving_db=f"serving_{token}",
        staging_db=f"staging_{token}",
    )


def latest_drop(drops: LandedTables) -> dt.date:
    """The run date: the latest drop date in the log."""
    return drops.log_lines().agg(F.max("drop_date").alias("d")).first().d


def _parsed_lines(drops: LandedTables) -> DataFrame:
    return parse_sensor_log(drops.log_lines(), keep=("line_id", "drop_date"))


def _kept_events(drops: LandedTables) -> DataFrame:
    return bronze.bronze_failure_rows(drops.log_lines())


# Parsing and bronze ingest


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line parsed into time, sensor and readings, no line dropped."""
    return _parsed_lines(_drops(spark, tables_dir))


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's log drop appended to an empty bronze failure dataset, read back."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "ingest_log")
    bronze.ingest_log(spark, lake, drops, latest_drop(drops))
    return bronze.read_bronze_failures(spark, lake)


def ingest_log_extra_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ingest_log``, also accepting slash dates and ISO times with a 'T'."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "ingest_log_extra_formats")
    bronze.ingest_log(spark, lake, drops, latest_drop(drops), EXTRA_TIME_FORMATS)
    return bronze.read_bronze_failures(spark, lake)


def rebuild_bronze_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze failures rebuilt from every log drop at once."""
    drops = _drops(spark, tables_dir)
    return bronze.rebuild_bronze_failures(spark, fresh_lake(spark, "rebuild_bronze_failures"), drops)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line validation drops, with its reason, written to the quarantine."""
    drops = _drops(spark, tables_dir)
    return bronze.quarantine_rejected_lines(spark, fresh_lake(spark, "quarantine_lines"), drops)


def rejected_line_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formats of all rejected log lines, to find those that the parser should learn."""
    parsed = parse_sensor_log(_drops(spark, tables_dir).log_lines(), keep=("line_id", "drop_date", "value"))
    return audits.rejected_line_patterns(audits.rejected_lines(parsed))


def drop_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop: lines received, kept, rejected, too late and dated ahead."""
    return audits.drop_ingest_audit(_parsed_lines(_drops(spark, tables_dir)))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines outside their drop's three-day refresh window."""
    return audits.late_log_lines(_parsed_lines(_drops(spark, tables_dir)))


def ingest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's sensor list appended to an empty bronze sensors dataset."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "ingest_sensors")
    bronze.ingest_sensors(spark, lake, drops, latest_drop(drops))
    return bronze.read_bronze_sensors(spark, lake)


def rebuild_bronze_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze sensors rebuilt from every sensor list received."""
    drops = _drops(spark, tables_dir)
    return bronze.rebuild_bronze_sensors(spark, fresh_lake(spark, "rebuild_bronze_sensors"), drops)


def ingest_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's register appended to an empty bronze equipment dataset."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "ingest_equipment")
    bronze.ingest_equipment(spark, lake, drops, latest_drop(drops))
    return bronze.read_bronze_equipment(spark, lake)


# Reports on the serving contents


def total_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many failures happened: the number of serving rows."""
    configure(spark)
    return reports.total_failures(serving_contents(spark, tables_dir))


def top_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment id with the most serving rows, with its count."""
    configure(spark)
    return reports.top_equipment(serving_contents(spark, tables_dir), k=1)


def top_equipment_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten equipment ids with the most serving rows, with their counts."""
    configure(spark)
    return reports.top_equipment(serving_contents(spark, tables_dir), k=10)


def group_failure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: total failures and the average per failing asset, by total ascending."""
    configure(spark)
    return reports.group_failure_stats(serving_contents(spark, tables_dir))


def group_failure_stats_integer_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``group_failure_stats`` with the average truncated to a whole number."""
    configure(spark)
    return reports.group_failure_stats(serving_contents(spark, tables_dir), integer_avg=True)


def sensor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors ranked by failures within each asset name, with the group."""
    configure(spark)
    return reports.sensor_ranking(serving_contents(spark, tables_dir))


def failure_counts_by_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every equipment id as stored."""
    configure(spark)
    return reports.failure_counts(serving_contents(spark, tables_dir), ["equipment_id"])


def failure_counts_by_group_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every (group, equipment id) pair."""
    configure(spark)
    return reports.failure_counts(serving_contents(spark, tables_dir), ["group_name", "equipment_id"])


def failure_counts_by_group_name_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every sensor within each named asset and group."""
    configure(spark)
    return reports.failure_counts(
        serving_contents(spark, tables_dir), ["group_name", "name", "sensor_id"]
    )


def equipment_failure_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per equipment and the mean hours between consecutive failures."""
    configure(spark)
    return reports.equipment_failure_intervals(serving_contents(spark, tables_dir))


def failure_trend_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per UTC event day and equipment group."""
    configure(spark)
    return reports.failure_trend_by_group(serving_contents(spark, tables_dir))


def sensor_reading_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's highest temperature and vibration and when each first occurred."""
    configure(spark)
    return reports.sensor_reading_extremes(serving_contents(spark, tables_dir))


def equipment_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each equipment's failure days and its longest run of consecutive failure days."""
    configure(spark)
    return reports.equipment_failure_streaks(serving_contents(spark, tables_dir))


def group_failure_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's failures and share of all failures per ISO week."""
    configure(spark)
    return reports.group_failure_share(serving_contents(spark, tables_dir))


def serving_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intended serving keys held by two or more rows."""
    configure(spark)
    return audits.serving_duplicate_keys(serving_contents(spark, tables_dir))


def sensor_failure_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, failures that follow another of its failures within 24 hours."""
    configure(spark)
    return reports.sensor_failure_recurrence(serving_contents(spark, tables_dir))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate incidents behind the alarms of each sensor, and how long they lasted."""
    configure(spark)
    return reliability.alarm_episodes(serving_contents(spark, tables_dir))


def crew_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual number of incidents per equipment group and hour of the week."""
    configure(spark)
    return reliability.crew_workload(serving_contents(spark, tables_dir))


def failure_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment whose failures are followed by failures of other equipment within an hour."""
    configure(spark)
    return reliability.failure_cascades(serving_contents(spark, tables_dir))


def time_to_next_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the chance that a sensor runs another n days without failing."""
    configure(spark)
    return reliability.time_to_next_failure(serving_contents(spark, tables_dir), LAST_LOADED_DAY)


def failure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per equipment, the failures to expect in the week after the last day loaded."""
    configure(spark)
    return reliability.failure_forecast(serving_contents(spark, tables_dir), LAST_LOADED_DAY + dt.timedelta(days=1))


def reading_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme readings of each sensor and month, from daily summaries written first."""
    configure(spark)
    lake = fresh_lake(spark, "reading_percentiles")
    summaries = readings.summarize_readings(spark, lake, serving_contents(spark, tables_dir))
    return readings.reading_percentiles(summaries, [F.trunc("event_date", "month").alias("month")])


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose readings shift slowly away from their normal level, and since when."""
    configure(spark)
    fact = serving_contents(spark, tables_dir)
    days = fact.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    first, last = ((day or dt.datetime.min).date() for day in days)
    known = drift.track_drift(spark, fresh_lake(spark, "sensor_drift"), fact, first, last)
    return known.where("direction IS NOT NULL").select("sensor_id", "reading", "direction", "drift_date")


def idle_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered equipment with no failure rows, named as its latest drop gives it."""
    drops = _drops(spark, tables_dir)
    return audits.idle_equipment(drops.equipment_rows(), serving_contents(spark, tables_dir))


# Dimension audits


def equipment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register version of equipment whose entry changed between drops."""
    return audits.equipment_versions(_drops(spark, tables_dir).equipment_rows())


def sensor_owner_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors the sensor lists tie to more than one owner text."""
    return audits.sensor_owner_conflicts(_drops(spark, tables_dir).sensor_links())


def quarantine_sensor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-list rows that link no sensor to registered equipment, written aside."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "quarantine_links")
    failing = audits.quarantine_sensor_links(drops.sensor_links(), drops.equipment_rows())
    failing.write.mode("overwrite").parquet(lake.quarantine_links)
    return spark.read.schema(failing.schema).parquet(lake.quarantine_links)


def orphan_log_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors of kept log lines that no sensor list carries."""
    drops = _drops(spark, tables_dir)
    return audits.orphan_log_sensors(_kept_events(drops), drops.sensor_links())


def sensor_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose events the enrichment multiplies, with the factor."""
    drops = _drops(spark, tables_dir)
    links = dedup_rows(bronze.bronze_sensor_rows(drops.sensor_links()))
    register = dedup_rows(bronze.bronze_equipment_rows(drops.equipment_rows()))
    return audits.sensor_fanout(links, register)


def enrich_failures_as_of_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct failure with the owner, group and name in force when it happened."""
    drops = _drops(spark, tables_dir)
    links = drops.sensor_links().withColumn("sensor_id", read_int_id("sensor_id"))
    return enrich_as_of_event(dedup_events(_kept_events(drops)), links, drops.equipment_rows())


# Silver


def _bronze_lake(spark: SparkSession, tables_dir: str, name: str, through: dt.date | None = None):
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, name)
    bronze.rebuild_bronze(spark, lake, drops, through)
    return drops, lake


def _enriched(drops: LandedTables, events: DataFrame) -> DataFrame:
    links = dedup_rows(bronze.bronze_sensor_rows(drops.sensor_links()))
    register = dedup_rows(bronze.bronze_equipment_rows(drops.equipment_rows()))
    return enrich_events(events.select(*EVENT_COLUMNS), links, register)


def _full_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full build would hold, in one plan that writes nothing."""
    drops = _drops(spark, tables_dir)
    return _enriched(drops, dedup_events(_kept_events(drops)))


def build_silver_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from all bronze history, with its day columns."""
    _, lake = _bronze_lake(spark, tables_dir, "build_silver_full")
    return silver.build_silver_full(spark, lake)


def build_silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set of a three-day lookback on the run date."""
    drops, lake = _bronze_lake(spark, tables_dir, "build_silver_incremental")
    return silver.build_silver_incremental(spark, lake, latest_drop(drops))


def build_silver_backfill_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set of a ten-day lookback, which takes in late lines."""
    drops, lake = _bronze_lake(spark, tables_dir, "build_silver_backfill_window")
    return silver.build_silver_incremental(spark, lake, latest_drop(drops), BACKFILL_WINDOW_DAYS)


def refresh_silver_two_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a full run the day before the run date and a lookback run on it."""
    drops = _drops(spark, tables_dir)
    run_date = latest_drop(drops)
    first = run_date - dt.timedelta(days=1)
    lake = fresh_lake(spark, "refresh_silver_two_runs")
    bronze.rebuild_bronze(spark, lake, drops, through=first)
    silver.refresh_silver(spark, lake, first)
    bronze.ingest_equipment(spark, lake, drops, run_date)
    bronze.ingest_log(spark, lake, drops, run_date)
    bronze.ingest_sensors(spark, lake, drops, run_date)
    silver.refresh_silver(spark, lake, run_date)
    return silver.read_silver(spark, lake)


def total_failures_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows a full build from the raw drops yields."""
    return reports.total_failures(_full_silver_rows(spark, tables_dir))


def top_equipment_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment with the most rows in a full build from the raw drops."""
    return reports.top_equipment(_full_silver_rows(spark, tables_dir))


def sensor_ranking_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor ranking over a full build from the raw drops."""
    return reports.sensor_ranking(_full_silver_rows(spark, tables_dir))


def reconcile_serving_with_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, rows missing from serving and rows only serving holds."""
    full = _full_silver_rows(spark, tables_dir)
    return audits.reconcile(serving_contents(spark, tables_dir), full)


def upsert_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each key of the run date's change set: new, or how many rows it replaces."""
    drops = _drops(spark, tables_dir)
    first, last = window_bounds(latest_drop(drops), silver.DEFAULT_WINDOW_DAYS)
    changes = dedup_by_key(_enriched(drops, _kept_events(drops).where(day_of().between(first, last))))
    return audits.upsert_key_changes(serving_contents(spark, tables_dir), changes)


# Serving


def _load_given_serving(spark: SparkSession, lake: Lake, tables_dir: str) -> None:
    """Start a fresh lake's serving table from the given contents."""
    serving.ensure_tables(spark, lake)
    serving.write_clustered(spark, lake, serving_contents(spark, tables_dir))


def publish_serving_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table created and loaded from a full silver build."""
    _, lake = _bronze_lake(spark, tables_dir, "publish_serving_first")
    silver.build_silver_full(spark, lake)
    return serving.load_silver(spark, lake)


def publish_serving_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents replaced by a full silver build."""
    _, lake = _bronze_lake(spark, tables_dir, "publish_serving_full_rebuild")
    _load_given_serving(spark, lake, tables_dir)
    silver.build_silver_full(spark, lake)
    return serving.load_silver(spark, lake)


def _upsert_lake(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, dt.date]:
    drops, lake = _bronze_lake(spark, tables_dir, name)
    run_date = latest_drop(drops)
    silver.build_silver_incremental(spark, lake, run_date)
    _load_given_serving(spark, lake, tables_dir)
    return lake, run_date


def publish_serving_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents after merging the run date's change set by key."""
    lake, run_date = _upsert_lake(spark, tables_dir, "publish_serving_upsert")
    return serving.publish_upsert(spark, lake, f"{run_date.isoformat()}#1")


def publish_serving_upsert_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``publish_serving_upsert`` with plain key equality: NULL keys never match."""
    lake, run_date = _upsert_lake(spark, tables_dir, "publish_serving_upsert_literal")
    return serving.publish_upsert(spark, lake, f"{run_date.isoformat()}#1", null_safe=False)


def resume_interrupted_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge stopped after writing one of its days, then restarted to completion."""
    lake, run_date = _upsert_lake(spark, tables_dir, "resume_interrupted_publish")
    publish_id = f"{run_date.isoformat()}#1"
    try:
        serving.publish_upsert(spark, lake, publish_id, stop_at="partly_written")
    except serving.PublishInterrupted:
        pass
    return serving.publish_upsert(spark, lake, publish_id)


def group_failure_stats_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group statistics on serving just after the run date's merge."""
    return reports.group_failure_stats(publish_serving_upsert(spark, tables_dir))


def sensor_ranking_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor ranking on serving just after the run date's merge."""
    return reports.sensor_ranking(publish_serving_upsert(spark, tables_dir))


def cluster_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents rewritten clustered by equipment and time."""
    configure(spark)
    lake = fresh_lake(spark, "cluster_serving_table")
    _load_given_serving(spark, lake, tables_dir)
    return serving.cluster_serving(spark, lake)


def dedup_serving_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents cleaned to one row per intended key."""
    configure(spark)
    lake = fresh_lake(spark, "dedup_serving_keys")
    _load_given_serving(spark, lake, tables_dir)
    return serving.dedup_serving(spark, lake)


# The daily run


def _before_run(spark: SparkSession, tables_dir: str, name: str):
    """Bronze holds every earlier drop, silver exists, serving holds the given contents."""
    drops = _drops(spark, tables_dir)
    run_date = latest_drop(drops)
    lake = fresh_lake(spark, name)
    bronze.rebuild_bronze(spark, lake, drops, through=run_date - dt.timedelta(days=1))
    silver.build_silver_full(spark, lake)
    _load_given_serving(spark, lake, tables_dir)
    return drops, lake, run_date


def run_daily_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after the run date's drop is taken end to end."""
    drops, lake, run_date = _before_run(spark, tables_dir, "run_daily_drop")
    return daily.run_daily_drop(spark, lake, drops, run_date)


def replay_daily_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after the run date's drop is run twice in a row."""
    drops, lake, run_date = _before_run(spark, tables_dir, "replay_daily_drop")
    daily.run_daily_drop(spark, lake, drops, run_date)
    return daily.run_daily_drop(spark, lake, drops, run_date)


def backfill_all_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after every drop is run in date order from an empty lake."""
    drops = _drops(spark, tables_dir)
    return daily.backfill_all_drops(spark, fresh_lake(spark, "backfill_all_drops"), drops)


def publish_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents after merging every line too late for a daily refresh."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "publish_late_lines")
    bronze.rebuild_bronze_equipment(spark, lake, drops)
    bronze.rebuild_bronze_sensors(spark, lake, drops)
    _load_given_serving(spark, lake, tables_dir)
    return daily.publish_late_lines(spark, lake, drops)


def refresh_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily counts per equipment and sensor after the run date's merge."""
    lake, run_date = _upsert_lake(spark, tables_dir, "refresh_failure_summary")
    summary.build_summary(spark, lake)
    serving.publish_upsert(spark, lake, f"{run_date.isoformat()}#1")
    return summary.refresh_summary(spark, lake)


# Corrections


def repair_unmapped_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving published with only the first lists, then repaired with those of all drops."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "repair_unmapped_failures")
    first = drops.sensor_links().agg(F.min("drop_date").alias("d")).first().d
    bronze.rebuild_bronze_failures(spark, lake, drops)
    bronze.rebuild_bronze_sensors(spark, lake, drops, through=first)
    bronze.rebuild_bronze_equipment(spark, lake, drops, through=first)
    silver.build_silver_full(spark, lake)
    serving.load_silver(spark, lake)
    bronze.rebuild_bronze_sensors(spark, lake, drops)
    bronze.rebuild_bronze_equipment(spark, lake, drops)
    return corrections.repair_unmapped(spark, lake, drops.equipment_rows(through=first))


def withdraw_faulty_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving built from every drop, after the drop of ``FAULTY_DROP`` is taken back."""
    drops, lake = _bronze_lake(spark, tables_dir, "withdraw_faulty_drop")
    silver.build_silver_full(spark, lake)
    serving.load_silver(spark, lake)
    return corrections.withdraw_drop(spark, lake, drops, FAULTY_DROP)


def conform_serving_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents with one id, group and name for each registered asset."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "conform_serving_equipment")
    _load_given_serving(spark, lake, tables_dir)
    return corrections.conform_equipment(spark, lake, drops.equipment_rows())


def restore_lost_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given serving contents with the readings that a second look at the log finds."""
    drops = _drops(spark, tables_dir)
    lake = fresh_lake(spark, "restore_lost_readings")
    _load_given_serving(spark, lake, tables_dir)
    return corrections.restore_readings(spark, lake, drops.log_lines())
