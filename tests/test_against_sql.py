"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables.

Runs over the smallest scale and over the odd tables (nulls, repeated rows and
repeated keys). Rows compare as multisets; ordered reports also compare order.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from rigsight.plans import jobs, jobs_sql

TABLES = ("log_lines", "sensor_links", "equipment_drops", "failure_events")

CHECKS = {
    "parse_log_lines": jobs_sql.PARSED_LOG_LINES,
    "ingest_log": jobs_sql.RUN_DATE_BRONZE_FAILURES,
    "ingest_log_extra_formats": jobs_sql.RUN_DATE_BRONZE_FAILURES_EXTRA_FORMATS,
    "rebuild_bronze_failures": jobs_sql.ALL_BRONZE_FAILURES,
    "quarantine_rejected_lines": jobs_sql.REJECTED_LOG_LINES,
    "drop_ingest_audit": jobs_sql.DROP_INGEST_COUNTS,
    "late_log_lines": jobs_sql.LINES_OUTSIDE_REFRESH_WINDOW,
    "ingest_sensors": jobs_sql.RUN_DATE_BRONZE_SENSORS,
    "rebuild_bronze_sensors": jobs_sql.ALL_BRONZE_SENSORS,
    "ingest_equipment": jobs_sql.RUN_DATE_BRONZE_EQUIPMENT,
    "total_failures": jobs_sql.SERVING_ROW_COUNT,
    "top_equipment": jobs_sql.SERVING_TOP_EQUIPMENT,
    "top_equipment_k": jobs_sql.SERVING_TOP_TEN_EQUIPMENT,
    "group_failure_stats": jobs_sql.SERVING_GROUP_STATS,
    "group_failure_stats_integer_avg": jobs_sql.SERVING_GROUP_STATS_INTEGER_AVG,
    "sensor_ranking": jobs_sql.SERVING_SENSOR_RANKING,
    "failure_counts_by_equipment": jobs_sql.SERVING_COUNTS_BY_EQUIPMENT,
    "failure_counts_by_group_equipment": jobs_sql.SERVING_COUNTS_BY_GROUP_EQUIPMENT,
    "failure_counts_by_group_name_sensor": jobs_sql.SERVING_COUNTS_BY_GROUP_NAME_SENSOR,
    "serving_duplicate_keys": jobs_sql.SERVING_REPEATED_KEYS,
    "equipment_failure_intervals": jobs_sql.SERVING_FAILURE_INTERVALS,
    "failure_trend_by_group": jobs_sql.SERVING_DAILY_GROUP_TREND,
    "sensor_reading_extremes": jobs_sql.SENSOR_READING_PEAKS,
    "equipment_failure_streaks": jobs_sql.EQUIPMENT_LONGEST_FAILURE_RUNS,
    "group_failure_share": jobs_sql.WEEKLY_GROUP_SHARE,
    "sensor_failure_recurrence": jobs_sql.SENSOR_REPEAT_ALARMS,
    "conform_serving_equipment": jobs_sql.SERVING_WITH_ONE_NAME_PER_ASSET,
    "restore_lost_readings": jobs_sql.SERVING_WITH_RESTORED_READINGS,
    "alarm_episodes": jobs_sql.SENSOR_ALARM_EPISODES,
    "crew_workload": jobs_sql.GROUP_WORKLOAD_BY_HOUR_OF_WEEK,
    "failure_cascades": jobs_sql.EQUIPMENT_FAILURE_CASCADES,
    "time_to_next_failure": jobs_sql.SENSOR_SURVIVAL_BY_GROUP,
    "rejected_line_patterns": jobs_sql.REJECTED_LINE_FORMATS,
    "idle_equipment": jobs_sql.IDLE_REGISTERED_EQUIPMENT,
    "equipment_versions": jobs_sql.REGISTER_VERSIONS,
    "sensor_owner_conflicts": jobs_sql.SENSOR_OWNER_CONFLICTS,
    "quarantine_sensor_links": jobs_sql.UNLINKABLE_SENSOR_ROWS,
    "orphan_log_sensors": jobs_sql.UNLISTED_LOG_SENSORS,
    "sensor_fanout": jobs_sql.SENSOR_ENRICHMENT_FANOUT,
    "build_silver_full": jobs_sql.FULL_SILVER,
    "build_silver_incremental": jobs_sql.THREE_DAY_CHANGE_SET,
    "build_silver_backfill_window": jobs_sql.TEN_DAY_CHANGE_SET,
    "refresh_silver_two_runs": jobs_sql.SILVER_AFTER_TWO_RUNS,
    "total_failures_from_raw": jobs_sql.FULL_SILVER_ROW_COUNT,
    "top_equipment_from_raw": jobs_sql.FULL_SILVER_TOP_EQUIPMENT,
    "sensor_ranking_from_raw": jobs_sql.FULL_SILVER_SENSOR_RANKING,
    "reconcile_serving_with_silver": jobs_sql.SERVING_VERSUS_FULL_SILVER,
    "upsert_key_changes": jobs_sql.CHANGE_SET_KEY_STATUS,
    "publish_serving_first": jobs_sql.FULL_SILVER_SERVING_COLUMNS,
    "publish_serving_full_rebuild": jobs_sql.FULL_SILVER_SERVING_COLUMNS,
    "publish_serving_upsert": jobs_sql.SERVING_AFTER_UPSERT,
    "publish_serving_upsert_literal": jobs_sql.SERVING_AFTER_LITERAL_UPSERT,
    "resume_interrupted_publish": jobs_sql.SERVING_AFTER_UPSERT,
    "group_failure_stats_after_run": jobs_sql.GROUP_STATS_AFTER_UPSERT,
    "sensor_ranking_after_run": jobs_sql.SENSOR_RANKING_AFTER_UPSERT,
    "publish_late_lines": jobs_sql.SERVING_AFTER_LATE_LINES,
    "cluster_serving_table": jobs_sql.SERVING_ROWS,
    "dedup_serving_keys": jobs_sql.SERVING_ONE_ROW_PER_KEY,
    "run_daily_drop": jobs_sql.SERVING_AFTER_UPSERT,
    "replay_daily_drop": jobs_sql.SERVING_AFTER_UPSERT,
    "enrich_failures_as_of_event": jobs_sql.FAILURES_AS_OF_EVENT,
    "refresh_failure_summary": jobs_sql.DAILY_COUNTS_AFTER_UPSERT,
    "repair_unmapped_failures": jobs_sql.SERVING_WITH_LATE_OWNERS,
    "withdraw_faulty_drop": jobs_sql.SERVING_WITHOUT_FAULTY_DROP,
}

ORDERED = {
    "group_failure_stats",
    "group_failure_stats_integer_avg",
    "group_failure_stats_after_run",
    "top_equipment_k",
}

# A quicker selection for the odd tables, covering parsing, ids, reports and merges.
ODD_CHECKS = [
    "parse_log_lines",
    "rebuild_bronze_failures",
    "drop_ingest_audit",
    "rebuild_bronze_sensors",
    "group_failure_stats",
    "sensor_ranking",
    "serving_duplicate_keys",
    "equipment_failure_intervals",
    "failure_trend_by_group",
    "sensor_reading_extremes",
    "equipment_failure_streaks",
    "group_failure_share",
    "sensor_failure_recurrence",
    "crew_workload",
    "idle_equipment",
    "equipment_versions",
    "sensor_owner_conflicts",
    "quarantine_sensor_links",
    "sensor_fanout",
    "build_silver_full",
    "build_silver_incremental",
    "reconcile_serving_with_silver",
    "publish_serving_upsert",
    "publish_serving_upsert_literal",
    "dedup_serving_keys",
    "publish_late_lines",
    "enrich_failures_as_of_event",
    "refresh_failure_summary",
    "repair_unmapped_failures",
    "withdraw_faulty_drop",
]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(value)
    return "\x00" if value is None else str(value)


def _duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, [tuple(_norm(v) for v in row) for row in cursor.fetchall()]


def _check(spark, name: str, folder: str) -> None:
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    names, want = _duck(CHECKS[name], folder)
    assert df.columns == names
    assert sorted(got) == sorted(want)
    if name in ORDERED:
        position = names.index("total_failures" if "total_failures" in names else "failure_count")
        assert [r[position] for r in got] == [r[position] for r in want]


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_small_tables(spark, small_tables, name):
    _check(spark, name, small_tables)


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_odd_tables(spark, tables_root, name):
    _check(spark, name, os.path.join(tables_root, "odd"))
