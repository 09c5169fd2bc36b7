"""Physical plans: filters reach the scan, dimensions broadcast only when small, no Python."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import ExitStack, redirect_stdout

from rigsight.operators.enrich import measured
from rigsight.plans import bronze, jobs, silver
from rigsight.plans.serving import session_setting
from rigsight.schemas import BRONZE_FAILURES_SCHEMA
from rigsight.sources.drops import LandedTables
from rigsight.sources.lake import scan_recent_days

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_drop_filter_reaches_the_scan(spark, small_tables):
    drops = LandedTables(spark, small_tables)
    plan = _plan(bronze.bronze_failure_rows(drops.log_lines(on=dt.date(2024, 6, 30))))
    assert "EqualTo(drop_date,2024-06-30)" in plan
    assert "ReadSchema: struct<drop_date:date,value:string>" in plan


def test_lookback_prunes_day_folders(spark, small_tables):
    lake = jobs.fresh_lake(spark, "plan_window")
    bronze.rebuild_bronze_failures(spark, lake, LandedTables(spark, small_tables))
    window = scan_recent_days(spark, lake.bronze_failures, BRONZE_FAILURES_SCHEMA, dt.date(2024, 6, 30), 3)
    plan = _plan(window)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "make_date" in filters[0]
    assert all(name.rsplit("/", 2)[-2] in ("day=28", "day=29", "day=30") for name in window.inputFiles())
    days = {r.day for r in window.select("day").distinct().collect()}
    assert days <= {28, 29, 30}


def test_dimensions_broadcast_when_small_and_shuffle_beyond(spark, small_tables):
    drops = LandedTables(spark, small_tables)
    lake = jobs.fresh_lake(spark, "plan_dims")
    bronze.rebuild_bronze(spark, lake, drops)
    enriched, dims = silver.enriched_history(spark, lake)
    small_plan = _plan(enriched)
    expected = sorted(map(repr, enriched.collect()))
    dims.release()
    assert "BroadcastHashJoin" in small_plan

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
            shuffled, dims = silver.enriched_history(spark, lake)
            big_plan = _plan(shuffled)
            got = sorted(map(repr, shuffled.collect()))
            dims.release()
    assert "SortMergeJoin" in big_plan and "BroadcastHashJoin" not in big_plan
    assert got == expected


def test_persisted_lists_have_no_more_partitions_than_cores(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "50"):
        rows = measured(spark.range(100).distinct())
        assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert rows.count() == 100
    rows.unpersist()


def test_joins_are_planned_by_measured_bytes(spark):
    rows = measured(spark.range(100_000).selectExpr("id", "repeat('x', 10) AS text").repartition(2))
    other = spark.range(10_000_000)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100m"):
        assert "Broadcast" in _plan(rows.join(other, "id"))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10k"):
        assert "Broadcast" not in _plan(rows.join(other, "id"))
    rows.unpersist()


def test_no_python_in_job_plans(spark, small_tables):
    for name in ("parse_log_lines", "drop_ingest_audit", "sensor_ranking", "build_silver_incremental",
                 "reconcile_serving_with_silver", "upsert_key_changes"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_key_dedup_trims_before_the_shuffle(spark, small_tables):
    changes, dims = silver.window_changes(spark, _bronze_lake(spark, small_tables), dt.date(2024, 6, 30))
    plan = _plan(changes)
    dims.release()
    assert "WindowGroupLimit" in plan


def _bronze_lake(spark, folder):
    lake = jobs.fresh_lake(spark, "plan_dedup")
    bronze.rebuild_bronze(spark, lake, LandedTables(spark, folder))
    return lake


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_sensor_is_split_when_dimensions_are_not_broadcast(spark, tables_root):
    drops = LandedTables(spark, os.path.join(tables_root, "sf0.01"))
    lake = jobs.fresh_lake(spark, "plan_skew")
    bronze.rebuild_bronze(spark, lake, drops)
    with ExitStack() as stack:
        for key, value in SKEW_SETTINGS.items():
            stack.enter_context(session_setting(spark, key, value))
        enriched, dims = silver.enriched_history(spark, lake)
        rows = enriched.collect()
        plan = _plan(enriched, "simple")
        dims.release()
    assert rows
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
