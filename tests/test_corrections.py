"""Corrections and the daily summary: repeatable, restartable, and confined to the days they concern."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rigsight.plans import bronze, corrections, journal, serving, silver, summary
from rigsight.sinks import overwrite_parquet
from rigsight.sources.drops import RawFiles
from rigsight.sources.lake import day_folders
from tests.scenario import DROP_1, DROP_2, EQUIPMENT, SENSORS, log_line, scenario_lake, write_drop

# Made-up lines: one failure in both drops, one in each alone, one late on a day of its own.
SHARED = log_line("2024-03-09 09:00:00", 10, "21.0", "-0.0")
FIRST = log_line("2024-03-10 10:00:00", 11, "24.0", "1.0")
SECOND = log_line("2024-03-11 08:00:00", 20, "30.0", "0.5")
LATE = log_line("2024-03-02 08:00:00", 30, "31.0", "0.5")


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture()
def published(spark, workdir):
    """Two drops in all layers; the second one also brings an owner for sensor 11."""
    raw = os.path.join(workdir, "raw")
    write_drop(raw, DROP_1, [SHARED, FIRST], sensors=[pair for pair in SENSORS if pair[1] != "11"])
    write_drop(raw, DROP_2, [SHARED, SECOND, LATE])
    drops, lake = RawFiles(spark, raw), scenario_lake(os.path.join(workdir, "lake"))
    bronze.rebuild_bronze(spark, lake, drops)
    silver.build_silver_full(spark, lake)
    serving.load_silver(spark, lake)
    return drops, lake


def _full_build_of_first_drop(spark, drops, workdir):
    lake = scenario_lake(os.path.join(workdir, "expected"))
    bronze.rebuild_bronze(spark, lake, drops, through=DROP_1)
    return _rows(silver.build_silver_full(spark, lake).drop("year", "month", "day"))


def test_withdrawn_drop_leaves_every_layer(spark, published, workdir):
    drops, lake = published
    untouched = day_folders(lake.silver, dt.date(2024, 3, 9), 1)[0]
    files = os.listdir(untouched)
    expected = _full_build_of_first_drop(spark, drops, workdir)
    assert _rows(corrections.withdraw_drop(spark, lake, drops, DROP_2)) == expected
    assert _rows(silver.read_silver(spark, lake).drop("year", "month", "day")) == expected
    assert bronze.read_bronze_failures(spark, lake).count() == 2
    assert bronze.read_bronze_sensors(spark, lake).count() == len(SENSORS) - 1
    assert bronze.read_bronze_equipment(spark, lake).count() == len(EQUIPMENT)
    assert os.listdir(untouched) == files
    # a second call takes nothing from the other drop
    assert _rows(corrections.withdraw_drop(spark, lake, drops, DROP_2)) == expected
    assert bronze.read_bronze_failures(spark, lake).count() == 2


@pytest.mark.parametrize("step", ["prepared", "removed"])
def test_withdrawal_resumes_after_a_stop(spark, published, workdir, monkeypatch, step):
    drops, lake = published

    def record_and_stop(spark, path, job, run_id, done):
        record(spark, path, job, run_id, done)
        if done == step:
            raise InterruptedError(step)

    record = journal.record
    with monkeypatch.context() as patched:
        patched.setattr(journal, "record", record_and_stop)
        with pytest.raises(InterruptedError):
            corrections.withdraw_drop(spark, lake, drops, DROP_2)
    assert _rows(corrections.withdraw_drop(spark, lake, drops, DROP_2)) == _full_build_of_first_drop(spark, drops, workdir)


def test_repair_finds_late_owners_once(spark, published):
    drops, lake = published
    complete = _rows(serving.read_serving(spark, lake))
    bronze.rebuild_bronze_sensors(spark, lake, drops, through=DROP_1)
    silver.build_silver_full(spark, lake)
    assert _rows(serving.load_silver(spark, lake)) != complete
    bronze.rebuild_bronze_sensors(spark, lake, drops)
    register = drops.equipment_rows(through=DROP_1)
    assert _rows(corrections.repair_unmapped(spark, lake, register)) == complete
    writes = journal.steps_done(spark, lake.journal, serving.SERVING_WRITES)
    assert _rows(corrections.repair_unmapped(spark, lake, register)) == complete
    assert journal.steps_done(spark, lake.journal, serving.SERVING_WRITES) == writes


def test_summary_follows_merges(spark, published):
    _, lake = published
    summary.build_summary(spark, lake)
    changes = serving.read_serving(spark, lake).where("sensor_id = 20").selectExpr(
        "equipment_id", "21 AS sensor_id", "timestamp", "temperature", "vibration", "group_name", "name"
    )
    overwrite_parquet(changes, lake.change_set)
    merged = serving.publish_upsert(spark, lake)
    expected = _rows(summary.daily_counts(merged))
    assert _rows(summary.refresh_summary(spark, lake)) == expected
    assert _rows(summary.refresh_summary(spark, lake)) == expected


def test_empty_lookback_leaves_nothing_to_merge(spark, published):
    _, lake = published
    silver.build_silver_incremental(spark, lake, DROP_2)
    before = _rows(serving.publish_upsert(spark, lake))
    assert silver.build_silver_incremental(spark, lake, dt.date(2025, 1, 1)).count() == 0
    assert silver.read_change_set(spark, lake).count() == 0
    assert _rows(serving.publish_upsert(spark, lake)) == before
