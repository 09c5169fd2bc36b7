"""Serving merge: resumable at every stop point, idempotent, and consistent with silver."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from rigsight.plans import serving, silver
from rigsight.sources.drops import RawFiles
from tests.scenario import  scenario_lake, write_scenario


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture()
def drops_and_lake(spark, workdir):
    raw = os.path.join(workdir, "raw")
    write_scenario(raw)
    return RawFiles(spark, raw), scenario_lake(os.path.join(workdir, "lake")), raw


def _stop_publishing(monkeypatch, stop_at):
    """Make the next daily runs stop inside their merge."""
    merge = serving.publish_upsert
    monkeypatch.setattr(serving, "publish_upsert", lambda *a, **k: merge(*a, **k, stop_at=stop_at))


def test_files_of_a_large_day_hold_separate_equipment(spark, workdir):
    lake = scenario_lake(os.path.join(workdir, "lake"))
    rows = spark.range(4000).selectExpr(
        "CAST(id % 40 AS STRING) AS equipment_id", "CAST(id AS INT) AS sensor_id",
        "TIMESTAMP'2024-03-10 00:00:00' + make_dt_interval(0, 0, 0, id) AS timestamp",
        "CAST(1 AS FLOAT) AS temperature", "CAST(1 AS FLOAT) AS vibration", "'G' AS group_name", "'N' AS name",
    )
    with serving.session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        table = serving.replace_serving(spark, lake, rows)
    files = table.select("equipment_id", F.input_file_name().alias("file"))
    ranges = files.groupBy("file").agg(F.min("equipment_id").alias("first"), F.max("equipment_id").alias("last"))
    ordered = sorted((r["first"], r["last"]) for r in ranges.collect())
    assert len(ordered) > 1
    assert all(before[1] <= after[0] for before, after in zip(ordered, ordered[1:]))
