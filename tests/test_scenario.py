"""Two daily runs over raw files: sinks, lookback, dedup, upsert and the reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from rigsight.operators import reports
from rigsight.plans import  silver
from rigsight.sources.drops import RawFiles
from tests.scenario import  scenario_lake, write_scenario


def _key_rows(df):
    return sorted(
        (r.equipment_id or "", r.sensor_id, r.timestamp, r.temperature) for r in df.collect()
    )


@pytest.fixture()
def scenario(spark, workdir):
    raw = os.path.join(workdir, "raw")
    write_scenario(raw)
    return RawFiles(spark, raw), scenario_lake(os.path.join(workdir, "lake")), raw


def test_shared_name_ranks_together(spark):
    rows = [
        ("1", 10, "G1", "SAME"),
        ("1", 10, "G1", "SAME"),
        ("2", 20, "G2", "SAME"),
        ("3", 30, "G3", None),
        ("4", 40, "G4", None),
        ("4", 40, "G4", None),
    ]
    df = spark.createDataFrame(
        [(e, s, None, None, None, g, n) for e, s, g, n in rows],
        "equipment_id string, sensor_id int, timestamp timestamp, temperature float, "
        "vibration float, group_name string, name string",
    )
    ranks = {(r.name, r.sensor_id): r.sensor_rank for r in reports.sensor_ranking(df).collect()}
    assert ranks == {("SAME", 10): 1, ("SAME", 20): 2, (None, 40): 1, (None, 30): 2}
