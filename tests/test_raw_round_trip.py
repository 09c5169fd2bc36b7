"""Raw files round trip: drops written as text, CSV and JSON read back to the same data.

Every drop of the smallest tables is written in the raw layout (a text log, a CSV
sensor list with a header, a JSON-array register), then read through the raw-file
source. Bronze and a full silver build must equal those built from the tables.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from rigsight.plans import bronze, jobs, silver
from rigsight.sources.drops import LandedTables, RawFiles


def _csv_field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"'


def _write_raw(tables: LandedTables, root: str) -> None:
    logs = defaultdict(list)
    for r in tables.log_lines().orderBy("line_id").collect():
        logs[r.drop_date].append(r.value)
    links = defaultdict(list)
    for r in tables.sensor_links().collect():
        links[r.drop_date].append((r.sensor_id, r.equipment_id))
    register = defaultdict(list)
    for r in tables.equipment_rows().collect():
        register[r.drop_date].append(
            {"equipment_id": r.equipment_id, "group_name": r.group_name, "name": r.name}
        )
    for day in set(logs) | set(links) | set(register):
        folder = os.path.join(root, day.isoformat())
        os.makedirs(folder)
        if day in logs:
            with open(os.path.join(folder, "equipment_failure_sensors.txt"), "w", encoding="utf-8") as f:
                f.write("".join(line + "\n" for line in logs[day]))
        if day in links:
            with open(os.path.join(folder, "equipment_sensors.csv"), "w", encoding="utf-8") as f:
                f.write("sensor_id,equipment_id\n")
                for sensor_id, equipment_id in links[day]:
                    f.write(f"{_csv_field(sensor_id)},{_csv_field(equipment_id)}\n")
        if day in register:
            with open(os.path.join(folder, "equipment.json"), "w", encoding="utf-8") as f:
                json.dump(register[day], f, indent=2)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def sources(spark, tables_root, tmp_path_factory):
    tables = LandedTables(spark, os.path.join(tables_root, "sf0.001"))
    root = str(tmp_path_factory.mktemp("raw"))
    _write_raw(tables, root)
    return tables, RawFiles(spark, root)


def test_raw_drops_read_back_unchanged(sources):
    tables, raw = sources
    assert _rows(raw.log_lines().select("drop_date", "value")) == _rows(
        tables.log_lines().select("drop_date", "value")
    )
    assert _rows(raw.sensor_links()) == _rows(tables.sensor_links())
    assert _rows(raw.equipment_rows()) == _rows(tables.equipment_rows())
    assert raw.drop_dates() == tables.drop_dates()


def test_same_silver_from_raw_files(spark, sources):
    tables, raw = sources
    built = []
    for source in (tables, raw):
        lake = jobs.fresh_lake(spark, "round_trip")
        bronze.rebuild_bronze(spark, lake, source)
        built.append(
            (
                _rows(bronze.read_bronze_failures(spark, lake)),
                _rows(bronze.read_bronze_sensors(spark, lake)),
                _rows(silver.build_silver_full(spark, lake)),
            )
        )
    assert built[0] == built[1]
