"""Small building blocks: raw-drop scans, slice unions, table loads and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from rigsight import sinks
from rigsight.functions.parsing import add_date_parts
from rigsight.operators import reports
from rigsight.operators.enrich import attach_equipment, attach_sensor_owner
from rigsight.operators.merge import remove_matching_keys, subtract_events, union_slices
from rigsight.plans import serving
from rigsight.schemas import SERVING_COLUMNS, SILVER_SCHEMA
from rigsight.sinks import overwrite_all_days, overwrite_touched_days
from rigsight.sources.drops import RawFiles, scan_dated_drop
from rigsight.sources.lake import folder_names, scan_recent_days
from tests.scenario import DROP_1, DROP_2, scenario_lake, write_scenario

STAGING_TYPES = [
    ("name", "STRING"),
    ("equipment_id", "STRING"),
    ("sensor_id", "INT"),
    ("timestamp", "TIMESTAMP"),
    ("temperature", "FLOAT"),
    ("vibration", "FLOAT"),
    ("group_name", "STRING"),
]
ROW = "equipment_id string, sensor_id int, timestamp timestamp, temperature float, vibration float, group_name string, name string"


def _noon(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


def _events(spark, rows):
    return spark.createDataFrame(rows, ROW)


def test_dated_drop_reads_only_that_drop(spark, workdir):
    raw = os.path.join(workdir, "raw")
    write_scenario(raw)
    log = scan_dated_drop(spark, raw, DROP_2, "log")
    assert log.count() == 3 and {r.drop_date for r in log.collect()} == {DROP_2}
    sensors = scan_dated_drop(spark, raw, DROP_1, "sensors").collect()
    assert sorted((r.sensor_id, r.equipment_id) for r in sensors)[0] == ("10", "1")
    equipment = scan_dated_drop(spark, raw, DROP_1, "equipment").orderBy("equipment_id").collect()
    assert [(r.equipment_id, r.group_name, r.name) for r in equipment][0] == (1, "G1", "PUMP-A")


def test_union_slices_keeps_duplicates(spark):
    one = spark.createDataFrame([(1,), (1,)], "x int")
    assert union_slices([one, one, one]).count() == 6


def test_remove_matching_keys_null_safe_or_literal(spark):
    ts = dt.datetime(2024, 1, 1)
    target = _events(spark, [(None, 1, ts, 1.0, 1.0, None, None), ("7", 2, ts, 1.0, 1.0, "G", "N")])
    changes = _events(spark, [(None, 1, ts, 2.0, 2.0, None, None), ("7", 2, ts, 2.0, 2.0, "G", "N")])
    assert remove_matching_keys(target, changes).count() == 0
    assert remove_matching_keys(target, changes, null_safe=False).count() == 1


def test_touched_days_overwrite_keeps_other_days(spark, workdir):
    path = os.path.join(workdir, "days")
    rows = _events(spark, [("1", 1, _noon(d), 1.0, 1.0, "G", "N") for d in (1, 2, 3)])

    overwrite_all_days(add_date_parts(rows), path)
    replacement = _events(spark, [("1", 9, _noon(2), 5.0, 5.0, "G", "N"), ("1", 8, _noon(2), 5.0, 5.0, "G", "N")])
    overwrite_touched_days(add_date_parts(replacement), path)
    got = sorted((r.day, r.sensor_id) for r in spark.read.schema(SILVER_SCHEMA).parquet(path).collect())
    assert got == [(1, 1), (2, 8), (2, 9), (3, 1)]
    window = scan_recent_days(spark, path, SILVER_SCHEMA, dt.date(2024, 1, 3), 2)
    assert sorted(r.day for r in window.collect()) == [2, 2, 3]


def test_bulk_load_and_insert_select(spark, workdir):
    lake = scenario_lake(os.path.join(workdir, "lake"))
    serving.ensure_tables(spark, lake)
    ts = dt.datetime(2024, 1, 5, 8)
    rows = _events(spark, [("1", 1, ts, 1.0, 1.0, "G", "N"), (None, 2, ts, None, None, None, None)])
    staged = os.path.join(workdir, "staged")
    rows.write.parquet(staged)
    serving.truncate_reload(spark, staged, lake.staging_table)
    serving.truncate_reload(spark, staged, lake.staging_table)
    assert spark.table(lake.staging_table).count() == 2
    serving.bulk_load(spark, lake, staged)
    assert serving.read_serving(spark, lake).count() == 2
    serving.bulk_load(spark, lake, staged)
    assert serving.read_serving(spark, lake).count() == 4
    serving.bulk_load(spark, lake, staged, overwrite=True)
    assert serving.read_serving(spark, lake).count() == 2
    assert serving.read_serving(spark, lake).columns == SERVING_COLUMNS
    spark.sql(f"CREATE TABLE {lake.staging_db}.copy ({', '.join(c + ' ' + t for c, t in STAGING_TYPES)}) USING parquet")
    serving.insert_select(spark, lake.staging_table, f"{lake.staging_db}.copy")
    assert spark.table(f"{lake.staging_db}.copy").count() == 2


def test_recurrences_cross_midnight_and_ignore_redeliveries(spark):
    times = ["2024-05-01 23:00:00", "2024-05-02 23:00:00", "2024-05-02 23:00:00", "2024-05-03 23:00:01", "2024-05-03 23:30:00"]
    fact = spark.createDataFrame([(1, t) for t in times] + [(2, times[0])], "sensor_id int, t string")
    fact = fact.selectExpr("sensor_id", "CAST(t AS timestamp) AS timestamp")
    found = reports.sensor_failure_recurrence(fact).collect()
    assert sorted(map(tuple, found)) == [(1, 4, 2), (2, 1, 0)]


def test_a_drop_without_its_log_is_an_error(spark, workdir):
    files = RawFiles(spark, workdir)
    assert files.sensor_links(on=dt.date(2024, 5, 1)).count() == 0
    with pytest.raises(AnalysisException):
        files.log_lines(on=dt.date(2024, 5, 1))


def test_the_days_of_a_small_drop_are_written_by_several_tasks(spark, workdir):
    rows = _events(spark, [("1", day, _noon(day), 1.0, 1.0, "G", "N") for day in range(1, 13)])
    for write in (sinks.append_few_days, sinks.overwrite_few_days):
        path = os.path.join(workdir, write.__name__)
        write(add_date_parts(rows), path)
        files = [os.path.basename(file) for file in spark.read.parquet(path).inputFiles()]
        assert len(files) == 12
        assert len({file.split("-")[1] for file in files}) > 1
        assert spark.read.parquet(path).count() == 12


def test_listing_a_long_journal_takes_no_more_calls(spark, workdir, monkeypatch):
    client = type(spark.sparkContext._gateway._gateway_client)
    send, calls = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda *args, **kwargs: calls.append(args[1][:1]) or send(*args, **kwargs))
    taken = []
    for count in (0, 2, 60):
        folder = os.path.join(workdir, f"steps{count}")
        os.makedirs(folder)
        names = {f"run, {number}.done" for number in range(count)}
        for name in names:
            open(os.path.join(folder, name), "w").close()
        calls.clear()
        assert set(folder_names(spark, folder)) == names
        taken.append(sum(call != "m" for call in calls))  # "m" lets go of objects, whenever Python does
    assert taken[1] == taken[2]
    assert folder_names(spark, os.path.join(workdir, "absent")) == []


def test_subtracted_events_keep_further_copies_and_the_sign_of_zero(spark):
    ddl = "sensor_id int, temperature float, vibration float"
    events = spark.createDataFrame([(1, -0.0, 0.0), (1, -0.0, 0.0), (1, 0.0, -0.0), (2, None, 1.5), (2, None, 1.5), (3, 2.5, -0.0)], ddl)
    removed = spark.createDataFrame([(1, -0.0, 0.0), (2, None, 1.5), (3, 2.5, 0.0)], ddl)
    left = sorted(str(tuple(row)) for row in subtract_events(events, removed).collect())
    assert left == ["(1, -0.0, 0.0)", "(1, 0.0, -0.0)", "(2, None, 1.5)", "(3, 2.5, -0.0)"]


def test_owner_ids_are_read_once_for_each_link(spark, capsys):
    events = spark.createDataFrame([(7, 1.0), (8, 2.0)], "sensor_id int, temperature float")
    links = spark.createDataFrame([(" 012", 7), ("EQ-3", 8)], "equipment_id string, sensor_id int")
    register = spark.createDataFrame([(12, "pumps", "P-12")], "equipment_id long, group_name string, name string")
    found = attach_equipment(attach_sensor_owner(events, links), register)
    assert sorted(found.select("sensor_id", "equipment_id", "name").collect()) == [(7, " 012", "P-12"), (8, "EQ-3", None)]
    assert "_owner_number" not in found.columns
    found.explain()
    plan = capsys.readouterr().out
    # the ids are read below the join of events and links
    assert plan.count("regexp_extract") == 1 and plan.index("regexp_extract") > plan.index("Join [sensor_id")


def test_serving_rows_are_ordered_as_their_folders_are(spark):
    days = [(slot, 2024, 3, day, str(equipment), None) for day, slot in ((1, 1), (2, 0), (3, 1)) for equipment in (2, 1)]
    rows = spark.createDataFrame(days, "slot int, year int, month int, day int, equipment_id string, timestamp timestamp")
    found = [tuple(row)[:5] for row in serving.clustered(rows.coalesce(1), small_days=1).collect()]
    assert found == sorted(row[:5] for row in days)
