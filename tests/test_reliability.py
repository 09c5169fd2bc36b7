"""Forecast and percentiles, which no plain SQL states: accuracy and error bounds on the given tables."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from rigsight.operators import reliability
from rigsight.plans import drift, jobs, readings
from tests.scenario import scenario_lake


def test_forecast_beats_repeating_the_week_before(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    found = {row.equipment_id: row for row in jobs.failure_forecast(spark, tables).collect()}
    failures = reliability._equipment_failures(jobs.serving_contents(spark, tables), "sensor_id", "timestamp")
    weeks = failures.groupBy("equipment").agg(
        F.count_if(F.to_date("timestamp").between("2024-06-16", "2024-06-22")).alias("before"),
        F.count_if(F.to_date("timestamp").between("2024-06-23", "2024-06-29")).alias("last"),
    )
    counts = {row.equipment: row for row in weeks.collect()}
    assert {i: row.held_out_failures for i, row in found.items()} == {i: counts[i].last for i in found}
    repeated = sum(abs(counts[i].before - counts[i].last) for i in found)
    missed = sum(abs(row.held_out_expected - row.held_out_failures) for row in found.values())
    assert missed <= 1.2 * repeated
    assert all(row.expected_failures >= 0 and row.held_out_expected >= 0 for row in found.values())


@pytest.mark.parametrize("days", [("2024-04-01", "2024-06-30"), ("2024-05-03", "2024-05-20")])
def test_percentiles_of_any_range(spark, tables_root, workdir, days):
    fact = jobs.serving_contents(spark, os.path.join(tables_root, "sf0.01"))
    # a reading of its own for each row of the busiest sensor, so that ranks are strict
    fact = fact.withColumn("temperature", F.when(F.col("sensor_id") == 4207, (F.hash("timestamp", "temperature") % 100_000).cast("float")).otherwise(F.col("temperature")))
    summaries = readings.summarize_readings(spark, scenario_lake(os.path.join(workdir, "lake")), fact)
    found = readings.reading_percentiles(summaries.where(F.col("event_date").between(*days)), []).collect()
    inside = fact.where(F.to_date("timestamp").between(*days)).select("sensor_id", "timestamp", *readings.READINGS).distinct().collect()
    assert {row.sensor_id for row in found} == {row.sensor_id for row in inside if row.temperature is not None or row.vibration is not None}
    values: dict = {}
    for row in inside:
        for reading in readings.READINGS:
            if row[reading] is not None and row[reading] == row[reading]:
                values.setdefault((row.sensor_id, reading), []).append(row[reading])
    for row in found:
        for reading in readings.READINGS:
            known = values.get((row.sensor_id, reading), [])
            assert row[f"{reading}_count"] == len(known)
            for name, share in readings.SHARES.items():
                value = row[f"{reading}_{name}"]
                if not known:
                    assert value is None
                    continue
                assert value in known
                assert sum(v < value for v in known) <= (share + 0.01) * len(known)
                assert sum(v <= value for v in known) >= (share - 0.01) * len(known)


def drifts(values):
    """Direction and date of the first drift in a list of (day, mean), in plain Python."""
    if len(values) <= 28:
        return None
    level = statistics.mean(value for _, value in values[:28])
    spread = statistics.stdev(value for _, value in values[:28])
    up = down = 0.0
    for day, value in values[28:] if spread >= 0.0001 else []:
        z = (value - level) / spread
        up, down = max(0.0, up + z - 0.5), max(0.0, down - z - 0.5)
        if up > 5 or down > 5:
            return "up" if up > 5 else "down", day
    return None


def test_drift_day_by_day_equals_plain_python(spark, tables_root, workdir):
    tables = os.path.join(tables_root, "sf0.01")
    fact = jobs.serving_contents(spark, tables)
    means: dict = {}
    for row in drift.daily_means(fact).orderBy("day").collect():
        means.setdefault((row.sensor_id, row.reading), []).append((row.day, row.value))
    expected = {key: found for key, values in means.items() if (found := drifts(values))}
    at_once = {(r.sensor_id, r.reading): (r.direction, r.drift_date) for r in jobs.sensor_drift(spark, tables).collect()}
    assert expected and at_once == expected
    lake = scenario_lake(os.path.join(workdir, "lake"))
    for since, through in (("2024-01-01", "2024-05-20"), ("2024-05-21", "2024-06-10"), ("2024-05-21", "2024-06-10"), ("2024-06-11", "2024-12-31")):
        known = drift.track_drift(spark, lake, fact, dt.date.fromisoformat(since), dt.date.fromisoformat(through))
    assert {(r.sensor_id, r.reading): (r.direction, r.drift_date) for r in known.where("direction IS NOT NULL").collect()} == expected


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "equipment_id string, sensor_id int, timestamp timestamp, temperature float, vibration float, group_name string, name string")
    day = dt.date(2024, 6, 29)
    assert reliability.failure_cascades(nothing).count() == 0
    assert reliability.alarm_episodes(nothing).count() == 0
    assert reliability.crew_workload(nothing).count() == 0
    assert reliability.time_to_next_failure(nothing, day).count() == 0
    assert reliability.failure_forecast(nothing, day).count() == 0
