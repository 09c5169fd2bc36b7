"""Log-line parsing: one case per layout rule, including broken lines."""

from __future__ import annotations

import datetime as dt

import pytest

from rigsight.functions.ids import read_bigint_id, read_int_id
from rigsight.functions.parsing import EXTRA_TIME_FORMATS, SENSOR_TOKEN, keep_valid_events, parse_sensor_log

T = dt.datetime

# (line, timestamp, sensor_id, temperature, vibration); lines are made up for the test.
CASES = [
    ("[2024-03-09 07:05:03] ERROR sensor[10]: (temperature 20.5, vibration -1.25)", T(2024, 3, 9, 7, 5, 3), 10, 20.5, -1.25),
    ("[2024-03-09 7:5:3] WARNING sensor[007]: (temperature 20, vibration .5)", T(2024, 3, 9, 7, 5, 3), 7, 20.0, 0.5),
    ("[2024-03-09] sensor[10]: (vibration 2, temperature 1)", T(2024, 3, 9), 10, 1.0, 2.0),
    ("[2024-03-09] sensor[10]: (temperature -3.5, vibration 2)", T(2024, 3, 9), 10, None, 2.0),
    ("[2024-03-09] sensor[10]: (temperature err, vibration err)", T(2024, 3, 9), 10, None, None),
    ("[2024-03-09] sensor[10]: (temperature 1.2.3, vibration 1-2)", T(2024, 3, 9), 10, None, None),
    ("[2024-03-09] sensor[10]: (temperature 1e3, vibration +2)", T(2024, 3, 9), 10, 1.0, None),
    ("[2024/03/09] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-02-30] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-03-09 07:05] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("sensor[10] [2024-03-09]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-03-09] sensor[x]: (temperature 1, vibration 2)", T(2024, 3, 9), None, 1.0, 2.0),
    ("[2024-03-09] sensor[99999999999]: (temperature 1, vibration 2)", T(2024, 3, 9), None, 1.0, 2.0),
    ("log rotated", None, None, None, None),
    ("[2024-03-09 07:05:03]\tERROR\tsensor[10]:\t(temperature\t20.5,\tvibration\t-1.25)", T(2024, 3, 9, 7, 5, 3), 10, 20.5, -1.25),
    ("[2024-03-09 007:05:03] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-03-09 24:00:00] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-03-09T07:05:03] sensor[10]: (Temperature 5, vibration 2.1e1)", None, 10, None, 2.1),
    ("[ 2024-03-09] sensor[10]: (temperature 20.5C, vibration --)", None, 10, 20.5, None),
    ("", None, None, None, None),
    ("[2024-03-09\n] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
    ("[2024-03-09 07:05:03 ] sensor[10]: (temperature 1, vibration 2)", None, 10, 1.0, 2.0),
]


def _parse(spark, lines, **kwargs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    rows = parse_sensor_log(df, keep=("line_id",), **kwargs).orderBy("line_id").collect()
    return [(r.timestamp, r.sensor_id, r.temperature, r.vibration) for r in rows]


def _approx(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_every_layout_rule(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for case, row in zip(CASES, got):
        assert row[0] == case[1], case[0]
        assert row[1] == case[2], case[0]
        assert _approx(row[2], case[3]), case[0]
        assert _approx(row[3], case[4]), case[0]


def test_kept_lines_need_time_and_sensor(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "line_id long, value string")
    kept = keep_valid_events(parse_sensor_log(df, keep=("line_id",))).collect()
    expected = sum(1 for c in CASES if c[1] is not None and c[2] is not None)
    assert len(kept) == expected
    assert all(r.timestamp is not None and r.sensor_id is not None for r in kept)


def test_keeping_valid_events_does_not_search_the_lines_again(spark, capsys):
    df = spark.createDataFrame([(c[0],) for c in CASES], "value string")
    keep_valid_events(parse_sensor_log(df)).explain()
    assert capsys.readouterr().out.count(SENSOR_TOKEN) == 1


@pytest.mark.parametrize(
    "line, expected",
    [
        ("[2024/03/09] sensor[1]: (temperature 1, vibration 2)", T(2024, 3, 9)),
        ("[2024/03/09 7:5:3] sensor[1]: (temperature 1, vibration 2)", T(2024, 3, 9, 7, 5, 3)),
        ("[2024-03-09T07:05:03] sensor[1]: (temperature 1, vibration 2)", T(2024, 3, 9, 7, 5, 3)),
        ("[2024-03-09T7:05:03] sensor[1]: (temperature 1, vibration 2)", None),
        ("[2024/3/09] sensor[1]: (temperature 1, vibration 2)", None),
        ("[2024-03-09 07:05:03] sensor[1]: (temperature 1, vibration 2)", T(2024, 3, 9, 7, 5, 3)),
    ],
)
def test_extra_time_formats(spark, line, expected):
    assert _parse(spark, [line], extra_formats=EXTRA_TIME_FORMATS)[0][0] == expected


def test_ids_written_as_text(spark):
    texts = [" 12", "012", "12.0", "12 ", "EQ-12", "", None, "n/a", "12.5", "99999999999", "7", "-5", "+6"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(read_int_id("t").alias("i"), read_bigint_id("t").alias("b")).collect()
    assert [r.i for r in rows] == [12, 12, 12, 12, None, None, None, None, 12, None, 7, -5, 6]
    assert [r.b for r in rows] == [12, 12, 12, 12, None, None, None, None, 12, 99999999999, 7, -5, 6]
