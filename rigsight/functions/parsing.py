"""Parsing raw failure-log lines into typed events.

A usual line reads ``[2024-05-17 07:05:03] ERROR sensor[104211]: (temperature 20.5,
vibration -1.25)``. Each field is searched for independently and case-sensitively,
so the order of the readings and the severity word do not matter:

- event time: the text between the line's first ``[`` and the next ``]``. It is a
  valid time only as a zero-padded ``yyyy-MM-dd`` date, alone (midnight) or followed
  by one space and ``H:m:s`` with one or two digits per field, within range. Times
  are UTC.
- sensor id: the digits of the first ``sensor[<digits>]``, read as an ``int``.
- temperature: the run of digits and dots after the first ``temperature`` followed
  by white space. A minus sign does not belong to the run, so a negative
  temperature reads as NULL.
- vibration: likewise after ``vibration``, the run also allowing ``-``.

A run that is not a number (``1.2.3``, ``1-2``) reads as NULL; ``2.1e1`` reads 2.1
because the run stops at the ``e``. Everything is a built-in column expression, so
parsing runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regular expressions that pick each field out of a line (capture group 1).
EVENT_TIME_TOKEN = r"\[([^\]]*)\]"
SENSOR_TOKEN = r"sensor\[(\d+)\]"
TEMPERATURE_TOKEN = r"temperature\s+([0-9.]+)"
VIBRATION_TOKEN = r"vibration\s+([-\d.]+)"
# The same readings with the name in any letter case and one sign before the number.
SIGNED_READINGS = {"temperature": r"(?i)temperature\s+([+-]?[0-9.]+)", "vibration": r"(?i)vibration\s+([+-]?[-\d.]+)"}


@dataclass(frozen=True)
class TimeFormat:
    """One accepted layout of the bracketed event time.

    ``layout`` is a regular expression the whole text must match; ``pattern`` is the
    Spark datetime pattern that then reads it (and rejects impossible dates). Without one,
    the text is cast, which is faster and also rejects impossible dates.
    """

    layout: str
    pattern: str | None = None


# The standard layout: zero-padded date, optionally one space and H:m:s.
STANDARD_TIME = TimeFormat(r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{1,2}:\d{1,2})?\z")
# Opt-in layouts: slash-separated dates, and ISO times with a 'T' separator.
SLASH_DATE_TIME = TimeFormat(r"^\d{4}/\d{2}/\d{2}( \d{1,2}:\d{1,2}:\d{1,2})?$", "yyyy/MM/dd[ H:m:s]")
ISO_T_TIME = TimeFormat(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss")
EXTRA_TIME_FORMATS = (SLASH_DATE_TIME, ISO_T_TIME)


def extract_log_tokens(value: Column) -> dict[str, Column]:
    """The raw text of each field; an empty string when the field is absent."""
    return {
        "time": F.regexp_extract(value, EVENT_TIME_TOKEN, 1),
        "sensor": F.regexp_extract(value, SENSOR_TOKEN, 1),
        "temperature": F.regexp_extract(value, TEMPERATURE_TOKEN, 1),
        "vibration": F.regexp_extract(value, VIBRATION_TOKEN, 1),
    }


def parse_event_time(text: Column, formats: Sequence[TimeFormat] = (STANDARD_TIME,)) -> Column:
    """The first layout in ``formats`` that reads ``text``, as a timestamp; else NULL."""
    readings = [
        F.when(text.rlike(fmt.layout), F.try_to_timestamp(text, F.lit(fmt.pattern)))
        if fmt.pattern
        else F.regexp_extract(text, fmt.layout, 0).try_cast("timestamp")
        for fmt in formats
    ]
    return readings[0] if len(readings) == 1 else F.coalesce(*readings)


def cast_numeric(text: Column, kind: str) -> Column:
    """Text read as a number of type ``kind``; NULL when it does not read."""
    return text.try_cast(kind)


def parse_sensor_log(
    lines: DataFrame,
    value_col: str = "value",
    keep: Sequence[str] = (),
    extra_formats: Sequence[TimeFormat] = (),
) -> DataFrame:
    """One row per line: ``keep`` columns, then timestamp, sensor_id, temperature, vibration.

    The fields are unpacked from one record, so that a later filter on them compares what
    was read and does not search the line again.
    """
    tokens = extract_log_tokens(F.col(value_col))
    record = F.struct(
        parse_event_time(tokens["time"], (STANDARD_TIME, *extra_formats)).alias("timestamp"),
        cast_numeric(tokens["sensor"], "int").alias("sensor_id"),
        cast_numeric(tokens["temperature"], "float").alias("temperature"),
        cast_numeric(tokens["vibration"], "float").alias("vibration"),
    )
    return lines.select(*keep, F.inline(F.array(record)))


def is_valid_event() -> Column:
    """A parsed line counts as a failure when it has both a time and a sensor."""
    return F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()


def keep_valid_events(events: DataFrame) -> DataFrame:
    """Keep lines with both a time and a sensor id; NULL readings stay."""
    return events.where(is_valid_event())


def event_date(ts: Column | str = "timestamp") -> Column:
    """The UTC calendar date of an event time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def add_date_parts(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add or replace the ``year``, ``month`` and ``day`` partition columns."""
    return events.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
        }
    )


def day_of(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The date named by the three partition columns; a filter on it prunes folders."""
    return F.make_date(F.col(year), F.col(month), F.col(day))
