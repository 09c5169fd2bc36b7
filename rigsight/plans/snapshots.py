"""Which files of the serving table count: the step that lets readers see a write all at once.

Every event day has two slots. One is live; a write fills the other, and nobody reads it
until the write is committed. The live slots of all days are noted in a small file for
each write, and that note counts from the moment its marker is in the journal: a marker is
created whole or not at all. The table that readers query is a view of the live slots.

A reader that began before a write keeps its files until the next write to the same days.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from rigsight.plans import journal
from rigsight.plans.layout import Lake
from rigsight.sources.lake import folder_names, hadoop_path

SERVING_WRITES = "serving_writes"
COMMITTED = "committed"


class Live(NamedTuple):
    """Where the rows of an event day are: slot 0 or 1, filled by the write of this number."""

    slot: int
    written: int


#: Every event day that has rows.
LiveDays = dict[dt.date, Live]


def day_ranges(days: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each unbroken run of days."""
    ranges: list[tuple[dt.date, dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] + dt.timedelta(days=1) == day:
            ranges[-1] = ranges[-1][0], day
        else:
            ranges.append((day, day))
    return ranges


def on_days(days: Iterable[dt.date]) -> str:
    """SQL condition on the day columns that holds on these days alone."""
    spans = (f"make_date(year, month, day) BETWEEN DATE'{first}' AND DATE'{last}'" for first, last in day_ranges(days))
    return f"({' OR '.join(spans) or 'false'})"


def in_slot(live: LiveDays, slot: int) -> str:
    """SQL condition that holds on the days whose live slot is ``slot``."""
    return on_days(day for day, found in live.items() if found.slot == slot)


def is_live(live: LiveDays) -> str:
    """SQL condition that holds for the rows that readers see."""
    return " OR ".join(f"(slot = {slot} AND {in_slot(live, slot)})" for slot in (0, 1))


def _notes(spark: SparkSession, lake: Lake) -> list[tuple[int, str]]:
    """Number and write id of every note, the latest first."""
    names = (name.partition(".") for name in folder_names(spark, lake.live_days) if not name.startswith("."))
    return sorted(((int(number), write_id) for number, _, write_id in names), reverse=True)


def switched(live: LiveDays, filled: Iterable[dt.date], number: int) -> LiveDays:
    """What is live once the spare slots of the days ``filled`` are."""
    return live | {day: Live(1 - live[day].slot if day in live else 0, number) for day in filled}


def next_number(spark: SparkSession, lake: Lake) -> int:
    return 1 + next((number for number, _ in _notes(spark, lake)), 0)


def note(spark: SparkSession, lake: Lake, write_id: str, number: int, live: LiveDays) -> None:
    """Write down what is live once ``write_id`` is committed."""
    days = [[day.isoformat(), *found] for day, found in sorted(live.items())]
    files, path = hadoop_path(spark, f"{lake.live_days}/{number:09d}.{write_id}")
    stream = files.create(path, False)
    try:
        stream.write(json.dumps(days).encode())
    finally:
        stream.close()


def live_days(spark: SparkSession, lake: Lake) -> LiveDays:
    """What the last committed write left live; nothing before the first."""
    steps = journal.steps_done(spark, lake.journal, SERVING_WRITES)
    committed = {write_id for write_id, step in steps if step == COMMITTED}
    for number, write_id in _notes(spark, lake):
        if write_id in committed:
            files, path = hadoop_path(spark, f"{lake.live_days}/{number:09d}.{write_id}")
            stream = files.open(path)
            try:
                text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            return {dt.date.fromisoformat(day): Live(*found) for day, *found in json.loads(text)}
    return {}
