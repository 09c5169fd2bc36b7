"""Silver jobs: bronze history to the enriched, day-partitioned failure dataset.

- ``build_silver_full``: all bronze history. Events are distinct whole rows, so a
  key can repeat with different readings; no change set is written.
- ``build_silver_incremental``: only the last ``days`` event days. One row per key
  survives, those days of silver are replaced, and the rows become the change set
  that the serving merge reads.
- ``refresh_silver``: full when silver holds no committed data files yet, else
  incremental.

Scale notes. The event distinct hashes on all four event columns, so a sensor that
floods the log spreads over every task. The owner join then shuffles events on
``sensor_id``; adaptive execution splits the hot sensor's partition. Dimensions are
deduplicated and persisted, and broadcast only if their measured bytes are below
Spark's threshold. The change set is written once and silver's window days are rebuilt from
that file, so both outputs come from one computation and agree row for row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rigsight.functions.parsing import add_date_parts
from rigsight.operators.enrich import (
    dedup_by_key,
    dedup_events,
    dedup_rows,
    enrich_events,
    measured,
)
from rigsight.plans.bronze import (
    has_recent_failures,
    read_bronze_equipment,
    read_bronze_failures,
    read_bronze_sensors,
    read_recent_failures,
)
from rigsight.plans.layout import Lake
from rigsight.schemas import (
    EVENT_COLUMNS,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
    SILVER_SCHEMA,
)
from rigsight.sinks import overwrite_all_days, overwrite_change_set, overwrite_few_days
from rigsight.sources.lake import has_data_files, no_rows, scan_parquet

# Days of the daily lookback.
DEFAULT_WINDOW_DAYS = 3


class Dimensions:
    """Distinct links and register of bronze, persisted at their first use until released."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self._held: tuple[DataFrame, DataFrame] | None = None

    def enrich(self, events: DataFrame) -> DataFrame:
        if self._held is None:
            links = measured(dedup_rows(read_bronze_sensors(self.spark, self.lake)))
            register = measured(dedup_rows(read_bronze_equipment(self.spark, self.lake)))
            self._held = links, register
        return enrich_events(events, *self._held)

    def release(self) -> None:
        """Let go of the rows; the next use reads bronze again."""
        for held in self._held or ():
            held.unpersist()
        self._held = None


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver with its day columns."""
    return scan_parquet(spark, lake.silver, SILVER_SCHEMA)


def read_change_set(spark: SparkSession, lake: Lake) -> DataFrame:
    return scan_parquet(spark, lake.change_set, SERVING_SCHEMA)


def enriched_history(spark: SparkSession, lake: Lake) -> tuple[DataFrame, Dimensions]:
    """Distinct bronze events of all days, enriched, with day columns.

    The caller releases the returned dimensions after its action.
    """
    events = dedup_events(read_bronze_failures(spark, lake).select(*EVENT_COLUMNS))
    dims = Dimensions(spark, lake)
    return add_date_parts(dims.enrich(events)), dims


def build_silver_full(spark: SparkSession, lake: Lake) -> DataFrame:
    """Replace silver with all bronze history, enriched; write no change set."""
    enriched, dims = enriched_history(spark, lake)
    try:
        overwrite_all_days(enriched, lake.silver)
    finally:
        dims.release()
    return read_silver(spark, lake)


def window_changes(
    spark: SparkSession,
    lake: Lake,
    run_date: dt.date,
    days: int = DEFAULT_WINDOW_DAYS,
    dims: Dimensions | None = None,
) -> tuple[DataFrame, Dimensions]:
    """One enriched row per key over the lookback window, without writing anything.

    Window events keep their repeats; the key dedup absorbs them.
    """
    events = read_recent_failures(spark, lake, run_date, days)
    dims = dims or Dimensions(spark, lake)
    return dedup_by_key(dims.enrich(events.select(*EVENT_COLUMNS))), dims


def _refresh_window(
    spark: SparkSession,
    lake: Lake,
    run_date: dt.date,
    days: int,
    dims: Dimensions | None = None,
) -> DataFrame | None:
    if not has_recent_failures(spark, lake, run_date, days):
        overwrite_change_set(no_rows(spark, SERVING_SCHEMA), lake.change_set)
        return None
    changes, used = window_changes(spark, lake, run_date, days, dims)
    try:
        overwrite_change_set(changes.select(*SERVING_COLUMNS), lake.change_set)
    finally:
        if dims is None:
            used.release()
    change_set = read_change_set(spark, lake)
    overwrite_few_days(add_date_parts(change_set), lake.silver)
    return change_set


def build_silver_incremental(
    spark: SparkSession,
    lake: Lake,
    run_date: dt.date,
    days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the window's days of silver and write them as the change set.

    Returns the change set. An empty window (no bronze rows on those days) leaves
    silver as it is and an empty change set, so a merge that follows changes nothing.
    """
    _refresh_window(spark, lake, run_date, days)
    return read_change_set(spark, lake)


def silver_exists(spark: SparkSession, lake: Lake) -> bool:
    """Whether silver holds committed data files; an empty folder does not count."""
    return has_data_files(spark, lake.silver)


@dataclass(frozen=True)
class SilverRefresh:
    """What a refresh did: ``full`` or ``incremental``, and the change set it wrote.

    ``change_set`` is None after a full build and after an empty lookback window.
    """

    mode: str
    change_set: DataFrame | None


def refresh_silver(
    spark: SparkSession,
    lake: Lake,
    run_date: dt.date,
    days: int = DEFAULT_WINDOW_DAYS,
    mode: str = "auto",
    dims: Dimensions | None = None,
) -> SilverRefresh:
    """Full build when silver is absent (or ``mode="full"``), else the lookback refresh.

    ``dims`` are dimensions that the caller keeps for several runs.
    """
    if mode not in ("auto", "full", "incremental"):
        raise ValueError(f"unknown refresh mode {mode!r}")
    if mode == "full" or (mode == "auto" and not silver_exists(spark, lake)):
        build_silver_full(spark, lake)
        return SilverRefresh("full", None)
    changes = _refresh_window(spark, lake, run_date, days, dims)
    return SilverRefresh("incremental", changes)
