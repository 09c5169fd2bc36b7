"""The serving layer: catalog tables that the reports read, and their maintenance.

Rows are stored in a Parquet table with two slots for each event day, one of them live
(see ``snapshots``). Readers query views of the live slots. Parquet tables accept no
``DELETE`` or ``MERGE``, but a key includes its timestamp, so a row and its replacement
always fall on the same day. A merge therefore writes only the days the change set touches:

1. Reload staging with the change set (one ``INSERT OVERWRITE``).
2. Read the touched days of serving, remove rows whose key is in staging, add the
   staging rows, and write the result to the spare slots of those days; journal ``written``.
3. Journal ``committed``, which makes those slots live all at once.

Every other write goes the same way: loads, appends, removing repeated keys, clustering.
A reader sees the table before or after a write, never part of it. Every write first
finishes one that was stopped after step 2; one stopped earlier has changed nothing. This
assumes one writer at a time.

Files are written clustered: each covers its own range of day, equipment and time,
and is ordered by them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.parsing import add_date_parts, event_date
from rigsight.operators.enrich import dedup_by_key
from rigsight.operators.merge import upsert_rows
from rigsight.plans import journal, snapshots
from rigsight.plans.layout import Lake
from rigsight.plans.snapshots import COMMITTED, SERVING_WRITES
from rigsight.schemas import (
    DAY_COLUMNS,
    KEY_COLUMNS,
    SERVING_BY_DAY_DDL,
    SERVING_COLUMNS,
    SERVING_DDL,
    SERVING_SCHEMA,
)
from rigsight.session import session_setting
from rigsight.sources.lake import data_bytes, day_folders, has_data_files, scan_parquet

# Steps before ``committed``: a load of all of silver has begun, or a write's rows lie in spare slots.
LOADING, WRITTEN = "loading", "written"
# A merge of at most this size writes one file for each day.
SMALL_MERGE_BYTES = 32 << 20
# Points at which ``publish_upsert`` can be told to stop, for recovery drills.
STOP_POINTS = ("staged", "partly_written", "written", "committed")


class PublishInterrupted(RuntimeError):
    """Raised when a publish is told to stop part way, as a crash would."""


def clustered(df: DataFrame, small_days: int | None = None) -> DataFrame:
    """Rows with a ``slot``, dealt into ranges of day, equipment and time, and ordered by them.

    However many files a day needs, each holds its own range of equipment. Finding the
    ranges reads the rows once more than the write does. ``small_days`` is the number of days
    if each fits one file; then no ranges are needed. The order begins with the slot, as the
    folders do, since the write would otherwise sort all rows again.
    """
    order = [*DAY_COLUMNS, "equipment_id", "timestamp"]
    dealt = df.repartition(small_days, *DAY_COLUMNS) if small_days else df.repartitionByRange(*order)
    return dealt.sortWithinPartitions("slot", *order)


def with_days(df: DataFrame) -> DataFrame:
    """The seven serving columns plus the day partition columns, in table order."""
    return add_date_parts(df.select(*SERVING_COLUMNS)).select(*SERVING_COLUMNS, *DAY_COLUMNS)


def _show_live(spark: SparkSession, lake: Lake) -> None:
    """Point the serving table at the live slots, in one change to the catalog."""
    live = snapshots.is_live(snapshots.live_days(spark, lake))
    spark.sql(
        f"CREATE OR REPLACE VIEW {lake.serving_table} AS "
        f"SELECT {', '.join([*SERVING_COLUMNS, *DAY_COLUMNS])} FROM {lake.serving_files} WHERE {live}"
    )


def ensure_tables(spark: SparkSession, lake: Lake) -> None:
    """Create the namespaces, the typed serving and staging tables and the views if absent."""
    for db in (lake.serving_db, lake.staging_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.namespace_location(db)}'")
    if not spark.catalog.tableExists(lake.serving_files):
        spark.sql(
            f"CREATE TABLE {lake.serving_files} ({SERVING_BY_DAY_DDL}, slot INT) USING parquet "
            f"PARTITIONED BY (slot, year, month, day) LOCATION '{lake.serving_location}'"
        )
        if has_data_files(spark, lake.serving_location):
            # Day folders left by an earlier session become visible partitions.
            spark.catalog.recoverPartitions(lake.serving_files)
    if not spark.catalog.tableExists(lake.serving_table):
        _show_live(spark, lake)
    if not spark.catalog.tableExists(lake.serving_view):
        spark.sql(
            f"CREATE VIEW {lake.serving_view} AS "
            f"SELECT {', '.join(SERVING_COLUMNS)} FROM {lake.serving_table}"
        )
    if not spark.catalog.tableExists(lake.staging_table):
        spark.sql(
            f"CREATE TABLE {lake.staging_table} ({SERVING_DDL}) USING parquet "
            f"LOCATION '{lake.staging_location}'"
        )


def serving_exists(spark: SparkSession, lake: Lake) -> bool:
    """Whether the serving table exists and holds rows (a note of its days, no job)."""
    return spark.catalog.tableExists(lake.serving_table) and bool(snapshots.live_days(spark, lake))


def read_serving(spark: SparkSession, lake: Lake) -> DataFrame:
    """The serving table's seven data columns."""
    return spark.table(lake.serving_view)


def days_of(rows: DataFrame) -> set[dt.date]:
    """The event days of rows: one entry per calendar day, never per row."""
    return {row.d for row in rows.select(event_date().alias("d")).distinct().collect()}


def _fill_spare_slots(
    spark: SparkSession, lake: Lake, rows: DataFrame, live: snapshots.LiveDays, small_days: int | None = None
) -> None:
    """Write rows where no reader looks; ``rows`` may be read from the live slots."""
    placed = with_days(rows).withColumn("slot", F.expr(f"IF({snapshots.in_slot(live, 0)}, 1, 0)"))
    columns = spark.table(lake.serving_files).columns
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        clustered(placed, small_days).select(*columns).write.insertInto(lake.serving_files, overwrite=True)


def _commit(spark: SparkSession, lake: Lake, write_id: str) -> None:
    """Make a written write live."""
    journal.record(spark, lake.journal, SERVING_WRITES, write_id, COMMITTED)
    _show_live(spark, lake)


def _merge_is_small(spark: SparkSession, lake: Lake, days: Iterable[dt.date], live: snapshots.LiveDays) -> bool:
    """Whether staging and the live rows of ``days`` together fit one file."""
    slots = [day_folders(f"{lake.serving_location}/slot={live[day].slot}", day, 1)[0] for day in days if day in live]
    return sum(data_bytes(spark, path) for path in (lake.staging_location, *slots)) <= SMALL_MERGE_BYTES


def _write(
    spark: SparkSession,
    lake: Lake,
    rows: DataFrame,
    filled: Iterable[dt.date],
    emptied: Iterable[dt.date] = (),
    write_id: str | None = None,
    stop_at: str | None = None,
    merges: bool = False,
) -> None:
    """Replace event days at once: those of ``rows``, which are exactly ``filled``, and ``emptied`` ones.

    With ``merges``, the rows are those of staging and of the live slots.
    """
    write_id = write_id or _new_write_id()
    live = snapshots.live_days(spark, lake)
    filled = set(filled)
    if stop_at == "partly_written":
        _fill_spare_slots(spark, lake, rows.where(event_date() == F.lit(min(filled))), live)
        raise PublishInterrupted("stopped while writing the merged days")
    if filled and merges and _merge_is_small(spark, lake, filled, live):
        _fill_spare_slots(spark, lake, rows, live, small_days=len(filled))
    elif filled:
        _fill_spare_slots(spark, lake, rows, live)
    number = snapshots.next_number(spark, lake)
    after = snapshots.switched(live, filled, number)
    snapshots.note(spark, lake, write_id, number, {day: found for day, found in after.items() if day not in set(emptied)})
    journal.record(spark, lake.journal, SERVING_WRITES, write_id, WRITTEN)
    if stop_at == "written":
        raise PublishInterrupted("stopped before the commit")
    if stop_at == "committed":
        journal.record(spark, lake.journal, SERVING_WRITES, write_id, COMMITTED)
        raise PublishInterrupted("stopped before showing readers what was committed")
    _commit(spark, lake, write_id)


def write_clustered(
    spark: SparkSession, lake: Lake, rows: DataFrame, overwrite: bool = False, days: Iterable[dt.date] | None = None
) -> None:
    """Write ``rows`` (seven columns) into the serving table, clustered.

    Appends, or with ``overwrite`` replaces the whole table. A caller that knows exactly which
    ``days`` the rows fall on saves finding out.
    """
    days, live = set(days_of(rows) if days is None else days), set(snapshots.live_days(spark, lake))
    if overwrite:
        _write(spark, lake, rows, days, emptied=live - days)
        return
    if shared := days & live:
        rows = rows.select(*SERVING_COLUMNS).unionByName(_days_of_serving(spark, lake, shared))
    _write(spark, lake, rows, days)


def _days_of_serving(spark: SparkSession, lake: Lake, days: Iterable[dt.date]) -> DataFrame:
    """The seven columns of some days of the serving table."""
    return spark.table(lake.serving_table).where(snapshots.on_days(days)).select(*SERVING_COLUMNS)


def insert_select(spark: SparkSession, source_table: str, target_table: str) -> None:
    """Append every row of one table to another, matching columns by name."""
    columns = spark.table(target_table).columns
    spark.table(source_table).select(*columns).write.insertInto(target_table)


def bulk_load(spark: SparkSession, lake: Lake, path: str, overwrite: bool = False) -> None:
    """Load the seven data columns of a Parquet dataset into the serving table.

    Appends, or with ``overwrite`` replaces the table's contents.
    """
    write_clustered(spark, lake, scan_parquet(spark, path, SERVING_SCHEMA).select(*SERVING_COLUMNS), overwrite)


def truncate_reload(spark: SparkSession, path: str, table: str) -> None:
    """Empty an unpartitioned table and load a Parquet dataset into it, in one statement."""
    rows = scan_parquet(spark, path, SERVING_SCHEMA).select(*spark.table(table).columns)
    rows.write.insertInto(table, overwrite=True)


def _stopped_writes(spark: SparkSession, lake: Lake, step: str) -> list[str]:
    """Ids of writes that reached ``step`` but were never committed."""
    steps = journal.steps_done(spark, lake.journal, SERVING_WRITES)
    return [write_id for write_id, done in steps if done == step and (write_id, COMMITTED) not in steps]


def needs_full_load(spark: SparkSession, lake: Lake) -> bool:
    """Whether serving has never been loaded, or its last load of all of silver was stopped."""
    return not serving_exists(spark, lake) or bool(_stopped_writes(spark, lake, LOADING))


def finish_stopped_write(spark: SparkSession, lake: Lake) -> None:
    """Commit a write that was stopped once its rows were written, and show readers what is live."""
    ensure_tables(spark, lake)
    for write_id in _stopped_writes(spark, lake, WRITTEN):
        journal.record(spark, lake.journal, SERVING_WRITES, write_id, COMMITTED)
    _show_live(spark, lake)


def _new_write_id() -> str:
    return uuid.uuid4().hex


def replace_serving(spark: SparkSession, lake: Lake, rows: DataFrame) -> DataFrame:
    """Replace the whole serving table with ``rows``."""
    finish_stopped_write(spark, lake)
    write_clustered(spark, lake, rows, overwrite=True)
    return read_serving(spark, lake)


def rewrite_serving(spark: SparkSession, lake: Lake, rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the whole serving table with what ``rewrite`` makes of it; every event day must keep rows."""
    finish_stopped_write(spark, lake)
    write_clustered(spark, lake, rewrite(read_serving(spark, lake)), overwrite=True, days=snapshots.live_days(spark, lake))
    return read_serving(spark, lake)


def load_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Replace the serving table with all of silver, creating it if absent.

    The load is journaled before it starts: until one is complete, a daily run builds and
    loads everything anew.
    """
    finish_stopped_write(spark, lake)
    write_id = _new_write_id()
    journal.record(spark, lake.journal, SERVING_WRITES, write_id, LOADING)
    stopped = _stopped_writes(spark, lake, LOADING)
    bulk_load(spark, lake, lake.silver, overwrite=True)
    for write_id in stopped:
        journal.record(spark, lake.journal, SERVING_WRITES, write_id, COMMITTED)
    return read_serving(spark, lake)


def publish_upsert(
    spark: SparkSession,
    lake: Lake,
    publish_id: str | None = None,
    null_safe: bool = True,
    stop_at: str | None = None,
) -> DataFrame:
    """Merge the change set into serving by key.

    Every serving row whose ``(equipment_id, sensor_id, timestamp)`` matches a
    change-set key is removed and every change-set row is inserted. With
    ``null_safe`` a NULL key part matches NULL, so a replay adds nothing; without
    it a NULL key matches nothing, as a plain-equality ``DELETE`` does.

    A ``publish_id`` that was merged before, or whose stopped merge this call finishes, is
    not merged again; without one, the change set is always merged.

    ``stop_at`` (one of ``STOP_POINTS``) raises ``PublishInterrupted`` at that point,
    to drill recovery.
    """
    if stop_at is not None and stop_at not in STOP_POINTS:
        raise ValueError(f"unknown stop point {stop_at!r}")
    finish_stopped_write(spark, lake)
    if publish_id is None:
        publish_id = _new_write_id()
    elif (publish_id, COMMITTED) in journal.steps_done(spark, lake.journal, SERVING_WRITES):
        return read_serving(spark, lake)
    truncate_reload(spark, lake.change_set, lake.staging_table)
    if stop_at == "staged":
        raise PublishInterrupted("stopped after loading staging")
    staging = spark.table(lake.staging_table)
    days = days_of(staging)
    if days:
        merged = upsert_rows(_days_of_serving(spark, lake, days), staging, null_safe=null_safe)
        _write(spark, lake, merged, days, write_id=publish_id, stop_at=stop_at, merges=True)
    return read_serving(spark, lake)


def publish_serving(spark: SparkSession, lake: Lake, full_build: bool, null_safe: bool = True) -> DataFrame:
    """Publish silver to serving.

    A first publish, and one after a full silver build, loads all of silver; otherwise
    the change set is merged by key.
    """
    if full_build or needs_full_load(spark, lake):
        return load_silver(spark, lake)
    return publish_upsert(spark, lake, null_safe=null_safe)


def replace_days(spark: SparkSession, lake: Lake, rows: DataFrame, days: Iterable[dt.date]) -> None:
    """Replace event days by ``rows``, at once; those that ``rows`` leave out become empty."""
    filled = days_of(rows)
    _write(spark, lake, rows, filled, emptied=set(days) - filled)


def dedup_serving(spark: SparkSession, lake: Lake) -> DataFrame:
    """Leave one row per key in serving, rewriting only days that hold repeated keys."""
    finish_stopped_write(spark, lake)
    # Keys held by two or more rows, found with one key-only aggregation.
    counted = spark.table(lake.serving_table).groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    if days := days_of(counted.where("_rows >= 2")):
        _write(spark, lake, dedup_by_key(_days_of_serving(spark, lake, days)), days)
    return read_serving(spark, lake)


def cluster_serving(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite serving so each asset's rows sit together in time order; contents unchanged."""
    return rewrite_serving(spark, lake, lambda rows: rows)
