"""Corrections of what was published.

Late owners for unmapped failures, faulty drops taken back, one name for each asset, and
readings that the parser lost. The jobs find the event days whose rows change and replace only those. They can be
stopped at any point and run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.ids import read_bigint_id
from rigsight.functions.parsing import SIGNED_READINGS, add_date_parts, cast_numeric, day_of, event_date, keep_valid_events, parse_sensor_log
from rigsight.operators.audits import reconcile
from rigsight.operators.enrich import dedup_by_key, dedup_events
from rigsight.operators.merge import remove_matching_keys, subtract_events
from rigsight.plans import removals, serving
from rigsight.plans.bronze import (
    bronze_equipment_rows,
    bronze_failure_rows,
    bronze_sensor_rows,
    read_bronze_equipment,
    read_bronze_failures,
    read_bronze_sensors,
)
from rigsight.plans.layout import Lake
from rigsight.plans.silver import Dimensions, read_silver
from rigsight.schemas import EVENT_COLUMNS, SERVING_COLUMNS
from rigsight.sinks import overwrite_parquet
from rigsight.sources.drops import DropSource
from rigsight.sources.lake import has_data_files, scan_parquet


def _changed_days(current: DataFrame, target: DataFrame) -> list[dt.date]:
    """Event days on which two tables differ: one entry per day, never per row."""
    differing = reconcile(current, target).where("missing > 0 OR extra > 0")
    return [row.event_date for row in differing.select("event_date").collect()]


def _kept_aside(spark: SparkSession, lake: Lake, rows: DataFrame, name: str) -> DataFrame:
    """Rows written once for several reads."""
    overwrite_parquet(rows, lake.scratch(name))
    return scan_parquet(spark, lake.scratch(name), rows.schema)


def _enriched_copy(spark: SparkSession, lake: Lake, events: DataFrame, name: str) -> DataFrame:
    """Distinct events joined to the lists and registers in bronze, written once for several reads."""
    dims = Dimensions(spark, lake)
    try:
        return _kept_aside(spark, lake, dims.enrich(dedup_events(events)).select(*SERVING_COLUMNS), name)
    finally:
        dims.release()


def unmapped_rows(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Serving rows that matched no entry of the register they were joined to.

    A row without group and name is mapped only if its equipment has an entry without both.
    """
    nameless = register.where("group_name IS NULL AND name IS NULL").select(F.col("equipment_id").alias("_nameless"))
    return rows.where("group_name IS NULL AND name IS NULL").join(
        nameless, read_bigint_id("equipment_id") == F.col("_nameless"), "left_anti"
    )


def repair_unmapped(spark: SparkSession, lake: Lake, published_register: DataFrame) -> DataFrame:
    """Give published failures without equipment their owners, from all lists now in bronze.

    ``published_register`` is the register that serving was joined to when it was published.
    All rows of an event that has an unmapped row are replaced by what the full build gives
    for it; other events stay as they are, and so do days on which nothing changes.
    """
    serving.finish_stopped_write(spark, lake)
    table = spark.table(lake.serving_table)
    events = dedup_events(unmapped_rows(table, published_register))
    repaired = _enriched_copy(spark, lake, events, "repaired")
    replaced = table.select(*SERVING_COLUMNS).join(
        events.select(*[F.col(c).alias(f"_{c}") for c in EVENT_COLUMNS]),
        [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_COLUMNS],
        "left_semi",
    )
    days = _changed_days(replaced, repaired)
    if days:
        current = table.where(day_of().isin(days)).select(*SERVING_COLUMNS)
        repaired = repaired.where(event_date().isin(days))
        kept = remove_matching_keys(current, repaired, EVENT_COLUMNS)
        serving.replace_days(spark, lake, kept.unionByName(repaired), days)
    return serving.read_serving(spark, lake)


def _withdraw_from_bronze(spark: SparkSession, lake: Lake, drops: DropSource, drop_date: dt.date, days: list[dt.date]) -> None:
    """Take a drop's rows out of bronze, once; equal rows of other drops stay."""
    removals.finish_removal(spark, lake)
    removal = removals.next_removal(spark, lake, drop_date)
    if removal is None:
        return
    touched = read_bronze_failures(spark, lake).where(day_of().isin(days))
    removals.prepare_removal(
        spark,
        lake,
        removal,
        subtract_events(touched, bronze_failure_rows(drops.log_lines(on=drop_date))),
        read_bronze_sensors(spark, lake).exceptAll(bronze_sensor_rows(drops.sensor_links(on=drop_date))),
        read_bronze_equipment(spark, lake).exceptAll(bronze_equipment_rows(drops.equipment_rows(on=drop_date))),
        days,
    )
    removals.finish_removal(spark, lake)


def _days_with_lost_owners(spark: SparkSession, lake: Lake, drops: DropSource, drop_date: dt.date) -> DataFrame:
    """Event days of failures whose sensor or equipment had an entry that only the withdrawn drop carried."""
    links = bronze_sensor_rows(drops.sensor_links(on=drop_date)).subtract(read_bronze_sensors(spark, lake))
    entries = bronze_equipment_rows(drops.equipment_rows(on=drop_date)).subtract(read_bronze_equipment(spark, lake))
    published = read_silver(spark, lake)
    entries = entries.select(F.col("equipment_id").alias("_lost"))
    by_sensor = published.join(links.select("sensor_id"), "sensor_id", "left_semi")
    by_equipment = published.join(entries, read_bigint_id("equipment_id") == F.col("_lost"), "left_semi")
    return by_sensor.select(day_of().alias("d")).union(by_equipment.select(day_of().alias("d")))


def withdraw_drop(spark: SparkSession, lake: Lake, drops: DropSource, drop_date: dt.date) -> DataFrame:
    """Take a faulty drop, ingested once, back out of bronze, silver and serving.

    The days that the drop can have affected are built anew from what is left in bronze, as
    a full build does. Those that come out as they were keep their files. A second call for
    the same drop removes nothing more, unless the drop was ingested again in between. Streamed lines can't be withdrawn, as the stream
    keeps its own list of files.
    """
    if has_data_files(spark, lake.streamed_failures):
        raise ValueError("bronze holds streamed lines, which can't be withdrawn")
    serving.finish_stopped_write(spark, lake)
    own_days = bronze_failure_rows(drops.log_lines(on=drop_date)).select(day_of().alias("d")).distinct()
    days = [row.d for row in own_days.collect()]
    _withdraw_from_bronze(spark, lake, drops, drop_date, days)
    lost = _days_with_lost_owners(spark, lake, drops, drop_date).distinct()
    days = sorted({*days, *(row.d for row in lost.collect())})

    events = read_bronze_failures(spark, lake).where(day_of().isin(days)).select(*EVENT_COLUMNS)
    rebuilt = _enriched_copy(spark, lake, events, "rebuilt")
    changed = _changed_days(read_silver(spark, lake).where(day_of().isin(days)), rebuilt)
    if changed:
        removals.put_days(add_date_parts(rebuilt.where(event_date().isin(changed))), changed, lake.silver)
    changed = _changed_days(spark.table(lake.serving_table).where(day_of().isin(days)), rebuilt)
    if changed:
        serving.replace_days(spark, lake, rebuilt.where(event_date().isin(changed)), changed)
    return serving.read_serving(spark, lake)


def latest_entries(register: DataFrame) -> DataFrame:
    """One ``group_name`` and ``name`` for each equipment id: those of the latest drop that carries it.

    Of several pairs in that drop, the first by group, then name, counts, NULL last.
    """
    newest = F.struct(
        (-F.unix_date("drop_date")).alias("age"),
        F.col("group_name").isNull().alias("no_group"),
        "group_name",
        F.col("name").isNull().alias("no_name"),
        "name",
    )
    found = register.where("equipment_id IS NOT NULL").groupBy("equipment_id").agg(F.min(newest).alias("_entry"))
    return found.select(F.col("equipment_id").alias("_id"), F.col("_entry.group_name").alias("_group"), F.col("_entry.name").alias("_name"))


def conformed(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Serving rows with one spelling of id, group and name for each registered asset, one row per key.

    Rows of unregistered equipment keep their id and have no group and name.
    """
    joined = rows.join(latest_entries(register), read_bigint_id("equipment_id") == F.col("_id"), "left")
    named = joined.withColumns(
        {"equipment_id": F.coalesce(F.col("_id").cast("string"), "equipment_id"), "group_name": F.col("_group"), "name": F.col("_name")}
    )
    return dedup_by_key(named.select(*SERVING_COLUMNS))


def conform_equipment(spark: SparkSession, lake: Lake, register: DataFrame) -> DataFrame:
    """Rewrite the serving table so that each registered asset appears under one id, group and name.

    ``register`` carries the ``drop_date`` of each entry. No failure is lost; a second run
    changes nothing.
    """
    return serving.rewrite_serving(spark, lake, lambda rows: conformed(rows, register))


def _reread_lines(lines: DataFrame) -> DataFrame:
    """Events whose lines gave no temperature or vibration, with what a more lenient reading finds.

    ``_temperature`` and ``_vibration`` are NULL if the event's lines give nothing or disagree.
    """
    lost = keep_valid_events(parse_sensor_log(lines, keep=("value",))).where("temperature IS NULL OR vibration IS NULL")
    again = {name: cast_numeric(F.regexp_extract("value", pattern, 1), "float") for name, pattern in SIGNED_READINGS.items()}
    found = lost.select(*EVENT_COLUMNS, *(value.alias(f"_{name}") for name, value in again.items())).groupBy(*EVENT_COLUMNS)
    return found.agg(*(F.when(F.min(f"_{name}") == F.max(f"_{name}"), F.min(f"_{name}")).alias(f"_{name}") for name in again))


def restore_readings(spark: SparkSession, lake: Lake, lines: DataFrame) -> DataFrame:
    """Fill in published readings that the parser lost, such as temperatures below zero, from the raw ``lines``.

    A reading that is there stays as it is, and so do all other columns and repeated rows.
    Only event days with a restored reading are rewritten, all at once.
    """
    serving.finish_stopped_write(spark, lake)
    table = spark.table(lake.serving_table)
    reread = _kept_aside(spark, lake, _reread_lines(lines).where("_temperature IS NOT NULL OR _vibration IS NOT NULL"), "reread")
    found = reread.select(*(F.col(c).alias(f"_of_{c}") for c in EVENT_COLUMNS), "_temperature", "_vibration")
    same_event = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in EVENT_COLUMNS]
    gains = "(temperature IS NULL AND _temperature IS NOT NULL) OR (vibration IS NULL AND _vibration IS NOT NULL)"
    days = serving.days_of(table.join(found, same_event).where(gains))
    if days:
        affected = table.where(day_of().isin(list(days))).select(*SERVING_COLUMNS)
        restored = affected.join(found, same_event, "left").withColumns(
            {reading: F.coalesce(reading, f"_{reading}") for reading in ("temperature", "vibration")}
        )
        serving.replace_days(spark, lake, restored.select(*SERVING_COLUMNS), days)
    return serving.read_serving(spark, lake)
