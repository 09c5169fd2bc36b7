"""Enrichment of failure events with their sensor's owner and the owner's register entry.

The model is a chain: event -> sensor -> equipment, with the group an attribute of
the equipment. Both joins are left joins, so an event whose sensor is in no list,
or whose owner is in no register, stays with NULLs. The sensor list gives the
owner id as text; it joins the register's numeric id after reading the text as a
number, and the output keeps the text as written.

A sensor listed under two owners, or an asset with two register versions,
multiplies its events; that is the documented behaviour of the join and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.functions.ids import read_bigint_id
from rigsight.functions.parsing import event_date
from rigsight.schemas import EVENT_COLUMNS, KEY_COLUMNS, SERVING_COLUMNS, SURVIVOR_ORDER

def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: absorbs repeated ingests of the same drop."""
    return df.distinct()


def dedup_events(events: DataFrame) -> DataFrame:
    """Distinct ``timestamp, sensor_id, temperature, vibration`` rows.

    Readings compare by value, so ``-0.0`` equals ``0.0``, and each row keeps a
    reading as it was read: Spark's grouping would otherwise turn a ``-0.0``
    reading into ``0.0``.
    """
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("temperature").alias("_temperature"), F.min("vibration").alias("_vibration")
    ).select(
        "timestamp",
        "sensor_id",
        F.col("_temperature").alias("temperature"),
        F.col("_vibration").alias("vibration"),
    )


def compact(df: DataFrame) -> DataFrame:
    """``df`` in at most one partition per core, for rows that are persisted and read often.

    Persisted rows keep every partition of their last shuffle, however small, and each
    read then runs a task for each.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def measured(df: DataFrame) -> DataFrame:
    """``df`` persisted and filled, so that Spark plans its joins by its true size in bytes.

    Small enough, it is broadcast; otherwise the join shuffles, and adaptive execution
    splits skewed keys. Unpersist it after use.
    """
    df = compact(df).persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def attach_sensor_owner(events: DataFrame, links: DataFrame) -> DataFrame:
    """Left join of events to ``links(equipment_id text, sensor_id)`` on ``sensor_id``.

    ``_owner_number`` is the owner's id as a number, read once for each link and not for each
    event; ``attach_equipment`` joins on it and drops it.
    """
    owners = links.select("sensor_id", "equipment_id", read_bigint_id("equipment_id").alias("_owner_number"))
    return events.join(owners, "sensor_id", "left")


def attach_equipment(df: DataFrame, register: DataFrame) -> DataFrame:
    """Left join of an owner id written as text to the register's numeric id.

    ``" 12"``, ``"012"`` and ``"12.0"`` all match asset 12; ``"EQ-12"`` and ``""``
    match nothing. The output ``equipment_id`` is the text as written.
    """
    entries = register.select(
        F.col("equipment_id").alias("_register_id"), "group_name", "name"
    )
    number = F.col("_owner_number") if "_owner_number" in df.columns else read_bigint_id("equipment_id")
    return df.join(entries, number == F.col("_register_id"), "left").drop("_register_id", "_owner_number")


def enrich_events(
    events: DataFrame,
    links: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Events joined to owners and register entries, as the seven serving columns."""
    with_owner = attach_sensor_owner(events, links)
    return attach_equipment(with_owner, register).select(*SERVING_COLUMNS)


def _versions(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """What the drops say about each key over time: ``_key``, ``_entries``, ``_since``, ``_until``.

    A drop that repeats the entries of the one before starts no new version. The first
    version has no start and the last no end. ``_until`` is the day after a version's last.
    """
    entries = F.array_sort(F.collect_set(F.struct(*values))).alias("_entries")
    in_order = Window.partitionBy("_key").orderBy("drop_date")
    per_drop = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), "drop_date").agg(entries)
    before = per_drop.withColumn("_before", F.lag("_entries").over(in_order))
    changes = before.where(~F.col("_entries").eqNullSafe(F.col("_before")))
    return changes.select(
        "_key",
        "_entries",
        F.when(F.col("_before").isNotNull(), F.col("drop_date")).alias("_since"),
        F.lead("drop_date").over(in_order).alias("_until"),
    )


def _attach_version(df: DataFrame, key: Column, versions: DataFrame, values: Sequence[str]) -> DataFrame:
    """Left join to the entries in force on each event's day, one row per entry."""
    day = event_date()
    in_force = (F.col("_since").isNull() | (day >= F.col("_since"))) & (F.col("_until").isNull() | (day < F.col("_until")))
    joined = df.join(versions, (key == F.col("_key")) & in_force, "left")
    return joined.select(*df.columns, F.explode_outer("_entries").alias("_entry")).select(
        *df.columns, *[F.col(f"_entry.{value}").alias(value) for value in values]
    )


def enrich_as_of_event(events: DataFrame, links: DataFrame, register: DataFrame) -> DataFrame:
    """Events with the owner their sensor had, and the group and name that owner had, on the event's day.

    ``links`` and ``register`` carry the ``drop_date`` of each entry. The latest drop up to
    the event's day that names the sensor (or equipment) counts, or the first one if all
    came later. An event multiplies only where that one drop lists several entries.
    """
    owned = _attach_version(events, F.col("sensor_id"), _versions(links, "sensor_id", ["equipment_id"]), ["equipment_id"])
    described = _versions(register, "equipment_id", ["group_name", "name"])
    return _attach_version(owned, read_bigint_id("equipment_id"), described, ["group_name", "name"]).select(*SERVING_COLUMNS)


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = tuple(KEY_COLUMNS),
    order: Sequence[str] = tuple(SURVIVOR_ORDER),
) -> DataFrame:
    """One row per key, NULL keys equal; the survivor is the first in ``order``, NULLs last.

    The order makes the survivor deterministic, so a retried task or a second write
    of the same plan picks the same row. Rows tied on every ordering column and the
    key are identical, so the choice among them does not matter. Spark trims each
    key to its first row before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


def project_serving_columns(df: DataFrame) -> DataFrame:
    """The seven serving columns in table order, dropping the day partition columns."""
    return df.select(*SERVING_COLUMNS)
