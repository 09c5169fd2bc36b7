"""The reliability reports, over any DataFrame with the serving columns.

- ``total_failures``: how many failures happened (the number of rows).
- ``top_equipment``: the equipment with the most failures.
- ``group_failure_stats``: failures per group and the average per asset.
- ``sensor_ranking``: sensors ranked by failures within each asset name.
- ``equipment_failure_intervals``: failures per equipment and the mean time
  between consecutive failures.
- ``failure_trend_by_group``: failures per event day and group.
- ``sensor_reading_extremes``: each sensor's highest readings and when they
  first occurred.
- ``equipment_failure_streaks``: each equipment's longest run of consecutive
  days with failures.
- ``group_failure_share``: each group's share of all failures per week.

Grouping compares text exactly and treats NULL as one group, so ``" 12"`` and
``"12"`` are different equipment and the unmapped NULL equipment can win.
Every count is a hash aggregation with a map-side partial step, so a hot key costs
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.functions.parsing import event_date


def total_failures(fact: DataFrame) -> DataFrame:
    """One row: ``total_failures``, the number of rows (0 for an empty table)."""
    return fact.agg(F.count(F.lit(1)).alias("total_failures"))


def failure_counts(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` plus ``failure_count``, the number of rows of each combination present."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("failure_count"))


def top_equipment(fact: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` equipment ids with the most rows, with their ``failure_count``.

    Ties are broken by the id text ascending, NULL last, so the answer is stable.
    Spark keeps only the best ``k`` rows per task before the final merge.
    """
    return (
        failure_counts(fact, ["equipment_id"])
        .orderBy(F.col("failure_count").desc(), F.col("equipment_id").asc_nulls_last())
        .limit(k)
    )


def failures_per_equipment(fact: DataFrame) -> DataFrame:
    """Rows per ``(group_name, equipment_id)`` pair, as ``failures``."""
    return fact.groupBy("group_name", "equipment_id").agg(F.count(F.lit(1)).alias("failures"))


def order_groups_by_total(stats: DataFrame) -> DataFrame:
    """Groups by ``total_failures`` ascending; ties by group name, NULL last."""
    return stats.orderBy(F.col("total_failures").asc(), F.col("group_name").asc_nulls_last())


def group_failure_stats(fact: DataFrame, integer_avg: bool = False) -> DataFrame:
    """Per group: ``total_failures`` and ``avg_failures_per_equipment``.

    The average divides a group's rows by its number of ``(group_name,
    equipment_id)`` pairs, so equipment with no failures is not counted. With
    ``integer_avg`` the average is the truncated whole number an integer-averaging
    SQL dialect returns.
    """
    pairs = failures_per_equipment(fact)
    if integer_avg:
        average = F.expr("sum(failures) div count(1)").alias("avg_failures_per_equipment")
    else:
        average = F.avg("failures").cast("double").alias("avg_failures_per_equipment")
    stats = pairs.groupBy("group_name").agg(
        F.sum("failures").cast("bigint").alias("total_failures"), average
    )
    return order_groups_by_total(stats)


def rank_by_count_within(
    counts: DataFrame,
    within: str,
    count_col: str,
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the rows with the same ``within`` value and a larger count.

    Ties share a rank and leave a gap, as SQL ``RANK`` does. Instead of sorting every
    row of one ``within`` value in one task, which a dominant value (such as the NULL
    asset name) would overload, it ranks the distinct count levels of each value,
    which are few, and joins the ranks back. NULL ``within`` values rank together.
    """
    levels = counts.groupBy(within, count_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(within).orderBy(F.col(count_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = levels.select(
        F.col(within).alias("_within"),
        F.col(count_col).alias("_count"),
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = F.col(within).eqNullSafe(F.col("_within")) & (F.col(count_col) == F.col("_count"))
    return counts.join(ranks, cond, "inner").drop("_within", "_count")


def sensor_ranking(fact: DataFrame) -> DataFrame:
    """Per ``(group_name, name, sensor_id)``: ``failure_count`` and its ``sensor_rank``.

    Ranking is by asset ``name`` alone: assets sharing a name, and all rows with no
    name, are ranked together whatever their group. Output order is free.
    """
    counts = failure_counts(fact, ["group_name", "name", "sensor_id"])
    ranked = rank_by_count_within(counts, "name", "failure_count", "sensor_rank")
    return ranked.select("group_name", "name", "sensor_id", "failure_count", "sensor_rank")


def equipment_failure_intervals(fact: DataFrame) -> DataFrame:
    """Per equipment id: failures, first and last failure, mean hours between failures.

    The mean gap between consecutive failures telescopes to (last - first) divided
    by (failures - 1), so no per-asset sort is needed and a dominant asset costs one
    row per task. It is NULL for an asset with a single failure.
    """
    per_asset = fact.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("timestamp").alias("first_failure"),
        F.max("timestamp").alias("last_failure"),
    )
    span_seconds = F.unix_micros("last_failure") - F.unix_micros("first_failure")
    mean_hours = F.when(
        F.col("failures") > 1, span_seconds / F.lit(3_600_000_000.0) / (F.col("failures") - 1)
    )
    return per_asset.select(
        "equipment_id",
        "failures",
        "first_failure",
        "last_failure",
        mean_hours.cast("double").alias("mean_hours_between_failures"),
    )


def failure_trend_by_group(fact: DataFrame) -> DataFrame:
    """Per UTC event day and group: ``failures`` and ``equipment``, the ids that failed.

    ``equipment`` counts distinct non-NULL equipment id texts. Rows are counted per
    (day, group, id) first, so no distinct aggregate is needed.
    """
    per_asset = fact.groupBy(event_date().alias("event_date"), "group_name", "equipment_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_asset.groupBy("event_date", "group_name").agg(
        F.sum("_rows").cast("bigint").alias("failures"),
        F.count("equipment_id").alias("equipment"),
    )


def _peak(reading: str) -> Column:
    """Largest ``reading`` paired with the earliest time it occurred (NULL readings lose)."""
    return F.max(F.struct(F.col(reading), (-F.unix_micros("timestamp")).alias("_earliest")))


def sensor_reading_extremes(fact: DataFrame) -> DataFrame:
    """Per sensor: failures, the highest temperature and vibration, and when each first occurred.

    One aggregation per sensor; ties on the highest value keep the earliest time.
    A sensor with no readable temperature (or vibration) gets NULLs for it.
    """
    peaks = fact.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("failures"),
        _peak("temperature").alias("_t"),
        _peak("vibration").alias("_v"),
    )

    def at(peak: str, reading: str) -> Column:
        return F.when(
            F.col(f"{peak}.{reading}").isNotNull(), F.timestamp_micros(-F.col(f"{peak}._earliest"))
        )

    return peaks.select(
        "sensor_id",
        "failures",
        F.col("_t.temperature").alias("max_temperature"),
        at("_t", "temperature").alias("max_temperature_at"),
        F.col("_v.vibration").alias("max_vibration"),
        at("_v", "vibration").alias("max_vibration_at"),
    )


def equipment_failure_streaks(fact: DataFrame) -> DataFrame:
    """Per equipment id: days with failures and the longest run of consecutive such days.

    Rows are first reduced to distinct (equipment, UTC day) pairs, so a window holds
    at most one row per calendar day of an asset, however many failures it has. A
    day minus its rank within the asset is constant along a run of consecutive days
    and identifies the run. Among equally long runs the earliest is reported.
    """
    days = fact.select("equipment_id", event_date().alias("day")).distinct()
    in_order = Window.partitionBy("equipment_id").orderBy("day")
    runs = (
        days.withColumn("_run", F.date_sub("day", F.row_number().over(in_order)))
        .groupBy("equipment_id", "_run")
        .agg(
            F.count(F.lit(1)).alias("_length"),
            F.min("day").alias("_start"),
            F.max("day").alias("_end"),
        )
    )
    best = runs.groupBy("equipment_id").agg(
        F.sum("_length").cast("bigint").alias("failure_days"),
        F.max(
            F.struct(
                F.col("_length"), (-F.unix_date("_start")).alias("_earliest"), "_start", "_end"
            )
        ).alias("_best"),
    )
    return best.select(
        "equipment_id",
        "failure_days",
        F.col("_best._length").cast("int").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best._end").alias("streak_end"),
    )


def group_failure_share(fact: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday, UTC) and group: failures and their share of the week.

    Rows are counted per (week, group) first; the week total is then a window over
    those counts, whose partitions hold one row per group.
    """
    per_group = fact.groupBy(
        F.to_date(F.date_trunc("week", "timestamp")).alias("week_start"), "group_name"
    ).agg(F.count(F.lit(1)).alias("failures"))
    week = Window.partitionBy("week_start")
    return per_group.select(
        "week_start",
        "group_name",
        "failures",
        (F.col("failures") / F.sum("failures").over(week)).cast("double").alias("share"),
    )


def sensor_failure_recurrence(fact: DataFrame, hours: int = 24) -> DataFrame:
    """Per sensor: its failures, and how many follow another of its failures within ``hours``.

    Rows of one sensor and time are one failure, however often they were delivered or
    multiplied. Failures are compared within and across days, so a sensor that reports
    all the time is spread over one task per day: each day needs only the last failure
    of the days before it.
    """
    span = hours * 3600
    failures = fact.select("sensor_id", "timestamp", F.to_date("timestamp").alias("_day")).distinct()
    days = failures.groupBy("sensor_id", "_day").agg(F.max("timestamp").alias("_last"))
    by_day = Window.partitionBy("sensor_id").orderBy("_day")
    days = days.select("sensor_id", "_day", F.lag("_last").over(by_day).alias("_before"))
    within_day = Window.partitionBy("sensor_id", "_day").orderBy("timestamp")
    previous = F.coalesce(F.lag("timestamp").over(within_day), F.col("_before"))
    gap = F.unix_micros("timestamp") - F.unix_micros(previous)
    return (
        failures.join(days, ["sensor_id", "_day"])
        .withColumn("_again", F.coalesce(gap <= span * 1_000_000, F.lit(False)))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("failures"), F.count_if("_again").alias("recurrences"))
    )
