"""Sensors whose readings drift away from their normal level, tracked day by day.

A sensor's first ``LEARNING_DAYS`` daily means give its normal level and spread. From then
on two sums collect how far each daily mean lies above and below it, less a little that is
allowed; noise cancels out, a slow shift adds up. What is known of each sensor is kept in
a small table, so a new day needs only its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.functions.parsing import event_date
from rigsight.plans.layout import Lake
from rigsight.plans.readings import READINGS
from rigsight.sinks import overwrite_parquet
from rigsight.sources.lake import folder_names, no_rows

LEARNING_DAYS = 28
#: In standard deviations: what a day may lie off without counting, and the sum that means drift.
ALLOWED, ALARM = 0.5, 5.0
#: A sensor with less spread than this is stuck or digital and has no drift.
LEAST_SPREAD = 0.0001

#: ``squares`` are the squared distances from ``mean`` that the learning days add up to.
_KNOWN = "days: int, mean: double, squares: double, up: double, down: double, direction: string, drift_date: date"


def daily_means(fact: DataFrame) -> DataFrame:
    """``sensor_id``, ``reading``, ``day`` and the mean ``value``; equal rows count once, unusable readings not at all."""
    pairs = F.explode(F.array(*(F.struct(F.lit(r).alias("reading"), F.col(r).alias("value")) for r in READINGS)))
    rows = fact.select("sensor_id", "timestamp", pairs.alias("_pair")).select("sensor_id", "timestamp", "_pair.*")
    usable = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    values = rows.where(usable).distinct()
    return values.groupBy("sensor_id", "reading", event_date().alias("day")).agg(F.avg("value").alias("value"))


def _after(known: Column, day: Column) -> Column:
    """What is known of a sensor after one more daily mean."""
    learning = known.days < LEARNING_DAYS
    off = day.value - known["mean"]
    mean = F.when(learning, known["mean"] + off / (known.days + 1)).otherwise(known["mean"])
    spread = F.sqrt(known.squares / (LEARNING_DAYS - 1))
    steady = learning | (spread < LEAST_SPREAD)
    z = off / F.when(~steady, spread)
    up = F.when(steady, 0.0).otherwise(F.greatest(F.lit(0.0), known.up + z - ALLOWED))
    down = F.when(steady, 0.0).otherwise(F.greatest(F.lit(0.0), known.down - z - ALLOWED))
    direction = F.when(up > ALARM, "up").when(down > ALARM, "down")
    return F.struct(
        (known.days + 1).alias("days"),
        mean.alias("mean"),
        F.when(learning, known.squares + off * (day.value - mean)).otherwise(known.squares).alias("squares"),
        up.alias("up"),
        down.alias("down"),
        F.coalesce(known.direction, direction).alias("direction"),
        F.coalesce(known.drift_date, F.when(direction.isNotNull(), day.day)).alias("drift_date"),
    )


def track_drift(spark: SparkSession, lake: Lake, fact: DataFrame, since: dt.date, through: dt.date) -> DataFrame:
    """Take in the event days ``since`` to ``through`` and return what is known of every sensor and reading.

    Continues from the latest state before ``since``, so a rerun of the same days gives the
    same. ``direction`` and ``drift_date`` are NULL until a sensor drifts.
    """
    earlier = [name for name in folder_names(spark, lake.drift_states) if name < since.isoformat()]
    schema = StructType.fromDDL(f"sensor_id int, reading string, known struct<{_KNOWN}>")
    state = spark.read.schema(schema).parquet(f"{lake.drift_states}/{max(earlier)}") if earlier else no_rows(spark, schema)
    new = daily_means(fact.where(event_date().between(F.lit(since), F.lit(through))))
    # one entry per event day
    days = new.groupBy("sensor_id", "reading").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("new"))
    start = F.lit(None).cast("string"), F.lit(None).cast("date")
    nothing = F.struct(*(F.lit(0).cast("int" if n == 0 else "double") for n in range(5)), *start).cast(f"struct<{_KNOWN}>")
    joined = state.join(days, ["sensor_id", "reading"], "full")
    known = F.aggregate(F.coalesce("new", F.array().cast("array<struct<day: date, value: double>>")), F.coalesce("known", nothing), _after)
    path = f"{lake.drift_states}/{through.isoformat()}"
    overwrite_parquet(joined.select("sensor_id", "reading", known.cast(f"struct<{_KNOWN}>").alias("known")), path)
    return spark.read.schema(schema).parquet(path).select("sensor_id", "reading", "known.*")
