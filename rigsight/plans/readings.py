"""Typical and extreme readings for any range of days, from one small summary per sensor and day.

The summaries are quantile sketches: they merge, so a month or a year is answered without
its events, and the error does not grow with the number of days joined.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.parsing import event_date
from rigsight.plans.layout import Lake

READINGS = ("temperature", "vibration")
SHARES = {"p1": 0.01, "p50": 0.5, "p99": 0.99}
#: Size of a sketch. Ranks are off by about 0.15% of the readings; the reports promise 1%.
SKETCH_SIZE = 2000


def summarize_readings(spark: SparkSession, lake: Lake, fact: DataFrame) -> DataFrame:
    """Write a sketch of each reading per sensor and event day, replacing the days of ``fact``.

    ``fact`` holds whole days. Rows alike in sensor, time and readings count once; NULL and NaN
    readings count nothing.
    """
    rows = fact.select("sensor_id", "timestamp", *READINGS).distinct()
    known = {reading: F.when(~F.isnan(reading), F.col(reading)) for reading in READINGS}
    sketches = rows.groupBy(event_date().alias("event_date"), "sensor_id").agg(
        *(F.count(value).alias(f"{reading}_count") for reading, value in known.items()),
        *(F.kll_sketch_agg_float(value, SKETCH_SIZE).alias(f"{reading}_sketch") for reading, value in known.items()),
    )
    (
        sketches.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(lake.reading_summaries)
    )
    return spark.read.schema(sketches.schema).parquet(lake.reading_summaries)


def reading_percentiles(summaries: DataFrame, by: Iterable[Column]) -> DataFrame:
    """Counts and percentiles of both readings for each sensor and value of ``by``, from the summaries of some days.

    Filter ``summaries`` on ``event_date`` for any range of days. Each percentile is one of
    the readings; it is NULL if there are none.
    """
    merged = summaries.groupBy("sensor_id", *by).agg(
        *(F.sum(f"{reading}_count").alias(f"{reading}_count") for reading in READINGS),
        *(F.kll_merge_agg_float(F.when(F.col(f"{reading}_count") > 0, F.col(f"{reading}_sketch"))).alias(f"{reading}_sketch") for reading in READINGS),
    )
    found = merged.where(" OR ".join(f"{reading}_count > 0" for reading in READINGS))
    keys = [name for name in merged.columns if not name.startswith(READINGS)]

    def percentile(reading: str, share: float) -> Column:
        return F.when(F.col(f"{reading}_count") > 0, F.kll_sketch_get_quantile_float(f"{reading}_sketch", F.lit(share)))

    columns = []
    for reading in READINGS:
        columns.append(F.col(f"{reading}_count"))
        columns += [percentile(reading, share).alias(f"{reading}_{name}") for name, share in SHARES.items()]
    return found.select(*keys, *columns)
