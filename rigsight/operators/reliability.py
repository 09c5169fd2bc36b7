"""How equipment fails over time: incidents, survival, cascades and a forecast.

All reports take the serving table's rows. Rows that are the same failure count once, so
redelivered and multiplied rows change nothing. A window never holds more than one sensor's
day, or one row per day and sensor, so a sensor that alarms all the time is spread out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.functions.ids import read_bigint_id
from rigsight.functions.parsing import event_date

HOUR = 3600
WEEK_HOURS = 168


def _joined_by_gap(pieces: DataFrame, keys: list[str], within: list[str], gap: int) -> DataFrame:
    """Join pieces (``started``, ``ended``, ``failures``) that follow another within ``gap`` seconds.

    ``keys`` tell whose they are; only pieces alike in ``within`` are compared.
    """
    in_order = Window.partitionBy(*keys, *within).orderBy("started")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    numbered = pieces.withColumn("_new", F.coalesce(pause > gap * 1_000_000, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_episode", F.sum("_new").over(in_order))
    joined = numbered.groupBy(*keys, *within, "_episode").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("failures").alias("failures")
    )
    return joined.drop("_episode")


def episodes(fact: DataFrame, keys: list[str], gap: int = HOUR) -> DataFrame:
    """``keys``, ``started``, ``ended`` and ``failures`` of each run of failures at most ``gap`` seconds apart.

    Failures are joined within each UTC day first, then the few episodes of each day across
    midnight. An episode may last for weeks.
    """
    failures = fact.select(*keys, F.col("timestamp").alias("started")).distinct()
    failures = failures.withColumns({"ended": F.col("started"), "failures": F.lit(1).cast("long"), "_day": F.to_date("started")})
    by_day = _joined_by_gap(failures, keys, ["_day"], gap).drop("_day")
    return _joined_by_gap(by_day, keys, [], gap)


def alarm_episodes(fact: DataFrame) -> DataFrame:
    """Separate incidents of each sensor: alarms that follow one another within an hour."""
    return episodes(fact, ["sensor_id"])


def crew_workload(fact: DataFrame) -> DataFrame:
    """How many incidents begin in each hour of the week, per group, for planning shifts.

    An incident is a sensor's run of alarms, each within an hour of the one before; it counts in the UTC
    hour it begins in. ``weekday`` is 1 for Monday. ``weeks`` is how often that hour came
    between the first and last failure of the table. ``usual_episodes`` is the median over
    those weeks, quiet ones included, ``most_episodes`` the busiest. NULL is a group. Hours
    in which a group never had an incident have no row.
    """
    monday = 72  # hours from the Monday of its week to 1970-01-01
    number = lambda time: F.floor(F.unix_seconds(time) / HOUR) + monday
    span = fact.agg(number(F.min("timestamp")).alias("first"), number(F.max("timestamp")).alias("last")).first()
    begun = episodes(fact, ["group_name", "sensor_id"]).groupBy("group_name", number(F.col("started")).alias("_number")).count()
    slot = F.pmod("_number", F.lit(WEEK_HOURS)).alias("_slot")
    by_slot = begun.groupBy("group_name", slot).agg(F.collect_list("count").alias("_counts"), F.sum("count").alias("episodes"))
    weeks = F.floor((F.lit(span["last"]) - F.col("_slot")) / WEEK_HOURS) - F.ceil((F.lit(span["first"]) - F.col("_slot")) / WEEK_HOURS) + 1
    quiet = F.array_repeat(F.lit(0).cast("long"), (F.col("weeks") - F.size("_counts")).cast("int"))
    counted = by_slot.withColumn("weeks", weeks).withColumn("_counts", F.array_sort(F.concat(quiet, "_counts")))
    at = lambda place: F.get("_counts", F.floor(place / 2).cast("int"))
    return counted.select(
        "group_name",
        (F.floor(F.col("_slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("_slot") % 24).cast("int").alias("hour"),
        "weeks",
        "episodes",
        ((at(F.col("weeks") - 1) + at(F.col("weeks"))) / 2).alias("usual_episodes"),
        F.array_max("_counts").alias("most_episodes"),
    )


def alarm_storms(hourly: DataFrame, baseline_hours: int = 168) -> DataFrame:
    """When each group alarmed unusually often: ``group_name``, ``started``, ``ended`` and ``failures`` of each storm.

    ``hourly`` holds ``group_name``, ``hour`` and ``failures``; hours without a row had none, and
    NULL is a group. An hour is stormy if it has at least two failures and more than the mean and
    three standard deviations of the ``baseline_hours`` before it. A storm is an unbroken run of
    stormy hours. A group's first ``baseline_hours`` are never stormy. Sums are exact, so a count
    on the threshold is never stormy.
    """
    group = Window.partitionBy("group_name")
    before = group.orderBy("_hour").rangeBetween(-baseline_hours, -1)
    count = F.col("failures").cast("decimal(38,0)")
    counted = hourly.withColumn("_hour", F.floor(F.unix_seconds("hour") / HOUR)).withColumns(
        {
            "_first": F.min("_hour").over(group),
            "_sum": F.coalesce(F.sum(count).over(before), F.lit(0)),
            "_squares": F.coalesce(F.sum(count * count).over(before), F.lit(0)),
        }
    )
    above = count * baseline_hours - F.col("_sum")
    spread = F.col("_squares") * baseline_hours - F.col("_sum") * F.col("_sum")
    stormy = counted.where(
        (F.col("failures") >= 2) & (F.col("_hour") >= F.col("_first") + baseline_hours) & (above > 0) & (above * above > spread * 9)
    )
    # hours of one unbroken run are as far apart as their numbers
    numbered = stormy.withColumn("_run", F.col("_hour") - F.row_number().over(group.orderBy("_hour")))
    storms = numbered.groupBy("group_name", "_run").agg(
        F.min("hour").alias("started"),
        (F.max("hour") + F.expr("interval 1 hour")).alias("ended"),
        F.sum("failures").alias("failures"),
    )
    return storms.drop("_run")


def time_to_next_failure(fact: DataFrame, through: dt.date) -> DataFrame:
    """Per group: the chance that a sensor which failed on a day runs another ``days`` without failing.

    A run leads from one day with failures to the sensor's next such day. The last run is
    still going on ``through``, the last day that counts: it is at risk but never ends. A group
    has a row for each length at which a run ended. Sensors are tracked per group; NULL is one.
    """
    days = fact.select("group_name", "sensor_id", event_date().alias("day")).where(F.col("day") <= F.lit(through)).distinct()
    following = F.lead("day").over(Window.partitionBy("group_name", "sensor_id").orderBy("day"))
    runs = days.select("group_name", F.datediff(F.coalesce(following, F.lit(through)), "day").alias("days"), following.isNotNull().alias("_ended"))
    lengths = runs.groupBy("group_name", "days").agg(F.count("*").alias("_runs"), F.count_if("_ended").alias("ended"))
    longer = Window.partitionBy("group_name").orderBy(F.desc("days"))
    lengths = lengths.withColumn("at_risk", F.sum("_runs").over(longer)).where("ended > 0")
    shorter = Window.partitionBy("group_name").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter)
    return lengths.select("group_name", "days", "at_risk", "ended", survival.alias("survival"))


def _equipment_failures(fact: DataFrame, *columns: str) -> DataFrame:
    """Distinct failures of equipment whose id is a number."""
    return fact.select(read_bigint_id("equipment_id").alias("equipment"), *columns).where("equipment IS NOT NULL").distinct()


def failure_cascades(fact: DataFrame, reach: int = HOUR) -> DataFrame:
    """Ordered pairs of equipment where the second fails within ``reach`` seconds after the first.

    ``by_chance`` is how many of the leader's failures the follower would follow if the leader
    failed at random times. The seconds before a follower's failures merge into few spans.
    Where a span covers a whole hour, only the leaders' counts of that hour are joined;
    single failures are compared at the edges of spans alone.
    """
    failures = _equipment_failures(fact, "timestamp").withColumn("at", F.unix_micros("timestamp"))
    ends = failures.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    second, hour = 1_000_000, HOUR * 1_000_000
    spans = episodes(failures, ["equipment"], reach).select(
        F.col("equipment").alias("follower_id"),
        (F.unix_micros("started") - reach * second).alias("since"),
        F.unix_micros("ended").alias("until"),  # not included: both failing at once is no cascade
    )
    span = (ends.last - ends.first) if ends.first is not None else 0
    inside = F.greatest(F.col("until") - F.greatest("since", F.lit(ends.first or 0)), F.lit(0))
    shares = spans.groupBy("follower_id").agg((F.sum(inside) / F.lit(span or 1)).alias("share"))

    first_hour, last_hour = F.floor(F.col("since") / hour), F.floor((F.col("until") - 1) / hour)
    pieces = spans.select("*", F.explode(F.sequence(first_hour, last_hour)).alias("hour"))
    whole = (F.col("since") <= F.col("hour") * hour) & (F.col("until") >= (F.col("hour") + 1) * hour)
    leaders = failures.select(F.col("equipment").alias("leader_id"), "at", F.floor(F.col("at") / hour).alias("hour"))
    hourly = leaders.groupBy("leader_id", "hour").agg(F.count("*").alias("followed"))
    others = F.col("leader_id") != F.col("follower_id")
    covered = hourly.join(pieces.where(whole).select("follower_id", "hour"), "hour").where(others)
    edges = leaders.join(pieces.where(~whole), "hour").where(others & (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until")))
    pairs = covered.select("leader_id", "follower_id", "followed").unionByName(
        edges.groupBy("leader_id", "follower_id").agg(F.count("*").alias("followed"))
    )
    totals = hourly.groupBy("leader_id").agg(F.sum("followed").alias("leader_failures"))
    followed = pairs.groupBy("leader_id", "follower_id").agg(F.sum("followed").alias("followed"))
    return followed.join(totals, "leader_id").join(shares, "follower_id").select(
        "leader_id", "follower_id", "leader_failures", "followed", (F.col("leader_failures") * F.col("share")).alias("by_chance")
    )


#: Days that a forecast looks back, and the latest of them, which show where a group is heading.
RECENT_DAYS, LATEST_DAYS = 28, 14


def _between(day: dt.date, first: int, last: int) -> Column:
    """Whether an event day lies from ``first`` to ``last`` days after ``day``."""
    return F.col("day").between(*(F.lit(day + dt.timedelta(days=days)) for days in (first, last)))


def _expected_week(daily: DataFrame, day: dt.date) -> DataFrame:
    """``expected`` failures of each equipment in the week that starts on ``day``, from earlier days alone.

    An equipment's own weekly rate, times how its group's rate has moved of late. A group is
    a steadier witness of a trend than a single asset.
    """
    recent = daily.where(_between(day, -RECENT_DAYS, -1))
    rates = recent.groupBy("equipment").agg(
        F.sum("failures").alias("_all"),
        F.sum(F.when(_between(day, -LATEST_DAYS, -1), F.col("failures")).otherwise(0)).alias("_latest"),
        F.max_by("group_name", "day").alias("group_name"),
    )
    groups = Window.partitionBy("group_name")  # one row for each equipment
    trend = F.sum("_latest").over(groups) / LATEST_DAYS / (F.sum("_all").over(groups) / RECENT_DAYS)
    return rates.select("equipment", (F.col("_all") / RECENT_DAYS * 7 * trend).alias("expected"))


def failure_forecast(fact: DataFrame, run_date: dt.date) -> DataFrame:
    """Failures expected of each equipment in the week from ``run_date``, beside a test on the week before.

    ``held_out_expected`` is what the same method says of the last week from earlier rows alone,
    and ``held_out_failures`` what happened. Equipment without recent failures expects none.
    """
    failures = _equipment_failures(fact.where(event_date() < F.lit(run_date)), "sensor_id", "timestamp", "group_name")
    # a failure that is stored under two groups is one
    failures = failures.groupBy("equipment", "sensor_id", "timestamp").agg(F.max("group_name").alias("group_name"))
    daily = failures.groupBy("equipment", event_date().alias("day")).agg(F.count("*").alias("failures"), F.max("group_name").alias("group_name"))
    week_before = run_date - dt.timedelta(days=7)
    held_out = daily.groupBy("equipment").agg(F.sum(F.when(_between(week_before, 0, 6), F.col("failures")).otherwise(0)).alias("held_out_failures"))
    coming = _expected_week(daily, run_date).withColumnRenamed("expected", "expected_failures")
    tested = _expected_week(daily, week_before).withColumnRenamed("expected", "held_out_expected")
    found = held_out.join(coming, "equipment", "left").join(tested, "equipment", "left").fillna(0.0, ["expected_failures", "held_out_expected"])
    return found.select(F.col("equipment").alias("equipment_id"), "expected_failures", "held_out_failures", "held_out_expected")
