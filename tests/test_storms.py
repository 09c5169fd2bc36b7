"""Alarm storms against a plain walk over every hour."""

import datetime as dt
import random
import statistics
from fractions import Fraction

from rigsight.operators.reliability import alarm_storms

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = "group_name string, hour timestamp, failures long"


def _storms_by_walk(group, counts):
    """Storms in a list of hourly counts that starts with the group's first failure."""
    found, since = [], None
    for hour in range(len(counts) + 1):
        stormy = False
        if 168 <= hour < len(counts) and counts[hour] >= 2:
            before = [Fraction(count) for count in counts[hour - 168 : hour]]
            above = counts[hour] - statistics.mean(before)
            stormy = above > 0 and above**2 > 9 * statistics.pvariance(before)
        if stormy and since is None:
            since = hour
        elif not stormy and since is not None:
            found.append((group, START + dt.timedelta(hours=since), START + dt.timedelta(hours=hour), sum(counts[since:hour])))
            since = None
    return found


def _hours(counts):
    return [(group, START + dt.timedelta(hours=hour), count) for group, of in counts.items() for hour, count in enumerate(of) if count]


def _found(spark, rows):
    storms = alarm_storms(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r.group_name or "", r.started.astimezone(dt.timezone.utc), r.ended.astimezone(dt.timezone.utc), r.failures) for r in storms)


def test_storms_equal_a_walk_over_all_hours(spark):
    pick = random.Random(3)
    # made-up counts: a busy group, a mostly silent one and failures without a group
    counts = {
        "pumps": [1] + [pick.choice([0, 1, 2, 3, 3] * 8 + [9]) for _ in range(600)],
        "valves": [1] + [pick.choice([0] * 30 + [1, 2, 5]) for _ in range(600)],
        None: [2] * 168 + [2, 3, 3, 0, 3],
    }
    want = sorted((group or "", *rest) for group, of in counts.items() for group, *rest in _storms_by_walk(group, of))
    assert len({group for group, *_ in want}) == 3
    assert _found(spark, _hours(counts)) == want


def test_a_count_on_the_threshold_is_no_storm(spark):
    # half of the hours before have 2 failures: mean 1, deviation 1, threshold 4
    steady = [2, 0] * 84
    assert _found(spark, _hours({"pumps": steady + [4]})) == []
    assert [row[3] for row in _found(spark, _hours({"pumps": steady + [5]}))] == [5]


def test_no_hours_no_storms(spark):
    assert _found(spark, []) == []
