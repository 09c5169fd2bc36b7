"""Keyed merge of a change set into a table, as DataFrame operations.

An upsert removes every target row whose key appears in the change set and then
adds all change-set rows. With ``null_safe`` (the default) a NULL key part equals
NULL, so replaying the same change set adds nothing. Without it, keys compare
with plain equality as a warehouse ``DELETE ... USING`` does: a key with a NULL
part matches nothing, so such rows are added again on every replay.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.schemas import KEY_COLUMNS


def key_match(keys: Sequence[str], prefix: str, null_safe: bool) -> Column:
    """Join condition between ``keys`` and the same keys renamed with ``prefix``."""
    cond = F.lit(True)
    for key in keys:
        left, right = F.col(key), F.col(prefix + key)
        cond = cond & (left.eqNullSafe(right) if null_safe else left == right)
    return cond


def change_keys(changes: DataFrame, keys: Sequence[str], prefix: str = "_ck_") -> DataFrame:
    """The change set's key columns, renamed with ``prefix`` for a join."""
    return changes.select(*[F.col(k).alias(prefix + k) for k in keys])


def remove_matching_keys(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = tuple(KEY_COLUMNS),
    null_safe: bool = True,
) -> DataFrame:
    """Target rows whose key is in no change-set row (an anti join on the key)."""
    return target.join(change_keys(changes, keys), key_match(keys, "_ck_", null_safe), "left_anti")


def upsert_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = tuple(KEY_COLUMNS),
    null_safe: bool = True,
) -> DataFrame:
    """The target after the merge: unmatched target rows plus every change-set row."""
    kept = remove_matching_keys(target, changes, keys, null_safe)
    return kept.unionByName(changes.select(*target.columns))


def subtract_events(events: DataFrame, removed: DataFrame) -> DataFrame:
    """``events`` without one row for each equal row of ``removed``; further copies stay.

    Grouping turns a ``-0.0`` into ``0.0``, so the sign of a zero is compared apart and put back.
    """
    readings = ("temperature", "vibration")
    signs = {f"_{c}_sign": F.when(F.col(c) == 0, F.col(c).cast("string").startswith("-")) for c in readings}
    left, right = (rows.withColumns(signs) for rows in (events, removed))
    signed = {c: F.when(F.col(f"_{c}_sign"), F.lit("-0.0").cast("float")).otherwise(F.col(c)) for c in readings}
    return left.exceptAll(right.select(*left.columns)).withColumns(signed).select(*events.columns)


def union_slices(slices: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of any number of slices with the same columns; duplicates stay."""
    return reduce(lambda left, right: left.unionByName(right), slices)
