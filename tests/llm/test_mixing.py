"""Mixing sources: targets, totals and the rounding of copies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; cap, and share the excess anew until nothing is above its cap."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[name] for name in full)
        rest = sum(weight[name] for name in names if name not in full)
        targets = {name: most * sizes[name] if name in full else left * weight[name] / rest for name in names}
        above = {name for name in names if name not in full and targets[name] > most * sizes[name]}
        if not above:
            return targets
        full |= above


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, size int")


def check(spark, rows, nearest):
    docs = documents(spark, rows)
    found = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i or -1, len((text or "").split())) for i, text, _ in rows)
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain_targets(sizes)
    for name, size in sizes.items():
        own = [r for r in found if r.source == name]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(targets[name])
        assert abs(sum(r.copies * r.size for r in own) - targets[name]) <= nearest
        assert all(0 <= r.copies <= 3 and r.copies in (int(targets[name] / max(size, 1)), int(targets[name] / max(size, 1)) + 1) for r in own if r.size)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_hot_source_small_sources_nulls_and_repeated_rows(spark):
    rows = [(n, "w " * (1 + n % 40), "big" if n % 2 else f"s{n % 7}") for n in range(3000)]
    rows += [(1, "w w", "big")] * 3 + [(None, "w w w", None), (None, None, None), (7, "", "empty"), (8, None, "empty")]
    check(spark, rows, nearest=40)


def test_open_documents_meet_in_further_passes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    check(spark, [(n, "w " * (1 + n % 40), "abc"[n % 3]) for n in range(1500)], nearest=40)


def test_targets_reach_their_limits_in_turn(spark):
    sizes = {"a": 10, "b": 5, "c": 1000, "d": 1, "é": 30, None: 2}
    sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_pivot_keeps_the_weighted_sum_and_each_expected_fraction():
    sizes, due = [5, 3, 8, 1, 2], [0.3, 0.5, 0.7, 0.2, 0.9]
    random, totals = np.random.default_rng(3), np.zeros(5)
    for _ in range(20_000):
        fractions = list(due)
        open_at = mixing.pivot(sizes, fractions, random)
        assert np.dot(sizes, fractions) == pytest.approx(np.dot(sizes, due))
        assert all(fraction in (0, 1) for at, fraction in enumerate(fractions) if at != open_at)
        totals += fractions
    assert totals / 20_000 == pytest.approx(due, abs=0.02)
