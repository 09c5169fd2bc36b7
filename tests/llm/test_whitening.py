"""Whitening against plain integer arithmetic and a direct covariance."""

import os

import numpy as np
import pytest

from rigsight.llm import queries, whitening


def test_scatter_equals_plain_sums_of_products():
    random = np.random.default_rng(1)
    for rows, spread in ((1, 5), (63, 1000), (130, 2**40)):
        values = random.integers(-spread, spread, (rows, 5))
        sums, products = whitening.scatter(values)
        exact = values.astype(object)
        assert sums.tolist() == exact.sum(axis=0).tolist()
        assert products.tolist() == (exact.T @ exact).tolist()


def expected(vectors, components=8):
    x = np.floor(np.asarray(vectors, np.float64) * 1024).astype(np.int64) + 100_000
    apart = x.astype(object) * len(x) - x.sum(axis=0).astype(object)
    centred = x - x.mean(axis=0)
    variances, found = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-variances)[:components]
    return (apart**2).sum(axis=1), centred @ found[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def as_arrays(rows, ids):
    by_place = {(r.vec_id, r.component): r for r in rows}
    assert len(by_place) == len(rows)
    components = max(r.component for r in rows)
    return (
        [by_place[i, 1].deviation for i in ids],
        np.array([[by_place[i, c].whitened for c in range(1, components + 1)] for i in ids]),
        np.array([by_place[ids[0], c].explained for c in range(1, components + 1)]),
    )


def test_given_embeddings(spark, small_tables):
    given = spark.read.parquet(os.path.join(small_tables, "embeddings.parquet")).collect()
    rows = queries.whitened_embeddings(spark, small_tables).collect()
    deviation, whitened, explained = as_arrays(rows, [r.vec_id for r in given])
    want_deviation, want_whitened, want_explained = expected([r.embedding for r in given])
    assert deviation == want_deviation.tolist()
    assert np.allclose(np.abs(whitened), np.abs(want_whitened), atol=1e-8)
    assert np.allclose(explained, want_explained, rtol=1e-9)
    assert np.abs(whitened.T @ whitened / len(given) - np.eye(8)).max() < 1e-9
    assert {(r.n, r.identity_error < 1e-9) for r in rows} == {(len(given), True)}


def test_odd_vectors_are_left_out(spark):
    good = [[0.5, -1.0, 2.0], [0.25, 3.0, -2.0], [0.25, 3.0, -2.0], [-7.5, 0.0, 1e4], [1.0, 1.5, -3.0]]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(table, components=8).collect()
    deviation, whitened, _ = as_arrays(found, list(range(len(good))))
    want_deviation, want_whitened, _ = expected(good)
    assert len(found) == 3 * len(good)
    assert deviation == want_deviation.tolist()
    assert np.allclose(np.abs(whitened), np.abs(want_whitened), atol=1e-6)
    assert whitening.whiten(table.limit(0), components=8).count() == 0
    assert whitening.whiten(table.where("vec_id = 5"), components=8).count() == 0


def test_vectors_that_do_not_differ_are_zero(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(table, components=2).collect()
    assert {(r.deviation, r.whitened, r.explained, r.identity_error) for r in found} == {(0, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("huge", [1e15, 1e300])
def test_huge_entries(spark, huge):
    table = spark.createDataFrame([(1, [huge, 2.0]), (2, [-huge, 2.5])], "vec_id long, embedding array<double>")
    found = whitening.whiten(table, components=1).collect()
    assert [r.deviation for r in found] == [None, None]
    assert np.allclose([abs(r.whitened) for r in found], 1.0)
