"""Whitening of embeddings by the exact scatter matrix of their fixed-point values.

Each entry becomes a whole number (``FIXED_POINT`` steps to the unit). A task takes a
batch of vectors, shifts every dimension by its smallest value and packs each bit plane
across the rows into 64-bit words, so that two planes meet in one AND and a count of bits.
The counts, weighted by their powers of two, are the exact sums of products. The sums of
all batches are added up by Spark as decimals, centred as integers on the driver, and only
then become doubles for the eigenvectors. What reaches the driver grows with the square of
the number of dimensions, not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written

#: Steps to the unit, and what is added so that usual values are positive.
FIXED_POINT, OFFSET = 1024, 100_000
#: Entries further from zero than this many steps count as this many.
FURTHEST = 2.0**52
_WORD = 64
_LARGEST_LONG = np.iinfo(np.int64).max
_EXACT = pa.decimal128(38, 0)


def fixed_point(entries: np.ndarray) -> np.ndarray:
    """Whole numbers for an array of finite entries."""
    return np.clip(np.floor(entries.astype(np.float64) * FIXED_POINT), -FURTHEST, FURTHEST).astype(np.int64) + OFFSET


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words of every bit plane of each column, lowest plane first; ``values`` are not negative."""
    rows, columns = values.shape
    padded = np.zeros((-(-rows // _WORD) * _WORD, columns), np.int64)
    padded[:rows] = values
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=0).T for bit in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64).reshape(columns * bits, -1)


def scatter(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns, and of the products of every two columns, as Python integers."""
    rows, columns = values.shape
    lowest = values.min(axis=0)
    shifted = values - lowest
    bits = max(1, int(shifted.max()).bit_length())
    planes = bit_planes(shifted, bits)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for at, plane in enumerate(planes):
        common[at, at:] = common[at:, at] = np.bitwise_count(planes[at:] & plane).sum(axis=1, dtype=np.int64)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    weighted = common.reshape(columns, bits, columns, bits).astype(kind)
    products = ((weighted * weights).sum(axis=3) * weights[:, None]).sum(axis=1).astype(object)
    low, sums = lowest.astype(object), shifted.astype(kind).sum(axis=0).astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _finite(embedding: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embedding.isNotNull() & (F.size(embedding) > 0) & F.coalesce(finite, F.lit(False))


def _partial_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task and vector length: how many vectors, their sums and their products."""
    totals: dict[int, list] = {}
    for batch in batches:
        vectors = batch.column(0)
        lengths = np.diff(vectors.offsets.to_numpy())
        for length in np.unique(lengths):
            same = vectors.filter(pa.array(lengths == length)) if (lengths != length).any() else vectors
            values = fixed_point(same.flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            sums, products = scatter(values)
            found = [len(values), sums, products[np.triu_indices(length)]]
            known = totals.get(int(length))
            totals[int(length)] = [a + b for a, b in zip(known, found)] if known else found
    numbers = pa.list_(_EXACT)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(list(totals), pa.int32()),
            pa.array([count for count, _, _ in totals.values()], pa.int64()),
            pa.array([[Decimal(v) for v in sums] for _, sums, _ in totals.values()], numbers),
            pa.array([[Decimal(v) for v in products] for _, _, products in totals.values()], numbers),
        ],
        ["dimensions", "vectors", "sums", "products"],
    )


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of a table of embeddings."""

    count: int
    #: Exact sum of each dimension over all vectors.
    sums: list[int]
    #: Unit eigenvectors as columns, and their eigenvalues, largest first.
    components: np.ndarray
    variances: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    #: Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float


def _added_up(parts: DataFrame, column: str) -> list[int]:
    """Sums over the tasks, position by position."""
    entries = parts.select(F.posexplode(column).alias("position", "value")).groupBy("position").agg(F.sum("value").alias("value"))
    return [int(row.value) for row in entries.orderBy("position").collect()]


def fit(vectors: DataFrame, components: int, column: str = "embedding") -> Whitening | None:
    """Learn the whitening from all vectors of a table; None if it has none.

    Vectors that are null, empty or hold a null or non-finite entry are ignored, and so are
    those of another length than most (of equally frequent lengths, the smallest counts).
    """
    usable = vectors.where(_finite(F.col(column))).select(column)
    schema = "dimensions int, vectors long, sums array<decimal(38,0)>, products array<decimal(38,0)>"
    parts = written(usable.mapInArrow(_partial_scatter, schema), "scatter")
    lengths = parts.groupBy("dimensions").agg(F.sum("vectors").alias("vectors"))
    most = lengths.orderBy(F.desc("vectors"), "dimensions").first()
    if most is None:
        return None
    size, count = most.dimensions, most.vectors
    parts = parts.where(F.col("dimensions") == size)
    sums = _added_up(parts, "sums")
    covariance = np.zeros((size, size))
    for i, j, product in zip(*np.triu_indices(size), _added_up(parts, "products")):
        covariance[i, j] = covariance[j, i] = (count * product - sums[i] * sums[j]) / (count * count)
    variances, found = np.linalg.eigh(covariance)
    variances, found = variances[::-1][:components], found[:, ::-1][:, :components]
    # of the two directions, the one whose largest entry is positive
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    total = np.trace(covariance)
    # what rounding leaves of a direction in which the vectors don't differ
    variances = np.where(variances > total * size * np.finfo(float).eps, variances, 0.0)
    some = variances > 0
    scaled = found[:, some] / np.sqrt(variances[some])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(some.sum())).max(initial=0.0)
    return Whitening(count, sums, found, variances, variances / total if total else variances, float(error))


def _kind(largest: int) -> type:
    """The type for exact arithmetic up to ``largest``: machine integers, or Python's if those are too small."""
    return np.int64 if largest <= _LARGEST_LONG else object


def _whitened(model: Whitening):
    """Column function: how far a vector lies from the mean, exactly, and its whitened values."""
    scales = np.divide(1.0, np.sqrt(model.variances), out=np.zeros_like(model.variances), where=model.variances > 0)
    projection, sums = model.components * scales / model.count, np.array(model.sums, object)

    @F.pandas_udf("struct<deviation: bigint, whitened: array<double>>")
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        values = fixed_point(np.stack(vectors.to_numpy()))
        kind = _kind(int(np.abs(values).max()) * model.count + max(map(abs, model.sums)))
        apart = values.astype(kind) * model.count - sums.astype(kind)
        furthest = int(np.abs(apart).max())
        squares = (apart.astype(_kind(furthest**2 * len(sums))) ** 2).sum(axis=1)
        deviation = [int(square) if square <= _LARGEST_LONG else None for square in squares]
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list(apart.astype(np.float64) @ projection)})

    return whitened


def whiten(vectors: DataFrame, components: int, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row for each vector and component: ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    The whitening is learned from all vectors. ``deviation`` is the squared distance from the
    mean in units of 1/n, exact, or null beyond the range of a long. A component without
    variance is 0 everywhere. Vectors that ``fit`` ignores are left out; repeated rows repeat,
    and a table without usable vectors gives no rows.
    """
    model = fit(vectors, components, column)
    if model is None:
        nothing = "CAST(NULL AS INT) AS component, 0L AS n, 0L AS deviation, 0D AS whitened, 0D AS explained, 0D AS identity_error"
        return vectors.where("false").selectExpr(f"`{key}`", *nothing.split(", "))
    usable = vectors.where(_finite(F.col(column)) & (F.size(column) == len(model.sums)))
    found = usable.select(key, _whitened(model)(F.col(column)).alias("found"))
    return found.select(key, "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
