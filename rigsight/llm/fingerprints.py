"""Document fingerprints: the smallest hashes of a text's shingles.

Such a bottom-k sketch estimates how much two texts resemble or contain each other and
how many distinct shingles a text has. Sketches of parts merge into that of the whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from rigsight.llm.texts import shingles

#: Hashes in a sketch.
SKETCH_SIZE = 128


@lru_cache(maxsize=4)
def sketch(text: str | None, size: int = SKETCH_SIZE) -> np.ndarray:
    """The ``size`` smallest shingle hashes of a text in ascending order, or all if there are fewer."""
    return shingles(text)[:size].copy()


def merge(left: np.ndarray, right: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(left, right)[:size]


def resemblance(left: np.ndarray, right: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated shared part of all shingles of two texts; 1 for two texts without shingles."""
    both = merge(left, right, size)
    return float(np.isin(np.intersect1d(left, right), both).sum() / len(both)) if len(both) else 1.0


def distinct_shingles(found: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    return float(len(found)) if len(found) < size else (size - 1) / (float(found[-1]) / 2**64)


def containment(part: np.ndarray, whole: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of one text's shingles that the other has too; 1 if it has none."""
    if not len(part):
        return 1.0
    shared = resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return min(1.0, shared / distinct_shingles(part, size))


def written_out(found: np.ndarray) -> str:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return found.astype(">u8").tobytes().hex()


def read_back(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text; empty for a text without words."""
    return pa.array((written_out(sketch(text.as_py())) for text in texts), pa.string())


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``next_text`` in ascending order of ``doc_id``; the last is followed by the first.

    Null texts count as empty. Documents without an id come last, rows of equal id in order of text.

    Documents are dealt into ranges of ids, one or more for each shuffle partition. Each
    range also gets the first document of the next one, so no task sees more than its range.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.approxQuantile("place", [n / ranges for n in range(1, ranges)], 0.2 / ranges)
    limits = F.array(*(F.lit(min(int(bound), 2**63 - 1)) for bound in sorted(set(bounds)))).cast("array<long>")
    rows = rows.withColumn("part", F.size(F.filter(limits, lambda limit: limit < F.col("place"))))
    # one row for each range
    firsts = sorted(tuple(row) for row in rows.groupBy("part").agg(F.min("place")).collect())
    before = [(first, firsts[at - 1][0]) for at, (_, first) in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(before, "place long, part int"))
    rows = rows.withColumn("guest", F.lit(False)).unionByName(rows.drop("part").join(guests, "place").withColumn("guest", F.lit(True)))
    order = Window.partitionBy("part").orderBy("guest", "place", "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def edited(text: Column, other: Column) -> Column:
    """A text whose second half (the smaller one) is replaced by as much of the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


COMPARED = (
    StructType()
    .add("fingerprint", StringType())
    .add("edited_fingerprint", StringType())
    .add("near_edited", DoubleType())
    .add("near_next", DoubleType())
)


@F.arrow_udf(COMPARED)
def compared(texts: pa.Array, edited_texts: pa.Array, next_texts: pa.Array) -> pa.Array:
    """Fingerprints of a text and its edited version, and how near it is to that and to the next text.

    Texts leave the batch one by one, and only their sketches stay.
    """
    own, other = (np.empty(len(texts), object) for _ in range(2))
    near = np.empty((2, len(texts)))
    for at, row in enumerate(zip(texts, edited_texts, next_texts)):
        own[at], other[at], following = (sketch(text.as_py()) for text in row)
        near[:, at] = resemblance(own[at], other[at]), resemblance(own[at], following)
    written = [pa.array(map(written_out, sketches), pa.string()) for sketches in (own, other)]
    return pa.StructArray.from_arrays([*written, *map(pa.array, near)], COMPARED.names)
