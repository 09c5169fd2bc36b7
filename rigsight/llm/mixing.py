"""Mix the sources of a corpus to target weights by choosing how often each document is taken.

Every document of a source is due the same number of copies, its source's target over
its size. The whole part is taken for certain. The fractions are rounded by the pivotal
method: two documents exchange words, in a random direction and as many as make one of
their fractions 0 or 1, until one is left. Every document keeps its expected number of
copies, and the words taken from a source hit its target up to one document.

The exchange runs in parts of each source. Each part leaves at most one document open,
and a tree of further passes joins these until each source has settled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigsight.llm.storage import written

#: Weights of the sources in order of name, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: The most copies of a source or document.
MOST_COPIES = 3
#: About so many documents of a source exchange words in one group.
GROUP_DOCUMENTS = 20_000
#: So many groups' open documents meet in one group of the next pass.
FAN_IN = 1_000

_ROW = "doc_id long, source string, size long, source_size long, target double, parts long, part long, copies int, fraction double"


def word_count(text) -> F.Column:
    """Number of runs without blank, tab or line break (U+0009 to U+000D) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of each source.

    The targets share the size of the whole corpus by weight. A target stops at
    ``most_copies`` times its source's size, and the rest is shared anew among the
    others. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    # Sources reach their limits in the order of limit over weight. If all before a source
    # are full, the rest of the corpus gives the others this many words per unit of weight:
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    taken, used = (F.coalesce(F.sum(column).over(before), F.lit(0.0)) for column in ("limit", "weight"))
    level = (F.sum("source_size").over(everything) - taken) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return sources.select("source", "source_size", "documents", F.least("limit", reached * F.col("weight")).alias("target"))


def pivot(sizes: list[int], fractions: list[float], random: np.random.Generator) -> int | None:
    """Round fractions to 0 or 1 in place, keeping their sum weighted by size; the place of one that stays open, if any."""
    open_at = None
    draws = random.random(len(sizes))
    for at, (size, fraction) in enumerate(zip(sizes, fractions)):
        if not 0 < fraction < 1:
            continue
        if open_at is None:
            open_at = at
            continue
        other = fractions[open_at]
        up = min((1 - fraction) * size, other * sizes[open_at])  # words that this one can gain
        down = min(fraction * size, (1 - other) * sizes[open_at])
        moved = up if draws[at] * (up + down) < down else -down
        settled_here = moved == (1 - fraction) * size or -moved == fraction * size
        fractions[at] = float(moved > 0) if settled_here else fraction + moved / size
        if settled_here:
            other -= moved / sizes[open_at]
            fractions[open_at] = other
            if not 1e-12 < other < 1 - 1e-12:
                fractions[open_at], open_at = float(round(other)), None
        else:
            fractions[open_at] = float(moved < 0)
            open_at = at
    return open_at


def _settle(group: pa.Table) -> pa.Table:
    """Settle all documents of one part but one, or all if it is the source's only part."""
    row = [("row", "ascending")] if "row" in group.column_names else []
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), *row])
    first = group.slice(0, 1).to_pylist()[0]
    seed = xxhash.xxh3_64_intdigest(f"{first['source']}/{first['part']}/{first['parts']}")
    random = np.random.default_rng(seed)
    fractions = group["fraction"].to_pylist()
    open_at = pivot(group["size"].to_pylist(), fractions, random)
    if open_at is not None and first["parts"] == 1:
        fractions[open_at] = float(random.random() < fractions[open_at])
    copies = np.array(group["copies"]) + np.floor(fractions).astype(np.int32)
    left = np.array(fractions) % 1
    at = group.schema.get_field_index
    return group.set_column(at("copies"), "copies", pa.array(copies, pa.int32())).set_column(at("fraction"), "fraction", pa.array(left))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, row_key: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    Sizes count words; a null text has none, and documents without words are never
    taken. Documents without a source form one of their own. Reruns make the same
    choice; repeated rows are rounded one by one. An empty table gives an empty result.
    ``row_key`` names a column of distinct whole numbers, which then comes first in the result.
    """
    row, row_ddl = ([F.col(row_key).cast("long").alias("row")], "row long, ") if row_key else ([], "")
    sized = docs.select(*row, F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    sized = written(sized, "sizes")
    targets = source_targets(sized, weights, most_copies).withColumnRenamed("source", "of")
    due = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    parts = F.ceil(F.col("documents") / GROUP_DOCUMENTS)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        *(["row"] if row_key else []), "doc_id", "source", "size", "source_size", "target",
        parts.alias("parts"),
        F.pmod(F.xxhash64(*(["row"] if row_key else []), "doc_id", "size"), parts).alias("part"),
        F.floor(due).cast("int").alias("copies"),
        (due - F.floor(due)).alias("fraction"),
    )
    settled, most_parts = [], math.inf
    while most_parts > 1:
        rows = written(rows.groupBy("source", "part").applyInArrow(_settle, row_ddl + _ROW), "mixed")
        settled.append(rows.where("fraction = 0"))
        rows = rows.where("fraction > 0")
        most_parts = rows.agg(F.max("parts")).first()[0] or 0
        rows = rows.withColumns({"part": F.floor(F.col("part") / FAN_IN), "parts": F.ceil(F.col("parts") / FAN_IN)})
    mixed = settled[0]
    for later in settled[1:]:
        mixed = mixed.union(later)
    return mixed.select(*([F.col("row").alias(row_key)] if row_key else []), "doc_id", "source", "size", "source_size", "target", "copies")
