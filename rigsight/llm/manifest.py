"""A Merkle manifest of a table: one digest that proves every row, and a short proof for each.

Each row is a leaf. The leaves of a part (such as a language) form a tree of their own, and
the roots of the parts form the last one. Every parent is the digest of up to ``RUN``
consecutive children and keeps the state of its hash before each of them, so a changed row
is folded up to a new root by resuming that state with the new digest and what stands to
the right of it; nothing to the left is hashed again.

Several levels at a time are built together, from a group of neighbours that is never larger
than ``RUN ** LEVELS``, however large a part is. So a billion rows take three rounds, and only the first handles all rows
as nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from rigsight.llm import sha_states
from rigsight.llm.storage import written

#: Children of a parent, and levels built together.
RUN, LEVELS = 8, 4

#: What a node needs to know of its parent: its own place, the run it is part of, and the
#: parent's hash before that place. A level without a parent has no run.
_PARENT = np.dtype([("slot", "u1"), ("count", "u1"), ("before", "<u4", 8), ("run", "<u4", (RUN, 8))])


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each with its length in bytes before it; ``-`` stands for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _words(digests: pa.Array) -> np.ndarray:
    """Digests of a column as eight words a row."""
    return np.frombuffer(b"".join(digests.to_pylist()), ">u4").reshape(-1, 8).astype(np.uint32)


def _bytes(words: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in words.astype(">u4")], pa.binary())


def climb(nodes: np.ndarray, levels: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The node above neighbouring nodes, at most ``levels`` up, and each node's parents on the way.

    ``size`` is the number of nodes in the whole tree; at the root there is nothing to climb.
    """
    parents = np.zeros((len(nodes), levels), _PARENT)
    place = np.arange(len(nodes))
    for level in range(levels):
        if size == 1:
            break
        size = -(-size // RUN)
        counts = np.minimum(RUN, len(nodes) - np.arange(0, len(nodes), RUN))
        runs = np.zeros((len(counts) * RUN, 8), np.uint32)
        runs[: len(nodes)] = nodes
        runs = runs.reshape(-1, RUN, 8)
        before, state = np.zeros_like(runs), sha_states.started(len(runs))
        for slot in range(RUN):
            before[:, slot] = state
            there = counts > slot
            state[there] = sha_states.fed(state[there], runs[there, slot])
        above, slot = np.divmod(place, RUN)
        found = parents[:, level]
        found["slot"], found["count"], found["before"], found["run"] = slot, counts[above], before[above, slot], runs[above]
        nodes, place = sha_states.finished(state, counts), above
    return nodes[0], parents


def fold(digests: np.ndarray, proofs: np.ndarray, proven: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry digests up past their parents.

    Also feeds the siblings on the way to the hashes ``proofs``, which have taken ``proven`` digests.
    """
    digests, proofs, proven = digests.copy(), proofs.copy(), proven.copy()
    for level in range(parents.shape[1]):
        rows = np.flatnonzero(parents[:, level]["count"])
        found = parents[rows, level]
        slot, count = found["slot"].astype(int), found["count"].astype(int)
        state = sha_states.fed(found["before"], digests[rows])
        for right in range(1, RUN):
            there = np.flatnonzero(slot + right < count)
            state[there] = sha_states.fed(state[there], found["run"][there, slot[there] + right])
        digests[rows] = sha_states.finished(state, count)
        for sibling in range(RUN):
            there = np.flatnonzero((slot != sibling) & (sibling < count))
            proofs[rows[there]] = sha_states.fed(proofs[rows[there]], found["run"][there, sibling])
        proven[rows] += count - 1
    return digests, proofs, proven


def _with_parents(nodes: pa.Table, levels: int) -> pa.Table:
    """A block of neighbours with their parents, and the node above them all in place of their own."""
    nodes = nodes.sort_by("place")
    size, block = nodes["size"][0].as_py(), RUN**levels
    top, parents = climb(_words(nodes["node"]), levels, size)
    return (
        nodes.drop_columns(["node", "place", "size"])
        .append_column("node", _bytes(np.tile(top, (len(nodes), 1))))
        .append_column("place", pa.array(np.full(len(nodes), nodes["place"][0].as_py() // block)))
        .append_column("size", pa.array(np.full(len(nodes), -(-size // block))))
        .append_column("parents", pa.array([row.tobytes() for row in parents], pa.binary()))
    )


@F.arrow_udf(StructType().add("folded", BinaryType()).add("proof", BinaryType()).add("proven", LongType()))
def _folded(digests: pa.Array, proofs: pa.Array, proven: pa.Array, parents: pa.Array) -> pa.Array:
    levels = np.frombuffer(b"".join(parents.to_pylist()), _PARENT).reshape(len(parents), -1)
    folded, states, counts = fold(_words(digests), _words(proofs), proven.to_numpy(), levels)
    return pa.StructArray.from_arrays([_bytes(folded), _bytes(states), pa.array(counts)], ["folded", "proof", "proven"])


@F.arrow_udf(BinaryType())
def _ended(states: pa.Array, counts: pa.Array) -> pa.Array:
    return _bytes(sha_states.finished(_words(states), counts.to_numpy()))


def _built(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes of a round with their parents; ``node``, ``place`` and ``size`` become those of the next round."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("node", "place", "size")]
    schema = ", ".join([*kept, "node binary", "place long", "size long", "parents binary"])

    def with_parents(block: pa.Table) -> pa.Table:
        return _with_parents(block, levels)

    return nodes.groupBy("part", F.expr(f"place DIV {RUN**levels}")).applyInArrow(with_parents, schema)


def _fold_rows(rows: DataFrame) -> DataFrame:
    found = rows.withColumn("found", _folded("folded", "proof", "proven", "parents")).drop("folded", "proof", "proven", "parents")
    return found.select("*", "found.*").drop("found")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their ``place`` within their ``part`` and the part's ``size``; no part passes through one task."""
    ordered = nodes.repartitionByRange("part", order[0]).sortWithinPartitions("part", *order)
    ordered = written(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # such a number holds the number of its task above the lowest 33 bits
    tasks = ordered.groupBy("part", F.shiftright("_at", 33).alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # one row for each task and part
    in_part = Window.partitionBy("part")
    earlier = in_part.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "size": F.sum("_rows").over(in_part)})
    placed = ordered.withColumn("_task", F.shiftright("_at", 33)).join(tasks, ["part", "_task"])
    return placed.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_task", "_at", "_first", "_rows", "_before")


def _up_to_roots(rows: DataFrame, levels: int) -> DataFrame:
    """Carry rows that stand at nodes of their part's tree up to its root."""
    while (rows.agg(F.max("size").alias("size")).first().size or 0) > 1:
        nodes = rows.select("part", "place", "size", "node").groupBy("part", "place").agg(F.first("size").alias("size"), F.first("node").alias("node"))
        above = _built(nodes.withColumn("child", F.col("place")), levels)
        below = rows.drop("node", "size").withColumnRenamed("place", "child")
        rows = written(_fold_rows(below.join(above, ["part", "child"])).drop("child"), "folded")
    return rows


def build(rows: DataFrame, part: str, order: str, leaf: Column, changed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row for each of ``rows``: ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    The rows of each value of ``part`` ascend by ``order`` (null first, equal ones by leaf) and
    form a tree with the root ``subroot``; the parts ascend by value (null first), and their
    roots form the tree of ``root``. ``proof_sha256`` is the digest of all siblings from the leaf
    upwards. ``changed`` is what the leaves have become since (as they were, by default): folded
    up, it gives ``folded_root``, which is ``verified`` if it equals ``root``. All digests are
    lower-case hex. Repeated rows are leaves of their own; no rows give no rows. ``levels`` is
    how many are built together and makes no difference to the result.
    """
    # sorts like the values, but is never null
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("part"), F.col(order).alias("_order"), leaf.alias("leaf"), (leaf if changed is None else changed).alias("folded"))
    leaves = written(leaves.withColumns({"leaf": F.unhex("leaf"), "folded": F.unhex("folded")}), "leaves")
    empty = F.lit(sha_states.START.astype(">u4").tobytes())
    placed = _placed(leaves, "_order", "leaf").withColumns({"node": F.col("leaf"), "proof": empty, "proven": F.lit(0).cast("long")})
    found = _up_to_roots(written(_fold_rows(_built(placed, levels)), "folded"), levels)
    parts = _placed(found.groupBy("part").agg(F.first("node").alias("node")).select(F.lit("").alias("part"), F.col("part").alias("name"), "node"), "name")
    found = found.withColumnsRenamed({"node": "subroot", "part": "name"}).drop("place", "size").join(parts, "name")
    found = _up_to_roots(found, levels)
    hexed = {column: F.lower(F.hex(column)) for column in ("leaf", "subroot", "node", "folded")}
    return found.select(
        F.col("_order").alias(order),
        hexed["leaf"].alias("leaf"),
        hexed["subroot"].alias("subroot"),
        hexed["node"].alias("root"),
        F.lower(F.hex(_ended("proof", "proven"))).alias("proof_sha256"),
        hexed["folded"].alias("folded_root"),
        (F.col("folded") == F.col("node")).alias("verified"),
    )
