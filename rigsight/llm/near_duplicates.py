"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

1. Documents with the same set of shingles form one node.
2. Sets that agree in four minimum hashes of any of 55 bands land in one block of
   candidates. Two sets at the lowest similarity that links (0.75) miss each other with
   a probability below 1e-9, more similar ones less.
3. Each block is joined exactly by a signature tree.
4. A block that is too large for a task is dealt out in chunks. Each chunk is joined on
   its own, then one set of each chunk's largest group meets those of the other chunks.
   What still lies outside the largest component is compared with every chunk, so no
   pair in different components goes unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.components import connected_components
from rigsight.llm.signature_tree import SignatureTree
from rigsight.llm.storage import written
from rigsight.llm.texts import mix, shingles

#: Least similarity of linked documents in percent.
PERCENT = 75
BANDS, BAND_HASHES = 55, 4
#: Shingles that a task joins at once, about.
CHUNK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**31, BANDS * BAND_HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One hash for each band: its number and the smallest shingles in four random orders."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        least = np.minimum(least, (_FACTORS[:, None] * values[None, at : at + 1024]).min(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_HASHES).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a hash of the whole set (null if empty) and the band keys of each text, after its other columns."""
    for batch in batches:
        sizes, sets, keys = [], [], []
        for text in batch["text"].to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            sets.append(int(mix(np.bitwise_xor.reduce(mix(found)) + found.sum()[None]).view(np.int64)[0]) if len(found) else None)
            keys.append(band_keys(found) if len(found) else np.empty(0, np.int64))
        others = [name for name in batch.schema.names if name != "text"]
        columns = [*map(batch.column, others), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, [*others, "n_shingles", "node", "bands"])


def _join_chunk(group: pa.Table) -> pa.Table:
    """Links of the sets in a chunk, one from each set to the one that names its component."""
    texts = dict(zip(group["node"].to_pylist(), group["text"].to_pylist()))
    nodes = np.array(sorted(texts), np.int64)
    found = SignatureTree([shingles(texts[node]) for node in nodes.tolist()], PERCENT).components()
    return pa.table({"node": nodes, "other": nodes[found]})


def _links(chunks: DataFrame) -> DataFrame:
    return written(chunks.groupBy("block", "chunk").applyInArrow(_join_chunk, "node long, other long"), "links")


def _join_large_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the chunks of blocks that have several, beside those found within them."""
    # the largest component of each chunk sends one set
    placed = members.join(links, "node")
    sizes = placed.groupBy("block", "chunk", "other").agg(F.count("*").alias("sets"), F.min("node").alias("node"))
    largest = sizes.groupBy("block", "chunk").agg(F.max_by("node", F.struct("sets", "node")).alias("node"))
    sent = members.join(largest.select("node"), "node", "left_semi").withColumn("chunk", F.lit(0).cast("long"))
    links = links.union(_links(sent))
    # what is outside the largest component of its block meets every chunk
    placed = members.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("block", "root").agg(F.count("*").alias("sets"))
    main = sizes.groupBy("block").agg(F.max_by("root", F.struct("sets", "root")).alias("main"))
    rest = placed.join(main, "block").where("root <> main").drop("root", "main")
    piece = F.pmod(F.xxhash64("node", F.lit("piece")), F.col("chunks"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    meeting = rest.withColumn("piece", piece).withColumn("chunk", everywhere)
    pieces = meeting.select("block", "chunk", "piece").distinct()
    hosts = members.join(pieces, ["block", "chunk"])
    together = meeting.unionByName(hosts).withColumn("chunk", F.col("chunk") * F.col("chunks") + F.col("piece"))
    return links.union(_links(together))


def _keyed_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key")]


def link_documents(docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    A shingle is five words; words are runs without blank, tab or line break, with A-Z
    lower-cased. A text with fewer words is one shingle as a whole. A document without
    words, or a null text, has no shingle and is linked with nothing. Repeated rows are
    linked with each other. Documents without an id take part; a component of only such
    documents has no id. An empty table gives an empty result.

    ``row_key`` names a column of distinct whole numbers. It then comes first in the result,
    and ``kept`` last: true for one row of each component, the one with the smallest
    ``doc_id`` (missing ids last), then the smallest key.
    """
    keyed = docs.select(*_keyed_columns())
    rows, row_ddl = (keyed, "") if row_key is None else (docs.select(F.col(row_key).cast("long").alias("row"), *_keyed_columns()), "row long, ")
    sketches = written(rows.mapInArrow(_sketches, f"{row_ddl}doc_id long, key long, n_shingles long, node long, bands array<long>"), "sketches")

    # one document stands for each distinct set
    sets = sketches.where("node is not null").groupBy("node").agg(F.min(F.struct("key", "doc_id", "n_shingles")).alias("of"))
    sets = sets.select("node", "of.*")
    bands = sketches.select("node", F.explode("bands").alias("band"))
    stars = bands.groupBy("band").agg(F.min("node").alias("other"), F.max("node").alias("last")).where("other < last")
    blocks = connected_components(bands.join(stars, "band").select("node", "other")).withColumnRenamed("root", "block")

    block_sizes = sets.join(blocks, "node").groupBy("block").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).alias("chunks"))
    places = sets.join(blocks, "node").join(block_sizes, "block")
    places = places.select("key", F.col("doc_id").alias("of"), "node", "block", "chunks", F.pmod(F.xxhash64("node"), F.col("chunks")).alias("chunk"))
    members = keyed.join(places, "key").where(F.col("doc_id").eqNullSafe(F.col("of"))).select("node", "text", "block", "chunks", "chunk")
    members = written(members, "members")
    links = _links(members)
    large = members.where("chunks > 1")
    if not large.isEmpty():
        links = _join_large_blocks(large, links)
        links = connected_components(links).select("node", F.col("root").alias("other"))

    linked = sketches.drop("key", "bands").join(links.distinct(), "node", "left").withColumn("root", F.coalesce("other", "node"))
    first = [F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")] if row_key else []
    names = linked.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"), *first)
    found = linked.join(names, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    if row_key is None:
        return found.select("doc_id", "n_shingles", component)
    kept = F.col("root").isNull() | (F.col("row") == F.col("first.row"))
    return found.select(F.col("row").alias(row_key), "doc_id", "n_shingles", component, kept.alias("kept"))
