"""Exact duplicates by Grace hashing.

Records are split by a hash of their content until each part fits an open-addressing
table, which compares complete contents. Parts that are too large for memory go to
spill files of the task and are split again.

The work is done twice: first within each input partition, so that a text with many
copies leaves it once, then across partitions for the texts that are left. Documents
find their final group through the row that stood for them in the first pass, so no
task ever holds all copies of a text.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written

#: Bytes that a task's table takes before further contents go to spill files.
TABLE_BYTES = 64 << 20
#: What a group and a member take beside the content.
GROUP_BYTES, MEMBER_BYTES = 500, 150
#: Parts that an oversized part is split into.
FAN_OUT = 16


#: What decides which document of a group stays: the first in ascending order.
#: (characters, negated; whether the id is missing; id; row number)
Standing = tuple[int, bool, int, int]


class Record(NamedTuple):
    """A document, or one that stands for several equal ones since an earlier pass."""

    row: int
    doc_id: int | None
    rows: int
    best: Standing
    content: bytes


@dataclass
class Group:
    """Records of equal content."""

    content: bytes
    best: Standing
    rows: int = 0
    members: list[tuple[int, int | None]] = field(default_factory=list)

    def add(self, record: Record) -> None:
        self.rows += record.rows
        self.best = min(self.best, record.best)
        self.members.append((record.row, record.doc_id))


class ContentTable:
    """Open-addressing hash table from content to group, with linear probing."""

    def __init__(self):
        self.groups: list[Group] = []
        self._digests: list[int] = []
        self._slots = np.full(1024, -1, np.int64)

    def _slot(self, content: bytes | None, digest: int) -> int:
        """The slot that holds a content, or the free one where it belongs."""
        last = len(self._slots) - 1
        at = digest & last
        while (held := self._slots[at]) >= 0:
            if self._digests[held] == digest and self.groups[held].content == content:
                break
            at = (at + 1) & last
        return at

    def get(self, content: bytes, digest: int) -> Group | None:
        held = self._slots[self._slot(content, digest)]
        return self.groups[held] if held >= 0 else None

    def put(self, group: Group, digest: int) -> None:
        """Take in a group whose content the table doesn't hold."""
        if 2 * len(self.groups) >= len(self._slots):
            self._slots = np.full(4 * len(self._slots), -1, np.int64)
            for number, known in enumerate(self._digests):
                self._slots[self._slot(None, known)] = number
        self._slots[self._slot(group.content, digest)] = len(self.groups)
        self.groups.append(group)
        self._digests.append(digest)


def _spilled(file: BinaryIO) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield Record(*pickle.load(file))
        except EOFError:
            return


def equal_groups(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Group]:
    """Groups of records with equal content, with about ``table_bytes`` of them in memory.

    Once the table is full, records of other contents go to spill files by a hash that
    changes with the level, and each file is then treated in the same way.
    """
    table, held, spills = ContentTable(), 0, []
    try:
        for record in records:
            digest = xxhash.xxh3_64_intdigest(record.content, seed=level)
            group = table.get(record.content, digest)
            if group is None and held > table_bytes:
                spills = spills or [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
                pickle.dump(tuple(record), spills[(digest >> 32) % FAN_OUT], pickle.HIGHEST_PROTOCOL)
                continue
            if group is None:
                group = Group(record.content, record.best)
                table.put(group, digest)
                held += GROUP_BYTES + len(record.content)
            group.add(record)
            held += MEMBER_BYTES
        yield from table.groups
        del table
        for spill in spills:
            yield from equal_groups(_spilled(spill), table_bytes, level + 1)
    finally:
        for spill in spills:
            spill.close()


def _batches(rows: Iterable[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of rows that come with their size in bytes."""
    held, size = [], 0
    for row, row_bytes in rows:
        held.append(row)
        size += row_bytes
        if size > 8 << 20 or len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("row", "doc_id", "rows", "keep_chars", "keep_id", "keep_row", "content"))
        for row, doc_id, rows, chars, keep_id, keep_row, content in zip(*columns):
            yield Record(row, doc_id, rows, (-chars, keep_id is None, keep_id or 0, keep_row), content)


def _best(group: Group) -> dict:
    chars, no_id, keep_id, keep_row = group.best
    return {"rows": group.rows, "keep_chars": -chars, "keep_id": None if no_id else keep_id, "keep_row": keep_row}


BEST = [("rows", pa.int64()), ("keep_chars", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64())]
BEST_DDL = "rows long, keep_chars long, keep_id long, keep_row long"


def _join_within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document with the row that leads its group; leaders also carry the group and its content."""

    def rows() -> Iterator[tuple[dict, int]]:
        for group in equal_groups(_records(batches)):
            lead = group.members[0][0]
            for row, doc_id in group.members:
                found = {"row": row, "doc_id": doc_id, "lead": lead}
                yield (found | _best(group) | {"content": group.content}, len(group.content)) if row == lead else (found, 50)

    head = [("row", pa.int64()), ("doc_id", pa.int64()), ("lead", pa.int64())]
    yield from _batches(rows(), pa.schema([*head, *BEST, ("content", pa.binary())]))


def _join_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every leader the document that stays, the size of the whole group and the digest of its content."""

    def rows() -> Iterator[tuple[dict, int]]:
        for group in equal_groups(_records(batches)):
            digest = hashlib.sha256(group.content).hexdigest()
            for row, _ in group.members:
                yield {"lead": row, **_best(group), "content_sha256": digest}, 150

    yield from _batches(rows(), pa.schema([("lead", pa.int64()), *BEST, ("content_sha256", pa.string())]))


def find_duplicates(docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``content_sha256``.

    Texts are equal if they are identical without their blanks, tabs and line breaks
    (U+0009 to U+000D). Of equal texts the longest original stays, then the smallest
    ``doc_id`` (missing ids last), then any one of the repeated rows, so exactly one row
    of a group is ``kept``. A null text counts as empty; an empty table gives an empty result.
    ``row_key`` names a column of distinct whole numbers, which then comes first in the result.
    """
    text = F.coalesce("text", F.lit(""))
    numbered = docs.select((F.col(row_key) if row_key else F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    records = numbered.select(
        "row",
        "doc_id",
        F.lit(1).cast("long").alias("rows"),
        F.length("text").cast("long").alias("keep_chars"),
        F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary").alias("content"),
    )
    joined = written(
        records.mapInArrow(_join_within_partition, f"row long, doc_id long, lead long, {BEST_DDL}, content binary"), "equal-texts"
    )
    leaders = joined.where("content is not null").select("doc_id", F.col("lead").alias("row"), "rows", "keep_chars", "keep_id", "keep_row", "content")
    groups = leaders.repartition(F.xxhash64("content")).mapInArrow(_join_leaders, f"lead long, {BEST_DDL}, content_sha256 string")
    return joined.select("row", "doc_id", "lead").join(groups, "lead").select(
        *([F.col("row").alias(row_key)] if row_key else []),
        "doc_id",
        "keep_id",
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "content_sha256",
    )
