"""Remove passages that stand in more than one place.

A passage is a window of consecutive words; it is repeated if the same words also start
anywhere else, in the same document or another. Every word inside a repeated window goes.

Seeds: winnowing picks short anchors from each text so that equal windows always share
one. Only texts with an anchor that occurs twice are looked at again. Extending: from
each such anchor all windows that contain it are compared, so a match grows to both
sides as far as it is long enough; overlapping windows make up the maximal repeats.

Texts are joined by a hash of their content. It only routes what is known about a text:
were two texts to share one, each would still be judged by its own windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written
from rigsight.llm.texts import run_hashes, word_hashes, words

#: Words in a window, the shortest passage that counts.
WINDOW_WORDS = 35
#: Words in an anchor.
ANCHOR_WORDS = 8


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    reach = 1
    runs = values
    while 2 * reach <= width:
        runs = extreme(runs[:-reach], runs[reach:])
        reach *= 2
    last = len(values) - width + 1
    return extreme(runs[:last], runs[width - reach : width - reach + last])


def winnow(anchors: np.ndarray, width: int) -> np.ndarray:
    """Whether each anchor is the smallest, or as small, in some run of ``width`` anchors that contains it."""
    smallest = sliding(np.minimum, anchors, width)
    edge = np.zeros(width - 1, anchors.dtype)
    return sliding(np.maximum, np.concatenate([edge, smallest, edge]), width) == anchors


def at_most_twice(hashes: np.ndarray) -> np.ndarray:
    """Each distinct hash, a second time if it occurs more than once."""
    distinct, counts = np.unique(hashes, return_counts=True)
    return np.concatenate([distinct, distinct[counts > 1]]).view(np.int64)


def _anchors(hashes: np.ndarray) -> np.ndarray:
    return run_hashes(hashes, ANCHOR_WORDS)


def text_seeds(text: str) -> np.ndarray:
    """The winnowed anchors of a text; none if it is shorter than a window."""
    found = words(text, fold_case=False)
    if len(found) < WINDOW_WORDS:
        return np.empty(0, np.int64)
    anchors = _anchors(word_hashes(found))
    return at_most_twice(anchors[winnow(anchors, WINDOW_WORDS - ANCHOR_WORDS + 1)])


def seeded_windows(text: str, seeds: np.ndarray) -> np.ndarray:
    """Hashes of the windows of a text that contain a seed."""
    hashes = word_hashes(words(text, fold_case=False))
    seeded = np.isin(_anchors(hashes), seeds.view(np.uint64))
    return run_hashes(hashes, WINDOW_WORDS)[sliding(np.maximum, seeded, WINDOW_WORDS - ANCHOR_WORDS + 1)]


def without_windows(text: str, repeated: np.ndarray | None) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those that no repeated window covers."""
    found = words(text, fold_case=False)
    if repeated is None or len(found) < WINDOW_WORDS:
        return len(found), found
    starts = np.flatnonzero(np.isin(run_hashes(word_hashes(found), WINDOW_WORDS), repeated.view(np.uint64)))
    edges = np.zeros(len(found) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return len(found), [found[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_seeds(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, pa.list_(pa.int64()))], ["key", "hashes"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[int, np.ndarray]] = []
        before, copies = None, 0
        for key, text, seeds in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), batch["seeds"]):
            # copies of a text follow each other; a second one makes all its windows repeated, further ones add nothing
            copies = copies + 1 if text == before else 0
            before = text
            if copies == 0:
                rows.append((key, at_most_twice(seeded_windows(text, np.asarray(seeds.values)))))
            elif copies == 1:
                rows.append(rows[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([key for key, _ in rows], pa.int64()), pa.array([found for _, found in rows], pa.list_(pa.int64()))], ["key", "hashes"]
        )


def repeated_hashes(found: DataFrame, name: str) -> DataFrame:
    """``key`` and the set of its ``hashes`` that occur twice in the table; keys without any are left out."""
    single = found.select("key", F.explode("hashes").alias("hash"))
    twice = single.groupBy("hash").count().where("count > 1").select("hash")
    return single.join(twice, "hash", "left_semi").groupBy("key").agg(F.collect_set("hash").alias(name))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept_text`` (words joined by blanks) of every document.

    Words are runs without blank, tab or line break (U+0009 to U+000D), compared as they
    are. A null text has none. Repeated rows are copies of each other, so they lose all
    words if they are as long as a window. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    pairs = "key long, hashes array<long>"
    seeds = repeated_hashes(written(keyed.select("key", "text").mapInArrow(_seed_rows, pairs), "seeds"), "seeds")
    windows = written(keyed.select("key", "text").join(seeds, "key").mapInArrow(_window_rows, pairs), "windows")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                without_windows(text, np.asarray(repeated.values) if repeated.is_valid else None)
                for text, repeated in zip(batch["text"].to_pylist(), batch["repeated"])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([count for count, _ in rows], pa.int64()),
                    pa.array([count - len(kept) for count, kept in rows], pa.int64()),
                    pa.array([b" ".join(kept).decode() for _, kept in rows], pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    judged = keyed.join(repeated_hashes(windows, "repeated"), "key", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return judged.select("doc_id", "text", "repeated").mapInArrow(removed, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
