"""Byte-level BPE: encode texts to token ids and decode ids to text.

A text is split into pieces by the vocabulary's split pattern, and each piece is merged
by a priority queue of merge ranks over a doubly linked list of symbols. Pieces repeat
a lot, so each worker keeps the ids of words and pieces it has seen.

Ids travel as binary: little-endian unsigned 32-bit integers, the packed form that
training loaders map into memory.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into pieces before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words with the blank before them, and the white space between: no piece crosses their ends.
WORDS = re.compile(r" ?[^{0}]+|[{0}]+(?![^{0}])|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))

#: A worker keeps the ids of words and pieces up to this length, and of so many of each at most.
KEPT_CHARS = 64
KEPT = 300_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class KeptIds(dict):
    """Packed ids by text, filled on demand."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self._encode(text)
        if len(text) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[text] = packed
        return packed


class BytePairCoder:
    """Encoder and decoder for a tokenizer file (JSON) with a byte-level BPE model."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        self._byte_ids = [vocabulary[c] for c in byte_alphabet()]
        #: (left id, right id) -> (rank, id of the merged symbol)
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        texts = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in added}
        texts |= {i: token.encode() for token, i in added.items()}
        self._texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self._added = {token: struct.pack("<I", i) for token, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]
        pieces = regex.compile(SPLIT_PATTERN).findall
        self._of_piece = KeptIds(lambda piece: np.array(self.merge(piece.encode()), "<u4").tobytes())
        self._of_word = KeptIds(lambda word: b"".join(map(self._of_piece.__getitem__, pieces(word))))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: apply the merge of lowest rank, leftmost first, until none is left."""
        gone, end = -1, len(piece)
        ids = [self._byte_ids[b] for b in piece]
        ids.append(gone)  # stands before the first and after the last symbol
        after, before = list(range(1, end + 2)), list(range(-1, end))
        merges = self._merges.get
        # an entry is rank * end + place: entries of equal rank come out from left to right
        queue = [found[0] * end + at for at, pair in enumerate(zip(ids, ids[1:])) if (found := merges(pair))]
        heapq.heapify(queue)
        while queue:
            rank, at = divmod(heapq.heappop(queue), end)
            right = after[at]
            found = merges((ids[at], ids[right]))
            if found is None or found[0] != rank:
                continue  # one of the two symbols has been merged since
            merged = ids[at] = found[1]
            ids[right] = gone
            following, previous = after[right], before[at]
            after[at], before[following] = following, at
            if found := merges((merged, ids[following])):
                heapq.heappush(queue, found[0] * end + at)
            if found := merges((ids[previous], merged)):
                heapq.heappush(queue, found[0] * end + previous)
        return [i for i in ids if i != gone]

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; the texts of added tokens become their ids."""
        parts = []
        for part in self._split_added(text):
            if part in self._added:
                parts.append(self._added[part])
            else:
                parts.extend(map(self._of_word.__getitem__, WORDS.findall(part)))
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> BytePairCoder:
    return BytePairCoder(tokenizer_json)


class Tokenizer:
    """Column functions of one tokenizer file, which the driver reads and sends to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("struct<token_ids: binary, decoded_text: string>")
        def encode(texts: pa.Array) -> pa.Array:
            coder = _coder(spec.value)
            ids = [coder.encode(text.as_py() or "") for text in texts]
            decoded = pa.array(map(coder.decode, ids), pa.string())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded_text"])

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            coder = _coder(spec.value)
            return pa.array((coder.decode(packed.as_py() or b"") for packed in ids), pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """``token_ids`` (packed) and the ``decoded_text`` they give; a null text has no tokens.

        Both come from one call, so that no text is encoded twice.
        """
        return self._encode(text)

    def decode(self, token_ids: Column) -> Column:
        """Text of a column of packed token ids; null gives an empty text."""
        return self._decode(token_ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and the ``decoded_text`` of every document, and its ``text`` if asked.

    Each row stands alone: null and empty texts have no tokens, repeated rows repeat in
    the result, an empty table gives an empty result.
    """
    texts = ["text"] if with_text else []
    encoded = docs.select("doc_id", *texts, tokenizer.encode(F.col("text")).alias("found"))
    return encoded.select(
        "doc_id",
        *texts,
        (F.octet_length("found.token_ids") / 4).cast("long").alias("n_tokens"),
        "found.token_ids",
        "found.decoded_text",
    )
