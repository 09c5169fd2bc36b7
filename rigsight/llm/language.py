"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram is the product of its
letters' vectors, each rotated by its place in the n-gram; a text is the sum of its
n-grams, a language the sum of its texts. The language whose vector has the largest
cosine with that of a text is the prediction.

Sums are linear, so n-grams are counted first and each distinct one is bound only once.
The vectors of different n-grams are nearly orthogonal: the length of a text's vector is
that of its counts times the root of the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unrelated texts have a cosine of 0 with a standard deviation of one over the root of this number.
DIMENSIONS = 4096
#: Letters whose code points differ by a multiple of this number share a vector; 0 stands for all else.
LETTERS = 163
#: Texts are turned into vectors together, up to about so many characters.
BLOCK_CHARS = 1_000_000
#: A worker keeps about so many scores of n-grams.
KEPT_SCORES = 20_000_000
#: About so many documents of each language are learned from.
DOCUMENTS_PER_LANGUAGE = 5_000
#: Tasks that share the documents to learn from, whose number is bounded.
LEARNING_TASKS = 32
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_of() -> np.ndarray:
    """Letter number (1 to LETTERS) of each code point regardless of case; 0 if it isn't a letter."""
    return np.array([1 + ord(c.lower()[0]) % LETTERS if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint8)


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """The random vectors, rotated by 2, 1 and 0 places: [place, letter, dimension]."""
    vectors = np.random.default_rng(20).choice(np.array([-1, 1], np.float32), (LETTERS + 1, DIMENSIONS))
    return np.stack([np.roll(vectors, places, axis=1) for places in (2, 1, 0)])


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams around the letters of some texts, and how often each text has them [text, n-gram]."""
    base = LETTERS + 1
    rows, grams = [], []
    for row, text in enumerate(texts):
        letters = _letter_of()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        padded = np.zeros(len(letters) + 2, np.int32)
        padded[1:-1] = letters
        gram = (padded[:-2] * base + padded[1:-1]) * base + padded[2:]
        gram = gram[padded[1:-1] > 0]  # n-grams around a letter
        grams.append(gram)
        rows.append(np.full(len(gram), row, np.int32))
    gram, row = np.concatenate(grams), np.concatenate(rows)
    seen = np.zeros(base**3, bool)
    seen[gram] = True
    distinct = np.flatnonzero(seen)
    place = np.empty(base**3, np.int32)
    place[distinct] = np.arange(len(distinct))
    counts = np.bincount(row * len(distinct) + place[gram], minlength=len(texts) * len(distinct))
    return distinct, counts.reshape(len(texts), -1).astype(np.float32)


def gram_vectors(grams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of n-grams, a slice of them at a time."""
    base = LETTERS + 1
    first, second, third = _letter_vectors()
    for at in range(0, len(grams), 1024):
        part = slice(at, at + 1024)
        bound = first[grams[part] // base**2]
        bound *= second[grams[part] // base % base]
        bound *= third[grams[part] % base]
        yield part, bound


def summed_vectors(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of n-gram vectors for each row of weights [row, n-gram]."""
    total = np.zeros((len(weights), DIMENSIONS), np.float32)
    for part, bound in gram_vectors(grams):
        total += weights[:, part] @ bound
    return total


def text_vectors(texts: list[str]) -> np.ndarray:
    """The vector of each text; all zero for a text without a letter."""
    return summed_vectors(*gram_counts(texts))


class GramScores:
    """What each n-gram adds to the likeness of a text to each prototype, kept once it is known."""

    def __init__(self, prototypes: np.ndarray):
        self._prototypes = prototypes
        self._forget()

    def _forget(self) -> None:
        self._place = np.full((LETTERS + 1) ** 3, -1, np.int32)
        self._known = np.empty((0, len(self._prototypes)), np.float32)

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Products with the prototypes [n-gram, language]."""
        if self._known.size > KEPT_SCORES:
            self._forget()
        new = grams[self._place[grams] < 0]
        if len(new):
            self._place[new] = np.arange(len(self._known), len(self._known) + len(new))
            self._known = np.concatenate([self._known, *(bound @ self._prototypes.T for _, bound in gram_vectors(new))])
        return self._known[self._place[grams]]


@lru_cache(maxsize=1)
def _gram_scores(prototypes: bytes) -> GramScores:
    return GramScores(np.frombuffer(prototypes, np.float32).reshape(-1, DIMENSIONS))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about BLOCK_CHARS characters and at most 100 texts."""
    block, chars = [], 0
    for text in texts:
        if block and (chars + len(text) > BLOCK_CHARS or len(block) == 100):
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths, lengths, 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per learned language."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Language and cosine (0 to 1) of each text."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        scores = _gram_scores(self.prototypes.tobytes())
        for block in _blocks(texts):
            grams, counts = gram_counts(block)
            cosines = _unit(counts) @ scores.of(grams) / np.sqrt(DIMENSIONS)
            for lettered, cosine in zip(counts.any(axis=1), cosines):
                best = int(cosine.argmax())
                yield (self.languages[best], float(min(max(cosine[best], 0), 1))) if lettered else (UNDETERMINED, 0.0)


def choose_examples(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang`` and ``text`` of about ``per_language`` documents of each language, or of all if there are fewer.

    They are chosen by a hash of ``doc_id``, or of the row's place if it is null. Rows without
    text or language are left out.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id())
    known = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.pmod(F.xxhash64(place), F.lit(1_000_000)).alias("pick")
    )
    # one short row for each language, of which the driver holds a whole vector later on
    share = F.broadcast(known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share")))
    return known.join(share, "lang").where(F.col("pick") < F.col("share") * 1_000_000).select("lang", "text")


def learn(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageProfiles:
    """Profiles from documents with a known ``lang``: about ``per_language`` of each, see ``choose_examples``."""
    # only the chosen texts are dealt out, over tasks whose number doesn't grow with the corpus
    chosen = choose_examples(labelled, per_language).repartition(LEARNING_TASKS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            at = 0
            for block in _blocks(texts):
                grams, counts = gram_counts(block)
                # a text counts by its direction, so that long ones don't outweigh the rest
                directions, of = _unit(counts), languages[at : at + len(block)]
                at += len(block)
                names = sorted(set(of))
                weights = np.stack([directions[of == name].sum(axis=0) for name in names])
                for name, vector in zip(names, summed_vectors(grams, weights)):
                    totals[name] = totals.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(totals), pa.string()), "total": pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))}
        )

    # one row for each task and language, of a sample whose size is bounded
    totals: dict[str, np.ndarray] = {}
    for row in sorted(chosen.mapInArrow(sums, "lang string, total array<double>").collect()):
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    prototypes = _unit(np.array([totals[language] for language in totals])) if totals else np.zeros((0, DIMENSIONS))
    return LanguageProfiles(list(totals), prototypes.astype(np.float32))


def prediction(text: Column, profiles: LanguageProfiles) -> Column:
    """Language and score (0 to 1) of a text column, as a struct of ``lang`` and ``score``.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = profiles.predict([text or "" for text in texts.to_pylist()])
        return pa.array([{"lang": lang, "score": score} for lang, score in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predicted(text)


def identify(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    Each row stands alone: repeated rows repeat, an empty table gives an empty result.
    """
    predicted = docs.select("doc_id", prediction(F.col("text"), profiles).alias("p"))
    return predicted.select("doc_id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
