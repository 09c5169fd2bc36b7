"""Sketches against exact shingle sets, and documents beside their neighbours."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.llm import fingerprints
from rigsight.llm.texts import run_hashes, shingles


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("text", ["", None, " \n", "one", "One two", "a b c d e", "a b c d e f", "a b c d e " * 9, "É é É é É é x"])
def test_shingles_count_like_sets(text):
    assert len(shingles(text)) == len(shingle_set(text))


def test_runs_hash_alike_wherever_they_stand():
    values = np.random.default_rng(1).integers(0, 2**63, 200).astype(np.uint64)
    for length in (1, 2, 3, 5, 8, 20, 35):
        runs = run_hashes(values, length)
        assert len(runs) == 201 - length and len(np.unique(runs)) == len(runs)
        assert (run_hashes(values[17 : 17 + length], length) == runs[17]).all()
    assert len(run_hashes(values[:3], 5)) == 0


def test_estimates_and_merging():
    words = [f"w{n}" for n in range(6000)]
    left, right, small = " ".join(words[:4000]), " ".join(words[1000:]), " ".join(words[2000:2500])
    a, b, c = map(fingerprints.sketch, (left, right, small))
    exact = len(shingle_set(left) & shingle_set(right)) / len(shingle_set(left) | shingle_set(right))
    assert fingerprints.resemblance(a, b) == pytest.approx(exact, abs=0.15)
    assert fingerprints.containment(c, a) == pytest.approx(1, abs=0.35)
    assert fingerprints.distinct_shingles(a) == pytest.approx(3996, rel=0.3)
    whole = fingerprints.sketch(" ".join(words[:4004]))
    assert (fingerprints.merge(fingerprints.sketch(" ".join(words[:2004])), fingerprints.sketch(" ".join(words[2000:4004]))) == whole).all()
    assert (fingerprints.read_back(fingerprints.written_out(a)) == a).all()
    assert fingerprints.resemblance(fingerprints.sketch(""), fingerprints.sketch(None)) == 1
    assert fingerprints.resemblance(fingerprints.sketch(""), a) == 0


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_each_document_sees_the_next(spark, count):
    rows = [((n * 37) % 1009, None if n % 50 == 3 else f"text {n} é") for n in range(count)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, part int").repartition(3)
    ordered = sorted(rows)
    following = {i: (ordered[(at + 1) % len(rows)][1] or "") for at, (i, _) in enumerate(ordered)}
    found = fingerprints.with_next_text(docs).collect()
    assert {r.doc_id: r.next_text for r in found} == following and len(found) == count


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "z"), (None, "y"), (2, "b")]
    found = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.next_text) for r in found) == [("a", "a"), ("a", "b"), ("b", "y"), ("y", "z"), ("z", "a")]


def test_edited_text_and_comparison(spark):
    rows = spark.createDataFrame([("abcde", "XYZ"), ("abcdefgh", "X"), ("", "X"), ("é", "X")], "a string, b string")
    changed = rows.withColumn("c", fingerprints.edited(F.col("a"), F.col("b")))
    assert [r.c for r in changed.collect()] == ["abcXY", "abcdX", "", "é"]
    found = changed.select(fingerprints.compared("a", "c", "b").alias("found")).select("found.*").collect()
    assert [(r.near_edited, r.near_next) for r in found] == [(0, 0), (0, 0), (1, 0), (1, 0)]
