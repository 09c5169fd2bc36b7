"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from rigsight.llm import repeated_passages

WINDOW = repeated_passages.WINDOW_WORDS


def brute_force(texts):
    """Mark the words of every window that occurs twice among all windows."""
    split = [(text or "").encode().split() for text in texts]
    counts = Counter(tuple(words[at : at + WINDOW]) for words in split for at in range(len(words) - WINDOW + 1))
    out = []
    for words in split:
        covered = set()
        for at in range(len(words) - WINDOW + 1):
            if counts[tuple(words[at : at + WINDOW])] > 1:
                covered.update(range(at, at + WINDOW))
        out.append((len(words), len(covered), b" ".join(w for at, w in enumerate(words) if at not in covered).decode()))
    return out


def check(spark, texts, parts=3):
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], "doc_id long, text string, key int").repartition(parts)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated(docs).collect()}
    assert [found[n] for n in range(len(texts))] == brute_force(texts)


def test_shared_passages_of_all_lengths(spark):
    chosen = random.Random(5)
    word = lambda: f"w{chosen.randrange(10**6)}"
    passages = [[word() for _ in range(length)] for length in (33, 34, 35, 36, 50, 120)]
    texts = []
    for _ in range(60):
        parts = [[word() for _ in range(chosen.randrange(60))]]
        for passage in chosen.choices(passages, k=chosen.randrange(4)):
            parts += [passage, [word() for _ in range(chosen.randrange(40))]]
        texts.append(" \n".join(w for part in parts for w in part))
    check(spark, texts + texts[:5])


def test_repeats_inside_one_text_and_few_distinct_words(spark):
    chosen = random.Random(6)
    few = [" ".join(chosen.choices("abc", k=chosen.randrange(30, 90))) for _ in range(40)]
    check(spark, [*few, "x " * 34, "y " * 35, "z " * 36, " ".join(map(str, range(40))) * 1, " ".join(map(str, [*range(40), *range(40)]))])


def test_nulls_short_texts_and_repeated_rows(spark):
    long_text = " ".join(map(str, range(100)))
    check(spark, [None, "", " ", "a b", "a b", long_text, long_text, long_text, long_text + " x y"])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated(empty).count() == 0
    same_id = spark.createDataFrame([(None, long_text), (None, long_text), (1, "a"), (1, "b")], "doc_id long, text string")
    found = repeated_passages.remove_repeated(same_id).collect()
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in found) == [(1, 0, "a"), (1, 0, "b"), (100, 100, ""), (100, 100, "")]


@pytest.mark.parametrize("width", [1, 2, 3, 7, 28])
def test_every_run_holds_a_winnowed_anchor(width):
    values = np.random.default_rng(width).integers(0, 50, 300).astype(np.uint64)
    marked = repeated_passages.winnow(values, width)
    for at in range(len(values) - width + 1):
        run = values[at : at + width]
        assert marked[at : at + width][run == run.min()].all()
    assert width < 3 or marked.mean() < 1
