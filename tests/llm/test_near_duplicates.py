"""Near-duplicate components against a comparison of all pairs."""

import random

import numpy as np
import pytest

from rigsight.llm import near_duplicates
from rigsight.llm.components import connected_components
from rigsight.llm.signature_tree import SignatureTree, linked


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows):
    """Component of each row by comparing everything with everything."""
    sets = [shingle_set(text) for _, text in rows]
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    ids = [min((rows[b][0] for b in range(len(rows)) if component[b] == component[a] and rows[b][0] is not None), default=None) for a in range(len(rows))]
    return sorted(((i, len(found), c) for (i, _), found, c in zip(rows, sets, ids)), key=str)


def edited_copies(chosen, bases=12, copies=6, longest=120):
    """Texts of random words and copies of them with a few words changed, some close to the threshold."""
    rows = []
    for _ in range(bases):
        base = [f"w{chosen.randrange(3000)}" for _ in range(chosen.randrange(1, longest))]
        rows.append(" ".join(base))
        for _ in range(copies):
            copy = list(base)
            for _ in range(chosen.randrange(1 + len(base) // 18)):
                copy[chosen.randrange(len(copy))] = f"w{chosen.randrange(3000)}"
            rows.append(" ".join(copy).upper() if chosen.random() < 0.2 else "\n".join(copy))
    chosen.shuffle(rows)
    return list(enumerate(rows))


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string").repartition(3)
    found = near_duplicates.link_documents(docs).collect()
    assert sorted((tuple(row) for row in found), key=str) == all_pairs(rows)


def test_edited_copies(spark):
    check(spark, edited_copies(random.Random(1)))


def test_nulls_short_texts_repeated_rows_and_missing_ids(spark):
    check(spark, [(5, None), (6, ""), (7, "a"), (8, "A "), (9, "a b"), (9, "a b"), (None, "a b"), (None, "c"), (None, "c"), (3, " \n"), (3, "é é é é é é")])
    assert near_duplicates.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_larger_than_a_task(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", 500)
    chosen = random.Random(3)
    rows = edited_copies(chosen, bases=2, copies=50, longest=100)
    check(spark, rows)


@pytest.mark.parametrize("seed", range(4))
def test_tree_equals_all_pairs(seed):
    random_ = np.random.default_rng(seed)
    base = random_.integers(0, 2**63, (40, 200)).astype(np.uint64)
    sets = []
    for _ in range(400):
        kept = base[random_.integers(40)][random_.random(200) < random_.uniform(0.75, 1)]
        sets.append(np.unique(np.concatenate([kept, random_.integers(0, 2**63, random_.integers(20)).astype(np.uint64)])))
    expected = list(range(400))
    for a in range(400):
        for b in range(a):
            if expected[a] != expected[b] and linked(sets[a], sets[b], 75):
                old, new = expected[a], expected[b]
                expected = [new if c == old else c for c in expected]
    found = SignatureTree(sets, 75).components()
    assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))


def test_components_of_long_paths_and_stars(spark):
    chosen = random.Random(4)
    names = chosen.sample(range(10**6), 400)
    edges = [(names[n], names[n + 1]) for n in range(149)] + [(names[200], names[n]) for n in range(201, 400)] + [(names[150], names[150])]
    chosen.shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert found == {n: min(names[:150]) for n in names[:150]} | {n: min(names[200:]) for n in names[200:]}
