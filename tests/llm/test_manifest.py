"""The manifest against a plain recursive tree built with hashlib."""

import hashlib
import os
import zlib
from itertools import groupby

import pytest

from rigsight.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc, text):
    fields = (doc.doc_id, doc.source, doc.lang, doc.n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(nodes):
    """The root over nodes, and for each the runs that it and its ancestors stand in, with their slots."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, place in zip(paths, at):
            path.append((runs[place // 8], place % 8))
        nodes, at = [digest(*run) for run in runs], [place // 8 for place in at]
    return nodes[0], paths


def expected(docs):
    """Per document: leaf, subroot, root, proof and folded root."""
    docs = sorted(docs, key=lambda d: (d.lang is not None, (d.lang or "").encode(), d.doc_id is not None, d.doc_id or 0, leaf_of(d, d.text)))
    parts = [list(part) for _, part in groupby(docs, key=lambda d: d.lang)]
    trees = [tree([leaf_of(d, d.text) for d in part]) for part in parts]
    root, root_paths = tree([subroot for subroot, _ in trees])
    for part, (subroot, paths), root_path in zip(parts, trees, root_paths):
        for doc, path in zip(part, paths):
            text = doc.text
            if text is not None and zlib.crc32(str(doc.doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded, siblings = leaf_of(doc, text), []
            for run, slot in path + root_path:
                siblings += run[:slot] + run[slot + 1 :]
                folded = digest(*run[:slot], folded, *run[slot + 1 :])
            yield doc.doc_id, leaf_of(doc, doc.text), subroot, root, digest(*siblings), folded, folded == root


def test_documents_of_a_folder(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet")).collect()
    found = queries.dataset_manifest(spark, small_tables).collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs))
    assert {row.verified for row in found} == {True, False}


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_trees_of_several_rounds(spark, levels):
    langs = [None, "", "de", "ä", "z"] + ["en"] * 25
    rows = [(i, langs[i % 30], "s" if i % 7 else None, i, None if i % 11 == 0 else f"Text {i}", i) for i in range(700)]
    rows += [(3, "en", "s", 3, "Again", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string, place int")
    leaf, changed = queries.document_leaves()
    found = manifest.build(docs, "lang", "doc_id", leaf, changed, levels).collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs.collect()))


def test_small_tables(spark):
    docs = spark.createDataFrame([(None, "en", "a")], "doc_id long, lang string, text string")
    leaf = manifest.leaf_digest(*map(docs.__getitem__, ("doc_id", "text")))
    only = manifest.build(docs, "lang", "doc_id", leaf).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == digest("-", "1:a")
    assert only.proof_sha256 == digest() and only.verified
    assert manifest.build(docs.limit(0), "lang", "doc_id", leaf).count() == 0
