"""Statistics and rules against plain Python, and accuracy on held-out texts. All texts are made up."""

import math
import os
import random
import re
import unicodedata

import pytest

from rigsight.llm import quality, queries


def statistics(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if line.strip(" ")]
    kinds = [unicodedata.category(c) for c in text]
    letters, digits = sum(k[0] == "L" for k in kinds), sum(k[0] == "N" for k in kinds)
    marks, blanks = sum(c in ".,;:!?'\"()-" for c in text), sum(c in " \t\n\x0b\x0c\r" for c in text)

    def share(part, whole):
        return part / whole if whole else 0.0

    return {
        "words": len(words),
        "letters_per_word": share(letters, len(words)),
        "words_per_line": share(len(words), len(lines)),
        "capitals": share(kinds.count("Lu"), letters),
        "digits": share(digits, len(text)),
        "marks": share(marks, len(text)),
        "exclamations": share(text.count("!"), len(words)),
        "symbols": share(len(text) - letters - digits - marks - blanks, len(text)),
        "different_words": share(len(set(words)), len(words)),
        "different_lines": share(len(set(lines)), len(lines)),
    }


def test_statistics_and_rules(spark):
    texts = [None, "", " \n ", "One two two.\nOne two two.\n\n(3) ÄÖ-ß!", "$$$ @@ |x| ²", "word " * 20_000, "漢字\tかな\r\n'\"😀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rule = quality.Rule(frozenset({("words", True, 2.0), ("symbols", False, 0.1), ("words", False, 10.0)}))
    ensemble = quality.RuleEnsemble(-1.0, {rule: 3.0})
    found = quality._with_statistics(docs).withColumn("score", ensemble.score()).collect()
    for row in found:
        want = statistics(texts[row.doc_id])
        assert row.stats.asDict() == pytest.approx(want)
        odds = 2.0 if 2 < want["words"] <= 10 and want["symbols"] <= 0.1 else -1.0
        assert row.score == pytest.approx(1 / (1 + math.exp(-odds)))
    assert str(rule) == "symbols <= 0.1 and words <= 10 and words > 2"


def test_held_out_documents(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    found = queries.document_quality(spark, tables)
    assert found.count() == spark.read.parquet(os.path.join(tables, "documents.parquet")).count()
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    held_out = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([row.score for row in held_out if row.quality == label] for label in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.97 * len(good) * len(bad)
    assert sum(row.predicted == row.quality for row in held_out) >= 0.95 * len(held_out)


def test_odd_labels(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(["oak", "ash", "elm"] if i % 2 else ["$$", "%%", "!!"], k=30)), "clash") for i in range(80)]
    docs = spark.createDataFrame(rows + [(None, None, None), (7, "", None)], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(60)], "doc_id long, quality int")
    scored = quality.score(docs.drop("stats"), quality.train(docs, labels)).collect()
    assert len(scored) == 82
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored if (row.doc_id or 0) >= 60)
    assert all(0 <= row.score <= 1 for row in scored)
    ones = quality.train(docs, labels.where("quality = 1"))
    assert not ones.weights and quality.score(docs, ones).first().score > 0.9
    none = quality.train(docs.limit(0), labels)
    assert quality.score(docs, none).first().score == 0.5 and quality.score(docs.limit(0), none).count() == 0
