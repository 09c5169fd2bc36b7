"""Exact duplicates against a dictionary of contents."""

import hashlib
import random
import re
import tracemalloc

from rigsight.llm import exact_dedup


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text in rows:
        content = re.sub("[ \t-\r]", "", text or "")
        keep = min(groups[content])
        out.append((doc_id, keep[2], len(groups[content]), hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, parts=3):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, content string").repartition(parts)
    found = exact_dedup.find_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.content_sha256) for r in found), key=str) == expected(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.content_sha256 for r in found}) and all(r.doc_id == r.keep_id for r in kept)


def test_copies_that_differ_in_white_space(spark):
    check(spark, [(3, "a b"), (1, "ab"), (2, "a\n\tb"), (9, "a b"), (5, "A b"), (4, " ab ")])


def test_nulls_empty_texts_ties_and_repeated_rows(spark):
    check(spark, [(1, None), (2, ""), (3, "  "), (7, "xy"), (7, "xy"), (None, "xy"), (None, "longer"), (0, "xy")])


def test_one_text_with_most_of_the_rows(spark):
    check(spark, [(n, "hot text" if n % 3 else f"text {n % 50}") for n in range(2000)], parts=7)


def test_very_long_text_and_empty_table(spark):
    check(spark, [(1, "é " * 1_000_000), (2, "é" * 1_000_000), (3, "z")])
    assert exact_dedup.find_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spilling_gives_the_same_groups():
    chosen = random.Random(1)
    contents = [bytes(chosen.choices(b"ab", k=chosen.randrange(12))) for _ in range(3000)]
    records = [exact_dedup.Record(n, n, 1, (-len(c), False, n, n), c) for n, c in enumerate(contents)]
    groups = list(exact_dedup.equal_groups(records, table_bytes=100))
    assert len(groups) == len(set(contents)) == len({group.content for group in groups})
    assert all(contents[row] == group.content for group in groups for row, _ in group.members)
    assert sum(group.rows for group in groups) == 3000


def test_many_short_texts_stay_near_the_limit():
    def records():
        for n in range(100_000):
            yield exact_dedup.Record(n, n, 1, (-6, False, n, n), b"%06d" % (n // 2))

    tracemalloc.start()
    try:
        groups = sum(1 for _ in exact_dedup.equal_groups(records(), table_bytes=8 << 20))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert groups == 50_000
    assert peak < 16 << 20


def test_table_tells_contents_of_equal_hash_apart():
    table = exact_dedup.ContentTable()
    for n in range(1500):
        assert table.get(b"%d" % n, 7) is None
        table.put(exact_dedup.Group(b"%d" % n, (0, False, n, n)), 7)
    assert all(table.get(b"%d" % n, 7).content == b"%d" % n for n in range(1500))
