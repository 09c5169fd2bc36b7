"""The stages of corpus preparation, alone and together."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies int, key string"


def sentences(chosen, count):
    words = "the quick brown fox jumps over lazy dogs while seven old wizards quietly read their heavy books in warm summer rain".split()
    return " ".join(chosen.choices(words, k=count))


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(8)
    clean = [(n, sentences(chosen, 60 + n % 30), "en", f"s{n % 3}") for n in range(60)]
    copies = [(100, clean[0][1], "en", "s0"), (101, clean[1][1].replace(" ", "\n"), "en", None)]
    near = [(110, clean[2][1] + " indeed", "en", "s1")]
    odd = [(120, None, "en", "s1"), (121, "", None, None), (122, "12 345 -- ##", "en", "s2"), clean[5], (None, sentences(chosen, 50), "en", "s1")]
    return [(*row, len(row[1] or ""), 1, "x") for row in clean + copies + near + odd]


def test_each_stage_takes_effect(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("language", "exact copies", "near duplicates"):
        docs = stages[name](spark, docs, "")
        assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
        docs = spark.createDataFrame(docs.collect(), COLUMNS)
        kept[name] = sorted((row.doc_id for row in docs.collect()), key=str)
    clean = sorted([*range(60), None], key=str)
    assert kept["language"] == sorted([*clean, 5, 100, 101, 110], key=str)
    assert kept["exact copies"] == sorted([*clean, 110], key=str)
    assert kept["near duplicates"] == clean
    mixed = stages["mix"](spark, docs, "").collect()
    assert {row.doc_id for row in mixed} <= set(clean) and all(row.text for row in mixed)
    words = lambda taken: sum(len(row.text.split()) for row in taken)
    assert words(mixed) == pytest.approx(words(docs.collect()), rel=0.1)


def test_whole_run_and_round_trip(spark, small_tables):
    found = corpus_pipeline.run(spark, small_tables).collect()
    assert len(found) > 50 and all(row.decodes_exactly and 4 * row.n_tokens == len(row.token_ids) for row in found)


def test_stages_on_an_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), "").count() == 0


def test_rows_without_or_with_repeated_ids_are_judged_one_by_one(spark):
    chosen = random.Random(3)
    first, second, third = (sentences(chosen, 80) for _ in range(3))
    texts = [(None, first), (None, first), (None, first + " indeed"), (1, first), (None, second), (None, second + " indeed"), (7, third), (7, third + " indeed")]
    docs = spark.createDataFrame([(doc_id, text, "en", "s", len(text), 1, "x") for doc_id, text in texts], COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    distinct = stages["exact copies"](spark, docs, "")
    assert sorted(row.text for row in distinct.collect()) == sorted({text for _, text in texts})
    kept = stages["near duplicates"](spark, distinct, "").collect()
    assert len(kept) == 3 and {row.text.removesuffix(" indeed") for row in kept} == {first, second, third}
    assert [row.doc_id for row in kept if row.text.startswith(first)] == [1]


def test_mix_hits_its_target_without_ids(spark):
    chosen = random.Random(4)
    rows = [(None, sentences(chosen, 50), "en", f"s{n % 3}", 1, 1, "x") for n in range(300)]
    mixed = dict(corpus_pipeline.STAGES)["mix"](spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert len(mixed) == pytest.approx(300, abs=3)


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    texts = ["plain words", "простые слова", "12 -- 34", "", None]
    docs = spark.createDataFrame([(n, text, None, "s", 1, 1, "x") for n, text in enumerate(texts)], COLUMNS)
    assert [row.text for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == texts[:2]


def test_language_threshold_parts_held_out_from_foreign_texts(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").where("length(text) > 100").select("doc_id", "text", "lang")
    chosen = random.Random(5)
    # made-up foreign texts: random Russian words, in a script that no document has
    russian = "и в не на я что он как это по но они мы все она так его за был человек время рука дело жизнь день голова".split()
    foreign = [(-1 - n, " ".join(chosen.choices(russian, k=60)), None) for n in range(100)]
    held_out = docs.where("doc_id % 5 = 0")
    labelled = docs.where("doc_id % 5 > 0")
    table = labelled.union(held_out.withColumn("lang", F.lit(None).cast("string"))).union(spark.createDataFrame(foreign, docs.schema))
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    expected = {row.doc_id for row in held_out.collect()}
    assert len(expected) > 10 and expected <= kept and min(kept) >= 0
