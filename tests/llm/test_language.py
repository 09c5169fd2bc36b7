"""Language profiles: held-out accuracy on a small table, and odd rows."""

import numpy as np

from rigsight.llm import language

SENTENCES = {
    "en": ["the quick brown fox jumps over the lazy dog", "there is nothing better than the smell of rain", "she was reading when they came home", "what would you do with all that money"],
    "de": ["der schnelle braune fuchs springt über den faulen hund", "es gibt nichts schöneres als den geruch von regen", "sie las gerade als sie nach hause kamen", "was würdest du mit dem ganzen geld machen"],
    "fr": ["le renard brun rapide saute par dessus le chien paresseux", "il n'y a rien de mieux que l'odeur de la pluie", "elle lisait quand ils sont rentrés à la maison", "que ferais-tu avec tout cet argent"],
}


def table(spark):
    rows = [(n, text, lang, "x") for lang, texts in SENTENCES.items() for n, text in enumerate(texts[:3])]
    rows += [(100, None, "en", "x"), (101, "ohne sprache", None, "x"), (102, "", "fr", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_sentences_and_odd_rows(spark):
    profiles = language.learn(table(spark))
    rows = [(lang, texts[3]) for lang, texts in SENTENCES.items()] + [("und", None), ("und", ""), ("und", "12 -- 34!")]
    docs = spark.createDataFrame([(None, text, lang) for lang, text in rows], "doc_id long, text string, lang_pred string")
    found = language.identify(docs, profiles).collect()
    assert [row.lang_pred for row in found] == [lang for lang, _ in rows]
    assert all(0 < row.score <= 1 for row in found[:3]) and all(row.score == 0 for row in found[3:])
    assert language.identify(docs.limit(0), profiles).count() == 0


def test_nothing_to_learn_from_leaves_all_undetermined(spark):
    profiles = language.learn(table(spark).limit(0))
    assert list(profiles.predict(["any text"])) == [("und", 0.0)]


def test_examples_are_a_share_of_each_language_with_or_without_ids(spark):
    docs = spark.range(6000).selectExpr("if(id % 2 = 0, id, null) as doc_id", "string(id) as text", "if(id < 4000, 'en', 'fr') as lang")
    docs = docs.union(spark.createDataFrame([(1, "selten", "de"), (None, None, "de"), (2, "ohne", None)], "doc_id long, text string, lang string"))
    chosen = language.choose_examples(docs, 500).collect()
    counts = {lang: sum(row.lang == lang for row in chosen) for lang in ("en", "fr", "de")}
    assert 400 < counts["en"] < 600 and 400 < counts["fr"] < 600 and counts["de"] == 1
    odd = sum(int(row.text) % 2 for row in chosen if row.lang != "de")
    assert 400 < odd < 600


def test_text_vector_is_the_sum_of_bound_rotated_letters():
    vectors = language._letter_vectors()[2]
    number = {c: 1 + ord(c) % language.LETTERS for c in "abc"} | {" ": 0}
    text = " abcab "
    expected = sum(
        np.roll(vectors[number[x]], 2) * np.roll(vectors[number[y]], 1) * vectors[number[z]] for x, y, z in zip(text, text[1:], text[2:])
    )
    assert np.allclose(language.text_vectors(["ABCab"])[0], expected)


def test_blocks_keep_order_and_long_texts_whole():
    texts = ["a" * 10, "b" * (3 * language.BLOCK_CHARS), "c"] + ["d"] * 500
    assert [text for block in language._blocks(texts) for text in block] == texts
    assert next(language.text_vectors(["ab" * 2_000_000]).any(axis=1)[i] for i in [0])
