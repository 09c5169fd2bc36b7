"""The bidirectional network: spelling, gradients, training on every token, and telling text from noise."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rigsight.llm import pseudo_likelihood as model

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "There is nothing better than the smell of rain in the morning.",
    "She was reading the letter when they came home from the market.",
    "What would you do with all that money and all that time?",
]


def test_words_are_spelled_by_the_longest_pieces_and_else_in_bytes():
    speller = model.Speller([" the", " t", "he", "é"])
    first = model.FIRST_PIECE
    assert speller.tokens("the  thé\n").tolist() == [first, first + 1, 1 + ord("h"), first + 3]
    assert speller.tokens("я").tolist() == [1 + byte for byte in " я".encode()]
    assert speller.tokens(None).tolist() == speller.tokens(" ").tolist() == []


def test_pieces_of_many_words_are_counted_as_those_of_each_word(monkeypatch):
    monkeypatch.setattr(model, "CUT_CHARS", 40)
    words = {"banana": 3, "nana": 5, "язык": 2, "日本日本日": 7, "𝒳a𝒳a𝒳": 1, "a": 9, "ab" * 50: 4, "x" * 38: 6, "end": 8}
    expected = Counter()
    for word, count in words.items():
        marked = f" {word}"
        for piece in {marked[at:end] for at in range(len(marked)) for end in range(at + 1, min(len(marked), at + model.PIECE_CHARS) + 1)}:
            expected[piece] += count
    batch = pa.RecordBatch.from_pydict({"word": list(words), "count": list(words.values())})
    found = Counter()
    for counted in model._short_pieces(iter([batch, batch.slice(0, 0)])):
        assert counted.num_rows == len(set(counted["piece"].to_pylist()))
        found.update(dict(zip(counted["piece"].to_pylist(), counted["count"].to_pylist())))
    assert found == expected


def test_streams_of_any_length_are_scored_as_token_by_token():
    network, chosen = model.new_network(), np.random.default_rng(5)
    last = lambda hidden, weights: weights @ np.append(hidden, 1)
    for size in range(1, 2 * model.WINDOW + 2):
        tokens = chosen.integers(0, model.TOKENS, size + 2 * model.REACH)
        tokens[model.REACH + size // 2] = 0
        for at, found in enumerate(model.evaluate(network, tokens)[0], model.REACH):
            of, member = divmod(tokens[at], model.MEMBERS)
            around = np.delete(tokens[at - model.REACH : at + model.REACH + 1], model.REACH)
            hidden = np.tanh(network["inputs"][around].ravel() @ network["hidden"] + network["hidden_bias"])
            classes, members = last(hidden, network["classes"]), last(hidden, network["members"][of])
            expected = classes[of] - np.log(np.exp(classes).sum()) + members[member] - np.log(np.exp(members).sum())
            assert found == pytest.approx(expected if tokens[at] else 0, abs=1e-4)


def test_texts_in_a_stream_do_not_see_each_other():
    network, speller = model.new_network(), model.Speller([])
    texts = [speller.tokens(text) for text in ["", *TEXTS, "a"]]
    together = list(model.likelihoods(network, texts))
    for text, found in zip(texts, together):
        assert found == pytest.approx(next(model.likelihoods(network, [text])), rel=1e-5)


def test_long_texts_are_scored_whole():
    network, tokens = model.new_network(), np.random.default_rng(3).integers(1, model.TOKENS, 3 * model.SCORED + 5)
    count, found = next(model.likelihoods(network, [tokens]))
    assert count == len(tokens)
    assert found == pytest.approx(model.evaluate(network, model.stream([tokens]))[0].sum(dtype=float), rel=1e-5)


def test_gradients_equal_finite_differences():
    network = {name: values.astype(np.float64) for name, values in model.new_network().items()}
    speller = model.Speller([])
    found = model.stream([speller.tokens(text) for text in TEXTS[:2]])
    count = np.count_nonzero(found)
    loss = lambda: -model.evaluate(network, found)[0].sum() / count
    gradients = model.evaluate(network, found, learn=True)[1]
    token = 1 + ord("o")
    places = {"inputs": [(token, 3), (0, 2)], "hidden": [(30, 7), (100, 2)], "hidden_bias": [(5,)], "classes": [(0, 7), (9, 31)], "members": [(0, token, 6), (0, token, 31), (0, 3, 1)]}
    assert set(places) == set(network)
    for name, chosen in places.items():
        for place in chosen:
            network[name][place] += 1e-5
            up = loss()
            network[name][place] -= 2e-5
            down = loss()
            network[name][place] += 1e-5
            assert gradients[name][place] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_probabilities_of_all_tokens_sum_to_one():
    around = np.tile(np.arange(300, 300 + model.REACH), (model.TOKENS - 1, 1))
    tokens = np.hstack([around, np.arange(1, model.TOKENS)[:, None], around])
    found = model.evaluate(model.new_network(), tokens.ravel())[0][:: tokens.shape[1]]
    edge = 1 / model.TOKENS  # the only token that is never predicted
    assert np.exp(found).sum() == pytest.approx(1 - edge, abs=edge)


def test_vocabulary_spells_frequent_words_whole_and_reads_long_words_to_their_end(spark):
    rows = [("lighthouse keeper",)] * 30 + [("x" * 5000 + "qz" * 200,), (None,)]
    pieces = model.learn_pieces(spark.createDataFrame(rows, "text string"))
    assert " lighthouse" in pieces and " keeper" in pieces and {"qzqz", "zqzq"} & set(pieces)


def test_training_sees_every_token_of_every_text(spark):
    docs = spark.createDataFrame([(1, text) for text in [*TEXTS, None, ""] * 50], "doc_id long, text string").repartition(3)
    trained = model.train(docs)
    speller = model.Speller(trained.pieces)
    assert trained.seen == 50 * sum(len(speller.tokens(text)) for text in TEXTS)


def test_held_out_text_scores_above_its_shuffled_letters(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").where("length(text) > 200")
    network = model.train(docs.where("doc_id % 5 > 0"), turns=1)
    chosen, rows = random.Random(2), []
    for row in docs.where("doc_id % 5 = 0").collect():
        letters = list(row.text)
        chosen.shuffle(letters)
        rows += [(row.doc_id, row.text), (-1 - row.doc_id, "".join(letters))]
    found = {r.doc_id: r["mean"] for r in model.score(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    above = [found[doc_id] > found[-1 - doc_id] + 0.3 for doc_id in found if doc_id >= 0]
    assert len(above) > 10 and np.mean(above) > 0.95


def test_other_scripts_and_word_order_count(spark):
    # made-up sentences of a fixed order of words, in Russian
    chosen = random.Random(6)
    parts = ["старый новый добрый".split(), "человек город учитель".split(), "видит любит знает".split(), "большую тихую белую".split(), "реку книгу дорогу".split()]
    sentence = lambda: " ".join(chosen.choice(part) for part in parts)
    texts = [" ".join(sentence() for _ in range(40)) for _ in range(400)]
    trained = model.train(spark.createDataFrame(list(enumerate(texts[20:])), "doc_id long, text string"))
    rows = []
    for at, text in enumerate(texts[:20]):
        words, letters = text.split(), list(text)
        chosen.shuffle(words)
        chosen.shuffle(letters)
        rows += [(3 * at, text), (3 * at + 1, " ".join(words)), (3 * at + 2, "".join(letters))]
    found = {r.doc_id: r["mean"] for r in model.score(spark.createDataFrame(rows, "doc_id long, text string"), trained).collect()}
    assert all(found[3 * at] > found[3 * at + 1] + 0.3 and found[3 * at] > found[3 * at + 2] + 0.3 for at in range(20))


def test_odd_rows_and_empty_tables(spark):
    untrained = model.LanguageModel([], model.new_network())
    rows = [(1, TEXTS[3], "x"), (3, None, "x"), (4, "", "x"), (None, TEXTS[3], "x"), (1, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, window string")
    found = model.score(docs, untrained).collect()
    assert [tuple(row)[1:] for row in found[1:3]] == [(0, 0.0, None)] * 2
    assert found[0].log_likelihood == pytest.approx(found[4].log_likelihood) and found[0].log_likelihood == pytest.approx(found[3].log_likelihood)
    assert found[0].log_likelihood < 0
    assert model.score(docs.limit(0), untrained).count() == 0
    empty = model.train(docs.limit(0))
    assert empty.seen == 0 and all((empty.network[name] == untrained.network[name]).all() for name in untrained.network)


def test_scoring_the_training_corpus_equals_training_and_scoring_apart(spark):
    docs = spark.createDataFrame([(at, text) for at, text in enumerate([*TEXTS, None, ""])], "doc_id int, text string").coalesce(1)
    together = model.score_corpus(docs)
    assert dict(together.dtypes)["doc_id"] == "int"
    assert sorted(together.collect()) == sorted(model.score(docs, model.train(docs)).collect())
    assert model.score_corpus(docs.limit(0)).count() == 0
