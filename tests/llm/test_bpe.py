"""Encoding and decoding against the reference tokenizer library."""

import os
import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer as LibraryTokenizer

from rigsight.llm import bpe

ODD_TEXTS = [
    "",
    " ",
    "a",
    "Hello, world!  It's   2024.\n\n\tDon't",
    "x<|endoftext|><|endoftext|> y <|endoftext",
    "naïve ÜBER Straße 漢字かな 🙂👩‍👩‍👧 \u200b\ufeff\x00\x07",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "the" * 20_000,
    " \n" * 500 + "end",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return LibraryTokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def coder(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return bpe.BytePairCoder(file.read())


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_and_text_equal_the_library(coder, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(coder.encode(text)) == expected
    assert coder.decode(coder.encode(text)) == library.decode(expected, skip_special_tokens=False) == text


def test_every_assigned_character_splits_like_the_library(coder, library):
    characters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    texts = [" ".join(f"a{c}b{c}1 {c}{c}  {c}" for c in characters[at : at + 50]) for at in range(0, len(characters), 50)]
    different = [
        text for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)) if ids(coder.encode(text)) != want.ids
    ]
    assert not different


def test_texts_are_encoded_once(spark, tokenizer_file, capfd):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bpe.encode_documents(docs, bpe.Tokenizer(spark, tokenizer_file), with_text=True).explain()
    assert capfd.readouterr().out.count("encode(") == 1


def test_table_with_null_empty_and_repeated_rows(spark, tokenizer_file, library):
    rows = [(1, "one two", 5), (2, None, 6), (3, "", 7), (1, "one two", 5), (None, "three", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = bpe.encode_documents(docs, bpe.Tokenizer(spark, tokenizer_file)).collect()
    assert [(r.doc_id, r.decoded_text) for r in found] == [(i, text or "") for i, text, _ in rows]
    assert [ids(r.token_ids) for r in found] == [library.encode(text or "").ids for _, text, _ in rows]
    assert [r.n_tokens for r in found] == [len(library.encode(text or "").ids) for _, text, _ in rows]
    again = bpe.encode_documents(docs, bpe.Tokenizer(spark, tokenizer_file)).select(bpe.Tokenizer(spark, tokenizer_file).decode("token_ids"))
    assert [r[0] for r in again.collect()] == [text or "" for _, text, _ in rows]
    assert bpe.encode_documents(docs.limit(0), bpe.Tokenizer(spark, tokenizer_file)).count() == 0
