"""From raw documents to packed tokens: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the one before it kept,
and returns the columns of ``docs``; the last returns tokens. Stages that choose among
documents number the rows first and find them by that number, so a missing or repeated
``doc_id`` makes no difference. Null texts have no language and go first.
Every stage turns an empty table into an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm import bpe, exact_dedup, language, mixing, near_duplicates
from rigsight.llm.storage import written

#: Texts whose score is below this resemble no language that was learned. It is six standard
#: deviations of the score of unrelated texts; sentences of a learned language score 0.2 and more.
LEAST_LANGUAGE_SCORE = 0.1


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``row`` number of its own, written so that the numbers stay."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts without letters and those that resemble no language of the corpus.

    If no document names its language, there is nothing to compare with and all texts with letters stay.
    """
    profiles = language.learn(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.prediction(F.col("text"), profiles)
    return docs.where((found.lang != language.UNDETERMINED) & (found.score >= LEAST_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    numbered = _numbered(docs)
    found = exact_dedup.find_duplicates(numbered.select("row", "doc.doc_id", "doc.text"), row_key="row")
    return numbered.join(found.where("kept").select("row"), "row", "left_semi").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    numbered = _numbered(docs)
    found = near_duplicates.link_documents(numbered.select("row", "doc.doc_id", "doc.text"), row_key="row")
    return numbered.join(found.where("kept").select("row"), "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources says: not at all, once, or several times."""
    numbered = _numbered(docs)
    mixed = mixing.mix_sources(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), row_key="row")
    taken = numbered.join(mixed.where("copies > 0").select("row", "copies"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to its text."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_documents(docs, tokenizer, with_text=True).select(
        "doc_id", "n_tokens", "token_ids", (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes_exactly")
    )


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs = written(docs, f"stage-{number}")
    return docs
