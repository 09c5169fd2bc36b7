"""The corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm import bpe, credentials, exact_dedup, fingerprints, language, manifest, mixing, near_duplicates, pseudo_likelihood, quality, repeated_passages, url_filter, whitening
from rigsight.llm.url_filter import Rule

#: The hosts and paths that the URL report is decided by before the classifier.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_documents(_documents(spark, tables_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the telling parts, and where all parts stand."""

    def listed(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda part: F.concat_ws(":", part.kind, part.start.cast("string"), part.end.cast("string"))), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("parts", lambda part: part.kind.isin(*kinds))

    found = credentials.find_credentials(_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.STRONG_KINDS),
        F.sha2(listed(of_kinds(*credentials.STRONG_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("parts")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    classifier = url_filter.train(url_filter.starter_labels(spark))
    return url_filter.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES, classifier)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = language.identify(docs, language.learn(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal one that stays."""
    return exact_dedup.find_duplicates(_documents(spark, tables_dir)).withColumnRenamed("content_sha256", "text_sha256")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited version and to the next document."""
    docs = fingerprints.with_next_text(_documents(spark, tables_dir))
    docs = docs.withColumn("edited", fingerprints.edited(F.col("text"), F.col("next_text")))
    return docs.withColumn("found", fingerprints.compared("text", "edited", "next_text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "found.*",
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat anywhere."""
    return repeated_passages.remove_repeated(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood.score_corpus(_documents(spark, tables_dir))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.link_documents(_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which all of them differ most, each with unit variance."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components=8)


def document_leaves() -> tuple[Column, Column]:
    """A document's leaf in the manifest, and what it becomes where its text lost its capital letters (a third of the ids)."""
    loses = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(loses, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    return manifest.leaf_digest(*others, F.col("text")), manifest.leaf_digest(*others, text)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which some texts were changed."""
    leaf, changed = document_leaves()
    return manifest.build(_documents(spark, tables_dir), "lang", "doc_id", leaf, changed)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
