"""A quality score from a few readable rules about a text's statistics.

A forest of small trees over labelled texts proposes the rules: each path from a root to a
node is a conjunction of bounds on statistics. A lasso logistic regression then gives most
rules the weight zero. What remains is a sum of weighted conditions, compiled into one
column expression, so scoring runs inside Spark's own code and can be read by people.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written

#: Labelled texts to learn from, about; of more, an even share is taken by a hash of their ids.
TRAINING_TEXTS = 20_000
TREES, DEPTH, LASSO, STEPS = 15, 3, 0.002, 50
_HASHES = 2**32


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")


def _with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with a struct ``stats`` about their text; a null text counts as empty."""

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace("_text", f"[^{characters}]+", ""))

    counted = docs.withColumn("_text", F.coalesce(text, F.lit(""))).withColumns(
        {
            "_words": F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda word: word != ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: F.trim(line) != ""),
            "_letters": count(r"\p{L}"),
            "_capitals": count(r"\p{Lu}"),
            "_digits": count(r"\p{N}"),
            "_marks": count(r".,;:!?'\x22()-"),
            "_loud": count("!"),
            "_blanks": count(r"\x20\x09-\x0D"),
        }
    )
    length, words, lines = F.length("_text"), F.size("_words"), F.size("_lines")
    stats = {
        "words": words.cast("double"),
        "letters_per_word": _share(F.col("_letters"), words),
        "words_per_line": _share(words, lines),
        "capitals": _share(F.col("_capitals"), F.col("_letters")),
        "digits": _share(F.col("_digits"), length),
        "marks": _share(F.col("_marks"), length),
        "exclamations": _share(F.col("_loud"), words),
        "symbols": _share(length - F.col("_letters") - F.col("_digits") - F.col("_marks") - F.col("_blanks"), length),
        "different_words": _share(F.size(F.array_distinct("_words")), words),
        "different_lines": _share(F.size(F.array_distinct("_lines")), lines),
    }
    return counted.withColumn("stats", F.struct(*(c.alias(name) for name, c in stats.items()))).drop(*(c for c in counted.columns if c not in docs.columns))


@dataclass(frozen=True)
class Rule:
    """Bounds that must all hold: statistic, whether it must be above, and the bound (itself below)."""

    conditions: frozenset[tuple[str, bool, float]]

    def holds(self) -> Column:
        met = F.lit(True)
        for name, above, bound in sorted(self.conditions):
            value = F.col(f"stats.{name}")
            met = met & (value > bound if above else value <= bound)
        return met

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {bound:.4g}" for name, above, bound in sorted(self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; their sum and ``base`` are the log odds of the label 1."""

    base: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        odds = F.lit(self.base)
        for rule, weight in self.weights.items():
            odds = odds + F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def paths(node: JavaObject, names: list[str], bounds: dict[tuple[str, bool], float] | None = None) -> Iterator[Rule]:
    """The rule of every node below ``node``; of several bounds on one side, the last and tightest counts."""
    if node.subtreeDepth() == 0:
        return
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        tighter = {**(bounds or {}), (name, above): threshold}
        yield Rule(frozenset((*side, bound) for side, bound in tighter.items()))
        yield from paths(child, names, tighter)


def _training_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``stats`` and ``label`` of about ``TRAINING_TEXTS`` labelled documents at most."""
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    share = min(1.0, TRAINING_TEXTS / max(1, labels.count()))
    taken = F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) < int(share * _HASHES)
    # the sample's size is bounded, so it goes to the texts rather than the texts to it
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels.where(taken)), "doc_id")
    return written(_with_statistics(chosen).select("stats", "label"), "labelled")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> RuleEnsemble:
    """Learn from the documents that ``labels`` (``doc_id`` and a column of 0 and 1) names.

    Rows without a label are ignored. If only one label occurs, or none, there are no rules
    and every text gets the same score: near that label, or 0.5.
    """
    rows = _training_texts(docs, labels, label)
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    zeros, ones = counts.get(0.0, 0), counts.get(1.0, 0)
    if not zeros or not ones:
        return RuleEnsemble(math.log((ones + 1) / (zeros + 1)))
    names = rows.schema["stats"].dataType.names
    features = array_to_vector(F.array(*(F.col(f"stats.{name}") for name in names)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, maxBins=64).fit(rows.select("label", features.alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in paths(tree._call_java("rootNode"), names)))
    if not rules:  # the statistics tell no text from another
        return RuleEnsemble(math.log(ones / zeros))
    met = written(rows.select("label", F.array(*(rule.holds().cast("double") for rule in rules)).alias("met")), "rules")
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=STEPS)
    chosen = lasso.fit(met.select("label", array_to_vector("met").alias("features")))
    weights = {rule: float(weight) for rule, weight in zip(rules, chosen.coefficients) if weight}
    return RuleEnsemble(float(chosen.intercept), weights)


def score(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """All columns of ``docs`` and a ``score`` from 0 to 1; a null text scores like an empty one."""
    return _with_statistics(docs).withColumn("score", ensemble.score()).drop("stats")
