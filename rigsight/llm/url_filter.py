"""Allow or block URLs: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path.
It is trained from a small table of labelled URLs; its weights are a fixed number of
doubles, so they travel inside the scoring expression. Everything runs as built-in
DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number of hashed features.
BUCKETS = 4096
#: Lengths of the character n-grams.
GRAM_LENGTHS = (3, 4, 5)
#: Penalty of the squared weights in training.
PENALTY = 0.01
#: A URL is blocked if the odds that it should be are above e to this power; unclear ones are allowed.
LEAST_LOG_ODDS = 0.5

#: Words that hosts are made of, by whether to block them; the starter URLs are built from these.
STARTER_WORDS = {
    True: (
        "casino poker slots jackpot roulette blackjack bingo lottery betting bets gambling wager "
        "pills meds pharmacy viagra cialis steroids diet weightloss "
        "adult xxx porn sex escort webcam nude dating hookup "
        "payday loans credit debt cash money rich forex bitcoin invest "
        "replica fake rolex warez crack keygen torrent serial cheat "
        "spam backlinks traffic clicks ads popup banner "
        "free win winner prize bonus coupon cheap discount deal giveaway"
    ).split(),
    False: (
        "library museum archive university college school academy research science physics biology "
        "news daily times herald journal gazette weather radio "
        "city town council parliament court police hospital clinic health "
        "garden recipes kitchen bakery pottery knitting sewing cycling hiking sailing football chess "
        "history poetry theatre orchestra opera cinema gallery festival "
        "docs python linux software code forum wiki blog notes "
        "travel train airport station harbour river mountain island bookshop market"
    ).split(),
}
#: Forms of the starter URLs, each with a host's two words, a language and a number.
STARTER_FORMS = [
    "http://www.{0}-{1}.example/{2}/{3}",
    "https://{0}{1}.example/{2}/{3}?ref=x",
    "http://{0}.example/{3}.html",
    "http://m.{0}-{1}.example/{2}/{3}/",
    "https://blog.{1}.example/{2}/{3}#top",
]
STARTER_LANGUAGES = ["en", "de", "fr", "es"]


@dataclass(frozen=True)
class Rule:
    """Block or allow a host with its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def starter_labels(spark: SparkSession) -> DataFrame:
    """Made-up ``url`` and ``blocked`` to start from: each word stands in every form, beside another of its kind.

    Languages and numbers are the same for both kinds, so that only the words tell them apart.
    """
    rows = [
        (form.format(word, words[(at + 7 * turn + 1) % len(words)], STARTER_LANGUAGES[(at + turn) % 4], 11 * at + turn), blocked)
        for blocked, words in STARTER_WORDS.items()
        for at, word in enumerate(words)
        for turn, form in enumerate(STARTER_FORMS)
    ]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """A field of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    return F.coalesce(
        *(
            F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path), F.lit(getattr(rule, field)))
            for rule in longest_first
        ),
        F.lit(None).cast("string"),
    )


def gram_buckets(host: Column, path: Column) -> Column:
    """Hashed features of a URL: the distinct n-grams of its marked host and path."""

    def grams(part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(part, start, F.lit(n)))

    parts = F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit(">"), path)
    all_grams = F.concat(*(grams(part, n) for part in parts for n in GRAM_LENGTHS))
    return F.array_distinct(F.transform(all_grams, lambda gram: F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")))


@dataclass(frozen=True)
class UrlClassifier:
    """Weights of a trained classifier, one per bucket."""

    weights: list[float]
    intercept: float

    def blocks(self, host: Column, path: Column) -> Column:
        """Whether the classifier would block a URL."""
        table = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        score = F.aggregate(gram_buckets(host, path), F.lit(self.intercept), lambda total, bucket: total + F.get(table, bucket))
        return score > LEAST_LOG_ODDS


def train(labelled: DataFrame) -> UrlClassifier:
    """Fit the classifier to a small table of ``url`` and ``blocked``; rows with a null are left out."""
    grams = gram_buckets(*split_url(F.col("url"))).cast("array<string>").alias("grams")
    rows = labelled.dropna(subset=["url", "blocked"]).select(grams, F.col("blocked").cast("double").alias("label"))
    buckets = CountVectorizerModel.from_vocabulary([str(bucket) for bucket in range(BUCKETS)], inputCol="grams", outputCol="features")
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=30).fit(buckets.transform(rows))
    return UrlClassifier(model.coefficients.toArray().tolist(), float(model.intercept))


def judge_urls(pages: DataFrame, rules: list[Rule], classifier: UrlClassifier) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides and is named in ``rule``; where none fits, ``rule``
    is null and the classifier decides. A URL without a host (null, empty, no ``://``)
    gives it nothing to judge and is allowed. Each row stands alone, so repeated rows
    repeat and an empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    host, path = F.col("host"), F.col("path")
    learned = F.when((host != "") & classifier.blocks(host, path), "block").otherwise("allow")
    return parts.select(
        "page_id",
        "host",
        "path",
        matching_rule(host, path, rules, "name").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), learned).alias("verdict"),
    )
