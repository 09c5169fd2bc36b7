"""URL rules and the URL classifier."""

import pytest
from pyspark.sql import functions as F

from rigsight.llm import url_filter
from rigsight.llm.queries import URL_RULES


@pytest.fixture(scope="module")
def classifier(spark):
    return url_filter.train(url_filter.starter_labels(spark))


def judge(spark, classifier, urls):
    pages = spark.createDataFrame([(n, url, "x") for n, url in enumerate(urls)], "page_id long, url string, host string")
    return [tuple(row)[1:] for row in url_filter.judge_urls(pages, URL_RULES, classifier).collect()]


def test_rules_by_host_and_longest_prefix(spark, classifier):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://a.org/fr/a://b/c": ("a.org", "/fr/a://b/c", "org/fr/", "allow"),
    }
    assert judge(spark, classifier, cases) == list(cases.values())


def test_urls_without_host_are_allowed(spark, classifier):
    found = judge(spark, classifier, [None, "", "no scheme", "http://", "http:///x", "http://site.example?q=/en/"])
    assert [row[:2] for row in found] == [("", ""), ("", ""), ("", ""), ("", ""), ("", "/x"), ("site.example", "")]
    assert [row[2] for row in found] == [None] * 6
    assert [row[3] for row in found][:5] == ["allow"] * 5


def test_classifier_on_hosts_it_has_not_seen(spark, classifier):
    blocked = ["http://www.royal-casino.example/en/4", "http://pills-store.example/de/77", "http://freebets.example/fr/8", "http://adult-chat.example/es/3"]
    allowed = ["http://www.town-hall.example/en/4", "http://blog.pottery.example/de/77", "http://physics.example/fr/8", "http://m.market.example/es/3"]
    assert [row[3] for row in judge(spark, classifier, blocked + allowed)] == ["block"] * 4 + ["allow"] * 4


def test_classifier_on_hosts_made_of_other_words(spark, classifier):
    # none of these words is in the starter table; they share only parts with its words
    blocked = ["pokerstar", "megaslot", "lotto-winnings", "sexy-cams", "cashloan", "betway", "pharma-pill", "gamble", "cracked-serials", "freebies"]
    allowed = ["historian", "librarian", "newsroom", "gardeners", "scientists", "theatrical", "citizens", "mountaineer", "universities", "healthcare"]
    known = {word for words in url_filter.STARTER_WORDS.values() for word in words}
    assert not known & {word for host in blocked + allowed for word in host.split("-")}
    found = [row[3] for row in judge(spark, classifier, [f"http://www.{host}.example/en/5" for host in blocked + allowed])]
    assert found[:10].count("block") >= 8 and found[10:].count("allow") >= 8


def test_scoring_runs_no_python_and_empty_tables_work(spark, classifier):
    pages = spark.range(0).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"))
    judged = url_filter.judge_urls(pages, URL_RULES, classifier)
    assert judged.count() == 0
    assert "Python" not in judged._jdf.queryExecution().toString()


def test_unlabelled_rows_are_left_out_of_training(spark):
    rows = url_filter.starter_labels(spark).union(spark.createDataFrame([(None, True), ("http://x.example/", None)], "url string, blocked boolean"))
    assert len(url_filter.train(rows).weights) == url_filter.BUCKETS
