"""Tests for URL parsing, rule matching and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gustlake.llm.queries import URL_RULES, url_verdicts
from gustlake.llm.url_examples import generate_starter_urls
from gustlake.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.comparing import assert_rows
from tests.samples import make_df

LONG_PATH = "/news" * 20_000

URL_CASES = [
    (
        "https://News.Example.NET/en/1?x=/y#z",
        "news.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    (
        "http://casino.example.net/en/",
        "casino.example.net",
        "/en/",
        "example.net/en/",
        ALLOW,
    ),
    ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", BLOCK),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("x://net/a://b\n", "net", "/a://b\n", "net/", BLOCK),
    ("http://news.example.net?a/b", "news.example.net", "", None, ALLOW),
    ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
    ("http://example.com/de/#a", "example.com", "/de/", "example.com/de/", BLOCK),
    ("http://best-casino.example.com/7", "best-casino.example.com", "/7", None, BLOCK),
    (f"http://museum.example{LONG_PATH}", "museum.example", LONG_PATH, None, ALLOW),
    *[(url, "", "", None, ALLOW) for url in (None, None, "", "casino.example.net/")],
]


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = make_df(
        spark, "url string, label int", [(None, 1), ("http://news.example/", None)]
    )
    return train_url_model(generate_starter_urls(spark).union(rows_with_nulls))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    urls = make_df(spark, "url string", [row[:1] for row in URL_CASES]).withColumn(
        "host", F.lit(1)
    )
    assert_rows(classify_urls(urls, model, URL_RULES).drop("block_score"), URL_CASES)
    assert classify_urls(urls.limit(0), model).isEmpty()


def test_block_rule_takes_precedence_on_tie(spark, model):
    rules = [Rule(BLOCK, "News.example"), Rule(ALLOW, "News.example")]
    urls = make_df(spark, "url string", [("http://news.example",)])
    assert classify_urls(urls, model, rules).first().verdict == BLOCK


def test_classifies_unseen_urls_accurately(spark, model):
    unseen = generate_starter_urls(spark, seed=1).subtract(generate_starter_urls(spark))
    classified = classify_urls(unseen, model).toPandas()
    assert ((classified.verdict == BLOCK) == classified.label).mean() > 0.96


def test_query_classifies_every_page(spark, data_dir):
    classified = url_verdicts(spark, f"{data_dir}/sf0.01").toPandas()
    assert (
        len(classified)
        == spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").count()
    )
    assert set(classified[classified.rule.isna()].verdict) == {ALLOW, BLOCK}
