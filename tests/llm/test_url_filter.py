"""Tests that matching URL rules take precedence and the classifier generalizes to unseen sites."""

import math
import random
import re

import pytest
from pyspark.ml.feature import HashingTF

from carelake.llm import url_filter
from carelake.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.helpers import collect_by_key, records
from tests.llm.corpus import SYLLABLES

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "net", "/es/"),
    UrlRule(BLOCK, "net", "/es/"),
)


def make_labelled_urls(seed, count):
    """Generate synthetic labelled URLs; blocked ones have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host, path = ("".join(rng.choices(SYLLABLES, k=3)) for _ in range(2))
        host += "casino" * (i % 6 == 0)
        path += "/pills" * (i % 6 == 1)
        rows.append(
            (f"https://{host}.example.org/{path}/{rng.randint(1, 999)}", i % 6 < 2)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(1, 600), (None, True), ("https://a.example.org/", None)]
    return url_filter.train(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), max_examples=400
    )


def test_classifier_is_accurate_on_held_out_urls(spark, model):
    rows = records(
        url_filter.classify_urls(
            spark.createDataFrame(make_labelled_urls(2, 300), LABELLED_URL_SCHEMA),
            model,
        )
    )
    assert sum((row["verdict"] == BLOCK) == row["blocked"] for row in rows) >= 297


def test_probabilities_match_character_ngram_reference(spark, model):
    urls = [*make_labelled_urls(3, 4), ("ftp://A1.b2/Ü?casino", None), ("://", None)]
    hashing_tf = HashingTF(numFeatures=url_filter.NUM_FEATURES)
    weights = model.coefficients.toArray()
    for row in records(
        url_filter.classify_urls(
            spark.createDataFrame(urls, LABELLED_URL_SCHEMA), model
        )
    ):
        normalized = {
            part: f"^{re.sub('[0-9]', '0', row[part].lower())}$"
            for part in ("host", "path")
        }
        feature_indices = {
            hashing_tf.indexOf(f"{part}:{text[i : i + n]}")
            for part, text in normalized.items()
            for n in (3, 4, 5)
            for i in range(len(text) - n + 1)
        }
        log_odds = model.intercept + weights[list(feature_indices)].sum() / math.sqrt(
            len(feature_indices) or 1
        )
        assert row["block_probability"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "https://A.Example.COM/en/X?q=/1#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/pills": (
            "badexample.com",
            "/en/pills",
            "com/",
            ALLOW,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/es/a://b": ("net", "/es/a://b", "net/es/", BLOCK),
        "http://É.com?/en/": ("É.com", "", None, ALLOW),
        "http://locasino.example.org/ka\n": (
            "locasino.example.org",
            "/ka\n",
            None,
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    rows = collect_by_key(url_filter.classify_urls(urls_df, model, RULES), "url")
    actual = {
        url: (r["host"], r["path"], r["rule"], r["verdict"]) for url, r in rows.items()
    }
    assert actual == expected


def test_handles_long_urls_duplicate_rows_and_conflicting_columns(spark, model):
    row = ("http://a.com/" + "long/" * 40_000, 1, 2, 3, 4)
    urls_df = spark.createDataFrame(
        [row] * 2, ["url", "features", "Grams", "host", "rule"]
    )
    classified_df = url_filter.classify_urls(urls_df, model, RULES).select(
        "features", "Grams", "host", "rule"
    )
    assert (
        records(classified_df)
        == [{"features": 1, "Grams": 2, "host": "a.com", "rule": "com/"}] * 2
    )
    assert records(url_filter.classify_urls(urls_df.limit(0), model, RULES)) == []


def test_falls_back_to_rules_when_training_data_lacks_a_class(spark):
    urls_df = spark.createDataFrame(
        [("x://a.net/es/", True), ("x://a.net/", True)], LABELLED_URL_SCHEMA
    )
    assert (
        url_filter.train(urls_df) is None and url_filter.train(urls_df.limit(0)) is None
    )
    verdicts = collect_by_key(
        url_filter.classify_urls(urls_df, None, RULES), "path", "verdict"
    )
    assert verdicts == {"/es/": BLOCK, "/": ALLOW}
