"""Test URL parsing, rule matching and classification. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from starmart.llm.examples import bounded_sample
from starmart.llm.jobs import URL_RULES, url_verdicts
from starmart.llm.urls import filter_urls, fit_url_model, build_seed_urls
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import assert_only_adds_columns
from tests.marketplace import get_dataset_dir

LABEL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(build_seed_urls(spark))


def apply(spark, urls, rules, model, *columns: str) -> dict:
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    classified = filter_urls(pages, rules, model).select("url", *columns)
    return {row[0]: row[1:] for row in rows(classified)}


def test_parses_host_and_path_and_matches_longest_rule(spark, model):
    expected = {
        "https://A.Example.COM/en/X?q=/1#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://myexample.com/en/a://b": ("myexample.com", "/en/a://b", "com/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.example.net/fr/\n#": ("É.example.net", "/fr/\n", "net/fr/"),
        "http://example.net/ES/": ("example.net", "/ES/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    assert apply(spark, expected, URL_RULES, model, "host", "path", "rule") == expected


def test_rules_take_precedence_with_classifier_as_fallback(spark, model):
    expected = {
        "https://casino.example.com/": ("allow",),
        "https://library.example.net/es/": ("block",),
        "https://grand-casino.example.org/": ("block",),
        "https://example.org/poker-torrent": ("block",),
        "https://town-library.example.org/hours": ("allow",),
        "https://orchard.example.org/apples": ("allow",),
    }
    assert apply(spark, expected, URL_RULES, model, "verdict") == expected


def test_longer_host_breaks_tie_between_equal_length_rules(spark, model):
    url = "http://a.example.org/b/c"
    rules = {"a.example.org/": "block", "example.org/b/": "allow"}
    assert apply(spark, [url], rules, model, "verdict") == {url: ("block",)}


def test_custom_labels_determine_blocked_urls(spark):
    keyword_labels = {"library": True, "casino": False}
    labeled_urls = [
        (f"http://{keyword}{n}.example/", keyword_labels[keyword])
        for keyword in keyword_labels
        for n in range(9)
    ]
    custom_model = fit_url_model(
        spark.createDataFrame([*labeled_urls, (None, True), ("x", None)], LABEL_SCHEMA)
    )
    expected = {
        "http://a-library.example/x": ("block",),
        "http://a-casino.example/x": ("allow",),
    }
    assert apply(spark, expected, {}, custom_model, "verdict") == expected


def test_training_sample_is_bounded_and_deterministic(spark):
    df = spark.range(10_000)
    expected = rows(df.orderBy(xxhash64("id")).limit(50))
    assert rows(bounded_sample(df, 50)) == expected
    assert rows(bounded_sample(df.coalesce(1), 50)) == expected


def test_handles_edge_case_rows_and_empty_input(spark, model):
    long_url = "http://example.org/" + "é" * 50_000
    edge_case_rows = [
        (None, None, "extra"),
        (1, long_url, "extra"),
        (1, long_url, "extra"),
        (1, "", "extra"),
    ]
    pages = spark.createDataFrame(
        edge_case_rows, "page_id long, url string, host string"
    )
    pages = pages.withColumns(
        dict.fromkeys(["path", "rule", "verdict", "grams"], pages["host"])
    )
    classified = filter_urls(pages, URL_RULES, model)
    assert_only_adds_columns(
        pages, classified, "host", "path", "rule", "verdict", "block_probability"
    )
    assert filter_urls(pages.limit(0), URL_RULES, model).collect() == []
    untrained_model = fit_url_model(spark.createDataFrame([], LABEL_SCHEMA))
    assert set(rows(filter_urls(pages, {}, untrained_model).select("verdict"))) == {
        ("allow",)
    }


def test_job_runs_in_jvm_without_shuffle_and_blocks_few_unmatched_urls(spark):
    verdicts = url_verdicts(spark, get_dataset_dir("sf0.1"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts))
    counts = dict(rows(verdicts.where("rule IS NULL").groupBy("verdict").count()))
    assert 0 < counts["block"] < 0.02 * counts["allow"]
