"""Tests for URL rules, lexical features and the URL classifier. All URLs are synthetic."""

import re
from collections import Counter

import numpy as np

from tenura.llm.queries import URL_RULES
from tenura.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from tenura.sources.literals import create_dataframe
from tests.llm.corpus import to_multiset, documents
from tests.support import executed_plan, collect_by_key

PAGE_SCHEMA = "page_id long, url string"
LONG_PATH = "/fr/" + "x.y" * 50_000
# (URL, expected host, expected path, expected matching rule)
CASES = [
    (
        "https://A.Example.NET/en/Page?x=1#top",
        "a.example.net",
        "/en/Page",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("http://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?to=/en/", "example.net", "", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("http://example.com/de/#a?b", "example.com", "/de/", "example.com/de/"),
    ("http://example.com/de", "example.com", "/de", None),
    ("x://ÉCOLE.org/fr/\n://b.net/", "École.org", "/fr/\n://b.net/", "org/fr/"),
    ("://org" + LONG_PATH, "org", LONG_PATH, "org/fr/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_longest_matching_rule_applies_and_malformed_urls_are_classified(spark):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(CASES)]
    pages_df = documents(spark, [*rows, rows[0], (None, None)], PAGE_SCHEMA)
    classified_df = classify_urls(
        pages_df, URL_RULES, fit_url_model(label_by_rules(pages_df, URL_RULES))
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(CASES)]
    assert to_multiset(
        classified_df.select("page_id", "host", "path", "rule")
    ) == Counter([*expected, expected[0], (None, "", "", None)])
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    for row in classified_df.collect():
        assert row.verdict == verdicts.get(
            row.rule, BLOCK if row.block_score > 0.5 else ALLOW
        )


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffles(spark):
    rng = np.random.default_rng(0)

    def generate_labeled_url(page_id):
        if page_id % 2:
            return (
                f"http://{rng.bytes(rng.integers(3, 9)).hex()}.test/r?id={page_id}&s=1",
                BLOCK,
            )
        return (
            f"https://www.{'abcdefgh'[: rng.integers(3, 9)]}.test/news/{page_id}.html",
            ALLOW,
        )

    rows = [(page_id, *generate_labeled_url(page_id)) for page_id in range(400)]
    pages_df = create_dataframe(
        spark, rows, f"{PAGE_SCHEMA}, verdict string"
    ).checkpoint()
    classified_df = classify_urls(
        pages_df.where("page_id >= 300"),
        [],
        fit_url_model(pages_df.where("page_id < 300")),
    )
    assert collect_by_key(classified_df, "page_id", "verdict") == {
        page_id: verdict for page_id, _, verdict in rows[300:]
    }
    assert not re.findall("Python|Arrow|Pandas|Exchange", executed_plan(classified_df))


def test_only_rules_block_without_training_data_and_ties_resolve_to_block(spark):
    empty_df = documents(spark, [], PAGE_SCHEMA)
    model = fit_url_model(label_by_rules(empty_df, URL_RULES))
    assert classify_urls(empty_df, URL_RULES, model).collect() == []
    tied_rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/c/")]
    pages_df = documents(spark, [(1, "http://a.b/c/"), (2, "http://c/")], PAGE_SCHEMA)
    assert collect_by_key(
        classify_urls(pages_df, tied_rules, model), "page_id", "verdict"
    ) == {1: BLOCK, 2: ALLOW}
