"""Tests for URL filter rules and the trained classifier. All URLs are synthetic."""

import re

import pytest

from sensorlake.llm import url_filter
from sensorlake.llm.corpus import read_table
from sensorlake.llm.url_filter import ALLOW, BLOCK, Rule
from tests.compare import physical_plan, rows
from tests.llm.builders import generate_text, table, with_clashes

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "test"),
    Rule(BLOCK, "site.test", "/en/"),
    Rule(ALLOW, "www.site.test", "/en/"),
    Rule(ALLOW, "tied.example"),
    Rule(BLOCK, "tied.example"),
]


def generate_labelled_urls(seed):
    """Generate URLs blocked by host or path, and allowed URLs that use the same words elsewhere."""
    templates = {
        "{}casino.example/a": True,
        "{}.example/pills": True,
        "{}.example/casino": False,
    }
    templates["{}.example/a"] = False
    names = re.findall("[a-z]+", generate_text(seed, 60))
    return [
        (f"http://{template.format(name)}", templates[template])
        for name in names
        for template in templates
    ]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(
        with_clashes(
            table(
                LABELLED_URL_SCHEMA,
                [*generate_labelled_urls(1), (None, False), ("x", None)],
            )
        )
    )


def classify_urls(model, urls, *columns, rules=RULES):
    pages_df = with_clashes(table("pages", enumerate(urls)))
    results = rows(
        url_filter.with_verdicts(pages_df, model, rules), "page_id", *columns
    )
    return [row[1:] for row in results]


def test_classifies_held_out_urls_by_host_and_path(model):
    urls, labels = zip(*generate_labelled_urls(2))
    assert classify_urls(model, urls, "verdict", rules=()) == [
        (BLOCK if blocked else ALLOW,) for blocked in labels
    ]


def test_parses_host_and_path_of_edge_case_urls(model):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "site.test/en/": ("", ""),
        "HTTP://Me@WWW.É.Test:80/A/b?c=/d#e": ("me@www.É.test:80", "/A/b"),
        "://a?b://c/d": ("a", ""),
        "x:///p\nq#/": ("", "/p\nq"),
        "x://h/" + "ab" * 50_000: ("h", "/" + "ab" * 50_000),
    }
    actual = classify_urls(model, expected, "host", "path", "verdict")
    assert [row[:2] for row in actual] == list(expected.values())
    assert {row[2] for row in actual} <= {ALLOW, BLOCK}


def test_longest_matching_rule_overrides_model(model):
    expected = {
        "http://casino.test/pills": ("test/", ALLOW),
        "http://a.b.SITE.test/en/1": ("site.test/en/", BLOCK),
        "http://www.site.test/en/": ("www.site.test/en/", ALLOW),
        "http://website.test/en/": ("test/", ALLOW),
        "http://site.test/EN/": ("test/", ALLOW),
        "http://tied.example/a": ("tied.example/", BLOCK),
        "http://casino.contest/pills": (None, BLOCK),
    }
    assert (
        classify_urls(model, [*expected] * 2, "rule", "verdict")
        == [*expected.values()] * 2
    )


def test_handles_empty_input_and_empty_training_set(model):
    assert classify_urls(model, []) == []
    assert classify_urls(
        url_filter.fit(table(LABELLED_URL_SCHEMA, [])), ["x://a/"], "verdict"
    ) == [(ALLOW,)]


def test_classification_uses_no_python_udf_or_shuffle(spark, data_dir, model):
    pages_df = url_filter.with_verdicts(
        read_table(spark, data_dir, "pages"), model, RULES
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(pages_df))
