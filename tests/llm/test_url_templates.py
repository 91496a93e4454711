"""All addresses here are made up for the test."""

import pytest

from gatetake.llm import queries, sql
from gatetake.llm.url_templates import Rule, classify_urls
from tests.llm.support import sorted_rows, table
from tests.support.compare import assert_matches_sql

PAGES = "page_id bigint, url string"
LABELS = "page_id bigint, is_bad boolean"


def test_templates_are_generalised_merged_and_classified(spark):
    def make_slug(number):
        return "".join(chr(ord("g") + int(digit)) for digit in str(number))

    # Each branch has its URLs and a function that labels its i-th page. The last ten pages of each are unlabelled.
    branches = [
        ([f"a.test/news/{n}.html" for n in range(60)], lambda i: i % 10 == 0),
        ([f"a.test/sport/{n}.html" for n in range(40)], lambda i: i % 10 == 0),
        ([f"a.test/tag/{make_slug(n)}" for n in range(40)], lambda i: i > 0),
        ([f"b.test/tag/{n:032x}" for n in range(30)], lambda i: False),
        ([f"c.test/item/{n}" for n in range(11)], lambda i: True),
    ]
    rows = [
        (url, label_fn(i) if i < len(urls) - 10 else None)
        for urls, label_fn in branches
        for i, url in enumerate(urls)
    ]
    pages_df = table(
        spark, [(n, f"https://{url}?page=2") for n, (url, _) in enumerate(rows)], PAGES
    )
    classified_df = classify_urls(
        pages_df,
        table(spark, [(n, is_bad) for n, (_, is_bad) in enumerate(rows)], LABELS),
    )
    templates = sorted_rows(
        classified_df.groupBy("host", "template", "verdict", "purity").count()
    )

    global_prior = 38 / 131
    prior_a = (37 + 4 * global_prior) / 114
    prior_b = 4 * global_prior / 24
    prior_c = (1 + 4 * global_prior) / 5
    assert templates == [
        ("a.test", "/*/{n}.html", "allow", pytest.approx((8 + 4 * prior_a) / 84), 100),
        ("a.test", "/tag/*", "block", pytest.approx((29 + 4 * prior_a) / 34), 40),
        ("b.test", "/tag/{id}", "allow", pytest.approx(4 * prior_b / 24), 30),
        ("c.test", "/item/{n}", "allow", pytest.approx((1 + 4 * prior_c) / 5), 11),
    ]


def test_applies_rules_to_edge_case_rows(spark):
    deep_path = "/a" * 3000
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/1?x=/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            1,
            "https://WWW.Example.ORG/es/1?x=/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (2, "http://notexample.org/es/#a", "notexample.org", "/es/", "org/", "allow"),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://example.org?/es/", "example.org", "", None, "allow"),
        (5, "x://É.com:80/de/\ny://org/", "É.com:80", "/de/\ny://org/", None, "allow"),
        (6, f"://com/de{deep_path}", "com", f"/de{deep_path}", "com/de/", "block"),
        (7, "example.org/es/", "", "", None, "allow"),
        (8, None, "", "", None, "allow"),
        (None, "", "", "", None, "allow"),
    ]
    labels_df = table(
        spark, [(7, True), (7, False), (8, False), (None, True), (4, None)], LABELS
    )
    rules = [*queries.URL_RULES, Rule("allow", "com", "/de/")]
    classified_df = classify_urls(
        table(spark, [case[:2] for case in cases], PAGES), labels_df, rules
    )
    assert sorted_rows(classified_df.drop("template", "purity")) == sorted_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_template_tree_uses_rule_verdicts_as_labels(spark):
    pages_df = table(
        spark, [(n, f"http://a.test/ad/{n}") for n in (*range(100, 130), 200)], PAGES
    )
    classified_df = classify_urls(
        pages_df, table(spark, [], LABELS), [Rule("block", "a.test", "/ad/1")]
    )
    assert sorted_rows(
        classified_df.filter("rule IS NULL").select("page_id", "verdict")
    ) == [(200, "block")]


def test_handles_empty_tables(spark):
    assert (
        classify_urls(table(spark, [], PAGES), table(spark, [], LABELS)).collect() == []
    )


def test_query_rules_match_sql(spark, corpus):
    classified_df = queries.url_filter(spark, corpus)
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        corpus,
        sql.URL_RULES_SQL,
    )
