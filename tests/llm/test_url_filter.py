"""Tests for URL classification with a Bloom filter cascade. All hosts here are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from linkloom.llm import queries
from linkloom.llm.bloom import attach
from linkloom.llm.url_filter import (
    build_cascade,
    in_cascade,
    classify_urls,
    create_rule_table,
)
from linkloom.plans.scratch import store
from tests.llm.corpus import (
    assert_extra_columns,
    assert_matches_sql,
    make_dataframe,
    get_executed_plan,
    read_rows,
    has_no_python_udfs,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/de/" + "x" * 100_000
EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "HTTP://A.Example.ORG/es/É#/en/1": (
        "a.example.org",
        "/es/É",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/12?u=http://a.com/fr/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://counterexample.org/es/": ("counterexample.org", "/es/", "org/", "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://É.casino.com/fr/": ("É.casino.com", "/fr/", "com/fr/", "allow"),
    "http://m.casino.com/it/": ("m.casino.com", "/it/", None, "block"),
    "http://nocasino.com/it/": ("nocasino.com", "/it/", None, "allow"),
    f"://a.com{LONG_PATH}": ("a.com", LONG_PATH, "com/de/", "block"),
}


def test_verdicts_match_sql(spark, data_folder, tmp_path):
    edge_case_pages = [(-index, url) for index, url in enumerate(EXPECTED_BY_URL, 1)]
    pages = (
        read_rows(data_folder / "sf0.1", "pages", "page_id", "url")
        + edge_case_pages * 2
        + [(None, "ftp://org/")]
    )
    result = queries.url_verdicts(
        spark, write_table(tmp_path, "pages", pages, PAGES_SCHEMA)
    )
    assert (
        has_no_python_udfs(result)
        and "Join" not in get_executed_plan(result)
        and "Exchange" not in get_executed_plan(result)
    )
    assert_matches_sql(result, queries.URL_VERDICTS_SQL, tmp_path)


@pytest.mark.parametrize("max_cascade_bytes", [2**20, 0])
def test_handles_edge_case_urls_and_rules_with_and_without_cascade(
    spark, max_cascade_bytes
):
    ignored_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("org", "/es/x", "maybe"),
        queries.URL_RULES[0],
    ]
    rules_df = make_dataframe(
        spark,
        [*queries.URL_RULES, *ignored_rules],
        "host string, path string, verdict string",
    )
    domains_df = make_dataframe(
        spark, [("Casino.com",), ("casino.com",), (None,), ("",)], "domain string"
    )
    extra_columns = ("hits", "key", "level_0", "place", "a.b")
    pages_df = with_extra_columns(
        make_dataframe(spark, [(url,) for url in EXPECTED_BY_URL], "url string"),
        *extra_columns,
        "verdict",
    )
    classified_df = classify_urls(
        pages_df, rules_df, domains_df, max_cascade_bytes=max_cascade_bytes
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *row) for url, row in EXPECTED_BY_URL.items()],
    )
    assert_extra_columns(classified_df, *extra_columns)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/ab", "block"),
        ("b.net", "/", "allow"),
        ("b.net", "/", "block"),
    ]
    classified_df = classify_urls(
        make_dataframe(spark, [(1, "x://a.net/ab"), (2, "x://b.net/")], PAGES_SCHEMA),
        create_rule_table(spark, rules),
    )
    assert_rows_equal(
        classified_df.select("page_id", "rule", "verdict"),
        [(1, "a.net/", "allow"), (2, "b.net/", "block")],
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    all_keys_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id % 50 = 0 AS is_listed"
    )
    levels = build_cascade(
        store(all_keys_df.filter("is_listed").select("key")), all_keys_df
    )
    key, is_listed = col("key"), col("is_listed")
    assert (
        len(levels) > 1
        and all_keys_df.filter(levels[0].might_contain(key) != is_listed).count() > 0
    )
    assert all_keys_df.filter(in_cascade(key, levels) != is_listed).count() == 0


def test_handles_empty_pages_and_rules(spark, tmp_path):
    assert (
        queries.url_verdicts(
            spark, write_table(tmp_path, "pages", [], PAGES_SCHEMA)
        ).count()
        == 0
    )
    classified_df = classify_urls(
        make_dataframe(spark, [(1, "x://a.net/")], PAGES_SCHEMA),
        create_rule_table(spark, []),
    )
    assert_rows_equal(classified_df.select("rule", "verdict"), [(None, "allow")])


def test_bloom_filter_lookup_matches_left_join(spark, large_scale_plans):
    keys_df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key")
    lookup_table = store(
        spark.range(0, 1000, 3).selectExpr("id AS key", "-id AS value")
    )
    expected = [
        (key if key != 7 else None, -key if key % 3 == 0 else None)
        for key in range(1000)
    ] * 3
    assert_rows_equal(attach(keys_df, col("key"), lookup_table, "found"), expected)
