"""Tests for URL rules and their underlying Bloom filters. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from emberloom.llm import bloom
from emberloom.llm.bloom import BloomCascade, BloomFilter
from emberloom.llm.queries import URL_VERDICTS_SQL, url_verdicts
from emberloom.llm.urls import apply_url_rules
from tests.llm.corpus import create_df, with_extra_columns
from tests.support import assert_matches_sql, get_physical_plan, records, rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.build(spark.range(10_000).toDF("key"), 10_000, 0.01)
    matched_df = spark.range(60_000).filter(bloom_filter.might_contain(F.col("id")))
    assert matched_df.filter("id < 10000").count() == 10_000
    assert 10_000 < matched_df.count() < 10_750


def test_cascade_is_exact_with_undersized_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 1500)
    keys_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS member"
    )
    cascade = BloomCascade.build(keys_df)
    assert len(cascade.levels) >= 3
    assert (
        keys_df.filter(cascade.contains(F.col("key")) != F.col("member")).count() == 0
    )
    monkeypatch.setattr(bloom, "MAX_LEVELS", 1)
    with pytest.raises(ValueError, match="too many"):
        BloomCascade.build(keys_df)


def test_verdicts_match_linear_scan_of_rules(spark):
    rng = random.Random(3)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é", "org"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?u=/x', '#/x'])}"
        for _ in range(3000)
    ]
    urls += [
        None,
        "",
        "org/x",
        "://",
        "x://A.ORG/X://b",
        "x://É/",
        "x://org?/x",
        "x://u@org:80/",
    ]
    urls += ["x://org/\n/x", "x://" + "a." * 50_000 + "org" + "/x" * 50_000, urls[0]]
    verdicts_df = apply_url_rules(
        create_df(spark, PAGES, list(enumerate(urls))), create_df(spark, RULES, rules)
    )
    assert rows(verdicts_df) == [
        (n, url, *reference_verdict(url, rules)) for n, url in enumerate(urls)
    ]


def test_handles_ties_edge_case_rules_and_column_name_collisions(spark):
    rules = [("a.org", "/", "allow"), ("org", "/xy", "block"), ("NET", None, "allow")]
    rules += [
        ("com", "/", "allow"),
        ("com", "/", "block"),
        (None, "/", "allow"),
        ("io", "/", None),
    ]
    urls = [(1, "x://a.org/xy"), (2, "x://b.net"), (3, "x://com/"), (3, "x://com/")]
    pages_df = create_df(spark, PAGES, [*urls, (None, "x://io/")])
    pages_df = with_extra_columns(pages_df, "host", "key", "row", "Verdict", "a.b")
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, RULES, rules), default="block"
    )
    assert rows(verdicts_df.select("page_id", "rule", "verdict", "key", "row")) == [
        (None, None, "block", "key", "row"),
        (1, "a.org/", "allow", "key", "row"),
        (2, "net", "allow", "key", "row"),
        *[(3, "com/", "block", "key", "row")] * 2,
    ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_df(spark, PAGES, [(1, "x://a/")])
    rules_df = create_df(spark, RULES, [("a", "/", "block")])
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert (
        records(apply_url_rules(pages_df, rules_df.limit(0)))[0]["verdict"] == "allow"
    )


def test_crawl_verdicts_match_sql_without_joins_or_python_udfs(spark, supplied):
    verdicts_df = url_verdicts(spark, supplied)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    assert_matches_sql(verdicts_df, URL_VERDICTS_SQL, supplied)
