"""Tests that the Bloom filter cascade is exact over its key universe and URL verdicts match brute-force evaluation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from glucolake.llm import bloom_cascade, queries, queries_sql
from glucolake.llm.url_filter import filter_allowed_pages, apply_url_rules
from tests.llm.support import rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    final_plan,
    sql_result,
    collect_sorted_tuples,
)


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def rules(spark, rule_rows):
    return spark.createDataFrame(
        list(rule_rows), "host string, path string, verdict string"
    )


def test_each_cascade_level_corrects_false_positives_of_previous_level(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_cascade, "_LEAK", 1 / 8)
    universe_df = spark.range(20_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = bloom_cascade.build_cascade(
        universe_df.filter("id % 10 = 3"), universe_df
    )
    assert len(cascade.levels) >= 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 10 == 3)
    ).isEmpty()


def test_verdicts_match_reference_sql_without_join_shuffle_or_python_udf(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, sql_result(sample_dir, queries_sql.URL_VERDICTS))
    assert not any(
        operator in final_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_handles_edge_case_urls(spark):
    subdomains = "a." * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/x": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "HTTP://É.Example.NET/en/x#y": (
            "É.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/\n?u=http://org/fr/": (
            "example.net",
            "/EN/\n",
            "net/",
            "block",
        ),
        f"://{subdomains}example.com/de/": (
            f"{subdomains}example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
    }
    verdicts_df = apply_url_rules(
        make_pages_df(spark, expected), rules(spark, queries.URL_RULES)
    )
    actual = collect_sorted_tuples(
        verdicts_df, "page.url", "host", "path", "rule", "verdict"
    )
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize("max_cascade_rules", [0, 1000], ids=["joined", "cascade"])
def test_longest_matching_rule_takes_precedence(spark, max_cascade_rules):
    rng = Random(3)

    def generate_host_and_path():
        labels = rng.choices("abc", k=rng.randint(1, 4))
        segments = rng.sample("xyz", k=rng.randint(0, 2))
        return ".".join(labels), "/".join(["", *segments])

    valid_rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            rule
            for rule in valid_rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in matches
        ]
        expected.append((page_id, *max(ranked, default=(0, 0, "block", None))[2:]))
    invalid_rules = [
        (None, "/", "allow"),
        ("a", "x", "allow"),
        ("b", None, None),
        ("", "", "allow"),
    ]
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}" for host, path in url_parts]
    )
    verdicts_df = apply_url_rules(
        pages_df, rules(spark, valid_rules + invalid_rules), "block", max_cascade_rules
    )
    assert (
        collect_sorted_tuples(verdicts_df, "page.page_id", "verdict", "rule")
        == expected
    )


def test_filter_preserves_duplicates_and_columns_and_handles_empty_inputs(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["http://a.org/", "http://b.org/"])
    ).withColumn("verdict", F.lit("theirs"))
    allowed_df = filter_allowed_pages(
        pages_df.union(pages_df), rules(spark, [("B.org", None, "block")])
    )
    assert rows(allowed_df) == rows(pages_df.filter("page_id = 0")) * 2
    assert filter_allowed_pages(pages_df, rules(spark, [])).count() == 2
    assert filter_allowed_pages(
        make_pages_df(spark, []), rules(spark, queries.URL_RULES)
    ).isEmpty()
