"""Allow or block URLs by host and path rules, using only DataFrame functions.

Each URL is expanded into the few candidate rules that could match it. The candidates of the whole corpus form
the universe of a Bloom filter cascade, which gives exact membership tests during the scan, without a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.bloom_cascade import build_cascade
from glucolake.operators.relational import lookup_join, with_columns_once
from glucolake.storage.scratch import materialize

VERDICTS = ("allow", "block")
# The cascade is embedded in the query plan, at up to six bytes per rule. Longer lists use an equivalent join.
MAX_CASCADE_RULES = 500_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Return each row of ``pages`` as a ``page`` struct, with its ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` of ``url`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased, and
    the path runs from there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, a ``path`` (empty or null for any) and a ``verdict``, allow or block; rows
    without a host, a known verdict or a leading slash in a non-empty path are ignored. A rule matches its
    host and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then
    the longer host, then block. If none matches, ``rule`` is null and the verdict is ``default``. Duplicate
    rows are preserved. ``pages`` must not change until the result is computed, as it defines the cascade's
    universe.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    valid_rules = materialize(_filter_valid_rules(rules))
    n_rules, host_depths, path_lengths = valid_rules.agg(
        F.count("*"),
        F.collect_set(_host_depth(F.col("host"))),
        F.collect_set(F.length("path")),
    ).first()
    host_and_path = F.regexp_extract(
        F.coalesce(F.col("page.url").cast("string"), F.lit("")), r"://([^?#]*)", 1
    )
    parsed_pages = with_columns_once(
        pages.select(F.struct("*").alias("page")),
        host=_ascii_lower(F.substring_index(host_and_path, "/", 1)),
        path=F.regexp_replace(host_and_path, r"\A[^/]*", ""),
    )
    candidates = _candidate_rule_keys(host_depths, path_lengths)
    rule_keys = valid_rules.select(F.concat("verdict", "host", "path").alias("key"))
    if n_rules <= max_cascade_rules:
        cascade = build_cascade(
            rule_keys, parsed_pages.select(F.explode(candidates["key"]).alias("key"))
        )
        best_match = F.array_max(
            F.filter(candidates, lambda candidate: cascade.contains(candidate["key"]))
        )
        evaluated_pages = with_columns_once(parsed_pages, best=best_match)
    else:
        url_candidates = (
            parsed_pages.select("host", "path")
            .distinct()
            .withColumn("candidate", F.explode(candidates))
        )
        matches = lookup_join(
            url_candidates.withColumn("key", F.col("candidate.key")),
            rule_keys,
            ["key"],
            "left_semi",
        )
        best_matches = matches.groupBy("host", "path").agg(
            F.max("candidate").alias("best")
        )
        evaluated_pages = lookup_join(parsed_pages, best_matches, ["host", "path"])
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return evaluated_pages.select("page", "host", "path", "best.rule", verdict)


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages that :func:`apply_url_rules` allows, with all their columns."""
    return (
        apply_url_rules(pages, rules, default)
        .filter(F.col("verdict") == "allow")
        .select("page.*")
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)")
    return rules.filter(well_formed & F.col("verdict").isin(*VERDICTS))


def _candidate_rule_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Generate a row's candidate rules, limited to the host depths and path lengths in the rule list.

    Struct fields are in order of precedence, so the maximum candidate has the highest priority.
    """
    host, path = F.col("host"), F.col("path")

    def filter_at_most(values: list[int], limit: Column) -> Column:
        return F.filter(F.lit(values).cast("array<int>"), lambda value: value <= limit)

    def build_candidates(suffix: Column, length: Column) -> Column:
        rule = F.concat(suffix, F.left(path, length))
        sort_keys = F.length(rule).alias("length"), F.length(suffix).alias(
            "host_length"
        )
        return F.transform(
            F.lit(list(VERDICTS)),
            lambda verdict: F.struct(
                *sort_keys,
                verdict.alias("verdict"),
                rule.alias("rule"),
                F.concat(verdict, rule).alias("key"),
            ),
        )

    suffixes = F.transform(
        filter_at_most(host_depths, _host_depth(host)),
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefix_lengths = filter_at_most(path_lengths, F.length(path))
    nested = F.transform(
        suffixes,
        lambda suffix: F.transform(
            prefix_lengths, lambda n: build_candidates(suffix, n)
        ),
    )
    return F.flatten(F.flatten(nested))


def _host_depth(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
