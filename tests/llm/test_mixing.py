"""Test that per-source targets follow capped water-filling and that sampling meets them."""

from collections import Counter
from random import Random

import pytest

from glucolake.llm import mixing, queries
from tests.llm.support import make_documents_df, rows, with_conflicting_columns
from tests.support import final_plan, settings, collect_sorted_tuples


def weights(spark, values):
    return spark.createDataFrame(values, "source string, weight double")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Initially only "c" exceeds the three-epoch cap; redistributing its excess pushes "b" over as well.
    sizes_df = mixing.compute_document_sizes(
        make_documents_df(spark, ["w " * 880, "w\t" * 119, "w"], ["a", "b", "c"])
    )
    plan_df = queries.build_default_mix_plan(sizes_df)
    assert collect_sorted_tuples(plan_df, "source", "target", "whole_epochs") == [
        ("a", 640.0, 0),
        ("b", 357.0, 3),
        ("c", 3.0, 3),
    ]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "é", "b", "Z", "", "😀", "\uffee"]
    weights_df = mixing.assign_cyclic_weights(
        mixing.compute_document_sizes(make_documents_df(spark, ["w"] * 7, sources)),
        (1.0, 2.0, 3.0),
    )
    assert dict(collect_sorted_tuples(weights_df)) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        "\uffee": 2,
        "😀": 3,
        None: 1,
    }


def test_sampled_sizes_are_within_half_a_document_of_target_for_any_query_plan(spark):
    rng = Random(1)
    sources = rng.choices(["hot", "a", "b", None, "tiny"], [60, 15, 15, 9, 1], k=1500)
    docs_df = make_documents_df(
        spark, ["w " * rng.randrange(100) for _ in sources], sources
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    copies_df = mixing.count_copies(sizes_df, queries.build_default_mix_plan(sizes_df))
    actual, sampled_sizes = rows(copies_df), Counter()
    for row in actual:
        sampled_sizes[row["source"], row["target"]] += row["size"] * row["copies"]
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            and row["copies"] <= 3
        )
    assert all(
        abs(n_words - target) <= 50 for (_, target), n_words in sampled_sizes.items()
    )
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row["size"] for row in actual)
    )
    assert not any(
        plan_term in final_plan(copies_df)
        for plan_term in ("Python", "Arrow", "SinglePartition")
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repartitioned_df = mixing.compute_document_sizes(docs_df.repartition(7))
        assert collect_sorted_tuples(
            mixing.count_copies(
                repartitioned_df, queries.build_default_mix_plan(repartitioned_df)
            )
        ) == collect_sorted_tuples(copies_df)


def test_handles_edge_case_rows_invalid_weights_and_unreachable_budget(spark):
    texts = [
        (None, "a b"),
        (1, None),
        (2, "w " * 300_000),
        (3, "x"),
        (3, "x"),
        (4, "y"),
        (5, "z"),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            texts,
            [None, None, "long", "twice", "twice", "unlisted", "nan", "empty"],
        )
    )
    source_weights = [
        (None, 1.0),
        ("long", 1.0),
        ("twice", None),
        ("twice", 2.0),
        ("nan", float("nan")),
        ("empty", 1.0),
    ]
    plan_df = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df),
        weights(spark, source_weights),
        budget=1e9,
        max_epochs=2,
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in rows(mixed_df)) == {
        None: 2,
        1: 2,
        2: 2,
        3: 4,
    }


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.apply_mix(
        docs_df, queries.build_default_mix_plan(mixing.compute_document_sizes(docs_df))
    ).isEmpty()
