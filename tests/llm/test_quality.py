"""Tests for quality scores on held-out labels and for the model fit against the ridge normal equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucolake.llm import quality, queries
from glucolake.llm.text_statistics import STATISTICS
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() <= 0.02


def test_document_statistics_match_hand_computed_values(spark):
    stats_by_id = collect_by_id(
        quality.compute_document_statistics(
            make_documents_df(spark, ["Go go go.\n\nGo go go.\n#1 WOW!!", None, " \n"])
        )
    )
    actual = dict(zip(STATISTICS, stats_by_id[0]["statistics"]))
    expected = {
        "log_words": np.log(9),
        "capitals": 5 / 29,
        "digits": 1 / 29,
        "sentence_ends": 3 / 8,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "repeated_pairs": 2 / 8,
        "words_ending_in_two_marks": 1 / 8,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert set(stats_by_id[1]["statistics"]) == {0}


def test_distributed_fit_matches_ridge_solution_and_learns_nonlinear_rule(spark):
    lengths = [round(1.02**step) + 1 for step in range(300)]
    is_medium_length = [int(15 <= length <= 90) for length in lengths]
    stats_df = quality.compute_document_statistics(
        make_documents_df(
            spark, [random_text(n, seed) for seed, n in enumerate(lengths)]
        ).repartition(3)
    )
    model = quality.fit_quality_model(
        stats_df, make_labels_df(spark, list(enumerate(is_medium_length))), ridge=0.1
    )

    design_matrix = model.features.of(
        stats_df.orderBy("doc_id").toArrow()["statistics"]
    )
    assert design_matrix.T @ (
        design_matrix @ model.weights - is_medium_length
    ) == pytest.approx(-0.1 * model.weights, abs=1e-6)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            stats_df.select("doc_id", quality.predict_quality(model).alias("score"))
        )
    ]
    assert np.mean(np.round(scores) == is_medium_length) >= 0.9


@pytest.mark.parametrize(
    ("given", "score"),
    [
        ([], 0.5),
        ([(None, 1), (0, None), (1, 0), (1, 1), (2, 7)], 0.5),
        ([(0, 1), (3, 1)], 1.0),
    ],
)
def test_uninformative_labels_give_constant_score_on_edge_case_documents(
    spark, given, score
):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [None, "", random_text(200_000, 1), (3, "a"), (3, "a"), (None, "b")]
        )
    )
    stats_df = quality.compute_document_statistics(docs_df)
    model = quality.fit_quality_model(
        stats_df, with_conflicting_columns(make_labels_df(spark, given))
    )
    assert [
        row["score"]
        for row in rows(stats_df.select(quality.predict_quality(model).alias("score")))
    ] == [score] * 6
    assert (
        quality.compute_document_statistics(docs_df.where(F.lit(False)))
        .select(quality.predict_quality(model))
        .isEmpty()
    )
