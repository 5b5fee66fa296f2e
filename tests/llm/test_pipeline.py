"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest

import corpus_pipeline
from glucolake.llm import queries
from glucolake.storage.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)

TOKEN_COLUMNS = ["doc_id", "ids", "lossless", "n_tokens"]


def ids_after_each_stage(spark, docs_df, data_dir):
    ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.columns == (
            TOKEN_COLUMNS if stage is corpus_pipeline.tokenized else input_columns
        )
        ids_by_stage.append(
            sorted(row["doc_id"] or 0 for row in rows(docs_df.select("doc_id")))
        )
    return ids_by_stage


def test_stages_handle_toxic_duplicate_and_edge_case_documents(spark, sample_dir):
    labelled_df = queries.read(spark, sample_dir, "documents").join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    toxic_text = " ".join(row["text"] for row in rows(labelled_df.where("toxic = 1")))
    text = random_text(200, 1)
    pairs = [
        (1, toxic_text),
        (2, text),
        (3, text.replace("a", "A")),
        (4, f"{text} more"),
        (5, random_text(150, 2)),
    ]
    pairs += [
        (5, random_text(150, 2)),
        (None, random_text(50_000, 3)),
        (6, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, pairs, ["a"] * 6 + [None, "a", "a"])
    )
    non_toxic_ids, deduped_ids, near_deduped_ids, mixed_ids, tokenized_ids = (
        ids_after_each_stage(spark, docs_df, sample_dir)
    )
    assert non_toxic_ids == [0, 2, 3, 4, 5, 5, 6, 7]
    assert deduped_ids == [0, 3, 4, 5, 7]
    assert near_deduped_ids == [0, 3, 5, 7]
    assert mixed_ids == tokenized_ids == [0, 3, 3, 3, 5, 5, 5, 7, 7, 7]


def test_stages_handle_empty_input(spark, small_dir):
    assert (
        ids_after_each_stage(spark, make_documents_df(spark, []), small_dir) == [[]] * 5
    )


def test_end_to_end_run_upsamples_and_drops_documents(spark, small_dir):
    doc_counts = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("doc_id", "ids", "lossless")
        .count()
        .toPandas()
    )
    assert doc_counts["lossless"].all()
    assert doc_counts["doc_id"].is_unique and set(doc_counts["count"]) <= {1, 2, 3}
    assert len(doc_counts) < doc_counts["count"].sum() == pytest.approx(180, abs=50)
