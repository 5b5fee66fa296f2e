"""Test that tree-merge deduplication produces the same groups as grouping by text."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from glucolake.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, sql_result, collect_sorted_tuples


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = sql_result(sample_dir, queries_sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multi_round_merge_finds_duplicates_in_skewed_data(spark, fan_in):
    rng = Random(fan_in)
    ids_by_text = defaultdict(list)
    pairs = [
        (n - 500, "hot" if n % 3 == 0 else str(rng.randrange(400))) for n in range(1200)
    ]
    for doc_id, text in pairs:
        ids_by_text[text].append(doc_id)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        actual = collect_sorted_tuples(
            exact_dedup.find_exact_duplicates(
                make_documents_df(spark, pairs).repartition(11), fan_in=fan_in
            ).drop("digest")
        )
    assert actual == [
        (n, ids_by_text[text][0], len(ids_by_text[text]), n == ids_by_text[text][0])
        for n, text in pairs
    ]


def test_merge_keeps_digest_collisions_separate():
    digest = b"\1" * 32
    runs = [[(digest + b"a", 7, 1), (digest + b"b", 5, 1)], [(digest + b"a", 6, 2)]]
    merged = exact_dedup.merge_runs(
        np.array(run, exact_dedup.RECORD_DTYPE) for run in runs
    )
    assert merged.tolist() == [(digest + b"a", 6, 3), (digest + b"b", 5, 1)]


def test_handles_edge_case_rows(spark):
    long_text = random_text(300_000, 1)
    pairs = [
        (1, None),
        (2, ""),
        (None, ""),
        (3, "Éa"),
        (4, "ÉA"),
        (5, "éa"),
        (6, long_text),
        (7, long_text + " "),
    ]
    pairs += [(8, "x"), (8, "x"), (8, "X"), (8, "y"), (None, "z"), (None, "z")]
    docs_df = with_conflicting_columns(make_documents_df(spark, pairs))
    options = {"ignore_case": True, "keep_largest": True}
    groups = rows(exact_dedup.find_exact_duplicates(docs_df, **options))
    empty_text_rows = [
        row for row in groups if row["digest"] == hashlib.sha256().digest()
    ]
    empty_text_group = {
        (row["doc_id"], row["keep_id"], row["group_size"]) for row in empty_text_rows
    }
    assert len(groups) == len(pairs) and empty_text_group == {
        (1, 2, 3),
        (2, 2, 3),
        (None, 2, 3),
    }
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, **options)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in rows(deduplicated_df)) == {
        2: 1,
        4: 1,
        5: 1,
        6: 1,
        7: 1,
        8: 2,
        None: 1,
    }


def test_handles_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
