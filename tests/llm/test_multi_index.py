"""Tests for the vector index against a brute-force search baseline."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from glucolake.llm import multi_index, queries
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_embeddings_df(spark, pairs):
    ids = pa.array([n for n, _ in pairs], pa.int64())
    vectors = pa.array([v for _, v in pairs], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def brute_force_search(vectors: np.ndarray, query_ids) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        for rank, neighbor_id in enumerate(neighbor_ids, start=1):
            results.append(
                (
                    query_id,
                    rank,
                    neighbor_id,
                    pytest.approx(scores[neighbor_id], abs=1e-14),
                )
            )
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_on_sample_vectors(spark, large_dir):
    embeddings = collect_sorted_tuples(
        queries.read(spark, large_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in embeddings])
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, large_dir))
    assert (
        recall(actual, brute_force_search(vectors, range(0, len(vectors), 50))) >= 0.9
    )


def test_clustered_vectors_with_duplicate_skew_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 9))[rng.integers(60, size=6000)] + 0.15 * rng.normal(
        size=(6000, 9)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = multi_index.build_index(embeddings_df, max_training_rows=2000)
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    expected = brute_force_search(vectors, range(0, 6000, 50))
    assert (
        index.cell_sizes.sum() == 6000
        and index.recall >= 0.98
        and index.n_probes <= len(index.cell_sizes) / 10
    )
    assert (
        recall(collect_sorted_tuples(multi_index.search(index, query_df)), expected)
        >= 0.95
    )
    assert (
        collect_sorted_tuples(
            multi_index.search(replace(index, n_probes=len(index.cell_sizes)), query_df)
        )
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])])
    )
    actual = collect_sorted_tuples(
        multi_index.search(
            multi_index.build_index(embeddings_df),
            embeddings_df.filter("vec_id not in (1, 2, 3)"),
        )
    )
    diagonal_similarity = pytest.approx(0.5**0.5)
    assert actual == [
        (0, 1, 1, diagonal_similarity),
        (0, 2, 2, diagonal_similarity),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [2.0])]], ids=["no vector", "one vector"])
def test_search_returns_no_neighbors_with_fewer_than_two_vectors(spark, pairs):
    embeddings_df = make_embeddings_df(spark, pairs)
    assert (
        collect_sorted_tuples(
            multi_index.search(multi_index.build_index(embeddings_df), embeddings_df)
        )
        == []
    )
