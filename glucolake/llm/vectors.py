"""Embedding vector validation, k-means clustering, and exact nearest-neighbour search within a bounded block."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import lists_to_matrix, ragged_indices, find_run_offsets

_KMEANS_PASSES = 15
_BLOCK_SCORES = 1 << 20
# Rounding error in a matrix product varies by position, so scores this close to the k-th are recomputed.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Vectors:
    """Vectors with ids. ``values`` are scaled by a power of two, which avoids overflow and preserves cosines."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> Vectors:
        values = lists_to_matrix(rows["vector"], dimension)
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        return cls(
            rows["vec_id"].to_numpy(),
            values,
            np.sqrt(sum(column * column for column in values.T)),
        )

    def __getitem__(self, rows: slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``: its lexicographically smallest finite, non-zero ``embedding``.

    Single-precision vectors are only upcast inside tasks, which halves storage and shuffle size.
    """
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        vectors.where(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit between one and ``n_clusters`` centroids to the deduplicated points, which must be in random order."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = points[_rank_duplicates(points) == 0]
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_PASSES):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        means = pd.DataFrame(points).groupby(nearest).mean()
        centroids[means.index] = means.to_numpy()
    return centroids


def find_nearest_entries(
    queries: Vectors,
    entries: pa.Table,
    probes: Iterable[tuple[np.ndarray, int, int]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` probed entries by cosine similarity.

    A probe holds query indices and the start and end of the range of entries to search for those queries.
    """
    entry_vectors = Vectors.of(entries, queries.values.shape[1])
    # Ties are broken by smallest id, so at most k + 1 duplicates of a vector need to be scored.
    id_order = entry_vectors.ids.argsort()
    eligible_idx = np.sort(
        id_order[_rank_duplicates(entry_vectors.values[id_order]) <= k]
    )
    unit_queries = queries.units
    unit_entries = entry_vectors.units
    top_scores = np.full((len(unit_queries), k + 1), -np.inf)
    candidates = [np.zeros((3, 0))]
    for probe_queries, low, high in probes:
        probe_entries, block_size = (
            eligible_idx[slice(*eligible_idx.searchsorted([low, high]))],
            _BLOCK_SCORES // len(probe_queries) + 1,
        )
        for block in (
            probe_entries[start : start + block_size]
            for start in range(0, len(probe_entries), block_size)
        ):
            approx_scores = unit_queries[probe_queries] @ unit_entries[block].T
            top_scores[probe_queries] = np.partition(
                np.hstack([top_scores[probe_queries], approx_scores]), -k - 1, axis=1
            )[:, -k - 1 :]
            query_idx, entry_idx = np.nonzero(
                approx_scores >= top_scores[probe_queries, :1] - _ROUNDING_TOLERANCE
            )
            candidates.append(
                [
                    probe_queries[query_idx],
                    block[entry_idx],
                    approx_scores[query_idx, entry_idx],
                ]
            )
    query_idx, entry_idx, approx_scores = np.concatenate(candidates, axis=1)
    query_idx, entry_idx = query_idx.astype(np.int64), entry_idx.astype(np.int64)
    should_rescore = (
        approx_scores >= top_scores[query_idx, 0] - _ROUNDING_TOLERANCE
    ) & (queries.ids[query_idx] != entry_vectors.ids[entry_idx])
    query_idx, entry_idx = query_idx[should_rescore], entry_idx[should_rescore]

    dot_products = sum(
        left[query_idx] * right[entry_idx]
        for left, right in zip(queries.values.T, entry_vectors.values.T)
    )
    scores = dot_products / (queries.norms[query_idx] * entry_vectors.norms[entry_idx])
    order = np.lexsort((entry_vectors.ids[entry_idx], -scores, query_idx))
    top_k = order[ragged_indices(np.diff(find_run_offsets(query_idx[order])))[1] < k]
    neighbours = {
        "vec_id": entry_vectors.ids[entry_idx[top_k]],
        "cell": entries["cell"].to_numpy()[entry_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.record_batch({"query_id": queries.ids[query_idx[top_k]], **neighbours})


def _rank_duplicates(points: np.ndarray) -> np.ndarray:
    """Return the number of earlier identical rows for each row."""
    rows = pd.Series([point.tobytes() for point in points], dtype=object)
    return rows.groupby(rows, sort=False).cumcount().to_numpy()
