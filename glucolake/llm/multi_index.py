"""Approximate cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies its cell.
A query probes cells in order of summed distance, and the candidates are reranked exactly. The number of
probes needed depends on the data, so it is calibrated against brute-force search when the index is built.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    ragged_indices,
    find_run_offsets,
)
from glucolake.llm.corpus import bounded_sample
from glucolake.llm.vectors import (
    Vectors,
    kmeans,
    find_nearest_entries,
    squared_distances,
    select_valid_vectors,
)
from glucolake.storage.scratch import materialize

_MAX_CENTROIDS = 1024
# Maximum number of vector components in the training sample or in a shard, which one task holds in memory.
_MAX_ARRAY_ELEMENTS = 4_000_000
_MIN_SHARD_ENTRIES = 1024
_QUERY_BATCH_SIZE = 256
_HIT_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(unit_vectors, [self.first.shape[1]])
        return squared_distances(first_half, self.first), squared_distances(
            second_half, self.second
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        first_distances, second_distances = self.distances(unit_vectors)
        return first_distances.argmin(axis=1) * len(
            self.second
        ) + second_distances.argmin(axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``vector``, ``cell``), with the ``recall`` measured at ``n_probes``."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    n_probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    entries_per_cell: int = 32,
    max_training_rows: int = 20_000,
    max_calibration_queries: int = 256,
    seed: int = 0,
) -> MultiIndex:
    """Build an index over all valid (``vec_id``, ``embedding``) rows.

    Centroids are fitted on a sample of at most ``max_training_rows``. Up to ``max_calibration_queries`` of these
    are also searched by brute force to find the number of probes needed to reach ``target_recall`` at ``k``.

    A row is excluded if its id is null, or if its vector is null, zero, has a null or non-finite component
    or differs from the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    vectors = materialize(select_valid_vectors(embeddings))
    most_common_length = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimension, count = most_common_length or (2, 0)
    vectors = vectors.filter(F.size("vector") == dimension)
    limit = min(max_training_rows, _MAX_ARRAY_ELEMENTS // dimension + 1)
    sample_table = bounded_sample(vectors, limit, seed, "vec_id").toArrow()
    sample = Vectors.of(
        sample_table.take(mix64(sample_table["vec_id"].to_numpy()).argsort()), dimension
    )
    n_centroids = min(math.isqrt(count // entries_per_cell) + 1, _MAX_CENTROIDS)
    codebooks = Codebooks(
        *(
            kmeans(half, n_centroids)
            for half in np.hsplit(sample.units, [dimension // 2])
        )
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(codebooks.cells(Vectors.of(batch, dimension).units))
            )

    entries = materialize(
        vectors.mapInArrow(assign_cells, _extend_schema(vectors, "cell bigint"))
    )
    cells, sizes = (
        column.to_numpy()
        for column in entries.groupBy("cell").count().toArrow().columns
    )
    cell_sizes = np.bincount(
        cells, sizes, len(codebooks.first) * len(codebooks.second)
    ).astype(np.int64)
    required_probes = _count_required_probes(
        codebooks, entries, sample[:max_calibration_queries], k
    )
    n_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return MultiIndex(
        codebooks,
        entries,
        cell_sizes,
        n_probes,
        float((required_probes <= n_probes).mean()),
    )


def search(index: MultiIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the cosine similarity of the original vectors in double precision, with ties broken by the
    smaller ``vec_id``. A query never matches the entry with its own id, and returns fewer than ``k`` rows only
    if the index has too few entries. Queries that would be invalid as index entries return no rows.

    Cells are concatenated and split into equal-sized shards, so a skewed cell is spread across many tasks.
    Each task holds one shard in memory at a time and streams the queries routed to it.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    n_probes = index.n_probes
    dimension = codebooks.dimension
    n_entries = int(index.cell_sizes.sum())
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_size = min(
        max(n_entries // n_tasks + 1, _MIN_SHARD_ENTRIES),
        _MAX_ARRAY_ELEMENTS // dimension + 1,
    )
    cell_offsets = spark.sparkContext.broadcast(sizes_to_offsets(index.cell_sizes))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            id_hash = mix64(batch["vec_id"].to_numpy()).view(np.int64)
            position = cell_offsets.value[cell] + id_hash % (
                cell_offsets.value[cell + 1] - cell_offsets.value[cell]
            )
            yield batch.append_column("shard", pa.array(position // shard_size))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                yield _plan_shard_probes(
                    batch[start : start + _QUERY_BATCH_SIZE],
                    codebooks,
                    cell_offsets.value,
                    shard_size,
                    n_probes,
                    k,
                )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(batches, dimension, k)

    valid_queries = select_valid_vectors(queries).filter(F.size("vector") == dimension)
    probes = valid_queries.mapInArrow(
        route_queries, _extend_schema(valid_queries, "shard bigint, cells array<int>")
    )
    sharded_entries = index.entries.mapInArrow(
        assign_shards, _extend_schema(index.entries, "shard bigint")
    )
    combined = sharded_entries.unionByName(probes, allowMissingColumns=True)
    partitioned = combined.repartitionById(
        min(n_entries // shard_size + 1, n_tasks),
        (F.col("shard") % n_tasks).cast("int"),
    )
    hits = partitioned.sortWithinPartitions(
        "shard", F.col("cell").asc_nulls_last(), "vec_id"
    ).mapInArrow(rerank, _HIT_SCHEMA)
    return _select_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def iter_nearest_cells(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield cells in ascending order of summed distance. The heap holds only the frontier of the sorted grid."""
    rows = first_distances.argsort(kind="stable")
    columns = second_distances.argsort(kind="stable")
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    rows = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(
                frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
            )


def _count_required_probes(
    codebooks: Codebooks, entries: DataFrame, queries: Vectors, k: int
) -> np.ndarray:
    """Count the cells that must be probed to find each true neighbour of the calibration queries."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_indices = np.arange(len(queries.ids))
        for batch in filter(len, batches):
            yield find_nearest_entries(
                queries, pa.table(batch), [(query_indices, 0, len(batch))], k
            )

    ground_truth = _select_top_k(
        entries.mapInArrow(brute_force_search, _HIT_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    required_probes = []
    for query_id, first_distances, second_distances in zip(
        queries.ids, *codebooks.distances(queries.units)
    ):
        distances = np.add.outer(first_distances, second_distances).ravel()
        required_probes += [
            (distances <= distances[cell]).sum()
            for cell in cells[query_ids == query_id]
        ]
    return np.array(required_probes or [1])


def _plan_shard_probes(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_offsets: np.ndarray,
    shard_size: int,
    n_probes: int,
    k: int,
) -> pa.RecordBatch:
    """Return the ``cells`` to probe per query and shard, going past ``n_probes`` if there are too few candidates."""
    sizes = np.diff(cell_offsets).tolist()
    probe_lists = []
    for distances in zip(
        *codebooks.distances(Vectors.of(queries, codebooks.dimension).units)
    ):
        probe_cells, n_candidates = [], 0
        for n_probed, cell in enumerate(iter_nearest_cells(*distances)):
            if n_probed >= n_probes and n_candidates > k:
                break
            if sizes[cell]:
                probe_cells.append(cell)
                n_candidates += sizes[cell]
        probe_lists.append(np.sort(np.array(probe_cells, np.int32)))
    (query_indices, _), cells = ragged_indices(
        np.array([len(probe_cells) for probe_cells in probe_lists])
    ), np.concatenate(probe_lists)
    first_shard = cell_offsets[cells] // shard_size
    probe_indices, shard_deltas = ragged_indices(
        (cell_offsets[cells + 1] - 1) // shard_size - first_shard + 1
    )
    query_indices = query_indices[probe_indices]
    shard = first_shard[probe_indices] + shard_deltas
    offsets = find_run_offsets(query_indices, shard)
    routed_queries = queries.take(query_indices[offsets[:-1]]).append_column(
        "shard", pa.array(shard[offsets[:-1]])
    )
    return routed_queries.append_column(
        "cells", to_list_array(offsets, cells[probe_indices])
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard. Rows must be sorted by shard: entries first, by cell, then queries (null ``cell``)."""

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            shard, is_query = batch["shard"].to_numpy(), batch[
                "cell"
            ].is_null().to_numpy(zero_copy_only=False)
            offsets = find_run_offsets(shard, is_query)
            yield from (
                (shard[start], is_query[start], batch[start:end])
                for start, end in zip(offsets, offsets[1:])
            )

    for _, shard_runs in groupby(iter_runs(), key=lambda run: run[0]):
        entry_batches = []
        for _, is_query, rows in shard_runs:
            if not is_query:
                entry_batches.append(rows)
            elif entry_batches:
                entries = pa.Table.from_batches(entry_batches)
                probe_cells = rows["cells"].flatten().to_numpy()
                query_indices = rows["cells"].value_parent_indices().to_numpy()
                order = probe_cells.argsort(kind="stable")
                offsets = find_run_offsets(probe_cells[order])
                cells = probe_cells[order[offsets[:-1]]]
                entry_ranges = (
                    entries["cell"].to_numpy().searchsorted([cells, cells + 1])
                )
                probe_groups = zip(
                    np.split(query_indices[order], offsets[1:-1]), *entry_ranges
                )
                yield find_nearest_entries(
                    Vectors.of(rows, dimension), entries, probe_groups, k
                )


def _extend_schema(df: DataFrame, extra_fields: str) -> str:
    return ", ".join([*map(" ".join, df.dtypes), extra_fields])


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)
