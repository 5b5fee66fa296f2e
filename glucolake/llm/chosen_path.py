"""Set similarity search using the Chosen Path recursion (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run buckets sets by a sampled token, then recursively splits each bucket on ``1 / threshold``
sampled tokens, so that a similar pair is expected to collide on one path. Recursion stops when a
bucket is small enough for brute force, or so dense that no token would split it. Tokens are sampled
with MinHash: the first of each run is a full hash, and the rest come from a sketch of one byte per token.

Buckets that are too large for one task are split by a shuffle; the rest of the recursion runs within tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    to_byte_buffer,
    label_connected_components,
    mix64,
    ragged_indices,
    find_run_offsets,
    sum_segments,
    rebatch_by_group,
)
from glucolake.llm.corpus import rows_per_task
from glucolake.llm.shingles import Shingles
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

SKETCH_TOKENS = 128
# All sets get the runs required for the first depth; sets that need deeper paths get all runs for the second.
_MAX_DEPTHS = (12, 24)
_SPLITS_PER_SHUFFLE = 3
_DENSITY_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class ChosenPathConfig:
    """Search settings. A pair with similarity ``threshold`` is found with probability at least ``target_recall``.

    That is the worst case, where all the pair's shared tokens also occur in many other sets. A pair
    with distinctive text is missed only if all runs (about seventeen) fail at their first token. The largest
    bucket one task handles is the mean number of entries per task, clamped to the ``task_sets`` range.
    """

    threshold: float = 0.8
    target_recall: float = 0.99
    brute_force_sets: int = 64
    task_sets: tuple[int, int] = (512, 50_000)
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall at this depth for a pair at the threshold."""
        survival_prob = 1.0
        second_branch_prob = 1 / self.threshold - 1
        for _ in range(depth - 1):
            collision_prob = self.threshold * survival_prob
            survival_prob = 1 - (1 - collision_prob) * (
                1 - second_branch_prob * collision_prob
            )
        miss_prob = max(1 - self.threshold * survival_prob, 1e-9)
        return math.ceil(
            math.log((1 - self.target_recall) / len(_MAX_DEPTHS), miss_prob)
        )

    @property
    def least_agreement(self) -> float:
        """The minimum fraction of matching sketch bytes, four standard deviations below the threshold."""
        return self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / SKETCH_TOKENS
        )

    def sample_tokens(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's root tokens (one per run) and its MinHash sketch."""
        n_runs = self.runs_for(_MAX_DEPTHS[-1])
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=n_runs + SKETCH_TOKENS, dtype=np.uint64
        )
        roots = mix64(shingles.min_hashes(multipliers[:n_runs]) + multipliers[:n_runs])
        return roots.view(np.int64), mix64(
            shingles.min_hashes(multipliers[n_runs:].astype(np.uint32))
        ).astype(np.uint8)


def find_candidate_groups(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return candidate groups (``leader``, ``id``) of similar sets, given ``id``, ``roots`` and ``sketch``.

    Groups are listed by member, including the leader, rather than by pair. The output may contain duplicate rows.
    """
    groups = []
    for depth in _MAX_DEPTHS:
        # Repeat the earlier runs, since their unfinished buckets have not been compared yet.
        roots = F.explode(F.slice("roots", 1, config.runs_for(depth))).alias("node")
        candidates = materialize(
            _expand_buckets(
                sets.select(roots, "id"), sets.select("id", "sketch"), config, depth
            )
        )
        groups.append(candidates.filter(F.col("leader").isNotNull()))
        unfinished = candidates.filter(F.col("leader").isNull())
        if unfinished.isEmpty():
            break
        sets = materialize(sets.join(unfinished, "id", "left_semi"))
    return reduce(DataFrame.union, groups)


def _expand_buckets(
    entries: DataFrame, sketches: DataFrame, config: ChosenPathConfig, max_depth: int
) -> DataFrame:
    """Expand buckets (``node``, ``id``) into candidate groups. Sets that need deeper paths get a null ``leader``."""
    groups = []
    local_buckets = []
    depth = 1
    max_bucket_size = None
    while True:
        sizes = entries.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("leader")
        )
        sized_entries = materialize(
            lookup_join(entries, sizes.filter("size > 1"), ["node"], "inner")
        )
        max_bucket_size = max_bucket_size or rows_per_task(
            sized_entries, *config.task_sets
        )
        fits_in_task = F.col("size") <= max_bucket_size
        local_buckets.append(
            sized_entries.filter(fits_in_task).select(
                "node", "id", F.lit(depth).alias("depth")
            )
        )
        oversized = sized_entries.filter(~fits_in_task)
        if oversized.isEmpty():
            break
        densities = materialize(_estimate_densities(oversized, sketches))
        is_terminal = (F.col("density") >= config.least_agreement) | F.lit(
            depth == _MAX_DEPTHS[-1]
        )
        terminal = densities.filter(is_terminal)
        splittable = densities.filter(~is_terminal)
        groups.append(
            lookup_join(oversized, terminal, ["node"], "left_semi").select(
                "leader", "id"
            )
        )
        if splittable.isEmpty():
            break
        to_split = lookup_join(oversized, splittable, ["node"], "left_semi")
        if depth == max_depth:
            groups.append(to_split.select(F.lit(None).alias("leader"), "id"))
            break
        n_splits = min(_SPLITS_PER_SHUFFLE, max_depth - depth)
        entries = _descend(to_split.join(sketches, "id"), config, n_splits)
        depth = depth + n_splits

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_buckets(table, config, max_depth)
            for table in rebatch_by_group(batches, "node")
        )

    buckets = (
        reduce(DataFrame.union, local_buckets)
        .join(sketches, "id")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return reduce(
        DataFrame.union,
        groups,
        buckets.mapInArrow(search_partition, "leader bigint, id bigint"),
    )


def _estimate_densities(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate the mean similarity within each bucket from a sample that always includes the leader."""

    def compute_density(table: pa.Table) -> pa.Table:
        sample = _to_sketch_matrix(table.sort_by("id"))
        return pa.table(
            {"node": table["node"][:1], "density": [(sample[:, None] == sample).mean()]}
        )

    is_sampled = F.pmod(F.xxhash64("node", "id"), F.col("size")) < _DENSITY_SAMPLE_SIZE
    members = buckets.filter(is_sampled | (F.col("id") == F.col("leader"))).join(
        sketches, "id"
    )
    return members.groupBy("node").applyInArrow(
        compute_density, "node bigint, density double"
    )


def _descend(members: DataFrame, config: ChosenPathConfig, n_splits: int) -> DataFrame:
    """Return the entries ``n_splits`` levels deeper. A set's paths depend only on the node and its own sketch."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy().view(np.uint64)
            rows = np.arange(len(batch))
            sketches = _to_sketch_matrix(batch)
            for _ in range(n_splits):
                nodes, rows = _split_nodes(nodes, rows, sketches, config)
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "id": batch["id"].take(rows)}
            )

    return members.select("node", "id", "sketch").mapInArrow(
        split, "node bigint, id bigint"
    )


def _search_buckets(
    buckets: pa.Table, config: ChosenPathConfig, max_depth: int
) -> pa.RecordBatch:
    """Run the rest of the recursion breadth-first over a table of complete buckets."""
    ids = buckets["id"].to_numpy()
    depths = buckets["depth"].to_numpy()
    sketches = _to_sketch_matrix(buckets)
    nodes = buckets["node"].to_numpy().view(np.uint64)
    rows = np.arange(len(buckets))
    memberships = []
    while len(rows):
        order = np.lexsort((mix64(ids[rows].view(np.uint64) ^ nodes), nodes))
        nodes, rows = nodes[order], rows[order]
        offsets = find_run_offsets(nodes)
        sizes = np.diff(offsets)
        bucket, position = ragged_indices(sizes)
        # Members are in random order, so adjacent entries are a random sample of the bucket's pairs.
        next_idx = offsets[bucket] + (position + 1) % sizes[bucket]
        density = (
            sum_segments(_sketch_similarity(sketches, rows, rows[next_idx]), offsets)
            / sizes
        )
        is_small = sizes[bucket] <= config.brute_force_sets
        at_max_depth = depths[rows] == max_depth
        is_terminal = ~is_small & (
            (density[bucket] >= config.least_agreement)
            | at_max_depth & (max_depth == _MAX_DEPTHS[-1])
        )

        edges = [(np.flatnonzero(is_terminal), offsets[bucket[is_terminal]])]
        edges += _brute_force(
            sketches, rows, np.where(is_small, sizes[bucket] - 1 - position, 0), config
        )
        component = label_connected_components(
            len(rows), *map(np.concatenate, zip(*edges))
        )
        leaders = ids[rows]
        np.minimum.at(leaders, component, ids[rows])
        unfinished = at_max_depth & ~is_small & ~is_terminal
        to_emit = unfinished | (np.bincount(component)[component] > 1)
        leader = pa.array(leaders[component[to_emit]], mask=unfinished[to_emit])
        memberships.append(pa.table({"leader": leader, "id": ids[rows[to_emit]]}))

        to_split = ~(is_small | is_terminal | at_max_depth)
        (nodes, rows), depths = (
            _split_nodes(nodes[to_split], rows[to_split], sketches, config),
            depths + 1,
        )
    distinct = (
        pa.concat_tables(memberships)
        .group_by(["leader", "id"], use_threads=False)
        .aggregate([])
    )
    return pa.record_batch(
        [column.combine_chunks() for column in distinct.columns], distinct.column_names
    )


def _brute_force(
    sketches: np.ndarray,
    rows: np.ndarray,
    n_following: np.ndarray,
    config: ChosenPathConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each entry with the next ``n_following`` entries, and yield the index pairs with similar sketches."""
    indices = np.arange(len(rows))
    for step in range(1, n_following.max() + 1):
        indices = indices[n_following[indices] >= step]
        matches = indices[
            _sketch_similarity(sketches, rows[indices], rows[indices + step])
            >= config.least_agreement
        ]
        yield matches, matches + step


def _split_nodes(
    nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray, config: ChosenPathConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node on one or two tokens selected by its hash, for a mean branching factor of ``1 / threshold``."""
    has_second_branch = mix64(nodes) / 2.0**64 < 1 / config.threshold - 1
    branches = mix64(
        np.concatenate([nodes + np.uint64(1), nodes[has_second_branch] + np.uint64(2)])
    )
    rows = np.concatenate([rows, rows[has_second_branch]])
    return mix64(branches + sketches[rows, branches % np.uint64(SKETCH_TOKENS)]), rows


def _sketch_similarity(
    sketches: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    return (
        np.bitwise_count((sketches[a] == sketches[b]).view(np.uint64)).sum(axis=1)
        / SKETCH_TOKENS
    )


def _to_sketch_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(rows["sketch"])[0].reshape(-1, SKETCH_TOKENS)
