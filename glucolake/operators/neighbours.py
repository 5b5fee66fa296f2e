"""Approximate nearest neighbour search over median daily profiles, using a forest of random projection trees.

Each tree sorts all profiles by their hyperplane hash, which gives balanced range partitions at any scale.
Each task splits its ranges further into small leaves and compares profiles only within a leaf. The cost
of a tree per subject is therefore independent of the number of subjects. Trees are added until recall on
a sample of subjects, measured against a brute-force search, reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucolake.operators import profiles
from glucolake.operators.kernels import (
    compute_hyperplane_hashes,
    split_into_leaves,
    find_nearest_in_block,
)
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

LEAF_ROWS = 512
TREES_PER_PASS = 6
_RECALL_SAMPLE_SIZE = 256
_ROWS_PER_TASK = 50_000
_PAIR_SCHEMA = "subject_id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ``neighbours`` found, the ``recall`` on the sampled subjects, and the number of trees used."""

    neighbours: DataFrame
    recall: float
    n_trees: int


def compute_median_profiles(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the 48 half-hour medians as ``profile`` for each subject with readings in every bin."""
    medians = profiles.compute_global_curves(readings, history).select(
        "subject_id", F.col("med").alias("profile")
    )
    return medians.where(F.forall("profile", F.isnotnull))


def find_nearest_profiles(
    subject_profiles: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    leaf_rows: int = LEAF_ROWS,
) -> NeighbourSearchResult:
    """Find each subject's ``k`` approximate nearest neighbours by Euclidean distance, breaking ties by lower id.

    Distances are exact. Recall is the fraction of them that do not exceed the distance to the true k-th neighbour.
    """
    all_profiles = materialize(subject_profiles)
    # Duplicate profiles share one search, and only their first k + 1 subjects can be anyone's neighbours.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("subject_id")
    )
    candidates = materialize(
        all_profiles.withColumn("twin_no", duplicate_rank).where(
            F.col("twin_no") <= k + 1
        )
    )
    n_candidates = candidates.count()
    sample_pool = candidates.where(
        F.pmod(F.xxhash64("subject_id"), F.lit(n_candidates + 1))
        <= 2 * _RECALL_SAMPLE_SIZE
    )
    sample = (
        sample_pool.orderBy(F.xxhash64("subject_id"))
        .limit(max(_RECALL_SAMPLE_SIZE, k + 1))
        .toArrow()
        .to_pandas()
    )

    # Search for k + 1 neighbours, because each subject also matches itself.
    def search_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (find_nearest_in_block(sample, batch, k + 1) for batch in batches)

    ground_truth = _keep_k_nearest(
        candidates.mapInPandas(search_exact, _PAIR_SCHEMA), k + 1
    )
    radii = materialize(
        ground_truth.groupBy("subject_id").agg(F.max("distance").alias("radius"))
    )
    best_pairs = candidates.sparkSession.createDataFrame([], _PAIR_SCHEMA)
    n_trees = 0
    recall = -1.0
    while recall < min(target_recall, 1.0):
        trees = range(
            n_trees, n_trees + (TREES_PER_PASS // 3 if n_trees else TREES_PER_PASS)
        )
        pairs = _search_trees(candidates, n_candidates, sample, trees, k + 1, leaf_rows)
        best_pairs = materialize(
            _keep_k_nearest(best_pairs.union(pairs).distinct(), k + 1).drop("place")
        )
        n_trees = trees.stop
        sample_pairs = best_pairs.where(
            F.col("neighbour_id") != F.col("subject_id")
        ).join(F.broadcast(radii), "subject_id")
        is_true_neighbour = (F.col("distance") <= F.col("radius")).cast("int")
        recall = sample_pairs.agg(
            F.coalesce(F.avg(is_true_neighbour), F.lit(1.0))
        ).first()[0]

    by_profile = best_pairs.join(candidates.where("twin_no = 1"), "subject_id").select(
        "profile", "neighbour_id", "distance"
    )
    neighbours = lookup_join(all_profiles, by_profile, ["profile"], "inner").where(
        F.col("neighbour_id") != F.col("subject_id")
    )
    return NeighbourSearchResult(
        _keep_k_nearest(neighbours, k).select(
            "subject_id", "place", "neighbour_id", "distance"
        ),
        recall,
        n_trees,
    )


def _search_trees(
    candidates: DataFrame,
    n_candidates: int,
    sample: pd.DataFrame,
    trees: range,
    k: int,
    leaf_rows: int,
) -> DataFrame:
    """Find the ``k`` nearest neighbours within the same leaf, for each candidate and tree."""

    def hash_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            vectors, sample_vectors = np.stack(batch["profile"]), np.stack(
                sample["profile"]
            )
            yield from (
                batch.assign(
                    tree=tree,
                    code=compute_hyperplane_hashes(vectors, sample_vectors, tree),
                )
                for tree in trees
            )

    def search_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, block in (
            group for batch in batches for group in batch.groupby("tree")
        ):
            for indices in split_into_leaves(
                np.stack(block["profile"]), leaf_rows, np.random.default_rng([tree, 1])
            ):
                leaf = block.iloc[indices]
                # Pad an undersized leaf with the sample, so that every subject gets k neighbours.
                targets = (
                    leaf
                    if len(leaf) >= k
                    else pd.concat([leaf, sample]).drop_duplicates("subject_id")
                )
                yield find_nearest_in_block(leaf, targets, k)

    schema = "subject_id bigint, profile array<double>, tree int, code bigint"
    order = ("tree", "code", "subject_id")
    hashed = candidates.select("subject_id", "profile").mapInPandas(
        hash_profiles, schema
    )
    n_tasks = math.ceil((n_candidates * len(trees) + 1) / _ROWS_PER_TASK)
    return (
        hashed.repartitionByRange(n_tasks, *order)
        .sortWithinPartitions(*order)
        .mapInPandas(search_leaves, _PAIR_SCHEMA)
    )


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("subject_id").orderBy("distance", "neighbour_id")
    )
    return pairs.withColumn("place", rank).where(F.col("place") <= k)
