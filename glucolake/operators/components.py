"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hashing node among itself and its neighbours. This shrinks
any graph, including long chains, by a roughly constant factor. Once the edge count is small enough, the
remaining graph is labeled in memory to avoid the overhead of many more iterations on very little data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.operators.kernels import label_components
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return one (``scope``, ``node``, ``component``) row for each node with an edge to another node.

    ``edges`` has the bigint columns ``scope``, ``a`` and ``b``; each scope is an independent graph. A
    component's ID is one of its node IDs, not necessarily the lowest.
    """
    graph = materialize(_normalize_edges(edges))
    contractions = []
    while True:
        n_edges, max_scope_edges = (
            graph.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
        )
        if (max_scope_edges or 0) <= max_task_edges:
            break
        contractions.append(
            materialize(_select_merge_targets(graph, seed=len(contractions)))
        )
        graph = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(graph, "a", contractions[-1]), "b", contractions[-1]
                )
            )
        )

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            yield label_components(pd.concat(frames))

    n_partitions = math.ceil(n_edges / max_task_edges) if n_edges else 1
    partitioned_edges = (
        graph.repartition(n_partitions, "scope")
        if n_partitions > 1
        else graph.coalesce(1)
    )
    labels = partitioned_edges.mapInPandas(
        label_partition, "scope bigint, node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "component", labels)
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        "scope", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    a_hash, b_hash, target_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("a", "b", "target")
    )
    return (
        graph.withColumn(
            "target", F.when(a_hash <= b_hash, F.col("a")).otherwise(F.col("b"))
        )
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("scope", "node")
        .agg(F.min_by("target", target_hash).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component IDs from ``labels``, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        "scope", F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, ["scope", column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
