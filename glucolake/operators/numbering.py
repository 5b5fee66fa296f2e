"""Skew-tolerant row numbering within each subject."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.operators.relational import broadcast_if_small
from glucolake.storage.scratch import COMPACT, materialize

# A subject fits one task if it has at most the average rows per core (duplicates included), clamped to these bounds.
MIN_SUBJECT_ROWS = 20_000
MAX_SUBJECT_ROWS = 1_000_000
# Larger subjects are listed in an IN filter. If there are more than this, all subjects are treated as large.
MAX_LARGE_SUBJECTS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def number_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    name: str,
    prepare: Transform = lambda rows: rows,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Number each subject's rows from 0 by ``order``, which must have no ties.

    Rows are first counted per subject. Ordinary subjects are shuffled once, and that shuffle is reused by
    ``prepare``, a per-subject transform such as deduplication. Large subjects are prepared and
    numbered across all tasks. If counting ``rows`` is expensive, pass ``sizes``: any DataFrame whose
    ``count`` column sums to an upper bound on each subject's row count.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("subject_id").orderBy(*order))
        .cast("long")
        - 1
    )
    return transform_by_subject_size(
        rows,
        ordinary=lambda df: prepare(df.repartition("subject_id")).withColumn(
            name, row_index
        ),
        large=lambda df: number_by_range_partition(
            prepare(df), ["subject_id"], order, name
        ),
        sizes=sizes,
    )


def transform_by_subject_size(
    rows: DataFrame,
    ordinary: Transform,
    large: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply one of two equivalent transforms: ``ordinary`` to subjects that fit in one task, ``large`` to the rest."""
    large_subject_ids = _find_large_subjects(
        rows.groupBy("subject_id").count() if sizes is None else sizes
    )
    if len(large_subject_ids) > MAX_LARGE_SUBJECTS:
        return large(rows)
    if not large_subject_ids:
        return ordinary(rows)
    is_large = F.col("subject_id").isin(large_subject_ids)
    return ordinary(rows.filter(~is_large)).unionByName(large(rows.filter(is_large)))


def number_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number the rows of each key from 0 by ``order``, without requiring a key to fit in one partition.

    Rows are range-partitioned by key and order and numbered within each partition; a small table of
    partition sizes then supplies the offsets. The partitions are materialized first, because their
    boundaries are sampled and both consumers must see the same ones, even if executors are
    lost in between. Keys must not be null.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        ),
        **COMPACT,
    )
    sizes = indexed.groupBy(*keys, "_range").agg(
        F.count("*").alias("_size"), F.min("_slot").alias("_first_slot")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_size")
    offsets = sizes.select(
        *keys, "_range", (rows_before - F.col("_first_slot")).alias("_shift")
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), [*keys, "_range"])
    return with_offsets.select(
        *rows.columns, (F.col("_slot") + F.col("_shift")).alias(name)
    )


def _find_large_subjects(sizes: DataFrame) -> list[int]:
    """Return the ids of subjects too large for one task, capped at ``MAX_LARGE_SUBJECTS + 1`` entries."""
    counts = sizes.rollup("subject_id").agg(F.sum("count").alias("n_rows"))
    largest = counts.orderBy(F.desc("n_rows")).take(MAX_LARGE_SUBJECTS + 2)
    rows_per_core = (
        max((row.n_rows for row in largest), default=0)
        / sizes.sparkSession.sparkContext.defaultParallelism
    )
    threshold = min(max(rows_per_core, MIN_SUBJECT_ROWS), MAX_SUBJECT_ROWS)
    return [
        row.subject_id
        for row in largest
        if row.subject_id is not None and row.n_rows > threshold
    ]
