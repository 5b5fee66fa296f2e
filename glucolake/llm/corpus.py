"""DataFrame helpers shared by the corpus operators: text handling, row keys, sampling and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.llm.arrays import find_run_offsets
from glucolake.operators.relational import broadcast_if_small
from glucolake.storage.scratch import materialize

# Tasks process about this much text at a time, which keeps temporary arrays small and in the CPU cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 * SLICE_BYTES


def use_small_batches(spark: SparkSession) -> None:
    """Limit this session's Arrow batches to a few slices of text. This does not affect results.

    Spark's default batch holds tens of megabytes of text, copied several times in both the JVM and Python,
    and neither the executor nor its workers release that memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def uniform(seed: int | Column, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text array at row boundaries into slices of about ``SLICE_BYTES``."""
    offsets = find_run_offsets(
        np.cumsum(pc.binary_length(texts).to_numpy() + 16, dtype=np.int64)
        // SLICE_BYTES
    ).tolist()
    return map(slice, offsets, offsets[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch using :func:`text_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column one slice of rows at a time, producing one result per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in text_slices(texts)
        )

    return apply_to_slices(sanitize_text(column))


def rows_per_task(df: DataFrame, min_rows: int, max_rows: int) -> int:
    """Return the row count per task after an even shuffle, clamped between ``min_rows`` and ``max_rows``."""
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(df.count() // n_tasks, min_rows), max_rows)


def bounded_sample(
    df: DataFrame, limit: int, seed: int, *keys: Column | str
) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``keys``. Inputs within the limit are returned unchanged.

    Rows are prefiltered, so the top-k step processes only slightly more than ``limit`` rows in total.
    """
    count = df.count()
    if count <= limit:
        return df
    sample_key = uniform(seed, *keys)
    return (
        df.filter(sample_key < (1.1 * limit + 100) / count)
        .orderBy(sample_key)
        .limit(limit)
    )


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0 or 1 ``label`` per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    label = F.col(column).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    mean_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.avg(label).alias("label"))
    return mean_labels.filter(F.col("label").isin(0.0, 1.0)).withColumn(
        "label", F.col("label").cast("int")
    )


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop all but one document from each duplicate group, preserving all columns.

    ``members`` lists the rows that belong to a group: ``row`` (their :func:`row_key`), ``group`` and
    ``kept``. If a duplicate id causes several rows of a group to be marked as kept, only one is retained.
    """
    members = materialize(members.select("row", "group", "kept"))
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    kept_members = members.filter("kept")
    drop_keys = members.filter(~F.col("kept")).select("row")
    ties = (
        kept_members.groupBy("group")
        .agg(F.min("row").alias("row"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    if ties.isEmpty():
        return keyed_docs.join(
            broadcast_if_small(drop_keys), "row", "left_anti"
        ).select("document.*")
    drop_keys = drop_keys.union(
        kept_members.join(ties, "group", "left_semi").select("row")
    )
    resolved_ties = keyed_docs.join(
        broadcast_if_small(ties.select("row")), "row", "left_semi"
    ).dropDuplicates(["row"])
    return (
        keyed_docs.join(broadcast_if_small(drop_keys), "row", "left_anti")
        .union(resolved_ties)
        .select("document.*")
    )
