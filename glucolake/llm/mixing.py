"""Mix data sources to target weights using only DataFrame functions.

Water-filling allocates a word budget by weight: a source whose allocation exceeds ``max_epochs`` epochs
is capped, and the excess is redistributed among the others until none exceeds its cap. Each source then
contributes its full epochs plus a seeded sample for the fractional epoch. Only sums are collected to the
driver, so the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.llm.corpus import uniform, sanitize_text
from glucolake.operators.numbering import number_by_range_partition
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count, 0 for null text) for each document."""
    size = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    return materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            size.alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    sources = materialize(sizes.select("source", F.lit(0).alias("corpus")).distinct())
    numbered = number_by_range_partition(
        sources, ["corpus"], [F.col("source").asc_nulls_last()], "place"
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``source_size``, ``target`` and sampling parameters for each source in :func:`compute_document_sizes`.

    ``budget`` is in words and defaults to the corpus size; if it cannot be met, every weighted source is
    capped. Null is treated as a regular source. A source without a positive, finite ``weight`` gets a target
    of zero, and a source with several weights uses the largest. Every document is included ``whole_epochs``
    times, plus once more if its random draw under ``seed`` is at most ``last_draw``. The sampled word count is
    within half a document of the target, where rows with the same id (or a null id) are sampled as one document.
    """
    if max_epochs <= 0 or budget is not None and budget < 0:
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    weight = F.col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_null_safe_source_key())
        .agg(F.max(weight).alias("weight"))
    )
    totals = sizes.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = materialize(
        totals.join(valid_weights, "key", "left").fillna({"weight": 0.0})
    )

    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(sources, cap, budget)
    targets = sources.withColumn(
        "target",
        F.when(weight > 0, F.least(cap, weight * words_per_weight)).otherwise(0.0),
    )
    epochs = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(0)
    targets = targets.withColumn("whole_epochs", epochs)
    plan = targets.join(
        _compute_sampling_cutoffs(sizes, targets, seed), "key", "left"
    ).withColumn("seed", F.lit(seed))
    return materialize(
        plan.select(
            "key.source", "source_size", "target", "whole_epochs", "last_draw", "seed"
        )
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and the planned ``copies`` to each row of :func:`compute_document_sizes`."""
    with_counts = _with_copy_counts(sizes.select("doc_id", "source", "size"), plan)
    return with_counts.select("row.*", "source_size", "target", "copies")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan specifies, preserving all columns."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return _with_copy_counts(docs, plan).select("row", repeats).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``. Spark broadcasts the materialized plan if it fits, and otherwise splits skewed partitions."""
    joined = lookup_join(
        df.select(_null_safe_source_key(), F.struct("*").alias("row")),
        plan.select(_null_safe_source_key(), "*"),
        ["key"],
        "inner",
    )
    in_fractional_epoch = uniform(
        F.col("seed"), F.col("row.doc_id").cast("long")
    ) <= F.col("last_draw")
    return joined.withColumn(
        "copies", F.col("whole_epochs") + F.when(in_fractional_epoch, 1).otherwise(0)
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget: float | None
) -> float:
    """Solve for the words per unit of weight among uncapped sources. The estimate only increases with each pass."""
    words_per_weight, weight = 0.0, F.col("weight")
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_estimate = (
            (total_words if budget is None else budget) - (capped_words or 0)
        ) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Find the cutoff at which each source's documents, ordered by random draw, fill the fractional epoch.

    A source of n documents is split into about sqrt(n) buckets by draw. One running sum over the buckets
    finds the bucket containing the cutoff, and another runs within it, so no window spans a whole source.
    """
    n_buckets = F.ceil(F.sqrt("n_documents")).alias("n_buckets")
    remaining_words = (
        F.col("target") - F.col("whole_epochs") * F.col("source_size")
    ).alias("wanted")
    draws = sizes.select(
        _null_safe_source_key(), "size", uniform(seed, "doc_id").alias("draw")
    )
    draws = lookup_join(
        draws,
        targets.select("key", n_buckets, remaining_words).filter("wanted > 0"),
        ["key"],
        "inner",
    )
    draws = draws.withColumn("bucket", F.floor(F.col("draw") * F.col("n_buckets")))

    def compute_remaining_words(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("key", "wanted", order_column).agg(
            F.sum("size").alias("size")
        )
        preceding_words = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_column)
        ) - F.col("size")
        return totals.withColumn("wanted", F.col("wanted") - preceding_words)

    cutoff_buckets = (
        compute_remaining_words(draws, "bucket")
        .filter("wanted > 0 AND wanted <= size")
        .select("key", "bucket", "wanted")
    )
    candidates = lookup_join(
        draws.drop("wanted"), cutoff_buckets, ["key", "bucket"], "inner"
    )
    return (
        compute_remaining_words(candidates, "draw")
        .filter("size < 2 * wanted")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
