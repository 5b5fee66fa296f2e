"""Overlap analysis of a subject's exports: pairwise similarity, overlap chains and redundant exports.

Overlapping exports share thousands of records, but nearly all of those appear in exactly the same
exports. Records are therefore first aggregated into *groups*, one per set of containing exports, and all
analysis runs on the groups. The cost then scales with the number of overlaps, not with their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.operators.components import connected_components
from glucolake.operators.history import fill_null_cells
from glucolake.operators.kernels import needed_exports
from glucolake.operators.numbering import number_by_range_partition
from glucolake.operators.relational import lookup_join, assign_join_tiles
from glucolake.operators.typed import with_time
from glucolake.settings import CONTENT_COLUMNS
from glucolake.storage.scratch import materialize

EXPORT_KEY = ["subject_id", "export_id"]
GROUP_KEY = ["subject_id", "group"]

EXPORTS_PER_TILE = 1000
MAX_TASK_ROWS = 1_000_000


def group_records_by_export_set(export_rows: DataFrame) -> DataFrame:
    """Return a materialized table with one row per record group and export that contains it.

    Each row has the group's ``n_contents``, ``n_holders``, ``first_export`` and ``last_export``. Records
    and export sets are identified by 128-bit fingerprints, so that rows stay narrow and no list
    of exports is ever collected, even for a record that appears in every export.
    """
    content_key = ["subject_id", "content_1", "content_2"]
    fingerprint = [
        hash_col.alias(name)
        for hash_col, name in zip(_fingerprint(*CONTENT_COLUMNS), content_key[1:])
    ]
    export_records = (
        fill_null_cells(export_rows).select(*EXPORT_KEY, *fingerprint).distinct()
    )
    stat_columns = ["n_holders", "first_export", "last_export"]
    representatives = (
        export_records.groupBy(*content_key)
        .agg(
            F.count("*").alias("n_holders"),
            F.min("export_id").alias("first_export"),
            F.max("export_id").alias("last_export"),
            *(
                F.bit_xor(hash_col).alias(f"holders_{n}")
                for n, hash_col in enumerate(_fingerprint("export_id"), start=1)
            ),
        )
        .groupBy("subject_id", *stat_columns, "holders_1", "holders_2")
        .agg(
            F.count("*").alias("n_contents"),
            F.min("content_1").alias("content_1"),
            F.min_by("content_2", "content_1").alias("content_2"),
        )
    )
    # The exports that contain a group's representative record are exactly those that contain the whole group.
    members = export_records.join(representatives.hint("shuffle_hash"), content_key)
    return materialize(
        members.select(
            *EXPORT_KEY,
            F.concat_ws(":", *content_key[1:]).alias("group"),
            "n_contents",
            *stat_columns,
        )
    )


def compute_export_overlap(
    export_rows: DataFrame, tile_exports: int = EXPORTS_PER_TILE
) -> DataFrame:
    """Compute the shared record count and Jaccard similarity for each overlapping pair of a subject's exports.

    Only dated records count. The self-join is on the record group, so it never pairs disjoint exports.
    """
    members = group_records_by_export_set(_filter_dated_rows(export_rows))
    n_tiles = F.ceil(F.col("n_holders") / tile_exports)
    left = assign_join_tiles(
        members, "export_id", own=("tile_a", n_tiles), other=("tile_b", n_tiles)
    )
    right = assign_join_tiles(
        members, "export_id", own=("tile_b", n_tiles), other=("tile_a", n_tiles)
    )
    tile_key = [*GROUP_KEY, "tile_a", "tile_b"]
    pairs = (
        left.select(*tile_key, F.col("export_id").alias("export_a"), "n_contents")
        .join(
            right.select(*tile_key, F.col("export_id").alias("export_b")).hint(
                "shuffle_hash"
            ),
            tile_key,
        )
        .where(F.col("export_a") < F.col("export_b"))
        .groupBy("subject_id", "export_a", "export_b")
        .agg(F.sum("n_contents").alias("n_shared"))
    )
    sizes = members.groupBy(*EXPORT_KEY).agg(F.sum("n_contents"))
    for side in "ab":
        join_key = ["subject_id", f"export_{side}"]
        pairs = lookup_join(pairs, sizes.toDF(*join_key, f"n_{side}"), join_key)
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(
        "subject_id",
        "export_a",
        "export_b",
        "n_a",
        "n_b",
        "n_shared",
        jaccard.alias("overlap"),
    )


def find_overlap_chains(export_rows: DataFrame) -> DataFrame:
    """Return each export's chain (its connected component of overlapping exports), with its size and time span."""
    spans = (
        with_time(export_rows)
        .groupBy(*EXPORT_KEY)
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )
    labelled = materialize(
        _with_component(
            spans, group_records_by_export_set(_filter_dated_rows(export_rows))
        )
    )
    chains = labelled.groupBy("subject_id", "component").agg(
        F.min("export_id").alias("chain_id"),
        F.count("*").alias("n_exports"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )
    return lookup_join(
        labelled.select(*EXPORT_KEY, "component"), chains, ["subject_id", "component"]
    ).drop("component")


def prune_exports(
    export_rows: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Flag which exports to ``keep``, oldest first. An export is redundant if the remaining ones cover its records.

    Equivalently, an export is kept if and only if it is the last to contain a group that no kept export covers.
    Exports with unique records are kept up front, covering all their groups. The rest is order-dependent and
    is processed in steps of bounded size, with independent chains running in parallel.
    """
    members = group_records_by_export_set(export_rows)
    kept_exports = members.where(F.col("n_holders") == 1).select(*EXPORT_KEY)
    pending, n_steps = _assign_components_and_steps(
        materialize(_drop_covered_groups(members, kept_exports)), max_task_rows
    )
    for step in range(n_steps):
        batch = pending.where(F.col("step") == step).select(
            *EXPORT_KEY, "component", "group", "last_export"
        )
        newly_kept = materialize(
            batch.groupBy("subject_id", "component").applyInPandas(
                needed_exports, kept_exports.schema
            )
        )
        kept_exports = kept_exports.unionByName(newly_kept)
        if step + 1 < n_steps:
            pending = materialize(
                _drop_covered_groups(pending, newly_kept).where(F.col("step") > step)
            )
    sizes = members.groupBy(*EXPORT_KEY).agg(F.sum("n_contents").alias("n_contents"))
    return sizes.join(
        kept_exports.withColumn("keep", F.lit(True)), EXPORT_KEY, "left"
    ).fillna({"keep": False})


def _assign_components_and_steps(
    members: DataFrame, max_task_rows: int
) -> tuple[DataFrame, int]:
    """Split members into independent ``component``s, and each of those into ordered ``step``s that fit in one task."""
    max_subject_rows = (
        members.groupBy("subject_id").count().agg(F.max("count")).first()[0] or 0
    )
    if max_subject_rows <= max_task_rows:
        return members.withColumns({"component": F.lit(0), "step": F.lit(0)}), 1
    labelled = _with_component(members, members)
    numbered = number_by_range_partition(
        labelled, ["subject_id", "component"], ["export_id", "group"], "n"
    )
    steps = materialize(
        numbered.groupBy(*EXPORT_KEY).agg(
            F.floor(F.min("n") / max_task_rows).alias("step")
        )
    )
    return numbered.join(steps, EXPORT_KEY), steps.agg(F.max("step")).first()[0] + 1


def _drop_covered_groups(members: DataFrame, kept_exports: DataFrame) -> DataFrame:
    covered_groups = (
        members.join(kept_exports, EXPORT_KEY, "left_semi")
        .select(*GROUP_KEY)
        .distinct()
    )
    return lookup_join(members, covered_groups, GROUP_KEY, "left_anti")


def _with_component(exports: DataFrame, members: DataFrame) -> DataFrame:
    """Add each export's connected ``component``. A group's exports form a star graph centred on its first export."""
    edges = members.select("subject_id", "export_id", "first_export").toDF(
        "scope", "a", "b"
    )
    labels = (
        connected_components(edges)
        .select("scope", "node", "component")
        .toDF(*EXPORT_KEY, "component")
    )
    return exports.join(labels, EXPORT_KEY, "left").withColumn(
        "component", F.coalesce("component", "export_id")
    )


def _filter_dated_rows(rows: DataFrame) -> DataFrame:
    return with_time(rows).where(F.col("dt").isNotNull())


def _fingerprint(*columns: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
