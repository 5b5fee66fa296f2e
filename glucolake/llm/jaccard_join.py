"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

Identical shingle sets are deduplicated first. Chosen Path search then generates candidate groups, and
only the candidates' texts are re-read and compared exactly. Comparisons run in tiles, each a pair of
size-bounded blocks. A pair of sets is compared in at most one tile, so tiles emit match counts and
components and the matching pairs are never materialized. Close variants of a heavily duplicated text
provably form a clique, so they are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    label_connected_components,
    matrix_to_lists,
    find_run_offsets,
    rebatch_by_group,
)
from glucolake.llm.chosen_path import ChosenPathConfig, find_candidate_groups
from glucolake.llm.corpus import (
    rows_per_task,
    deduplicate_by_group,
    row_key,
    slice_batches,
    sanitize_text,
)
from glucolake.llm.shingles import compute_shingles
from glucolake.operators.components import connected_components
from glucolake.operators.relational import broadcast_if_small, keep_first, lookup_join
from glucolake.storage.scratch import materialize

# Min and max sets per block. Within these bounds, a block holds about one task's share of the candidates.
BLOCK_SETS = (128, 512)
# When sizing blocks, a long text counts as one set per this many shingles.
SHINGLES_PER_SET = 2000
# For home groups of up to this many blocks, direct comparison is cheaper than detecting cliques first.
_SMALL_GROUP_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two rows match if their shingle sets (lowercased words, split on whitespace) have an exact Jaccard
    similarity of at least ``config.threshold``. ``n_links`` counts a row's matches, including exact duplicates.
    A cluster is a connected component of matching rows, and its ``class_id`` is its smallest ``doc_id``.

    A text shorter than a shingle is a single shingle, so it matches only its exact duplicates; null and blank
    texts are treated as empty. Rows that share an id are separate documents. A cluster with only null ids
    has a null ``class_id``. Exact duplicates and close variants of one text take linear work, however many
    there are. Only n texts whose pairwise similarities are all near the threshold need n² comparisons, in tiles.
    """
    return _assign_clusters(docs, config, shingle_words).select(
        "row.doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster, preserving all columns."""
    duplicates = _assign_clusters(docs, config, shingle_words).filter("n_links > 0")
    return deduplicate_by_group(
        docs,
        duplicates.withColumn(
            "kept", F.col("row.doc_id").eqNullSafe(F.col("class_id"))
        ),
    )


def _assign_clusters(
    docs: DataFrame, config: ChosenPathConfig, shingle_words: int
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    rows = materialize(_compute_sketches(texts, config, shingle_words))
    sets = _deduplicate_sets(rows)
    blocks = _plan_blocks(texts, sets, config, shingle_words)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in rebatch_by_group(slice_batches(batches), "low", "high"):
            yield _compare_tiles(complete_tiles, config.threshold, shingle_words)

    tile_matches = _tiles(texts, blocks).mapInArrow(
        compare_batches, "id bigint, root bigint, n_links bigint"
    )
    clique_matches = blocks.filter(_is_clique()).select(
        "id", "home_root", F.col("home_copies") - F.col("copies")
    )
    return _join_clusters_to_rows(
        rows, sets, _merge_components(tile_matches.union(clique_matches))
    )


def _compute_sketches(
    texts: DataFrame, config: ChosenPathConfig, shingle_words: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = compute_shingles(batch["text"], shingle_words)
            roots, sketches = config.sample_tokens(shingles)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "digest": [digest.tobytes() for digest in shingles.digests()],
                    "n_shingles": np.diff(shingles.bounds),
                    "roots": matrix_to_lists(roots),
                    "sketch": [sketch.tobytes() for sketch in sketches],
                }
            )

    row_ddl = f"row {texts.schema['row'].dataType.simpleString()}"
    return texts.mapInArrow(
        sketch_batches,
        f"{row_ddl}, digest binary, n_shingles bigint, roots array<bigint>, sketch binary",
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Materialize the first row by ``doc_id`` for each digest, with a unique ``id`` and a ``copies`` count."""
    representative = F.struct(
        F.col("row.doc_id").isNull(), "row", "n_shingles", "roots", "sketch"
    )
    deduplicated = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(representative).alias("first")
    )
    columns = (
        "digest",
        "copies",
        "first.row",
        "first.n_shingles",
        "first.roots",
        "first.sketch",
    )
    return materialize(
        deduplicated.select(F.monotonically_increasing_id().alias("id"), *columns)
    )


def _plan_blocks(
    texts: DataFrame, sets: DataFrame, config: ChosenPathConfig, shingle_words: int
) -> DataFrame:
    """Return each candidate set with its block and the ``leaders`` of its groups (at most one per path)."""
    candidates = (
        find_candidate_groups(sets, config)
        .groupBy("id")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    members = candidates.join(sets.select("id", "row", "copies", "n_shingles"), "id")
    sets_per_block = rows_per_task(candidates, *BLOCK_SETS)
    blocks = _assign_blocks(
        members.withColumn("home", F.array_min("leaders")), sets_per_block
    )
    large_groups = blocks.filter(F.col("n_blocks") > _SMALL_GROUP_BLOCKS)
    if large_groups.isEmpty():
        return blocks
    cliques = _find_cliques(
        _join_texts(large_groups, texts), config.threshold, shingle_words
    )
    home_group = F.coalesce("clique", "home").alias("home")
    return _assign_blocks(
        blocks.join(cliques, "id", "left").select(*members.columns, home_group),
        sets_per_block,
    )


def _assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition each home group into ``n_blocks``. A set's ``home`` is its smallest leader or its clique id."""
    weighted_size = F.sum(F.greatest(F.col("n_shingles") / SHINGLES_PER_SET, F.lit(1)))
    aggregates = F.sum("copies").alias("home_copies"), F.min("id").alias("home_root")
    group_stats = members.groupBy("home").agg(
        F.ceil(weighted_size / sets_per_block).alias("n_blocks"), *aggregates
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    return materialize(
        lookup_join(members, group_stats, ["home"], "inner").withColumn(
            "block", block_id
        )
    )


def _find_cliques(
    large_groups: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Find the sets within half the maximum distance of their block's majority set, which identifies their ``clique``.

    Jaccard distance obeys the triangle inequality, so any two sets that close to the same centre match.
    Blocks are random samples of their home group, so they almost always produce the same centre.
    """

    def find_clique_members(block: pa.Table) -> pa.Table:
        centre_hash, similarity = compute_shingles(
            block["text"], shingle_words
        ).around_majority()
        ids = block["id"].filter(similarity > (1 + threshold) / 2 + 1e-9)
        return pa.table(
            {"id": ids, "clique": np.full(len(ids), ~(centre_hash >> 1), np.int64)}
        )

    return materialize(
        large_groups.groupBy("block").applyInArrow(
            find_clique_members, "id bigint, clique bigint"
        )
    )


def _is_clique() -> Column:
    """Check whether the home group is a clique. Clique ids are negative; leader ids never are."""
    return F.col("home") < 0


def _join_texts(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    joined = texts.join(
        broadcast_if_small(blocks.select("id", "row", "copies", "block")), "row"
    )
    return keep_first(joined.drop("row"), ["id"], ["block"])


def _tiles(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each text to the (``low``, ``high``) tiles pairing its block with its candidates' home group blocks."""
    groups = blocks.withColumn("leader", F.explode("leaders"))
    leader_homes = groups.select("leader", "home", "n_blocks").distinct()
    candidates = lookup_join(
        groups.select("leader", "id", F.col("home").alias("own")),
        leader_homes,
        ["leader"],
        "inner",
    )
    target_groups = (
        candidates.filter(~_is_clique() | (F.col("home") != F.col("own")))
        .select("id", "home", "n_blocks")
        .distinct()
    )
    exploded = target_groups.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    target_blocks = exploded.select("id", F.xxhash64("home", "number").alias("other"))
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    replicated = (
        _join_texts(blocks, texts)
        .join(target_blocks, "id")
        .select(*tile_key, "id", "block", "copies", "text")
    )
    return replicated.repartition("low", "high").sortWithinPartitions(
        "low", "high", "id"
    )


def _compare_tiles(
    tiles: pa.Table, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    """Return each matched set's match count and the smallest id in its connected component, per tile."""
    ids, block, copies, low, high = (
        tiles[name].to_numpy() for name in ("id", "block", "copies", "low", "high")
    )
    shingles = compute_shingles(tiles["text"], shingle_words)
    offsets = find_run_offsets(low, high)
    n_links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for start, end in zip(offsets, offsets[1:]):
        tile = slice(start, end)
        intersections = shingles.overlaps(start, end)
        sizes = intersections.diagonal()
        is_match = intersections / (sizes[:, None] + sizes - intersections) >= threshold
        is_match &= (
            block[tile, None] != block[tile]
            if low[start] != high[start]
            else ids[tile, None] != ids[tile]
        )
        n_links[tile] = is_match @ copies[tile]
        roots[tile] = ids[tile][
            label_connected_components(end - start, *np.nonzero(is_match))
        ]
    return pa.record_batch({"id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _merge_components(partial_results: DataFrame) -> DataFrame:
    """Return each matched set's total ``n_links`` and its ``group``. Only roots from different tiles need merging."""
    aggregates = (
        F.sum("n_links").alias("n_links"),
        F.min("root").alias("node"),
        F.collect_set("root").alias("roots"),
    )
    matched_sets = materialize(partial_results.groupBy("id").agg(*aggregates))
    edge_columns = F.col("node").alias("a"), F.explode("roots").alias("b")
    components = connected_components(
        matched_sets.select(F.lit(0).cast("long").alias("scope"), *edge_columns)
    )
    group = F.coalesce("component", "node").alias("group")
    return lookup_join(
        matched_sets, components.select("node", "component"), ["node"]
    ).select("id", "n_links", group)


def _join_clusters_to_rows(
    rows: DataFrame, sets: DataFrame, matched_sets: DataFrame
) -> DataFrame:
    """Join cluster ids and match counts back to the rows. The lookup covers only sets with a match or a duplicate."""
    duplicates = sets.join(matched_sets, "id", "left").filter(
        (F.col("copies") > 1) | F.col("group").isNotNull()
    )
    n_links = (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
    duplicates = materialize(
        duplicates.select(
            "digest", "row.doc_id", F.coalesce("group", "id").alias("group"), n_links
        )
    )
    cluster_ids = duplicates.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    cluster_lookup = lookup_join(duplicates.drop("doc_id"), cluster_ids, ["group"])
    return lookup_join(rows.select("row", "digest"), cluster_lookup, ["digest"]).select(
        "row",
        "group",
        F.coalesce("class_id", "row.doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
