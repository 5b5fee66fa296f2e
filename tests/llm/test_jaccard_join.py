"""Test near-duplicate clusters and link counts against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glucolake.llm import jaccard_join, queries
from glucolake.llm.chosen_path import (
    SKETCH_TOKENS,
    ChosenPathConfig,
    find_candidate_groups,
)
from glucolake.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = text.lower().split()
        shingle_sets[doc_id] = {
            hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))
        }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if 0.7 < len(set_a) / len(set_b) < 1.3 and 9 * len(set_a & set_b) >= 4 * (
            len(set_a) + len(set_b)
        ):
            link_counts.update((a, b))
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts
    )


def make_edge_case_corpus() -> list[str]:
    rng = Random(5)
    base_words = words(150, 1)
    shared_prefix = random_text(60, 2)
    chain_words = words(1200, 3)
    dense = [
        " ".join(f"e{n}" if rng.random() < 0.01 else word for word in base_words)
        for n in range(200)
    ]
    boilerplate = [
        f"{shared_prefix} {random_text(rng.randint(2, 50), 100 + n)}"
        for n in range(250)
    ]
    chain = [" ".join(chain_words[start : start + 200]) for start in range(0, 1000, 15)]
    # Sharing eight of ten shingles is exactly at the Jaccard threshold; sharing seven is below it.
    borderline = [
        " ".join(words(14, 500 + n)[:length])
        for n in range(20)
        for length in (14, 12 - n % 2)
    ]
    return dense + boilerplate + chain + borderline + [chain[0].upper()] * 100


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        collect_sorted_tuples(
            queries.read(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("search", "block_sets"),
    [
        (ChosenPathConfig(), (500, 500)),
        (ChosenPathConfig(brute_force_sets=6, task_sets=(20, 20)), (16, 16)),
    ],
    ids=["in tasks", "by shuffles and tiles"],
)
def test_matches_brute_force_on_edge_case_corpus(
    spark, monkeypatch, search, block_sets
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    texts = make_edge_case_corpus()
    clusters_df = find_near_duplicates(make_documents_df(spark, texts), search)
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_on_tiles(texts, blocks):
        tile_row_counts.append(original_tiles(texts, blocks).count())
        return original_tiles(texts, blocks)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    text_col = F.concat_ws(
        " ", F.lit(random_text(70, 1)), "id", F.lit(random_text(70, 2))
    ).alias("text")
    clusters_df = find_near_duplicates(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text_col)
    )
    assert collect_sorted_tuples(
        clusters_df.groupBy("class_id", "n_links").count()
    ) == [(0, 29_999, 30_000)] and tile_row_counts == [0]


def test_run_count_increases_with_depth_and_target_recall():
    search = ChosenPathConfig()
    assert 0.2 ** search.runs_for(1) <= 0.005 < 0.2 ** (search.runs_for(1) - 1)
    assert (
        search.runs_for(1)
        < search.runs_for(12)
        < ChosenPathConfig(target_recall=0.9999).runs_for(12)
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(target_recall=1)


@pytest.mark.parametrize(
    "search",
    [ChosenPathConfig(), ChosenPathConfig(task_sets=(100, 100))],
    ids=["in tasks", "by shuffles"],
)
def test_each_run_finds_planted_pair_when_search_exceeds_initial_depth(spark, search):
    rng = np.random.default_rng(1)
    n_background = 4000
    n_runs = search.runs_for(24)
    pairs = n_background + np.arange(2 * n_runs).reshape(-1, 2)
    ids = np.arange(n_background + pairs.size)
    # Background sketches each keep 75% of a template, so their buckets are neither small nor dense at depth 12.
    sketches = np.tile(
        rng.integers(256, size=SKETCH_TOKENS, dtype=np.uint8), (len(ids), 1)
    )
    mutation_mask = rng.random((n_background, SKETCH_TOKENS)) < 0.25
    sketches[:n_background][mutation_mask] = rng.integers(256, size=mutation_mask.sum())
    # Each planted pair keeps the full template and shares a root in just one run, where it is the background's root.
    roots = rng.integers(1 << 62, size=(len(ids), n_runs))
    roots[:n_background] = roots[pairs.T, np.arange(n_runs)] = roots[0].copy()
    # For pairs planted in later runs, each member also shares the background's root in a different early run.
    roots[pairs[search.runs_for(12) :], [0, 1]] = roots[0, :2]
    sketch_table = pa.table(
        {
            "id": ids,
            "roots": roots.tolist(),
            "sketch": [sketch.tobytes() for sketch in sketches],
        }
    )
    groups_df = find_candidate_groups(
        spark.createDataFrame(sketch_table), search
    ).filter(F.col("id") >= n_background)
    leaders_by_id = dict(groups_df.groupBy("id").agg(F.collect_set("leader")).collect())
    assert (
        sum(
            not set(leaders_by_id.get(a, [])).isdisjoint(leaders_by_id.get(b, []))
            for a, b in pairs
        )
        == n_runs
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    text = random_text(100, 2)
    pairs = [
        (2, None),
        (1, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A  b"),
        (6, "a b c"),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    pairs += [
        (None, text),
        (9, f"{text} x"),
        (9, f"{text} x"),
        (9, f"{text} y"),
        (9, "other"),
        (None, "nameless"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, pairs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in rows(deduplicated_df)) == {
        1: 1,
        4: 1,
        6: 1,
        7: 1,
        9: 2,
        None: 1,
    }


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
