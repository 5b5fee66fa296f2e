"""Test code paths for large or skewed data by forcing them on small inputs, and check query plan efficiency."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucolake.operators import numbering, profiles, relational, typed
from glucolake.operators.components import connected_components
from glucolake.operators.history import find_new_records
from glucolake.plans.history import import_history
from glucolake.queries import analyses, merges, merges_sql, reports, reports_sql
from tests.support import (
    assert_same_rows,
    final_plan,
    plan_metrics,
    record,
    settings,
    sql_result,
    table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("subject_rows", "large_subjects"), [(10_000, 5), (100, 5), (10, 1)]
)
def test_row_numbers_are_independent_of_subject_partitioning(
    spark, monkeypatch, subject_rows, large_subjects
):
    monkeypatch.setattr(numbering, "MAX_SUBJECT_ROWS", subject_rows)
    monkeypatch.setattr(numbering, "MAX_LARGE_SUBJECTS", large_subjects)
    expected = [
        (subject_id, -row_num, row_num)
        for subject_id, size in enumerate([1, 40, 3000, 70])
        for row_num in range(size)
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "subject_id bigint, value int"
    ).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_tuples(
            numbering.number_rows(df, [F.desc("value")], "n")
        ) == sorted(expected)


def test_row_numbering_splits_skewed_subject_across_tasks(spark):
    subject_col = (
        F.when(F.col("id") % 3 == 0, -1)
        .otherwise(F.col("id") % 100)
        .alias("subject_id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = numbering.number_rows(
            spark.range(90_000).select(subject_col, "id"), ["id"], "n"
        )
        skewed_rows = collect_sorted_tuples(
            numbered_df.withColumn("task", F.spark_partition_id()).filter(
                "subject_id = -1"
            ),
            "id",
            "n",
            "task",
        )
    assert [n for _, n, _ in skewed_rows] == list(range(30_000))
    assert len({task for _, _, task in skewed_rows}) >= 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (merges.merge_exports, merges_sql.MERGED_FOLDERS),
        (merges.append_history, merges_sql.REBUILT_HISTORY),
        (merges.accumulate_new, merges_sql.NEW_ROWS),
        (merges.merge_exports_append, merges_sql.APPENDED_MERGE),
        (reports.agp_payload, reports_sql.PROFILE_CHARTS),
    ],
    ids=["merge", "rewrite", "accumulate", "append", "profiles"],
)
def test_jobs_match_sql_with_large_subjects_and_broadcast_disabled(
    spark, monkeypatch, awkward_dir, query, sql
):
    monkeypatch.setattr(numbering, "MAX_SUBJECT_ROWS", 20)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, unoptimized_conf):
        assert_same_rows(query(spark, awkward_dir), sql_result(awkward_dir, sql))


def test_lookup_join_splits_skewed_partition(spark):
    df = spark.range(40_000, numPartitions=8).select(
        F.greatest(F.col("id") - 39_000, F.lit(0)).alias("key"), "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(relational.lookup_join(df, lookup_df, ["key"]))
        assert "skew=true" not in final_plan(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("max_task_edges", [15, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, max_task_edges):
    rng = Random(4)
    edges = [(1, node, node + 1) for node in range(80)] + [
        (2, -1, node) for node in range(60)
    ]
    edges += [(3, rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [
        (4, 5, 5)
    ]
    component_by_node = {}
    for scope, a, b in edges:
        merged = component_by_node.get(
            (scope, a), {(scope, a)}
        ) | component_by_node.get((scope, b), {(scope, b)})
        component_by_node |= dict.fromkeys(merged, merged)

    labels_df = connected_components(
        spark.createDataFrame(edges, "scope bigint, a bigint, b bigint"), max_task_edges
    )
    components = (
        labels_df.groupBy("scope", "component").agg(F.collect_list("node")).collect()
    )
    actual = sorted(
        sorted((scope, node) for node in nodes) for scope, _, nodes in components
    )
    assert actual == sorted(
        map(
            sorted,
            {
                frozenset(component)
                for component in component_by_node.values()
                if len(component) > 1
            },
        )
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        summary_plan = final_plan(reports.monthly_summary(spark, small_dir))
        boluses_plan = final_plan(reports.manual_boluses(spark, small_dir))
    assert (
        "struct<subject_id:bigint,date_text:string,time_text:string,glucose_text:string>"
        in summary_plan
    )
    assert "In(bolus_source" in boluses_plan
    assert (
        summary_plan.count("RLIKE(date_text")
        == summary_plan.count("RLIKE(glucose_text")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.agp_payload,
        analyses.cohort_agp,
        analyses.unusual_days,
        analyses.glucose_episodes,
        merges.union_dedup,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_scans_each_table_once_and_avoids_expensive_operators(
    spark, small_dir, query
):
    plan = final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == (2 if query is analyses.cohort_agp else 1)
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )


def test_history_reads_prune_month_partitions(spark, tmp_path):
    rows = [record(f"2026/{month}/05 07:00:00", 100) for month in (1, 2, 3)]
    history_df = import_history(table(spark, "history_rows", rows), str(tmp_path))
    export_df = table(spark, "export_rows", rows[1:2])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for df in (
            profiles.compute_monthly_profile(
                typed.get_valid_readings(history_df), "2026-02"
            ),
            find_new_records(export_df, history_df),
        ):
            assert (
                "2026-02"
                in final_plan(df).split("PartitionFilters: [")[1].split("]")[0]
            )


def test_report_profiles_aggregate_by_bin_before_shuffle(spark, sample_dir):
    shuffle_counts = plan_metrics(
        reports.agp_payload(spark, sample_dir), "shuffleRecordsWritten"
    )
    assert (
        len(shuffle_counts) == 2
        and max(shuffle_counts) < reports.valid_readings(spark, sample_dir).count() / 5
    )


def test_high_cardinality_bin_has_exact_percentiles_without_collect_list(spark):
    columns = {
        "subject_id": F.lit(1),
        "month": F.lit("2026-01"),
        "dt": F.lit("2026-01-05").cast("timestamp_ntz"),
    }
    curves_df = profiles.compute_report_curves(
        spark.range(200_000).withColumns(columns | {"sg": 40 + F.sqrt("id") / 2})
    )
    expected = np.percentile(
        40 + np.sqrt(np.arange(200_000)) / 2, list(profiles.PERCENTILES.values())
    )
    first_bins = [
        [curve[0] for curve in row]
        for row in collect_sorted_tuples(curves_df, *profiles.PERCENTILES)
    ]
    assert first_bins == [pytest.approx(list(expected))] * 2
    assert "collect_list(sg" not in final_plan(curves_df)


def test_stored_history_is_less_than_twice_source_size(spark, sample_dir, tmp_path):
    source_path = Path(sample_dir, "history_rows.parquet")
    import_history(spark.read.parquet(str(source_path)), str(tmp_path))
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("*.parquet"))
        < 2 * source_path.stat().st_size
    )
