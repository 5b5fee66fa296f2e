"""Test that partition sizes and shuffle volume stay bounded regardless of table layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glucolake import sizing
from glucolake.operators import cohorts, exports, relational
from glucolake.operators.history import rebuild_history
from glucolake.queries import (
    analyses,
    analyses_sql,
    inputs,
    merges,
    merges_sql,
    streams,
    streams_sql,
)
from glucolake.sources.tables import SCHEMAS, table_path
from glucolake.storage import versioned
from glucolake.streaming import reports
from tests.support import (
    NOON,
    assert_same_rows,
    export_text,
    final_plan,
    plan_metrics,
    reading_line,
    record,
    settings,
    sql_result,
    table,
    collect_sorted_tuples,
)

TASK_RECORDS = 4000


@pytest.fixture(scope="module")
def coarse_dir(small_dir, tmp_path_factory) -> str:
    """Copy each small table into a single Parquet row group and return the output directory."""
    output_dir = tmp_path_factory.mktemp("coarse")
    for name in SCHEMAS:
        arrow_table = pq.read_table(table_path(small_dir, name))
        pq.write_table(
            arrow_table,
            table_path(output_dir, name),
            row_group_size=len(arrow_table),
            compression="zstd",
        )
    return str(output_dir)


@pytest.fixture
def session(spark, monkeypatch, coarse_dir):
    """Return a new session with per-task limits well below the size of the `coarse_dir` tables."""
    monkeypatch.setattr(
        sizing,
        "SPLIT_BYTES",
        Path(table_path(coarse_dir, "export_files")).stat().st_size // 6,
    )
    monkeypatch.setattr(sizing, "MAX_SCAN_RECORDS", TASK_RECORDS, raising=False)
    return spark.newSession()


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_single_row_group_history_is_validated_in_parallel(session, coarse_dir):
    history_df = inputs.load_history(session, coarse_dir)
    assert max_partition_rows(history_df) <= TASK_RECORDS < history_df.count()
    assert_same_rows(
        merges.history_quality(session, coarse_dir),
        sql_result(coarse_dir, merges_sql.HISTORY_QUALITY),
    )


def test_history_with_small_row_groups_is_read_without_shuffle(
    session, coarse_dir, tmp_path
):
    arrow_table = pq.read_table(table_path(coarse_dir, "history_rows"))
    pq.write_table(
        arrow_table,
        table_path(tmp_path, "history_rows"),
        row_group_size=TASK_RECORDS // 4,
    )
    assert not plan_metrics(
        inputs.load_history(session, str(tmp_path)), "shuffleRecordsWritten"
    )


@pytest.mark.parametrize(("n_buckets", "tasks_per_file"), [(4, 1), (16, 3)])
def test_write_repartitions_by_bucket_only_for_high_bucket_counts(
    spark, tmp_path, n_buckets, tasks_per_file
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", n_buckets * versioned.PARTITIONS_PER_BUCKET
    )
    versioned_table = versioned.VersionedTable(session, str(tmp_path), owner="id")
    df = versioned_table.add(
        session.range(900, numPartitions=3).withColumn("task", F.spark_partition_id())
    )
    task_counts_df = df.groupBy(F.input_file_name()).agg(
        F.size(F.collect_set("task")).alias("n_tasks")
    )
    assert set(collect_sorted_tuples(task_counts_df, "n_tasks")) == {(tasks_per_file,)}
    assert versioned_table.head().n_buckets == n_buckets
    assert collect_sorted_tuples(
        versioned_table.read(touching=session.range(7, 9)), "id"
    ) == [(7,), (8,)]


def test_rebuild_shuffles_only_noncanonical_timestamp_strings_and_preserves_all_formats(
    spark,
):
    def rebuild_from_timestamps(*timestamps: str):
        return rebuild_history(
            table(
                spark,
                "export_rows",
                [record(timestamp, 100) for timestamp in timestamps],
            ),
            None,
            [],
        )

    canonical = "2026/01/05 07:08:09"
    unpadded = "2026/1/5 7:8:9"
    assert sum(plan_metrics(rebuild_from_timestamps(canonical), "dataSize")) < sum(
        plan_metrics(rebuild_from_timestamps(unpadded), "dataSize")
    )
    timestamps = [
        "0999/01/05 00:00:00",
        canonical,
        unpadded,
        "2026/01/05 7:08:09",
        "2026/03/29 02:30:00",
    ]
    timestamps += ["2026/02/30 07:08:09", " "]
    rebuilt_rows = collect_sorted_tuples(
        rebuild_from_timestamps(*timestamps, *timestamps),
        "idx",
        "date_text",
        "time_text",
    )
    assert [
        f"{date_text} {time_text}" for _, date_text, time_text in rebuilt_rows
    ] == timestamps


def test_single_row_group_export_files_are_parsed_in_parallel(session, coarse_dir):
    files_df = inputs.load_export_files(session, coarse_dir)
    assert max_partition_rows(files_df) <= files_df.count() / 2
    merged_df = merges.merge_across_headers(session, coarse_dir)
    assert_same_rows(merged_df, sql_result(coarse_dir, merges_sql.MERGED_BY_HEADING))


def test_single_row_group_micro_batch_is_processed_in_parallel(
    session, monkeypatch, coarse_dir
):
    original_accumulate = reports.accumulate_exports
    max_partition_fractions = []

    def accumulate_spy(df, location):
        max_partition_fractions.append(max_partition_rows(df) / df.count())
        return original_accumulate(df, location)

    monkeypatch.setattr(reports, "accumulate_exports", accumulate_spy)
    assert_same_rows(
        streams.stream_agp(session, coarse_dir),
        sql_result(coarse_dir, streams_sql.FEED_PROFILES),
    )
    assert max(max_partition_fractions) < 0.6
    assert (
        max_partition_rows(inputs.load_export_rows(session, coarse_dir)) <= TASK_RECORDS
    )


def test_files_parsed_in_single_partition_are_audited_in_parallel(session, coarse_dir):
    assert_same_rows(
        merges.merge_audit(session, coarse_dir),
        sql_result(coarse_dir, merges_sql.MERGE_AUDIT),
    )
    files = [
        {"file_text": export_text(reading_line(n, "07:00", n))} for n in range(3000)
    ]
    assert (
        max_partition_rows(
            exports.split_files(table(session, "export_files", files).coalesce(1))
        )
        <= 1500
    )


def test_header_validation_splits_skewed_subject_across_tasks(session, coarse_dir):
    merged_df = merges.merge_inputs_keep_index(session, coarse_dir)
    assert_same_rows(merged_df, sql_result(coarse_dir, merges_sql.MERGED_INPUTS))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    files_df = session.range(40_000, numPartitions=8).selectExpr(
        "greatest(id - 39000, 0) AS subject_id",
        "id AS file_id",
        "id AS file_ord",
        "array('Index') AS header",
    )
    validated_df = exports.validate_headers(files_df, ["file_ord"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert validated_df.toPandas()["task"].value_counts().max() <= 20_000


def test_single_row_group_readings_are_aggregated_in_parallel(session, coarse_dir):
    readings_df = inputs.load_readings(session, coarse_dir)
    assert max_partition_rows(readings_df) <= TASK_RECORDS < readings_df.count()
    assert_same_rows(
        analyses.cohort_agp(session, coarse_dir),
        sql_result(coarse_dir, analyses_sql.COHORT_PROFILES),
    )


def test_records_written_by_single_task_are_repartitioned_on_read(
    session, coarse_dir, tmp_path
):
    merged_df = merges.merge_exports_append(session, coarse_dir)
    assert_same_rows(merged_df, sql_result(coarse_dir, merges_sql.APPENDED_MERGE))
    versioned_table = versioned.VersionedTable(session, str(tmp_path), owner="id")
    versioned_table.add(
        session.range(12_000, numPartitions=1).withColumn("value", F.xxhash64("id"))
    )
    assert max_partition_rows(versioned_table.read()) <= TASK_RECORDS


def make_noon_readings_df(spark, n_readings: int, subject_col):
    """Create readings with the same timestamp and glucose values cycling from 100 to 199."""
    return spark.range(n_readings, numPartitions=4).select(
        subject_col.alias("subject_id"),
        F.lit(str(NOON)).cast("timestamp_ntz").alias("dt"),
        (100.0 + F.col("id") % 100).alias("sg"),
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_cohort_profiles_avoid_shuffling_one_row_per_subject_and_value(
    spark, broadcast_bytes
):
    readings_df = make_noon_readings_df(spark, 30_000, F.floor(F.col("id") / 100))
    subjects_df = table(
        spark,
        "subjects",
        [{"subject_id": subject_id, "clinic_id": 7} for subject_id in range(200)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        profiles_df = cohorts.compute_cohort_profiles(readings_df, subjects_df)
        assert max(plan_metrics(profiles_df, "shuffleRecordsWritten")) <= 1000
        non_empty_bins = collect_sorted_tuples(
            profiles_df.where("n_readings > 0"),
            "clinic",
            "n_subjects",
            "n_readings",
            "med",
        )
    assert non_empty_bins == [
        ("7", 200, 20_000, 149.5),
        ("ALL", 300, 30_000, 149.5),
        ("NONE", 100, 10_000, 149.5),
    ]


def test_cohort_profiles_use_skew_join_when_subjects_cannot_be_broadcast(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    readings_df = make_noon_readings_df(
        spark, 40_000, F.greatest(F.col("id") - 39_900, F.lit(0))
    )
    subjects_df = table(spark, "subjects", [{"subject_id": 0, "clinic_id": 7}])
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            cohorts.compute_cohort_profiles(readings_df, subjects_df)
        )
        assert_same_rows(
            analyses.cohort_agp(spark, awkward_dir),
            sql_result(awkward_dir, analyses_sql.COHORT_PROFILES),
        )
