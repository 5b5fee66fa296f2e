"""Test that partition counts scale with table size without changing query results."""

import re
from pathlib import Path

import pytest

from glucolake import sizing
from glucolake.queries import (
    analyses,
    analyses_sql,
    merges,
    merges_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from glucolake.sources.tables import read_table, table_path
from glucolake.storage.versioned import VersionedTable
from tests.support import assert_same_rows, final_plan, sql_result

JOBS = [
    (merges.accumulate_new, merges_sql.NEW_ROWS, "history_rows"),
    (merges.upsert_monthly_summary, merges_sql.UPSERTED_SUMMARY, "history_rows"),
    (merges.history_quality, merges_sql.HISTORY_QUALITY, "history_rows"),
    (reports.refresh_and_report, reports_sql.REFRESHED_SUMMARY, "history_rows"),
    (merges.append_history, merges_sql.REBUILT_HISTORY, "history_rows"),
    (streams.stream_append_history, streams_sql.HISTORY_GROWTH, "history_rows"),
    (merges.merge_across_headers, merges_sql.MERGED_BY_HEADING, "export_files"),
    (streams.stream_agp, streams_sql.FEED_PROFILES, "export_rows"),
    (merges.merge_audit, merges_sql.MERGE_AUDIT, "export_files"),
    (merges.merge_inputs_keep_index, merges_sql.MERGED_INPUTS, "export_files"),
    (analyses.cohort_agp, analyses_sql.COHORT_PROFILES, "history_rows"),
    (merges.merge_exports_append, merges_sql.APPENDED_MERGE, "export_files"),
]


def get_shuffle_partition_count(session) -> int:
    return int(
        re.search(
            r"hashpartitioning\(id#\d+L, (\d+)\)",
            final_plan(session.range(9).repartition("id")),
        )[1]
    )


@pytest.mark.parametrize(
    ("query", "sql", "name"), JOBS, ids=[query.__name__ for query, _, _ in JOBS]
)
def test_scan_and_shuffle_partitions_scale_with_input_size(
    spark, monkeypatch, small_dir, query, sql, name
):
    session = spark.newSession()
    path = table_path(small_dir, name)
    monkeypatch.setattr(sizing, "SPLIT_BYTES", Path(path).stat().st_size // 5)
    assert_same_rows(query(session, small_dir), sql_result(small_dir, sql))
    assert session.read.parquet(path).rdd.getNumPartitions() >= 5
    assert get_shuffle_partition_count(session) >= 10


def test_config_is_unchanged_for_small_tables_or_higher_existing_parallelism(
    spark, monkeypatch, small_dir
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, small_dir, "history_rows")
    assert session.conf.getAll == original_conf
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "900")
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 4096)
    read_table(session, small_dir, "history_rows")
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes"),
        get_shuffle_partition_count(session),
    ) == ("1k", 900)


def test_reading_versioned_table_tunes_session_parallelism(
    spark, monkeypatch, tmp_path
):
    VersionedTable(spark, str(tmp_path), key=["id"]).add(
        spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    )
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 20_000)
    session = spark.newSession()
    assert (
        VersionedTable(session, str(tmp_path), key=["id"]).read().rdd.getNumPartitions()
        >= 8
    )
    assert get_shuffle_partition_count(session) >= 16
