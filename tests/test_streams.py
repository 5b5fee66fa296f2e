"""Test that streaming results are unaffected by input order, duplicates, batch boundaries and restarts."""

from random import Random

import pytest

from glucolake.plans.history import compute_monthly_growth, import_history, read_history
from glucolake.plans.incremental import DailyProfile, HourlyDoses, MonthlySummary
from glucolake.plans.landings import get_rejected_table
from glucolake.queries import streams_sql
from glucolake.settings import RECORD_KEY
from glucolake.sources.tables import read_table, stream_table
from glucolake.streaming import batches
from glucolake.streaming.ingest import ingest_files, ingest_rows
from glucolake.streaming.monitors import FetchProgress, LatestReadings, LowSessions
from glucolake.streaming.reports import maintain_table
from tests.support import (
    assert_same_rows,
    append_to_table,
    final_plan,
    sql_result,
    stopped_before_commit,
    read_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def run_interrupted(spark, monkeypatch, tmp_path, awkward_dir):
    """Stream two out-of-order, overlapping loads, failing the second before its last table commits, then restart."""

    def run(start_query, last_table: str, names=("export_rows",)) -> None:
        source_dir = tmp_path / "feed"
        rows_by_table = {name: read_stored_rows(awkward_dir, name) for name in names}
        for rows in rows_by_table.values():
            Random(8).shuffle(rows)

        def run_query() -> None:
            start_query(
                *(stream_table(spark, str(source_dir), name) for name in names)
            ).awaitTermination()

        for name, rows in rows_by_table.items():
            append_to_table(source_dir, name, rows[: len(rows) // 2])
        run_query()
        for name, rows in rows_by_table.items():
            append_to_table(source_dir, name, rows[len(rows) // 3 :])
        with stopped_before_commit(monkeypatch, last_table):
            run_query()
        run_query()

    return run


@pytest.mark.parametrize(
    ("kind", "last_table", "sql"),
    [
        (MonthlySummary, "summary", streams_sql.FEED_SUMMARY),
        (DailyProfile, "profile", streams_sql.FEED_PROFILES),
        (HourlyDoses, "doses", streams_sql.FEED_DOSES),
    ],
    ids=["summary", "profile", "doses"],
)
def test_report_tables_count_each_record_once(
    spark, tmp_path, awkward_dir, run_interrupted, kind, last_table, sql
):
    report_table = kind(spark, str(tmp_path / "out"))
    run_interrupted(
        lambda stream_df: maintain_table(
            stream_df, report_table, str(tmp_path / "seen")
        ),
        last_table,
    )
    assert_same_rows(report_table.read(), sql_result(awkward_dir, sql))


def test_late_low_readings_extend_and_merge_sessions(
    spark, tmp_path, awkward_dir, run_interrupted
):
    sessions = LowSessions(spark, str(tmp_path / "out"))
    run_interrupted(sessions.start, "sessions")
    assert_same_rows(sessions.read(), sql_result(awkward_dir, streams_sql.LOW_SESSIONS))


def test_older_reading_does_not_overwrite_newer_reading(
    spark, tmp_path, awkward_dir, run_interrupted
):
    latest = LatestReadings(spark, str(tmp_path / "latest"))
    run_interrupted(latest.start, "latest")
    assert_same_rows(
        latest.read(), sql_result(awkward_dir, streams_sql.LATEST_READINGS)
    )


def test_files_may_arrive_before_or_after_their_requests(
    spark, tmp_path, awkward_dir, run_interrupted
):
    progress = FetchProgress(spark, str(tmp_path / "out"))
    run_interrupted(progress.start, "status", names=("fetch_requests", "export_files"))
    assert_same_rows(
        progress.read(), sql_result(awkward_dir, streams_sql.FETCH_PROGRESS)
    )


def test_export_rows_are_appended_to_existing_history_exactly_once(
    spark, tmp_path, awkward_dir, run_interrupted
):
    history_path = str(tmp_path / "history")
    import_history(read_table(spark, awkward_dir, "history_rows"), history_path)
    run_interrupted(lambda stream_df: ingest_rows(stream_df, history_path), "history")
    assert_same_rows(
        compute_monthly_growth(read_history(spark, history_path)),
        sql_result(awkward_dir, streams_sql.HISTORY_GROWTH),
    )


def test_files_are_ingested_or_rejected_exactly_once(
    spark, tmp_path, awkward_dir, run_interrupted
):
    history_path = str(tmp_path / "history")
    run_interrupted(
        lambda files_df: ingest_files(files_df, history_path),
        "_refused",
        names=("export_files",),
    )
    ingested_df = read_history(spark, history_path).select(*RECORD_KEY, "dt")
    assert_same_rows(ingested_df, sql_result(awkward_dir, streams_sql.INGESTED_RECORDS))
    rejected_files = collect_sorted_tuples(
        get_rejected_table(spark, history_path).read(), "file_id", "reason"
    )
    assert len(rejected_files) == len(dict(rejected_files))
    assert {reason for _, reason in rejected_files} == {
        "no_header",
        "other_header",
        "unreadable",
    }


def test_micro_batches_use_adaptive_execution_for_skew_handling(
    spark, tmp_path, awkward_dir
):
    plans = []
    stream_df = stream_table(spark, awkward_dir, "export_rows", files_per_batch=2)
    batches.start(
        stream_df,
        str(tmp_path),
        lambda batch_df: plans.append(final_plan(batch_df.distinct())),
    ).awaitTermination()
    assert len(plans) == 2 and all("AdaptiveSparkPlan" in plan for plan in plans)
