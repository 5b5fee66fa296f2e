"""Tests that jobs writing to stored tables can be interrupted and rerun without data loss or duplicates."""

from datetime import timedelta

import pytest

from glucolake.errors import JobError, NoInputError, SchemaMismatchError
from glucolake.plans import checks, history, incremental
from glucolake.plans.downloads import LandingStore, plan_downloads
from glucolake.plans.landings import get_rejected_table
from glucolake.plans.refresh import refresh_and_report
from glucolake.storage.versioned import VersionedTable
from tests.support import (
    NOON,
    current_folder,
    export_text,
    reading_line,
    record,
    stopped_before_commit,
    table,
    collect_sorted_tuples,
    write_files,
)

STORED = [
    record("2026/01/05 08:00:00", 100),
    record("2026/01/05 08:00:00", 100),
    record("no date", 101),
]
EXPORTED = [
    record("2026/02/05 08:00:00", 120),
    record("2026/01/05 08:00:00", 110),
    STORED[0] | {"note_text": ""},
]


@pytest.fixture
def stored(spark, tmp_path) -> str:
    history_path = str(tmp_path / "history")
    history.import_history(table(spark, "history_rows", STORED), history_path)
    return history_path


@pytest.fixture
def exported(spark):
    return table(spark, "export_rows", EXPORTED)


def test_append_exports_is_atomic_and_idempotent(spark, monkeypatch, stored, exported):
    with stopped_before_commit(monkeypatch, "history"):
        history.append_exports(exported, stored)
    assert collect_sorted_tuples(
        history.read_history(spark, stored), "glucose_text"
    ) == [("100",), ("100",), ("101",)]

    first_run_df = history.append_exports(exported, stored)
    assert collect_sorted_tuples(
        first_run_df, "index_text", "glucose_text", "origin"
    ) == [
        ("0", "110", "export"),
        ("1", "100", "export"),
        ("2", "120", "export"),
        ("3", "101", "history"),
    ]
    assert collect_sorted_tuples(
        history.append_exports(exported, stored)
    ) == collect_sorted_tuples(first_run_df)


def test_append_exports_creates_missing_history(tmp_path, exported):
    assert history.append_exports(exported, str(tmp_path / "new")).count() == 3


def test_schema_mismatch_and_reimport_fail_without_modifying_history(
    spark, stored, exported
):
    for job in (history.append_exports, history.accumulate_exports):
        for mismatched_df in (
            exported.drop("note_text"),
            exported.withColumn("battery", exported.note_text),
        ):
            with pytest.raises(SchemaMismatchError):
                job(mismatched_df, stored)
    with pytest.raises(JobError):
        history.import_history(table(spark, "history_rows", []), stored)
    assert history.read_history(spark, stored).count() == len(STORED)


def test_accumulate_exports_is_idempotent_and_append_only(
    spark, monkeypatch, stored, exported
):
    original_files = set(history.read_history(spark, stored).inputFiles())
    with stopped_before_commit(monkeypatch, "history"):
        history.accumulate_exports(exported, stored)
    assert collect_sorted_tuples(
        history.accumulate_exports(exported, stored), "glucose_text"
    ) == [("110",), ("120",)]
    assert history.accumulate_exports(exported, stored).isEmpty()
    updated_df = history.read_history(spark, stored)
    assert updated_df.count() == 5 and original_files < set(updated_df.inputFiles())


def test_upsert_summary_recovers_from_failure_between_table_commits(
    spark, monkeypatch, tmp_path, stored, exported
):
    report_path = str(tmp_path / "report")
    february_df = exported.filter("line_no = 0")
    summary = incremental.MonthlySummary(spark, report_path)
    summary.follow(history.get_history_table(spark, stored))
    with stopped_before_commit(monkeypatch, "summary"):
        incremental.upsert_summary(february_df, stored, report_path)
    assert collect_sorted_tuples(summary.read(), "month", "n_readings") == [
        ("2026-01", 2),
        ("GLOBAL", 2),
    ]

    updated_df = incremental.upsert_summary(february_df, stored, report_path)
    expected_changes = [
        ("2026-01", 2, "unchanged"),
        ("2026-02", 1, "inserted"),
        ("GLOBAL", 3, "updated"),
    ]
    assert (
        collect_sorted_tuples(updated_df, "month", "n_readings", "change")
        == expected_changes
    )
    assert collect_sorted_tuples(summary.table.read(after=1), "month") == [
        ("2026-02",),
        ("GLOBAL",),
    ]
    rerun_df = incremental.upsert_summary(february_df, stored, report_path)
    assert collect_sorted_tuples(rerun_df.drop("change")) == collect_sorted_tuples(
        updated_df.drop("change")
    )


def test_folder_refresh_recovers_after_interruption(
    spark, monkeypatch, tmp_path, stored
):
    # The error page and the invalid UTF-8 bytes are synthetic.
    files = {
        "1/exports/relevé 1.csv": export_text(
            reading_line(0, "07:00", 90), reading_line(1, "07:00", 90)
        ),
        "1/exports/page.csv": "<html>try again</html>",
        "1/exports/binary.csv": b"Index;\xff\xfe",
        "1/exports/old/ignored.csv": export_text(reading_line(0, "07:05", 95)),
        "2/exports/a.csv": export_text("0;2026/01/05", header="Index;Date"),
        "2/exports/b.csv": export_text(reading_line(0, "07:00", 200)),
    }
    refresh_args = (
        spark,
        write_files(tmp_path / "landed files", files),
        stored,
        str(tmp_path / "report"),
    )
    with stopped_before_commit(monkeypatch, "data_sets"):
        refresh_and_report(*refresh_args)
    summary_df = refresh_and_report(*refresh_args).filter("month = 'GLOBAL'")

    assert collect_sorted_tuples(
        summary_df, "subject_id", "n_readings", "mean_glucose"
    ) == [(1, 2, 95), (2, 1, 200)]
    rows = collect_sorted_tuples(
        history.read_history(spark, stored), "subject_id", "idx", "glucose_text"
    )
    assert rows == [(1, 0, "90"), (1, 1, "100"), (1, 2, "101"), (2, 0, "200")]
    assert collect_sorted_tuples(
        get_rejected_table(spark, stored).read(), "file_path", "reason"
    ) == [
        ("exports/a.csv", "other_header"),
        ("exports/binary.csv", "unreadable"),
        ("exports/page.csv", "no_header"),
    ]


def test_refresh_fails_without_input(spark, tmp_path):
    for exports_dir in (
        str(tmp_path / "absent"),
        write_files(tmp_path / "landed", {"1/notes.txt": "nothing"}),
    ):
        with pytest.raises(NoInputError):
            refresh_and_report(
                spark, exports_dir, str(tmp_path / "history"), str(tmp_path / "report")
            )


def test_landing_store_handles_out_of_order_and_duplicate_deliveries(
    spark, monkeypatch, tmp_path
):
    older = {"file_id": 9, "file_path": "a.csv", "file_text": "old"}
    newer = {
        "file_id": 2,
        "file_path": "a.csv",
        "file_text": "\ufeffné\r\n",
        "landed_at": NOON + timedelta(hours=1),
    }
    store = LandingStore(spark, str(tmp_path))
    with stopped_before_commit(monkeypatch, "catalog"):
        store.land(table(spark, "export_files", [newer]))
    for batch in ([newer], [older, older, newer]):
        catalog_df = store.land(table(spark, "export_files", batch))
    assert collect_sorted_tuples(catalog_df, "file_id", "n_bytes", "n_landings") == [
        (2, 8, 2)
    ]
    assert collect_sorted_tuples(store.current_files(), "file_text") == [
        (newer["file_text"],)
    ]


def test_plan_downloads_applies_window_settings_and_quarantines_invalid_requests(
    spark, tmp_path
):
    requests_df = table(
        spark,
        "fetch_requests",
        [{}, {"start_text": "hier"}, {"start_text": "2027-01-01"}],
    )
    windows_df = plan_downloads(
        requests_df, str(tmp_path), window_days=7, lookback_days=7
    )
    assert collect_sorted_tuples(windows_df, "file_name") == [
        ("export_20260113_20260119.csv",),
        ("export_20260120_20260120.csv",),
    ]
    rejected_df = spark.read.parquet(str(current_folder(spark, tmp_path) / "rejected"))
    assert collect_sorted_tuples(rejected_df, "request_id", "reason") == [
        (1, "bad_date"),
        (2, "reversed"),
    ]
    with pytest.raises(ValueError):
        plan_downloads(requests_df, str(tmp_path), window_days=0)


def test_invalid_rows_and_files_are_quarantined_with_reason(spark, tmp_path):
    quarantine = VersionedTable(spark, str(tmp_path))
    rows = [
        record(NOON, 100),
        record("no date", "HI"),
        record(NOON, "HI", bolus="1d"),
        record(NOON, 401),
    ]
    checks.check_history(table(spark, "history_rows", rows), quarantine.root)
    expected_reasons = [
        (1, "undated"),
        (2, "bad_bolus"),
        (2, "bad_glucose"),
        (3, "out_of_range"),
    ]
    assert (
        collect_sorted_tuples(quarantine.read(), "row_id", "reason") == expected_reasons
    )

    texts = [None, export_text(), export_text(header="Index;Other")]
    files_df = table(
        spark,
        "export_files",
        [{"file_path": "exports/a.csv", "file_text": text} for text in texts],
    )
    checks.check_files(files_df, quarantine.root)
    assert collect_sorted_tuples(quarantine.read(), "file_id", "reason") == [
        (0, "unreadable"),
        (2, "other_header"),
    ]
    checks.parse_files(files_df, quarantine.root)
    assert collect_sorted_tuples(quarantine.read(), "file_id", "reason") == [
        (0, "unreadable")
    ]
