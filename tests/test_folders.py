"""Tests that each file in a folder is ingested or rejected with the correct reason, regardless of size or redelivery."""

from random import Random

import pytest
from glucolake.operators import exports
from glucolake.plans.history import accumulate_exports, get_history_table, read_history
from glucolake.plans.refresh import refresh_and_report
from glucolake.storage.versioned import VersionedTable
from glucolake.streaming.ingest import ingest_folder
from tests.support import (
    export_text,
    reading_line,
    record,
    table,
    collect_sorted_tuples,
    write_files,
)

# Synthetic bad inputs: an error page, a truncated download and bytes that are not valid UTF-8.
ERROR_PAGE = "<html>try again</html>"
TRUNCATED_EXPORT = export_text(
    reading_line(0, "10:00", 130), reading_line(1, "11:00", 140, "thé")
).encode()[:-3]
NOT_UTF8 = export_text(reading_line(0, "12:00", 150, "thé"))[1:].encode("latin-1")


def single_reading_export(time: str) -> str:
    return export_text(reading_line(0, time, 100))


def test_overwritten_files_are_reingested(spark, tmp_path):
    history_path = str(tmp_path / "history")
    retried_export = export_text(
        reading_line(0, "07:00", 100), reading_line(1, "07:05", 100)
    )
    for text_a, text_b in (
        (single_reading_export("07:00"), ERROR_PAGE),
        (retried_export, single_reading_export("07:10")),
    ):
        landing_dir = write_files(
            tmp_path / "landed", {"4/exports/a.csv": text_a, "4/exports/b.csv": text_b}
        )
        ingest_folder(spark, landing_dir, history_path).awaitTermination()
    assert collect_sorted_tuples(read_history(spark, history_path), "time_text") == [
        ("07:00:00",),
        ("07:05:00",),
        ("07:10:00",),
    ]


def test_refresh_reads_only_new_files_and_rewrites_only_affected_subjects(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_files(
        tmp_path / "landed",
        {f"{n}/exports/a.csv": single_reading_export("08:00") for n in (1, 2)},
    )
    refresh_args = (
        spark,
        landing_dir,
        str(tmp_path / "history"),
        str(tmp_path / "report"),
    )
    history_table = get_history_table(spark, refresh_args[2])
    original_split = exports.split_files
    file_counts = []

    def spy_split_files(files):
        file_counts.append(files.count())
        return original_split(files)

    monkeypatch.setattr(exports, "split_files", spy_split_files)
    refresh_and_report(*refresh_args)
    initial_head = history_table.head()
    refresh_and_report(*refresh_args)
    assert history_table.head() == initial_head

    write_files(
        tmp_path / "landed", {"2/exports/b.csv": single_reading_export("07:00")}
    )
    summary_df = refresh_and_report(*refresh_args).filter("month = 'GLOBAL'")
    assert file_counts == [2, 1] and collect_sorted_tuples(
        summary_df, "subject_id", "n_readings"
    ) == [(1, 1), (2, 2)]
    expected = [(1, 0, "08:00:00"), (2, 0, "07:00:00"), (2, 1, "08:00:00")]
    assert (
        collect_sorted_tuples(history_table.read(), "subject_id", "idx", "time_text")
        == expected
    )
    assert (
        collect_sorted_tuples(
            history_table.read(after=initial_head.version),
            "subject_id",
            "idx",
            "time_text",
        )
        == expected[1:]
    )
    digests = [
        VersionedTable(spark, str(folder))
        for folder in tmp_path.glob("history/_digests/*/*")
    ]
    assert [
        set(collect_sorted_tuples(digest.read(after=1), "subject_id"))
        for digest in digests
    ] == [{(2,)}] * 2

    accumulate_exports(
        table(spark, "export_rows", [record("2026/01/05 06:00:00", 100)]),
        refresh_args[2],
    )
    refresh_and_report(*refresh_args)
    expected_reindexed = [(1, 0, "06:00:00"), (1, 1, "08:00:00"), *expected[1:]]
    assert (
        collect_sorted_tuples(history_table.read(), "subject_id", "idx", "time_text")
        == expected_reindexed
    )
