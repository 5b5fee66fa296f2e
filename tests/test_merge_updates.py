"""Tests that an incremental merge processes only the affected data and matches a full merge."""

import pytest
from glucolake.operators import exports
from glucolake.plans.refresh import merge_and_report
from tests.support import (
    export_text,
    reading_line,
    table,
    collect_sorted_tuples,
    write_files,
)

INITIAL_FILES = {
    "1/exports/a.csv": export_text(reading_line(0, "08:00", 100)),
    "2/exports/a.csv": export_text(
        reading_line(0, "08:00", 200), reading_line(1, "09:00", 220)
    ),
    "2/exports/b.csv": export_text("0;x", header="Index;Other"),
    "3/exports/a.csv": "not an export",
}
INCREMENTAL_FILES = {
    "1/exports/b.csv": export_text(
        reading_line(0, "07:00", 80), reading_line(1, "08:00", 100)
    )
}


def make_export_files_df(spark, subject_id, *glucose_values):
    text = export_text(*(reading_line(0, "08:00", value) for value in glucose_values))
    return table(
        spark,
        "export_files",
        [{"subject_id": subject_id, "file_path": "exports/a.csv", "file_text": text}],
    )


def collect_merge_outputs(merge_result):
    return [sorted(map(repr, df.collect())) for df in vars(merge_result).values()]


def test_merge_and_report_includes_all_subjects_after_incremental_and_noop_runs(
    spark, tmp_path
):
    def run_merge(files):
        folders = (
            write_files(tmp_path / "in", files),
            str(tmp_path / "merge"),
            str(tmp_path / "report"),
        )
        overview_df = merge_and_report(spark, *folders, formats=())
        return collect_sorted_tuples(
            overview_df,
            "subject_id",
            "status",
            "n_records",
            "n_added",
            "n_refused",
            "mean_glucose",
        )

    unchanged_rows = [(2, "ok", 2, 0, 1, 210), (3, "no_header", 0, 0, 1, None)]
    run_merge(INITIAL_FILES)
    assert run_merge(INCREMENTAL_FILES) == [(1, "ok", 2, 1, 0, 90), *unchanged_rows]
    assert run_merge({}) == [(1, "ok", 2, 0, 0, 90), *unchanged_rows]
