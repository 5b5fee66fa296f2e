"""Tests for the merge job's text file inputs and outputs."""

import pytest
from glucolake.operators.inputs import resolve_inputs
from tests.support import export_text, reading_line, table, collect_sorted_tuples

NOTE = '"a;""b""\r\nc"'
FILES = {
    "1/exports/a.csv": export_text(
        reading_line(5, "08:00", 100, NOTE),
        "---;Sensor",
        reading_line(6, "07:00", 90),
        preamble=('Name;"x', ""),
    ),
    "1/exports/b.csv": export_text(
        reading_line(0, "07:00", 90), reading_line(1, "07:00", 91), preamble=("other",)
    ),
    "1/exports/c.csv": export_text("0;x", header="Index;Other"),
    "2/exports/a.csv": export_text(header="Index;Time;Date"),
}


def test_dot_resolves_to_subject_folder_and_wildcards_skip_dotfiles(spark):
    paths = [".a.csv", "b.csv", ".old/c.csv", "new/.d.csv", "new/e.csv"]
    matches_by_input = {
        ".": [".a.csv", "b.csv"],
        "./": [".a.csv", "b.csv"],
        "new": ["new/.d.csv", "new/e.csv"],
        "*.csv": ["b.csv"],
        ".*": [".a.csv"],
        "*/*": ["new/e.csv"],
        ".*/?.csv": [".old/c.csv"],
    } | dict.fromkeys(["*.a.csv", "?a.csv", "[.]a.csv"], [])
    files_df = table(
        spark,
        "export_files",
        [{"subject_id": n, "file_path": path} for n in range(10) for path in paths],
    )
    inputs_df = table(
        spark,
        "merge_inputs",
        [
            {"subject_id": n, "input_item": item}
            for n, item in enumerate(matches_by_input)
        ],
    )
    expected = [
        (n, path, "found")
        for n, matches in enumerate(matches_by_input.values())
        for path in matches
    ]
    assert (
        collect_sorted_tuples(
            resolve_inputs(inputs_df, files_df), "subject_id", "file_path", "status"
        )
        == expected
    )
