"""End-to-end tests that run each CLI job against input and output paths."""

from glucolake.cli import main
from glucolake.plans.history import read_history
from glucolake.storage.versioned import VersionedTable
from tests.support import (
    NOON,
    current_folder,
    append_to_table,
    export_text,
    reading_line,
    record,
    collect_sorted_tuples,
    write_files,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_import_add_and_refresh_update_history(spark, tmp_path):
    append_to_table(tmp_path, "history_rows", [record(NOON, 100)])
    append_to_table(tmp_path, "export_rows", [record(NOON, 100), record(NOON, 110)])
    landing_dir = write_files(
        tmp_path / "landed",
        {"1/exports/a.csv": export_text(reading_line(0, "07:00", 120))},
    )
    history_args = ("--history", tmp_path / "history")
    assert (
        run("import", "--rows", tmp_path / "history_rows.parquet", *history_args) == 0
    )
    assert run("add", "--rows", tmp_path / "export_rows.parquet", *history_args) == 0
    assert (
        run(
            "refresh",
            "--exports",
            landing_dir,
            *history_args,
            "--out",
            tmp_path / "report",
            "--formats",
            "tables"
        )
        == 0
    )
    assert collect_sorted_tuples(
        read_history(spark, str(history_args[1])), "idx", "glucose_text"
    ) == [(0, "120"), (1, "100"), (2, "110")]
    assert (
        current_folder(spark, tmp_path / "report" / "tables")
        / "1"
        / "monthly_glucose.csv"
    ).exists()


def test_ingest_loads_new_files_and_query_writes_result(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landed",
        {"1/exports/a.csv": export_text(reading_line(0, "07:00", 120))},
    )
    assert (
        run("ingest", "--exports", landing_dir, "--history", tmp_path / "history") == 0
    )
    assert collect_sorted_tuples(
        read_history(spark, str(tmp_path / "history")), "glucose_text"
    ) == [("120",)]

    append_to_table(tmp_path, "history_rows", [record(NOON, 100)])
    assert (
        run(
            "query", "report_months", "--tables", tmp_path, "--out", tmp_path / "months"
        )
        == 0
    )
    assert collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path / "months" / "result")).read(), "label"
    ) == [("janvier 2026",)]


def test_plan_accepts_valid_date_range_and_rejects_reversed_range(
    spark, tmp_path, capsys
):
    assert (
        run(
            "plan",
            "--subject",
            1,
            "--start",
            "2026-04-01",
            "--end",
            "2026-06-07",
            "--out",
            tmp_path,
        )
        == 0
    )
    assert "export_20260531_20260607.csv" in capsys.readouterr().out
    assert (
        run(
            "plan",
            "--subject",
            1,
            "--start",
            "2026-04-02",
            "--end",
            "2026-04-01",
            "--out",
            tmp_path,
        )
        == 1
    )
    assert "no valid period" in capsys.readouterr().err


def test_query_saves_model_for_later_scoring(spark, tmp_path, small_dir):
    assert (
        run(
            "query",
            "glucose_forecast",
            "--tables",
            small_dir,
            "--out",
            tmp_path / "learned",
        )
        == 0
    )
    append_to_table(tmp_path, "history_rows", [record(NOON, 300)])
    score_args = (
        "--model",
        tmp_path / "learned" / "forecast_model",
        "--history",
        tmp_path / "history_rows.parquet",
    )
    assert run("score", "forecast", *score_args, "--out", tmp_path / "scored") == 0
    [(predicted,)] = collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path / "scored")).read(), "predicted_sg"
    )
    assert 200 < predicted < 400 and predicted != 300
