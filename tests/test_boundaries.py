"""Boundary-value tests for each query rule, with hand-computed expected results."""

from datetime import date, timedelta

import pytest
from glucolake.queries import analyses, downloads, learning, merges, streams
from tests.support import (
    NOON,
    append_to_table,
    export_text,
    reading_line,
    record,
    table,
    collect_sorted_tuples,
)

CLINICS = [{"subject_id": 1, "clinic_id": 7}, {"subject_id": 2, "clinic_id": 7}]
POOLED = [
    record(NOON, sg, 2, subject_id=subject)
    for subject, sg in ((1, 100), (1, 100), (1, 100), (2, 200), (3, 50))
]


def after_noon(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns, **tables):
        for name, rows in tables.items():
            append_to_table(tmp_path, name, rows)
        return collect_sorted_tuples(query(spark, str(tmp_path)), *columns)

    return run_query


def test_sensor_gap_must_exceed_thirty_minutes(run):
    rows = [
        record(timestamp, 100)
        for timestamp in (
            NOON,
            after_noon(minutes=30),
            after_noon(minutes=60, seconds=1),
        )
    ]
    assert run(analyses.sensor_gaps, "gap_start", "gap_seconds", history_rows=rows) == [
        (after_noon(minutes=30), 1801)
    ]


def test_bolus_response_window_spans_fifteen_minutes_before_to_two_hours_after(run):
    sg_by_offset = {-901: 50, -900: 100, 1: 120, 7200: 200, 7201: 300}
    rows = [
        record(NOON, bolus=2),
        *(
            record(after_noon(seconds=offset), sg)
            for offset, sg in sg_by_offset.items()
        ),
    ]
    rows += [
        record(NOON, bolus=2, subject_id=2),
        record(after_noon(seconds=-901), 90, subject_id=2),
    ]
    actual = run(
        analyses.post_bolus_response,
        "before_sg",
        "n_after",
        "peak_sg",
        "low_sg",
        "rise",
        history_rows=rows,
    )
    assert actual == [(None, 0, None, None, None), (100, 2, 200, 120, 100)]


def test_hypo_ranking_requires_100_readings_and_one_below_70(run):
    readings_by_subject = {1: [69] * 99, 2: [69] + [70] * 99, 3: [70] * 100}
    rows = [
        record(NOON, sg, subject_id=subject)
        for subject, readings in readings_by_subject.items()
        for sg in readings
    ]
    actual = run(
        analyses.clinic_top_hypo,
        "clinic",
        "subject_id",
        "hypo_pct",
        history_rows=rows,
        subjects=[],
    )
    assert actual == [("NONE", 2, 1.0)]


def test_inverted_target_bounds_use_defaults_and_equal_bounds_are_valid(run):
    targets = [
        {"target_low": 150, "target_high": 100},
        {"target_low": 181},
        {"target_low": 180},
    ]
    subjects = [target | {"subject_id": n} for n, target in enumerate(targets)]
    rows = [
        record(NOON, sg, subject_id=n) for n in range(3) for sg in (69, 70, 180, 181)
    ]
    tables = {"history_rows": rows, "subjects": subjects}
    actual = run(
        analyses.personal_target_shares, "subject_id", "low", "within_pct", **tables
    )
    assert set(actual) == {(0, 70, 50.0), (1, 70, 50.0), (2, 180, 25.0)}


def test_file_must_land_within_fifty_minutes_after_request(run):
    requests = [
        {"subject_id": n, "start_text": "2026-01-01", "end_text": "2026-01-15"}
        for n in range(4)
    ]
    path = "exports/export_20260101_20260115.csv"
    times = [after_noon(seconds=seconds) for seconds in (-1, 0, 3000, 3001)]
    files = [
        {"subject_id": n, "file_path": path, "landed_at": time}
        for n, time in enumerate(times)
    ]
    actual = run(
        streams.stream_fetch_progress,
        "subject_id",
        "status",
        fetch_requests=requests,
        export_files=files,
    )
    assert actual == [(0, "failed"), (1, "complete"), (2, "complete"), (3, "failed")]


def test_lookback_window_includes_entire_first_day(run):
    rows = [
        record("2026/01/29 23:59:59", 400, 9),
        record("2026/01/30 0:0:0", 100, 3),
        record("2026/03/31 9:0:0", 200),
    ]
    actual = run(
        analyses.lookback_summary,
        "start_date",
        "n_readings",
        "mean_glucose",
        "daily_dose",
        history_rows=rows,
    )
    assert actual == [(date(2026, 1, 30), 2, 150, 3.0)]


def test_rolling_summary_includes_preceding_fourteen_days(run):
    rows = [
        record(after_noon(days=days), sg)
        for days, sg in ((0, 100), (14, 200), (15, 300))
    ]
    actual = run(
        analyses.rolling_summary, "mean_sg", "n_days", "target_pct", history_rows=rows
    )
    assert actual == [(100, 1, 100), (150, 2, 50), (250, 2, 0)]


def test_record_is_late_only_if_strictly_before_latest_device_timestamp(run):
    export_rows = [
        record(NOON, 101),
        record(after_noon(seconds=-1), 102),
        record(after_noon(hours=-1), 103, device_serial="other"),
    ]
    tables = {"history_rows": [record(NOON, 100)], "export_rows": export_rows}
    assert run(merges.late_rows, "n_new", "n_late", "max_late_seconds", **tables) == [
        (3, 1, 1)
    ]


def test_equal_doses_in_different_formats_are_semantic_duplicates(run):
    rows = [record(NOON, bolus=text) for text in ("1,5", "1,5", "1,500", "1,501")]
    assert run(
        merges.respelled_duplicates,
        "n_rows",
        "n_spellings",
        "excess_units",
        history_rows=rows,
    ) == [(3, 2, 3.0)]


def test_overlap_counts_distinct_dated_records(run):
    readings_by_export = {1: [100, 100, 110], 2: [110, 120, 130], 3: []}
    rows = [
        record(NOON, sg, export_id=n)
        for n, readings in readings_by_export.items()
        for sg in readings
    ]
    rows += [record("no date", 100, export_id=n) for n in readings_by_export]
    assert run(analyses.export_overlap, export_rows=rows) == [(1, 1, 2, 2, 3, 1, 0.25)]


def test_dose_carb_fit_requires_ten_boluses(run):
    meals = [
        (subject, step)
        for subject, count in ((1, 9), (2, 10))
        for step in range(1, count + 1)
    ]
    rows = [
        record(NOON, bolus=1 + step, carb_text=f"{10 * step}", subject_id=subject)
        for subject, step in meals
    ]
    assert run(learning.dose_carb_fit, history_rows=rows) == [
        pytest.approx((2, 10, 0.1, 1, 0), abs=1e-6)
    ]


def test_file_name_window_is_at_most_fifteen_days_with_inclusive_end_date(run):
    text = export_text("0;2026/01/15;23:59:59")
    files = [
        {"file_path": f"export_20260101_202601{end}.csv", "file_text": text}
        for end in (14, 15, 16)
    ]
    actual = run(merges.landing_name_check, "file_id", "status", export_files=files)
    assert actual == [(0, "rows_outside"), (1, "ok"), (2, "bad_window")]


def test_header_drift_distinguishes_quoted_semicolon_from_delimiter(run):
    files = [
        {"file_path": "a", "file_text": header}
        for header in ("Index;a;b", 'Index;"a;b"', 'Index;"a";b')
    ]
    actual = run(
        merges.header_drift, "header_text", "n_files", "added", export_files=files
    )
    assert actual == [('Index;"a;b"', 1, ["a;b"]), ("Index;a;b", 2, ["a", "b"])]


def test_cohort_aggregates_weight_readings_equally(run):
    tables = {"history_rows": POOLED, "subjects": CLINICS}
    actual = run(
        analyses.cohort_monthly_summary,
        "clinic",
        "n_subjects",
        "mean_glucose",
        **tables,
    )
    assert set(actual) == {("7", 2, 125), ("NONE", 1, 50), ("ALL", 3, 110)}
    noon_percentiles = [
        row
        for row in run(analyses.cohort_agp, "clinic", "bin", "p10", "p75")
        if row[2] is not None
    ]
    assert noon_percentiles == [
        ("7", 23, 100, 125),
        ("ALL", 23, 70, 100),
        ("NONE", 23, 50, 50),
    ]
    nonzero_doses = [
        row
        for row in run(
            analyses.cohort_hourly_dose, "clinic", "hour", "n_subject_days", "dose"
        )
        if row[3]
    ]
    assert nonzero_doses == [
        ("7", 12, 2, 4),
        ("ALL", 12, 3, pytest.approx(10 / 3)),
        ("NONE", 12, 1, 2),
    ]


def test_daily_summary_splits_at_midnight_and_includes_bolus_only_days(run):
    rows = [record("2026/01/05 23:59:59", sg) for sg in (39, 40, 70, 180, 400)] + [
        record("2026/01/06 0:0:0", bolus=2)
    ]
    actual = run(
        analyses.daily_summary,
        "n_readings",
        "mean_sg",
        "target_pct",
        "units",
        history_rows=rows,
    )
    assert actual == [(0, None, None, 2), (4, 172.5, 50, 0)]


def test_bolus_source_percentages_are_null_when_doses_sum_to_zero(run):
    rows = [
        record(NOON, bolus="0,1"),
        record(NOON, bolus="0,2"),
        record(NOON, bolus="-0,3", bolus_source=None),
    ]
    actual = run(
        analyses.bolus_source_mix, "source", "is_manual", "units_pct", history_rows=rows
    )
    assert actual == [("", False, None), ("BOLUS_WIZARD", True, None)]


def test_readings_at_p10_or_p90_are_not_outliers(run):
    rows = [record(after_noon(days=day), 100 + day) for day in range(11)]
    actual = run(
        analyses.unusual_days, "place", "n_below", "n_above", history_rows=rows
    )
    assert actual == [(1, 1, 0), (2, 0, 1), *((rank, 0, 0) for rank in range(3, 12))]


def test_hypo_readings_thirty_minutes_apart_share_a_session(run):
    rows = [
        record(after_noon(seconds=seconds), sg)
        for seconds, sg in ((0, 69), (900, 70), (1800, 40), (3601, 50))
    ]
    assert run(streams.stream_hypo_sessions, "n_times", "low_sg", export_rows=rows) == [
        (1, 50),
        (2, 40),
    ]


def test_dedup_matches_null_with_empty_string_but_not_whitespace(run):
    rows = [
        record(NOON, 100, export_id=n, note_text=note)
        for n, note in ((3, None), (2, ""), (2, None), (1, " "))
    ]
    assert run(
        merges.union_dedup, "export_id", "line_no", "n_exports", export_rows=rows
    ) == [(1, 3, 1), (2, 1, 2)]


def test_columns_resolve_to_first_matching_header_name(run):
    header = "Index;Sensor Glucose (mg/dL);Time;Date;Device Serial;Sensor Glucose (mg/dL);Alarm"
    reordered_text = export_text(
        *(f"9;100;07:00:00;2026/01/05;D1;300;{alarm}" for alarm in ("", "low")),
        header=header,
    )
    texts = export_text(reading_line(0, "07:00", 100)), reordered_text
    files = [{"file_path": "exports/a.csv", "file_text": text} for text in texts]
    assert run(
        merges.merge_across_headers, "file_id", "extras", export_files=files
    ) == [(0, []), (1, ["Alarm=low"])]
    assert run(merges.report_from_file, "n_readings", "mean_glucose", "gmi") == [
        (1, 100, 5.7),
        (2, 100, 5.7),
    ]


def test_window_completion_requires_valid_export_and_coverage_requires_records(run):
    texts = {
        "20260101_20260115": export_text("0;2026/01/16;0:0:0"),
        "20260116_20260116": "no export",
    }
    files = [
        {"file_path": f"exports/export_{date_range}.csv", "file_text": text}
        for date_range, text in texts.items()
    ]
    tables = {
        "fetch_requests": [{"start_text": "2026-01-01", "end_text": "2026-01-16"}],
        "export_files": files,
    }
    coverage = run(downloads.window_coverage, "w_end", "n_files", "missing", **tables)
    assert coverage == [(date(2026, 1, 15), 1, True), (date(2026, 1, 16), 1, False)]
    assert run(downloads.resume_fetch_plan, "w_start") == [(date(2026, 1, 16),)]


def test_backfill_windows_align_to_start_of_each_date_gap(run):
    rows = [
        record(f"2026/{day} 12:00:00") for day in ("01/29", "02/15", "03/01", "03/31")
    ]
    actual = run(downloads.plan_backfill_windows, "w_start", "w_end", history_rows=rows)
    windows = [f"{start:%m%d}-{end:%m%d}" for start, end in actual]
    assert windows == ["0130-0213", "0214-0214", "0216-0228", "0302-0316", "0317-0330"]
