"""Tests for report metrics, using inputs small enough to verify by hand."""

import pytest

from glucolake.errors import SchemaMismatchError
from glucolake.operators import glucose, profiles, series, typed
from glucolake.settings import Rules
from tests.support import record, table, collect_sorted_tuples


def history(spark, *records):
    return table(spark, "history_rows", list(records))


def summary(history_df, rules=Rules()):
    return glucose.monthly_summary(
        glucose.monthly_totals(typed.get_valid_readings(history_df, rules))
    )


def test_valid_and_target_range_bounds_are_inclusive(spark):
    history_df = history(
        spark,
        *(
            record("2026/01/05 07:00:00", value)
            for value in (39, 40, 69, 70, 180, 181, 400, 401)
        ),
    )
    assert collect_sorted_tuples(summary(history_df))[0] == (
        1,
        "2026-01",
        6,
        157,
        7.1,
        33.3,
        33.3,
        33.3,
    )
    assert collect_sorted_tuples(
        summary(history_df, Rules(target_low=40, target_high=181)), "target_pct"
    )[0] == (83.3,)


def test_global_mean_is_weighted_by_reading_count_and_means_round_half_to_even(spark):
    january_rows = [record("2026/01/05 07:00:00", value) for value in (118, 119)]
    history_df = history(spark, *january_rows, record("2026/02/05 07:00:00", 300))
    assert collect_sorted_tuples(summary(history_df), "month", "mean_glucose") == [
        ("2026-01", 118),
        ("2026-02", 300),
        ("GLOBAL", 179),
    ]


def test_profile_interpolates_percentiles_and_keeps_empty_bins(spark):
    readings_df = typed.get_valid_readings(
        history(spark, *(record("2026/01/05 00:31:00", value) for value in (101, 102)))
    )
    rows = collect_sorted_tuples(
        profiles.compute_global_profile(readings_df), "bin", "n_readings", "p25", "med"
    )
    assert (
        rows[:3] == [(0, 0, None, None), (1, 2, 101.25, 101.5), (2, 0, None, None)]
        and len(rows) == 48
    )
    chart = profiles.format_chart_curves(
        profiles.compute_monthly_curves(readings_df)
    ).first()
    assert (chart.p25[:2], chart.p75[:2]) == ([None, 101.2], [None, 101.8])


def test_monthly_profile_filters_to_requested_month(spark):
    readings_df = typed.get_valid_readings(
        history(
            spark, record("2026/01/05 00:00:00", 90), record("2026/02/05 00:00:00", 110)
        )
    )
    assert collect_sorted_tuples(
        profiles.compute_monthly_profile(readings_df, "2026-02").filter("bin = 0"),
        "month",
        "med",
    ) == [("2026-02", 110)]


def test_parse_rows_fills_missing_optional_columns_with_null_and_requires_timestamp_columns(
    spark,
):
    history_df = history(spark, record("2026/01/05 07:00:00", 100, bolus=2))
    parsed_df = typed.parse_rows(
        history_df.select("subject_id", "date_text", "time_text")
    )
    assert collect_sorted_tuples(parsed_df, "sg", "bolus", "carb", "source") == [
        (None, None, None, None)
    ]
    with pytest.raises(SchemaMismatchError, match="time_text"):
        typed.parse_rows(history_df.drop("time_text"))


def test_episode_spans_multiple_days_and_ends_at_single_in_target_reading(spark):
    timestamps = [
        f"2026/01/{day} {hour}:{minute}:00"
        for day in (5, 6, 7)
        for hour in range(24)
        for minute in (0, 30)
    ]
    history_df = history(
        spark,
        *(record(timestamp, 250) for timestamp in timestamps),
        record("2026/01/07 12:10:00", 100),
    )
    assert collect_sorted_tuples(
        series.detect_episodes(typed.get_valid_readings(history_df)), "n_points"
    ) == [(23,), (121,)]
