"""Tests that sketch estimates stay within their error bounds, even for groups far above sketch capacity."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from glucolake.operators import sketches
from glucolake.operators.profiles import PERCENTILES
from glucolake.queries import analyses
from glucolake.queries.analyses_sql import with_cohorts
from glucolake.queries.inputs_sql import (
    NULL_FILLED_COLUMNS,
    CONTENT_COLUMNS_SQL,
    HISTORY_CTES,
    build_typed_ctes,
)
from tests.support import NOON, sql_result, table


def assert_close_in_rank(estimates_df, keys: list[str], readings: list[dict]) -> None:
    """Assert that every group is present with its exact count and each percentile is within 1% rank error."""
    groups = defaultdict(list)
    for reading in readings:
        groups[tuple(reading[key] for key in keys)].append(reading["sg"])
    rows = estimates_df.collect()
    assert sorted(tuple(row[key] for key in keys) for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[tuple(row[key] for key in keys)])
        n = len(values)
        estimates = [row[name] for name in PERCENTILES]
        assert row.n_readings == n and estimates == sorted(estimates)
        for estimate, percentile in zip(estimates, PERCENTILES.values()):
            min_rank = (percentile - 1) * n // 100
            max_rank = math.ceil((percentile + 1) * n / 100) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_cohort_profiles(spark, folder):
    readings = sql_result(
        folder,
        f"WITH {HISTORY_CTES} SELECT clinic, month, bin, sg FROM {with_cohorts('readings')}",
    )
    assert_close_in_rank(
        analyses.approx_agp(spark, folder),
        ["clinic", "month", "bin"],
        readings.to_pylist(),
    )


def test_percentiles_from_stored_sketches(spark, folder):
    period_expr = "unnest([strftime(dt, '%Y-Q') || quarter(dt), 'GLOBAL']) AS period"
    readings = sql_result(
        folder,
        f"WITH {HISTORY_CTES} SELECT subject_id, {period_expr}, sg FROM readings",
    ).to_pylist()
    assert_close_in_rank(
        analyses.approx_percentile_rollup(spark, folder),
        ["subject_id", "period"],
        readings,
    )


def test_high_cardinality_sketches_stay_within_size_and_error_bounds(spark):
    readings_df = spark.range(200_000, numPartitions=5).select(
        F.lit(1).alias("subject_id"),
        F.lit("2026-01").alias("month"),
        F.lit(str(NOON)).cast("timestamp_ntz").alias("dt"),
        (40 + 360 * F.rand(1) ** 2).alias("sg"),
    )
    readings = readings_df.select("sg").toArrow().to_pylist()
    sketches_df = sketches.build_monthly_sketches(readings_df)
    assert len(sketches_df.first().sketch) < 40_000
    assert_close_in_rank(
        sketches.roll_up_percentiles(sketches_df).filter("period = 'GLOBAL'"),
        [],
        readings,
    )
    all_clinics_df = sketches.approx_cohort_profiles(
        readings_df, table(spark, "subjects", [])
    ).filter("clinic = 'ALL'")
    assert_close_in_rank(all_clinics_df, [], readings)


def test_distinct_counts(spark, folder):
    select_clause = f"SELECT subject_id, {NULL_FILLED_COLUMNS}"
    union_sql = (
        f"{select_clause} FROM history_rows UNION ALL {select_clause} FROM export_rows"
    )
    exact_counts_sql = f"""WITH {build_typed_ctes(f"({union_sql})")}
        SELECT period, count(*), count(DISTINCT (subject_id, {CONTENT_COLUMNS_SQL})), count(DISTINCT subject_id)
        FROM (SELECT *, unnest([coalesce(month, 'UNDATED'), 'GLOBAL']) AS period FROM every_row)
        GROUP BY 1 ORDER BY 1"""
    expected = [
        tuple(row.values()) for row in sql_result(folder, exact_counts_sql).to_pylist()
    ]
    for estimated, exact in zip(
        sorted(analyses.approx_unique_rows(spark, folder).collect()),
        expected,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
