"""Analyses beyond the standard report: cohorts, diaries, time series, approximations and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucolake.operators import (
    accounts,
    cohorts,
    diary,
    glucose,
    overlap,
    profiles,
    series,
    sketches,
    typed,
)
from glucolake.queries.inputs import (
    load_manual_boluses,
    load_export_rows,
    load_history,
    load_readings,
    load_subjects,
)
from glucolake.settings import RECORD_KEY
from glucolake.storage.scratch import output_path
from glucolake.storage.versioned import VersionedTable


def cohort_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled monthly glucose summary per clinic and overall."""
    return cohorts.summarize_cohorts(
        load_readings(spark, data_dir), load_subjects(spark, data_dir)
    )


def cohort_agp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily glucose profiles per clinic and overall."""
    return cohorts.compute_cohort_profiles(
        load_readings(spark, data_dir), load_subjects(spark, data_dir)
    )


def cohort_hourly_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly manual dose averaged over active subject-days, per clinic and overall."""
    return cohorts.compute_cohort_doses(
        load_manual_boluses(spark, data_dir), load_subjects(spark, data_dir)
    )


def clinic_top_hypo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five subjects with the highest percentage of low readings per clinic and month."""
    return cohorts.rank_subjects_by_hypo(
        load_readings(spark, data_dir), load_subjects(spark, data_dir)
    )


def personal_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in range using each subject's own target bounds."""
    return glucose.compute_personal_target_shares(
        load_readings(spark, data_dir), load_subjects(spark, data_dir)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize glucose, manual insulin and carbohydrates per subject and day."""
    return diary.compute_daily_summary(
        typed.get_observations(load_history(spark, data_dir))
    )


def lookback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's metrics over a 60-day lookback from their latest reading."""
    return diary.compute_lookback_summary(
        typed.get_observations(load_history(spark, data_dir))
    )


def rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean glucose, variability and time in range over a rolling 15-day window."""
    return diary.compute_rolling_summary(load_readings(spark, data_dir))


def bolus_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivered insulin by bolus source, including automatic sources."""
    return diary.compute_bolus_source_mix(
        typed.get_boluses(load_history(spark, data_dir))
    )


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each subject's days by the percentage of readings outside their usual glucose profile."""
    return profiles.rank_unusual_days(load_readings(spark, data_dir))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor produced no valid readings."""
    return series.find_sensor_gaps(load_readings(spark, data_dir))


def glucose_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained episodes below and above the target range."""
    return series.detect_episodes(load_readings(spark, data_dir))


def post_bolus_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize glucose just before each manual bolus and in the two hours after it."""
    return series.compute_bolus_response(
        load_manual_boluses(spark, data_dir), load_readings(spark, data_dir)
    )


def approx_agp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily glucose profiles by month, per clinic and overall, with at most 1% rank error."""
    return sketches.approx_cohort_profiles(
        load_readings(spark, data_dir), load_subjects(spark, data_dir)
    )


def approx_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly and overall percentiles using only stored monthly sketches."""
    table = VersionedTable(spark, output_path(spark, "sketches"))
    return sketches.roll_up_percentiles(
        table.replace(sketches.build_monthly_sketches(load_readings(spark, data_dir)))
    )


def approx_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records per month across the history and exports."""
    history_df = load_history(spark, data_dir)
    exports_df = load_export_rows(spark, data_dir)
    return sketches.estimate_distinct_counts(
        history_df.select(*RECORD_KEY).unionByName(exports_df.select(*RECORD_KEY))
    )


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared records for each pair of a subject's overlapping exports."""
    return overlap.compute_export_overlap(load_export_rows(spark, data_dir))


def export_overlap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exports into connected components linked by shared records."""
    return overlap.find_overlap_chains(load_export_rows(spark, data_dir))


def prune_redundant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify exports that can be archived without losing any records."""
    return overlap.prune_exports(load_export_rows(spark, data_dir))


def linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices."""
    return accounts.group_linked_subjects(load_history(spark, data_dir))
