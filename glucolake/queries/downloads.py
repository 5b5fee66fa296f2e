"""Queries for planning downloads and tracking landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucolake.operators import fetching, merging
from glucolake.plans.downloads import LandingStore, plan_downloads
from glucolake.queries.inputs import load_export_files, load_history, load_requests
from glucolake.sources.tables import read_table
from glucolake.storage.scratch import output_path


def check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download request's date range, with defaults applied, and its validation status."""
    validated_df = fetching.validate_requests(load_requests(spark, data_dir))
    return validated_df.select(
        "request_id",
        "subject_id",
        "start_date",
        "end_date",
        "status",
        "n_days",
        "n_windows",
    )


def plan_export_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid request into windows of at most 15 days and assign each window a file name."""
    return plan_downloads(
        load_requests(spark, data_dir), output_path(spark, "download_plan")
    )


def land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all files to a landing store and return the latest version of each path."""
    return LandingStore(spark, output_path(spark, "landing")).land(
        read_table(spark, data_dir, "export_files")
    )


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files and merged records per planned window, and flag missing windows."""
    files = load_export_files(spark, data_dir)
    windows = fetching.build_request_windows(load_requests(spark, data_dir))
    return fetching.compute_window_coverage(windows, files, merging.merged_days(files))


def resume_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that still need to be fetched."""
    windows = fetching.build_request_windows(load_requests(spark, data_dir))
    return fetching.find_outstanding_windows(
        windows, read_table(spark, data_dir, "export_files")
    )


def plan_backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan download windows to backfill the days missing from each subject's recent history."""
    return fetching.build_backfill_windows(load_history(spark, data_dir))
