"""Streaming queries. Each processes all available input, then returns the contents of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucolake.plans.history import compute_monthly_growth, read_history
from glucolake.plans.incremental import (
    DailyProfile,
    IncrementalTable,
    HourlyDoses,
    MonthlySummary,
)
from glucolake.queries.inputs import create_history_copy
from glucolake.settings import RECORD_KEY
from glucolake.sources.tables import stream_table
from glucolake.storage.scratch import scratch_path
from glucolake.streaming.ingest import ingest_files, ingest_rows
from glucolake.streaming.monitors import FetchProgress, LatestReadings, LowSessions
from glucolake.streaming.reports import maintain_table


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated history from a stream of export files."""
    history_path = scratch_path(spark, "history")
    ingest_files(
        stream_table(spark, data_dir, "export_files"), history_path
    ).awaitTermination()
    return read_history(spark, history_path).select(*RECORD_KEY, "dt")


def stream_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export feed into a copy of the history and return its growth per subject and month."""
    history_path = create_history_copy(spark, data_dir)
    ingest_rows(
        stream_table(spark, data_dir, "export_rows"), history_path
    ).awaitTermination()
    return compute_monthly_growth(read_history(spark, history_path))


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the monthly glucose summary from the export feed."""
    return _stream_into_table(
        spark, data_dir, MonthlySummary(spark, scratch_path(spark, "summary"))
    )


def stream_agp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily glucose profile from the export feed."""
    return _stream_into_table(
        spark, data_dir, DailyProfile(spark, scratch_path(spark, "profile"))
    )


def stream_hourly_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly manual doses from the export feed."""
    return _stream_into_table(
        spark, data_dir, HourlyDoses(spark, scratch_path(spark, "doses"))
    )


def stream_hypo_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize low readings from the export feed."""
    sessions = LowSessions(spark, scratch_path(spark, "sessions"))
    sessions.start(stream_table(spark, data_dir, "export_rows")).awaitTermination()
    return sessions.read()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading for each device from the export feed."""
    latest_readings = LatestReadings(spark, scratch_path(spark, "latest"))
    latest_readings.start(
        stream_table(spark, data_dir, "export_rows")
    ).awaitTermination()
    return latest_readings.read()


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved windows of each download run from the request and file streams."""
    progress = FetchProgress(spark, scratch_path(spark, "progress"))
    requests, files = (
        stream_table(spark, data_dir, name)
        for name in ("fetch_requests", "export_files")
    )
    progress.start(requests, files).awaitTermination()
    return progress.read()


def _stream_into_table(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> DataFrame:
    maintain_table(
        stream_table(spark, data_dir, "export_rows"), table, scratch_path(spark, "seen")
    ).awaitTermination()
    return table.read()
