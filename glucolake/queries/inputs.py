"""Shared helpers that load query inputs from the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucolake.operators import typed
from glucolake.operators.history import FEED_ORDER
from glucolake.plans.history import import_history
from glucolake.sources.tables import read_records, read_table, repartition_files
from glucolake.storage.scratch import scratch_path


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history rows with their cell values as strings."""
    return read_records(spark, data_dir, "history_rows", ["row_id"])


def create_history_copy(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch copy of the history that a job can safely modify, and return its location."""
    location = scratch_path(spark, "history")
    import_history(load_history(spark, data_dir), location)
    return location


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sensor readings from the history."""
    return typed.get_valid_readings(load_history(spark, data_dir))


def load_manual_boluses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual boluses from the history."""
    return typed.get_manual_boluses(load_history(spark, data_dir))


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of subject accounts."""
    return read_table(spark, data_dir, "subjects")


def load_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export feed, whose rows are already split into columns."""
    return read_records(spark, data_dir, "export_rows", FEED_ORDER)


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed export files, repartitioned for parallel parsing."""
    return repartition_files(read_table(spark, data_dir, "export_files"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the download requests."""
    return read_table(spark, data_dir, "fetch_requests")
