"""Data quality jobs that account for all input and quarantine unusable data with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.operators import exports, quality
from glucolake.settings import DEFAULT_RULES, Rules
from glucolake.storage.scratch import materialize
from glucolake.storage.versioned import VersionedTable


def parse_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse files into records and list the files without a header at ``quarantine_path``."""
    files_with_status = exports.with_header(files).withColumn(
        "status", F.when(F.col("header").isNull(), exports.NO_HEADER)
    )
    VersionedTable(files.sparkSession, quarantine_path).replace(
        exports.get_rejected_files(files_with_status)
    )
    return exports.records(files)


def check_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate each landed file for merging and list the rejected files at ``quarantine_path``."""
    validation_results = exports.validate_folder_headers(
        materialize(exports.with_header(files).drop("file_text"))
    )
    VersionedTable(files.sparkSession, quarantine_path).replace(
        exports.get_rejected_files(validation_results)
    )
    return validation_results


def check_history(
    history: DataFrame, quarantine_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Copy invalid rows to ``quarantine_path`` and return data quality counts per subject."""
    VersionedTable(history.sparkSession, quarantine_path).replace(
        quality.find_invalid_rows(history, rules)
    )
    return quality.summarize_history_quality(history, rules)
