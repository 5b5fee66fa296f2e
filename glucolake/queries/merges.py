"""Queries that ingest export files and rows into a history: parsing, schema validation, merging and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.operators import (
    exports,
    glucose,
    history,
    inputs,
    merging,
    quality,
    typed,
)
from glucolake.plans import checks, incremental, merge, merged_text
from glucolake.plans.history import accumulate_exports, append_exports
from glucolake.queries.inputs import (
    load_export_rows,
    load_export_files,
    load_history,
    create_history_copy,
)
from glucolake.settings import CONTENT_COLUMNS
from glucolake.sources.tables import read_table
from glucolake.storage.scratch import materialize, output_path, scratch_path


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subject's folders, glob patterns and paths to an ordered file list, flagging missing inputs."""
    resolved_df = inputs.resolve_inputs(
        *(
            read_table(spark, data_dir, name)
            for name in ("merge_inputs", "export_files")
        )
    )
    return resolved_df.select(
        "input_id", "file_path", "subject_id", "status", F.col("file_ord").cast("int")
    )


def parse_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export files into records padded or truncated to the header length; quarantine headerless files."""
    records_df = checks.parse_files(
        load_export_files(spark, data_dir), output_path(spark, "quarantine")
    )
    return records_df.select("file_id", "record_no", "subject_id", "cells")


def export_preambles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines before each export's header, flagging those retained in the merged file."""
    return exports.extract_preambles(read_table(spark, data_dir, "export_files"))


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header for its subject's merge and quarantine rejected files."""
    validation_df = checks.check_files(
        read_table(spark, data_dir, "export_files"), output_path(spark, "quarantine")
    )
    return validation_df.select(
        "file_id", "subject_id", F.col("file_ord").cast("int"), "header", "status"
    )


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subject's landing folder into one deduplicated history, sorted by timestamp and reindexed."""
    merged = merge.merge_folders(
        load_export_files(spark, data_dir), output_path(spark, "merge")
    )
    return merged.records.select(
        "subject_id", "idx", "dt", "cells", "file_id", "record_no"
    )


def merge_exports_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each subject's latest files to the stored merge of earlier files, enforcing the stored header."""
    (earlier_df, latest_df), merge_path = exports.split_by_last_landing_day(
        load_export_files(spark, data_dir)
    ), output_path(spark, "merge")
    merge.merge_folders(earlier_df, merge_path, allow_empty=True)
    merged = merge.merge_folders(latest_df, merge_path, append=True, allow_empty=True)
    return merged.records.select("subject_id", "idx", "dt", "cells", "is_new")


def merge_inputs_keep_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subject's listed inputs, preserving every record's original Index value."""
    files_df = load_export_files(spark, data_dir)
    inputs_df = read_table(spark, data_dir, "merge_inputs")
    merged = merge.merge_inputs(
        files_df,
        inputs_df,
        output_path(spark, "merge"),
        keep_index=True,
        allow_empty=True,
    )
    row_no = F.col("idx").alias("row_no")
    return merged.records.select(
        "subject_id", row_no, "index_text", "cells", "file_id", "record_no"
    )


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new records per merged file, and unique records per subject."""
    files_df = exports.split_files(
        load_export_files(spark, data_dir).filter(exports.is_input())
    )
    validation_df = materialize(
        exports.validate_folder_headers(files_df.drop("preamble", exports.RECORD_TEXTS))
    )
    audit_df = merging.merge_audit(
        validation_df,
        merging.unique_records(merging.lined_up_records(files_df, validation_df)),
    )
    return audit_df.withColumn("file_ord", F.col("file_ord").cast("int"))


def write_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's merged history to a CSV file in export format and return the lines."""
    merged = merge.merge_folders(
        load_export_files(spark, data_dir),
        output_path(spark, "merge"),
        allow_empty=True,
    )
    lines_df = merging.merged_lines(merged.records, merged.headers)
    merged_text.write_merged_text(lines_df, output_path(spark, "merged_text"))
    return lines_df


def merged_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly summary of each subject's merged landing folder, regardless of export schema."""
    records_df = merging.standard_view(
        *merging.distinct_records(load_export_files(spark, data_dir))
    )
    return glucose.monthly_summary(
        glucose.monthly_totals(typed.get_valid_readings(records_df))
    )


def merge_across_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing folders by column name so that files with schema drift are not dropped."""
    return merging.merge_by_heading(load_export_files(spark, data_dir))


def union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported records, keeping the first occurrence and counting the exports that contain each."""
    return history.union_exports(load_export_rows(spark, data_dir))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into a stored copy of the history and rewrite it in timestamp order."""
    rewritten_df = append_exports(
        load_export_rows(spark, data_dir), create_history_copy(spark, data_dir)
    )
    return rewritten_df.select("subject_id", "idx", "origin", "dt", *CONTENT_COLUMNS)


def accumulate_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the new exported records to a stored copy of the history and return them."""
    appended_df = accumulate_exports(
        load_export_rows(spark, data_dir), create_history_copy(spark, data_dir)
    )
    return appended_df.select(
        "export_id", "line_no", "subject_id", "index_text", "dt", *CONTENT_COLUMNS
    )


def upsert_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stored monthly summary from the new exports and return each row with its change type."""
    history_table = create_history_copy(spark, data_dir)
    return incremental.upsert_summary(
        load_export_rows(spark, data_dir), history_table, scratch_path(spark, "summary")
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving records (new but older than the latest stored timestamp) per subject and month."""
    return history.count_late_records(
        load_export_rows(spark, data_dir), load_history(spark, data_dir)
    )


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's history rows that are invalid for reporting and quarantine them."""
    return checks.check_history(
        load_history(spark, data_dir), output_path(spark, "quarantine")
    )


def respelled_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find semantic duplicates among stored readings and doses, such as one dose formatted as 1,5 and 1,500."""
    return quality.find_semantic_duplicates(load_history(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct export headers and how each differs from the standard header."""
    return quality.detect_header_drift(read_table(spark, data_dir, "export_files"))


def landing_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's records fall within the date range in its file name."""
    return quality.check_file_name_windows(load_export_files(spark, data_dir))


def report_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall report metrics for each export file."""
    return quality.summarize_files(load_export_files(spark, data_dir))
