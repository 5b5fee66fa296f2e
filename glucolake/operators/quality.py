"""Data quality checks that identify files and stored rows a report cannot use, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.functions.export_text import format_record
from glucolake.functions.paths import parse_download_window
from glucolake.operators import exports, glucose, typed
from glucolake.operators.history import fill_null_cells
from glucolake.settings import (
    DEFAULT_RULES,
    RECORD_KEY,
    STANDARD_HEADER,
    WINDOW_DAYS,
    Rules,
)


def summarize_history_quality(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count usable rows, duplicates and each type of invalid row per subject."""
    invalid_conditions = _invalid_row_conditions(rules)
    is_dated = F.col("dt").isNotNull()
    is_bolus = is_dated & F.col("bolus").isNotNull()
    is_manual = typed.is_manual(F.col("bolus_source"), rules)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        typed.with_numbers(fill_null_cells(history).groupBy(*RECORD_KEY).count())
        .groupBy("subject_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(invalid_conditions["undated"]).alias("n_undated"),
            F.sum(F.col("count") - 1).alias("n_repeats"),
            count_rows_where(invalid_conditions["bad_glucose"]).alias("n_bad_glucose"),
            count_rows_where(invalid_conditions["out_of_range"]).alias(
                "n_out_of_range"
            ),
            count_rows_where(is_dated & typed.is_valid(F.col("sg"), rules)).alias(
                "n_readings"
            ),
            count_rows_where(invalid_conditions["bad_bolus"]).alias("n_bad_bolus"),
            count_rows_where(is_bolus & is_manual).alias("n_manual_boluses"),
            count_rows_where(is_bolus & ~is_manual).alias("n_other_boluses"),
        )
    )


def find_invalid_rows(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return undated, unparseable and out-of-range rows unchanged, once per failure ``reason``."""
    reasons = F.array(
        *(
            F.when(condition, reason)
            for reason, condition in _invalid_row_conditions(rules).items()
        )
    )
    rows_with_reason = typed.with_numbers(history).select(
        *history.columns, F.explode(reasons).alias("reason")
    )
    return rows_with_reason.filter(F.col("reason").isNotNull())


def find_semantic_duplicates(history: DataFrame) -> DataFrame:
    """Find groups of rows that parse to the same reading or dose, regardless of text formatting."""
    candidate_rows = fill_null_cells(history).filter(
        (F.col("glucose_text") != "") | (F.col("bolus_text") != "")
    )
    text_variants = candidate_rows.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("n"), F.min("row_id").alias("row_id")
    )
    return (
        typed.with_numbers(text_variants)
        .filter(F.col("dt").isNotNull() & F.coalesce("sg", "bolus").isNotNull())
        .groupBy("subject_id", "device", "dt", "sg", "bolus", "carb", "source")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_spellings"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            "first_row_id", "subject_id", "dt", "sg", "bolus", "n_rows", "n_spellings"
        )
        .withColumn("excess_units", F.col("bolus") * (F.col("n_rows") - 1))
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """List the distinct header layouts across files and how each differs from the standard header."""
    header = F.col("header")
    standard_header = F.lit(list(STANDARD_HEADER))
    return (
        exports.with_header(files)
        .filter(header.isNotNull())
        .groupBy(format_record(header).alias("header_text"), header)
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumns(
            {
                "added": F.sort_array(F.array_except(header, standard_header)),
                "absent": F.sort_array(F.array_except(standard_header, header)),
                "is_standard": header == standard_header,
            }
        )
        .drop("header")
    )


def check_file_name_windows(
    files: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Parse the download window from each file name and check that the file's records fall within it."""
    files_with_window = files.withColumn(
        "window", parse_download_window(F.col("file_path"))
    ).select("*", "window.*")
    rows = typed.with_time(
        exports.parse_records_by_header(
            files_with_window, ["date_text", "time_text"], keep_empty_files=True
        )
    )
    start, end = F.col("w_start"), F.col("w_end")
    n_outside = F.when(
        start.isNotNull(), F.count_if(~F.col("dt").cast("date").between(start, end))
    )
    status = (
        F.when(start.isNull(), "unnamed")
        .when(~F.datediff(end, start).between(0, window_days - 1), "bad_window")
        .when(F.col("n_outside") > 0, "rows_outside")
        .otherwise("ok")
    )
    return (
        rows.groupBy("file_id", "subject_id", start, end)
        .agg(F.count("dt").alias("n_dated"), n_outside.alias("n_outside"))
        .withColumn("status", status)
    )


def summarize_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the report's summary metrics per file, without merging and regardless of its columns."""
    input_columns = [
        "date_text",
        "time_text",
        "glucose_text",
        "bolus_text",
        "bolus_source",
    ]
    flagged_files = exports.with_header(files).withColumn(
        "has_header", F.col("header").isNotNull()
    )
    rows = typed.get_observations(
        exports.parse_records_by_header(
            flagged_files, input_columns, keep_empty_files=True
        ),
        rules,
    )
    status = F.when(~F.col("has_header"), exports.NO_HEADER).when(
        F.col("n_readings") == 0, "no_readings"
    )
    return (
        rows.groupBy("file_id", "subject_id", "has_header")
        .agg(*glucose.reading_total_aggs(), *glucose.period_total_aggs())
        .withColumn("status", status.otherwise("ok"))
        .select(
            "file_id",
            "subject_id",
            "status",
            "first_date",
            "last_date",
            "n_boluses",
            *glucose.summary_columns(),
        )
    )


def _invalid_row_conditions(rules: Rules) -> dict[str, Column]:
    is_dated = F.col("dt").isNotNull()
    return {
        "undated": ~is_dated,
        "bad_glucose": is_dated & (F.col("glucose_text") != "") & F.col("sg").isNull(),
        "out_of_range": is_dated & ~typed.is_valid(F.col("sg"), rules),
        "bad_bolus": is_dated & (F.col("bolus_text") != "") & F.col("bolus").isNull(),
    }
