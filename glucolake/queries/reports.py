"""Per-subject report queries: typed rows, glucose summaries, daily profiles, doses and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucolake.operators import doses, exports, glucose, profiles, typed
from glucolake.operators.report_data import ReportData
from glucolake.plans import merge, refresh, report
from glucolake.queries.inputs import (
    load_manual_boluses,
    load_export_files,
    load_history,
    load_readings,
    create_history_copy,
)
from glucolake.sources.tables import table_path
from glucolake.storage.scratch import materialize, output_path, scratch_path
from glucolake.storage.versioned import VersionedTable


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files into a stored copy of the history, build the report and return the monthly summary."""
    landing_path = table_path(data_dir, "export_files")
    history_table = create_history_copy(spark, data_dir)
    return refresh.refresh_and_report(
        spark, landing_path, history_table, output_path(spark, "report")
    )


def merge_append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each subject's latest files to the merge of earlier files, build the report and return an overview."""
    earlier_df, latest_df = exports.split_by_last_landing_day(
        load_export_files(spark, data_dir)
    )
    merge_path = output_path(spark, "merge")
    landing_path = table_path(scratch_path(spark, "delivery"), "export_files")
    merge.merge_folders(earlier_df, merge_path, allow_empty=True)
    latest_df.write.parquet(landing_path)
    return refresh.merge_and_report(
        spark, landing_path, merge_path, output_path(spark, "report")
    )


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's report datasets and return a manifest of the output."""
    return report.build_report(
        spark, table_path(data_dir, "history_rows"), output_path(spark, "report")
    )


def report_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one payload per subject with the data for all charts and write it as JSON."""
    report_data = ReportData.of(load_history(spark, data_dir)).materialized()
    return report.write_payloads(report_data, output_path(spark, "payloads"))


def export_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly glucose and hourly dose tables for spreadsheets and return their cells."""
    report_data = ReportData.of(load_history(spark, data_dir)).materialized(
        curves=False
    )
    return report.write_tables(report_data, output_path(spark, "tables"))


def export_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly glucose and hourly dose tables as one workbook per subject, and list the files."""
    report_data = ReportData.of(load_history(spark, data_dir)).materialized(
        curves=False
    )
    return report.write_workbooks(report_data, output_path(spark, "workbooks"))


def render_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's report as an interactive page and a PDF, and list the files."""
    report_data = ReportData.of(load_history(spark, data_dir)).materialized()
    return report.write_documents(report_data, output_path(spark, "documents"))


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse history rows into timestamps, calendar keys and numeric values, dropping undated rows."""
    columns = [
        "row_id",
        "subject_id",
        "dt",
        "month",
        "hour",
        "minute_of_day",
        "sg",
        "bolus",
        "carb",
        "source",
    ]
    return typed.parse_rows(load_history(spark, data_dir)).select(*columns)


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sensor glucose readings."""
    return load_readings(spark, data_dir).select(
        "row_id", "subject_id", "dt", "month", "sg"
    )


def manual_boluses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual (meal and correction) boluses."""
    return load_manual_boluses(spark, data_dir).select(
        "row_id", "subject_id", "dt", "month", "hour", "source", "bolus", "carb"
    )


def report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subject's report months with their sequence numbers and labels."""
    return glucose.report_months(glucose.monthly_totals(load_readings(spark, data_dir)))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's monthly and overall mean, glucose management indicator (GMI) and time in range."""
    return glucose.monthly_summary(
        glucose.monthly_totals(load_readings(spark, data_dir))
    )


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of readings below, within and above the target range, one row per band."""
    return glucose.band_shares(glucose.monthly_totals(load_readings(spark, data_dir)))


def mean_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's mean glucose alongside the subject's overall mean."""
    return glucose.mean_evolution(
        glucose.monthly_totals(load_readings(spark, data_dir))
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's date range and record counts, and whether a report can be generated."""
    return ReportData.of(load_history(spark, data_dir)).period_summary()


def agp_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's ambulatory glucose profile (AGP) over their full history."""
    return profiles.compute_global_profile(
        load_readings(spark, data_dir), load_history(spark, data_dir)
    )


def agp_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ambulatory glucose profile (AGP) per subject and month."""
    return profiles.compute_monthly_profile(
        load_readings(spark, data_dir), history=load_history(spark, data_dir)
    )


def median_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's median glucose curves across months."""
    monthly_curves_df = profiles.compute_monthly_curves(
        load_readings(spark, data_dir), load_history(spark, data_dir)
    )
    return profiles.median_comparison(monthly_curves_df)


def agp_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each glucose profile as arrays of rounded values for charting."""
    return profiles.format_chart_curves(
        profiles.compute_report_curves(
            load_readings(spark, data_dir), load_history(spark, data_dir)
        )
    )


def hourly_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manual dose by hour of day, averaged over days with a manual bolus, per month and overall."""
    return doses.hourly_dose(_compute_dose_curves(spark, data_dir))


def hourly_dose_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses with one row per subject and hour, and write a pivoted table with one column per month."""
    curves_df = materialize(_compute_dose_curves(spark, data_dir))
    VersionedTable(spark, output_path(spark, "dose_columns")).replace(
        doses.hourly_dose_columns(curves_df)
    )
    return doses.hourly_dose_wide(curves_df)


def _compute_dose_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return doses.dose_curves(
        doses.hour_totals(load_manual_boluses(spark, data_dir)),
        subjects=load_history(spark, data_dir),
    )
