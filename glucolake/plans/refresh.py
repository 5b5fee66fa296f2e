"""End-to-end refresh jobs that ingest landed files and publish the report.

:func:`refresh_and_report` maintains one history in the standard schema. :func:`merge_and_report` stores each
subject's records under their own header, regardless of its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.errors import NoInputError
from glucolake.operators import exports as export_files
from glucolake.operators import glucose
from glucolake.operators.report_data import ReportData
from glucolake.plans.history import append_exports, get_history_table
from glucolake.plans.incremental import (
    refresh_history_aggregates,
    refresh_merge_aggregates,
)
from glucolake.plans.landings import ingest_new_files
from glucolake.plans.merge import Merge, append_landings
from glucolake.plans.report import publish, read_data_set
from glucolake.settings import DEFAULT_RULES, GLOBAL, Rules
from glucolake.sources.folders import read_export_files
from glucolake.sources.tables import SCHEMAS


def refresh_and_report(
    spark: SparkSession,
    exports_path: str,
    history_path: str,
    report_path: str,
    subject_id: int | None = None,
    rules: Rules = DEFAULT_RULES,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Update the history and its report from the exports, and return the monthly summary.

    ``exports_path`` is a table or directory of export files. Only files with the standard header are
    ingested; the rest are quarantined. Only new landings are parsed, and only subjects with new
    rows are rewritten and read for the report. If interrupted at any point, repeat the same call to resume.
    """
    files = read_export_files(spark, exports_path, subject_id)
    if (
        get_history_table(spark, history_path).head() is None
        and files.filter(export_files.is_input()).isEmpty()
    ):
        raise NoInputError(
            f"there is no export file in {exports_path} and no history at {history_path}"
        )
    if not ingest_new_files(files, history_path, append_exports):
        # Rows added by other jobs since the last refresh still need an idx.
        append_exports(spark.createDataFrame([], SCHEMAS["export_rows"]), history_path)
    publish(
        refresh_history_aggregates(spark, history_path, rules), report_path, formats
    )
    return read_data_set(spark, report_path, "monthly_summary")


def merge_and_report(
    spark: SparkSession,
    exports_path: str,
    merge_path: str,
    report_path: str,
    subject_id: int | None = None,
    rules: Rules = DEFAULT_RULES,
    formats: Sequence[str] = ("tables", "documents"),
    input_paths: Sequence[str] = (),
) -> DataFrame:
    """Append the exports to the merge at ``merge_path``, publish the report, and return a per-subject overview.

    ``input_paths`` lists directories, patterns or files in a subject's directory to use instead of the landing
    directory. The stored header takes precedence, so files with a different one are quarantined and no record is lost.
    Only subjects whose landings have changed are parsed, rewritten and read for the report.
    """
    merged = append_landings(
        read_export_files(spark, exports_path, subject_id), merge_path, input_paths
    )
    data = refresh_merge_aggregates(spark, merge_path, rules)
    publish(data, report_path, formats)
    return _build_merge_overview(merged, data)


def _build_merge_overview(merged: Merge, data: ReportData) -> DataFrame:
    rejected_files = merged.refused.filter(F.col("subject_id").isNotNull())
    summaries = [
        rejected_files.groupBy("subject_id").agg(F.count("file_id").alias("n_refused")),
        merged.records.groupBy("subject_id").agg(
            F.count("*").alias("n_records"), F.count_if("is_new").alias("n_added")
        ),
        data.period_summary(),
        glucose.monthly_summary(data.monthly_totals())
        .filter(F.col("month") == GLOBAL)
        .drop("month", "n_readings"),
        data.dose_curves()
        .filter(F.col("month") == GLOBAL)
        .select("subject_id", F.col("doses").alias("global_dose")),
    ]
    subjects = merged.headers.select("subject_id", "header")
    for summary in summaries:
        subjects = subjects.join(summary, "subject_id", "full")
    status = F.when(F.col("header").isNull(), export_files.NO_HEADER).when(
        F.col("n_readings") == 0, "no_readings"
    )
    count_columns = ["n_records", "n_added", "n_refused"]
    return subjects.fillna(0, [*count_columns, "n_boluses", "n_readings"]).select(
        "subject_id",
        status.otherwise("ok").alias("status"),
        *count_columns,
        "first_date",
        "last_date",
        "n_boluses",
        *glucose.SUMMARY_COLUMNS,
        "global_dose",
    )
