"""Tests that every query expressible in SQL matches its reference SQL on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from glucolake.queries import (
    analyses,
    analyses_sql,
    downloads,
    downloads_sql,
    learning,
    learning_sql,
    merges,
    merges_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, sql_result

STATEMENTS = {
    reports.refresh_and_report: reports_sql.REFRESHED_SUMMARY,
    reports.build_report: reports_sql.REPORT_CONTENTS,
    reports.report_payload: reports_sql.REPORT_PAYLOAD,
    reports.export_report_tables: reports_sql.REPORT_TABLE_CELLS,
    reports.typed_rows: reports_sql.TYPED_ROWS,
    reports.valid_readings: reports_sql.VALID_READINGS,
    reports.manual_boluses: reports_sql.MANUAL_BOLUSES,
    reports.report_months: reports_sql.REPORT_MONTHS,
    reports.monthly_summary: reports_sql.MONTHLY_SUMMARY,
    reports.band_shares: reports_sql.BAND_SHARES,
    reports.mean_evolution: reports_sql.MEAN_TREND,
    reports.period_summary: reports_sql.PERIOD_SUMMARY,
    reports.agp_global: reports_sql.GLOBAL_PROFILES,
    reports.agp_monthly: reports_sql.MONTHLY_PROFILES,
    reports.median_comparison: reports_sql.MEDIAN_COMPARISON,
    reports.agp_payload: reports_sql.PROFILE_CHARTS,
    reports.hourly_dose: reports_sql.HOURLY_DOSES,
    reports.hourly_dose_wide: reports_sql.HOURLY_DOSES_WIDE,
    merges.resolve_inputs: merges_sql.RESOLVED_INPUTS,
    merges.parse_export_records: merges_sql.EXPORT_RECORDS,
    merges.export_preambles: merges_sql.EXPORT_PREAMBLES,
    merges.schema_gate: merges_sql.FILE_VALIDATION,
    merges.merge_exports: merges_sql.MERGED_FOLDERS,
    merges.merge_exports_append: merges_sql.APPENDED_MERGE,
    reports.merge_append_report: merges_sql.APPENDED_OVERVIEW,
    merges.merge_inputs_keep_index: merges_sql.MERGED_INPUTS,
    merges.merge_audit: merges_sql.MERGE_AUDIT,
    merges.write_merged_csv: merges_sql.MERGED_LINES,
    merges.merged_monthly_summary: merges_sql.MERGED_SUMMARY,
    merges.merge_across_headers: merges_sql.MERGED_BY_HEADING,
    merges.union_dedup: merges_sql.DEDUPLICATED_EXPORTS,
    merges.append_history: merges_sql.REBUILT_HISTORY,
    merges.accumulate_new: merges_sql.NEW_ROWS,
    merges.upsert_monthly_summary: merges_sql.UPSERTED_SUMMARY,
    merges.late_rows: merges_sql.LATE_ROWS,
    merges.history_quality: merges_sql.HISTORY_QUALITY,
    merges.respelled_duplicates: merges_sql.SEMANTIC_DUPLICATES,
    merges.header_drift: merges_sql.HEADER_LAYOUTS,
    merges.landing_name_check: merges_sql.FILE_NAME_WINDOWS,
    merges.report_from_file: merges_sql.FILE_SUMMARIES,
    downloads.check_requests: downloads_sql.VALIDATED_REQUESTS,
    downloads.plan_export_windows: downloads_sql.PLANNED_WINDOWS,
    downloads.land_exports: downloads_sql.CURRENT_FILES,
    downloads.window_coverage: downloads_sql.WINDOW_COVERAGE,
    downloads.resume_fetch_plan: downloads_sql.OUTSTANDING_WINDOWS,
    downloads.plan_backfill_windows: downloads_sql.BACKFILL_WINDOWS,
    analyses.cohort_monthly_summary: analyses_sql.COHORT_SUMMARY,
    analyses.cohort_agp: analyses_sql.COHORT_PROFILES,
    analyses.cohort_hourly_dose: analyses_sql.COHORT_DOSES,
    analyses.clinic_top_hypo: analyses_sql.TOP_HYPO,
    analyses.personal_target_shares: analyses_sql.PERSONAL_TARGET_SHARES,
    analyses.daily_summary: analyses_sql.DAILY_SUMMARY,
    analyses.lookback_summary: analyses_sql.LOOKBACK_SUMMARY,
    analyses.rolling_summary: analyses_sql.ROLLING_SUMMARY,
    analyses.bolus_source_mix: analyses_sql.BOLUS_SOURCE_MIX,
    analyses.unusual_days: analyses_sql.UNUSUAL_DAYS,
    analyses.sensor_gaps: analyses_sql.SENSOR_GAPS,
    analyses.glucose_episodes: analyses_sql.GLUCOSE_EPISODES,
    analyses.post_bolus_response: analyses_sql.BOLUS_RESPONSES,
    analyses.export_overlap: analyses_sql.EXPORT_OVERLAPS,
    analyses.export_overlap_chains: analyses_sql.OVERLAP_CHAINS,
    analyses.linked_subjects: analyses_sql.LINKED_SUBJECTS,
    learning.dose_carb_fit: learning_sql.DOSE_CARB_FIT,
    streams.stream_ingest_files: streams_sql.INGESTED_RECORDS,
    streams.stream_append_history: streams_sql.HISTORY_GROWTH,
    streams.stream_monthly_summary: streams_sql.FEED_SUMMARY,
    streams.stream_agp: streams_sql.FEED_PROFILES,
    streams.stream_hourly_dose: streams_sql.FEED_DOSES,
    streams.stream_hypo_sessions: streams_sql.LOW_SESSIONS,
    streams.stream_latest_reading: streams_sql.LATEST_READINGS,
    streams.stream_fetch_progress: streams_sql.FETCH_PROGRESS,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently because a query on small tables leaves most cores idle."""

    def run_query_and_sql(query, data_dir: str):
        return query(spark, data_dir).toArrow(), sql_result(data_dir, STATEMENTS[query])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                run_query_and_sql,
                case["query"],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(results, tables, query):
    actual, expected = results[query, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
