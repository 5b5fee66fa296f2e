"""DuckDB SQL equivalents of the download queries."""

from glucolake.queries.inputs_sql import (
    VALIDATED_FILES_CTES,
    HISTORY_CTES,
    MERGED_CTE,
    PARSED_FILES_CTES,
    WHITE_SPACE,
)

_FILE_NAME_EXPR = "'export_' || strftime(w_start, '%Y%m%d') || '_' || strftime(w_end, '%Y%m%d') || '.csv'"


def _parse_date_or_default(text: str, default: str) -> str:
    trimmed = f"regexp_replace(coalesce({text}, ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    return rf"""CASE WHEN {trimmed} = '' THEN {default}
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d?-\d\d?') AND {trimmed} NOT LIKE '0000%'
        THEN try_strptime({trimmed}, '%Y-%m-%d')::DATE END"""


# Defines the ``requests`` and ``windows`` CTEs.
PLAN_CTES = f"""
requests AS (
    SELECT request_id, subject_id, requested_at,
        {_parse_date_or_default("start_text", "requested_at::DATE - 60")} AS start_date,
        {_parse_date_or_default("end_text", "requested_at::DATE")} AS end_date,
        CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
             WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status,
        if(status = 'ok', end_date - start_date + 1, NULL)::INT AS n_days, ceil(n_days / 15)::INT AS n_windows
    FROM fetch_requests),
windows AS (
    SELECT request_id, window_no, subject_id, start_date + 15 * window_no AS w_start,
        least(w_start + 14, end_date) AS w_end, {_FILE_NAME_EXPR} AS file_name, requested_at
    FROM (SELECT *, unnest(range(n_windows))::INT AS window_no FROM requests WHERE status = 'ok'))"""

VALIDATED_REQUESTS = f"WITH {PLAN_CTES} SELECT * EXCLUDE (requested_at) FROM requests"

PLANNED_WINDOWS = f"WITH {PLAN_CTES} SELECT * EXCLUDE (requested_at) FROM windows"

CURRENT_FILES = """
SELECT subject_id, file_path, file_id, landed_at, coalesce(strlen(file_text), 0) AS n_bytes,
    count(*) OVER (PARTITION BY subject_id, file_path) AS n_landings
FROM export_files
QUALIFY row_number() OVER (PARTITION BY subject_id, file_path ORDER BY landed_at DESC, file_id DESC) = 1"""

WINDOW_COVERAGE = f"""WITH {PLAN_CTES}, {VALIDATED_FILES_CTES}, {MERGED_CTE}
SELECT request_id, window_no, w.subject_id, w_start, w_end,
    (SELECT count(*) FROM files f WHERE f.subject_id = w.subject_id AND file_path = 'exports/' || file_name) AS n_files,
    count(dt) AS n_rows, count(DISTINCT dt::DATE)::INT AS n_days, count(dt) = 0 AS missing
FROM windows w LEFT JOIN merged m ON m.subject_id = w.subject_id AND dt::DATE BETWEEN w_start AND w_end
GROUP BY request_id, window_no, w.subject_id, w_start, w_end, file_name"""

OUTSTANDING_WINDOWS = f"""WITH {PLAN_CTES}, {PARSED_FILES_CTES}
SELECT subject_id, w_start, w_end, file_name, count(*) AS n_requests, min(requested_at) AS waiting_since
FROM windows w
WHERE NOT EXISTS (FROM files f WHERE f.subject_id = w.subject_id AND file_path = 'exports/' || file_name
                  AND landed_at >= requested_at AND header IS NOT NULL)
GROUP BY ALL"""

BACKFILL_WINDOWS = f"""WITH {HISTORY_CTES},
period_days AS (
    SELECT subject_id, last_day - unnest(range(61))::INT AS day
    FROM (SELECT subject_id, max(day) AS last_day FROM dated GROUP BY ALL)),
missing_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY subject_id ORDER BY day))::INT AS run
    FROM period_days ANTI JOIN dated USING (subject_id, day)),
cut AS (
    SELECT subject_id, min(day) AS w_start, max(day) AS w_end
    FROM (SELECT *, (day - min(day) OVER (PARTITION BY subject_id, run)) // 15 AS window_no FROM missing_days)
    GROUP BY subject_id, run, window_no)
SELECT *, {_FILE_NAME_EXPR} AS file_name FROM cut"""
