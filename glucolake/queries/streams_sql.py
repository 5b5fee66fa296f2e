"""DuckDB SQL batch equivalents of the streaming queries' final output tables."""

from glucolake.queries import inputs_sql as shared
from glucolake.queries.downloads_sql import PLAN_CTES
from glucolake.queries.reports_sql import REPORT_CTES

_TIMESTAMP_EXPR = shared.parse_timestamp_sql("date_text", "time_text")
_FEED_CTES = shared.build_typed_ctes("export_rows")
_FEED_REPORT_WITH_CLAUSE = (
    f"WITH {shared.build_typed_ctes(shared.DISTINCT_EXPORT_ROWS)}, {REPORT_CTES}"
)

INGESTED_RECORDS = f"WITH {shared.PARSED_FILES_CTES} SELECT DISTINCT *, {_TIMESTAMP_EXPR} AS dt FROM ({shared.STANDARD_RECORDS})"

HISTORY_GROWTH = f"""WITH {shared.NEW_ROWS_CTE}
SELECT subject_id, coalesce(strftime({_TIMESTAMP_EXPR}, '%Y-%m'), 'UNDATED') AS month,
    count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_added, count(*) AS n_after
FROM (SELECT subject_id, date_text, time_text, false AS is_new FROM history_rows
      UNION ALL SELECT subject_id, date_text, time_text, true FROM unseen)
GROUP BY 1, 2"""

FEED_SUMMARY = f"{_FEED_REPORT_WITH_CLAUSE} SELECT * FROM summary"

FEED_PROFILES = f"{_FEED_REPORT_WITH_CLAUSE} SELECT * EXCLUDE (month, x) FROM profiles WHERE month = 'GLOBAL'"

FEED_DOSES = f"{_FEED_REPORT_WITH_CLAUSE} SELECT * EXCLUDE (hour_label) FROM doses SEMI JOIN boluses USING (subject_id)"

LOW_SESSIONS = f"""WITH {_FEED_CTES},
lows AS (
    SELECT *, dt <= lag(dt) OVER (PARTITION BY subject_id, device ORDER BY dt) + INTERVAL 30 MINUTE AS continues
    FROM (SELECT subject_id, device, dt, min(sg) AS sg FROM readings WHERE sg < 70 GROUP BY ALL))
SELECT subject_id, device, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_times, min(sg) AS low_sg
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY subject_id, device ORDER BY dt) AS run
      FROM lows)
GROUP BY subject_id, device, run"""

LATEST_READINGS = f"""WITH {_FEED_CTES}
SELECT subject_id, device, dt, sg, export_id,
    CASE WHEN sg < 70 THEN 'hypo' WHEN sg > 180 THEN 'hyper' ELSE 'target' END AS band
FROM readings
QUALIFY row_number() OVER (PARTITION BY subject_id, device ORDER BY dt DESC, export_id DESC, line_no DESC) = 1"""

FETCH_PROGRESS = f"""WITH {PLAN_CTES}
SELECT request_id, subject_id, count(*)::INT AS n_windows, (count(*) FILTER (saved))::INT AS n_saved,
    CASE WHEN bool_and(saved) THEN 'complete' WHEN bool_or(saved) THEN 'partial' ELSE 'failed' END AS status
FROM (SELECT *, EXISTS (FROM export_files f WHERE f.subject_id = w.subject_id AND file_path = 'exports/' || file_name
                        AND landed_at BETWEEN requested_at AND requested_at + INTERVAL 50 MINUTE) AS saved
      FROM windows w)
GROUP BY request_id, subject_id"""
