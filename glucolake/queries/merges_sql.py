"""DuckDB reference SQL for the parsing, merging and data quality queries."""

from glucolake.queries import inputs_sql as shared
from glucolake.queries.inputs_sql import (
    NULL_FILLED_COLUMNS,
    CONTENT_COLUMNS_SQL,
    VALIDATED_FILES_CTES,
    HISTORY_CTES,
    MERGED_CTE,
    PARSED_FILES_CTES,
    STANDARD_HEADER_SQL,
    NEW_ROWS_CTE,
)
from glucolake.queries.reports_sql import REPORT_CTES
from glucolake.settings import CONTENT_COLUMNS, HEADINGS_BY_COLUMN, MANUAL_SOURCES

_QUOTED_CELL_EXPR = r"""CASE WHEN regexp_matches(cell, '[;"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
    ELSE cell END"""
_TIMESTAMP_EXPR = shared.parse_timestamp_sql("date_text", "time_text")
_CELLS_BY_HEADING = ", ".join(
    f"coalesce(cells[list_position(header, '{HEADINGS_BY_COLUMN[name]}')], '') AS {name}"
    for name in CONTENT_COLUMNS
)

_PREAMBLE_CTES = r"""
first_files AS (
    SELECT * FROM gate WHERE status = 'accepted' QUALIFY file_ord = min(file_ord) OVER (PARTITION BY subject_id)),
file_lines AS (
    SELECT file_id, subject_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{feff}', ''), '\r\n|\r|\n') AS lines
          FROM export_files)),
preambles AS (
    SELECT file_id, line_no, subject_id, line, file_id IN (SELECT file_id FROM first_files) AS is_kept
    FROM file_lines
    QUALIFY line_no < min(line_no) FILTER (regexp_matches(line, '^\x{feff}*Index;')) OVER (PARTITION BY file_id))"""

_RESOLVED_CTES = r"""
paths AS (SELECT DISTINCT subject_id, file_path FROM export_files),
targets AS (SELECT *, regexp_replace(regexp_replace(input_item, '^\./', ''), '/$', '') AS target FROM merge_inputs),
items AS (
    SELECT *, CASE
        WHEN input_item IN ('.', './') THEN 'top'
        WHEN EXISTS (FROM paths p WHERE p.subject_id = t.subject_id AND starts_with(file_path, target || '/'))
            THEN 'folder'
        WHEN regexp_matches(target, '[*?\[\]]') THEN 'pattern' ELSE 'file' END AS kind,
        regexp_escape(target).replace('\*', '.*').replace('\?', '.').replace('\-', '-')
            .regexp_replace('\\\[(.+?)\\\]', '[\1]', 'g').replace('[\!', '[^') AS pattern
    FROM targets t),
yielded AS (
    SELECT input_id, file_path, subject_id FROM items JOIN paths USING (subject_id)
    WHERE CASE kind
        WHEN 'top' THEN regexp_full_match(file_path, '[^/]*\.csv')
        WHEN 'folder' THEN starts_with(file_path, target || '/')
            AND regexp_full_match(file_path[length(target) + 2:], '[^/]*\.csv')
        WHEN 'pattern' THEN regexp_full_match(file_path, pattern, 's')
            AND len(split(file_path, '/')) = len(split(target, '/'))
            AND NOT list_bool_or([pair[1] LIKE '.%' AND pair[2] NOT LIKE '.%'
                                  FOR pair IN list_zip(split(file_path, '/'), split(target, '/'))])
        ELSE file_path = target END),
resolved AS (
    SELECT *, 'found' AS status,
        (row_number() OVER (PARTITION BY subject_id ORDER BY input_id, file_path) - 1)::INT AS file_ord
    FROM (SELECT min(input_id) AS input_id, file_path, subject_id FROM yielded GROUP BY ALL)
    UNION ALL
    SELECT input_id, input_item, subject_id, 'missing', NULL
    FROM items ANTI JOIN yielded USING (input_id) WHERE kind = 'file')"""

RESOLVED_INPUTS = f"WITH {_RESOLVED_CTES} SELECT * FROM resolved"

EXPORT_RECORDS = f"WITH {PARSED_FILES_CTES} SELECT file_id, record_no, subject_id, cells FROM records"

EXPORT_PREAMBLES = (
    f"WITH {VALIDATED_FILES_CTES}, {_PREAMBLE_CTES} SELECT * FROM preambles"
)

FILE_VALIDATION = f"WITH {VALIDATED_FILES_CTES} SELECT * FROM gate"

MERGED_FOLDERS = f"""WITH {VALIDATED_FILES_CTES}, {MERGED_CTE}
SELECT subject_id, idx, dt, cells[2:] AS cells, file_id, record_no FROM merged"""

# Defines the ``delivered`` (input files with their subject's reference header) and ``appended`` CTEs.
_APPENDED_CTES = f"""{PARSED_FILES_CTES},
delivered AS (
    SELECT *, first_value(header IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY is_late, file_path, file_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS leader
    FROM (SELECT *, landed_at::DATE = max(landed_at::DATE) OVER (PARTITION BY subject_id) AS is_late
          FROM files WHERE is_input)),
appended AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id ORDER BY dt NULLS LAST, NOT is_late, file_path, file_id, record_no) - 1 AS idx
    FROM (SELECT r.*, is_late, file_path, bool_and(is_late) OVER (PARTITION BY r.subject_id, cells[2:]) AS is_new
          FROM records r JOIN delivered USING (file_id) WHERE r.header = leader
          QUALIFY row_number() OVER (
              PARTITION BY r.subject_id, cells[2:] ORDER BY NOT is_late, file_path, file_id, record_no) = 1))"""

APPENDED_MERGE = f"WITH {_APPENDED_CTES} SELECT subject_id, idx, dt, cells[2:] AS cells, is_new FROM appended"

APPENDED_OVERVIEW = f"""WITH {_APPENDED_CTES},
{shared.build_typed_ctes(f"(SELECT subject_id, is_new, {_CELLS_BY_HEADING} FROM appended)")}, {REPORT_CTES}
SELECT subject_id,
    CASE WHEN NOT has_header THEN 'no_header' WHEN n_readings IS NULL THEN 'no_readings' ELSE 'ok' END AS status,
    coalesce(n_records, 0) AS n_records, coalesce(n_added, 0) AS n_added, n_refused, first_date, last_date,
    coalesce(b.n, 0) AS n_boluses, coalesce(n_readings, 0) AS n_readings,
    mean_glucose, gmi, hypo_pct, target_pct, hyper_pct, if(n_readings > 0, by_hour, NULL) AS global_dose
FROM (SELECT subject_id, count(header) > 0 AS has_header,
          count(*) FILTER (is_late AND (header IS NULL OR header <> leader)) AS n_refused
      FROM delivered GROUP BY ALL)
LEFT JOIN (SELECT subject_id, count(*) AS n_records, count(*) FILTER (is_new) AS n_added,
               min(day) AS first_date, max(day) AS last_date
           FROM every_row GROUP BY ALL) USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM boluses GROUP BY ALL) b USING (subject_id)
LEFT JOIN (FROM summary WHERE month = 'GLOBAL') USING (subject_id)
LEFT JOIN (SELECT subject_id, list(dose ORDER BY hour) AS by_hour FROM doses WHERE month = 'GLOBAL' GROUP BY ALL)
    USING (subject_id)"""

MERGED_INPUTS = f"""WITH {PARSED_FILES_CTES}, {_RESOLVED_CTES},
current_files AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY subject_id, file_path ORDER BY landed_at DESC, file_id DESC) = 1),
gate AS (
    SELECT file_id, file_ord, CASE
        WHEN header = first_value(header IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY file_ord)
        THEN 'accepted' END AS status
    FROM resolved JOIN current_files USING (subject_id, file_path) WHERE file_ord IS NOT NULL),
{MERGED_CTE}
SELECT subject_id, idx AS row_no, cells[1] AS index_text, cells[2:] AS cells, file_id, record_no FROM merged"""

MERGE_AUDIT = f"""WITH {VALIDATED_FILES_CTES}, {MERGED_CTE}
SELECT file_id, subject_id, file_ord,
    (SELECT count(*) FROM records r WHERE r.file_id = g.file_id) AS n_rows,
    (SELECT count(*) FROM merged m WHERE m.file_id = g.file_id) AS n_new,
    (SELECT count(*) FROM merged m WHERE m.subject_id = g.subject_id) AS n_total_unique
FROM gate g WHERE status = 'accepted'"""

MERGED_LINES = f"""WITH {VALIDATED_FILES_CTES}, {MERGED_CTE}, {_PREAMBLE_CTES},
table_lines AS (
    SELECT subject_id, idx, array_to_string([{_QUOTED_CELL_EXPR} FOR cell IN cells], ';') AS line
    FROM (SELECT subject_id, -1 AS idx, header AS cells FROM first_files
          UNION ALL SELECT subject_id, idx, list_prepend(idx::VARCHAR, cells[2:]) FROM merged))
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY block, place) - 1 AS line_no, line
FROM (SELECT subject_id, 0 AS block, line_no AS place, line FROM preambles WHERE is_kept
      UNION ALL SELECT subject_id, 1, idx, line FROM table_lines)"""

MERGED_SUMMARY = f"""WITH {VALIDATED_FILES_CTES}, {MERGED_CTE},
{shared.build_typed_ctes(f"(SELECT subject_id, {_CELLS_BY_HEADING} FROM merged)")}
{shared.MONTHLY_SUMMARY}"""

MERGED_BY_HEADING = f"""WITH {VALIDATED_FILES_CTES},
named AS (
    SELECT file_id, record_no, subject_id, {_CELLS_BY_HEADING},
        list_sort([header[i] || '=' || cells[i] FOR i IN range(1, len(header) + 1)
                   IF cells[i] <> '' AND NOT list_contains({STANDARD_HEADER_SQL}, header[i])]) AS extras
    FROM records WHERE is_input)
SELECT n.* FROM named n JOIN gate USING (file_id)
QUALIFY row_number() OVER (PARTITION BY n.subject_id, {CONTENT_COLUMNS_SQL}, extras ORDER BY file_ord, record_no) = 1"""

DEDUPLICATED_EXPORTS = f"""
SELECT *, count(DISTINCT export_id) OVER (PARTITION BY subject_id, {CONTENT_COLUMNS_SQL}) AS n_exports
FROM (SELECT export_id, line_no, subject_id, index_text, {NULL_FILLED_COLUMNS} FROM export_rows)
QUALIFY row_number() OVER (PARTITION BY subject_id, {CONTENT_COLUMNS_SQL} ORDER BY export_id, line_no) = 1"""

REBUILT_HISTORY = f"""WITH lined_up AS (
    SELECT subject_id, 'export' AS origin, [0, export_id, line_no] AS place, {NULL_FILLED_COLUMNS} FROM export_rows
    UNION ALL SELECT subject_id, 'history', [1, row_id, 0], {NULL_FILLED_COLUMNS} FROM history_rows),
kept AS (
    SELECT *, {_TIMESTAMP_EXPR} AS dt FROM lined_up
    QUALIFY row_number() OVER (PARTITION BY subject_id, {CONTENT_COLUMNS_SQL} ORDER BY place) = 1)
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY dt NULLS LAST, place) - 1 AS idx,
    origin, dt, {CONTENT_COLUMNS_SQL}
FROM kept"""

NEW_ROWS = f"WITH {NEW_ROWS_CTE} SELECT export_id, line_no, subject_id, index_text, {_TIMESTAMP_EXPR} AS dt, {CONTENT_COLUMNS_SQL} FROM unseen"

UPSERTED_SUMMARY = f"""WITH {NEW_ROWS_CTE},
grown AS (
    SELECT subject_id, {CONTENT_COLUMNS_SQL}, false AS is_new FROM history_rows
    UNION ALL SELECT subject_id, {CONTENT_COLUMNS_SQL}, true FROM unseen),
{shared.build_typed_ctes("grown")}
SELECT subject_id, month, {shared.SUMMARY_AGGS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM {shared.with_global("readings")} GROUP BY subject_id, month"""

LATE_ROWS = f"""WITH {HISTORY_CTES}, {NEW_ROWS_CTE}
SELECT subject_id, strftime(dt, '%Y-%m') AS month, count(*) AS n_new, count(*) FILTER (dt < history_end) AS n_late,
    max(date_diff('second', dt, history_end)) FILTER (dt < history_end) AS max_late_seconds
FROM (SELECT subject_id, device_serial AS device, {_TIMESTAMP_EXPR} AS dt FROM unseen)
LEFT JOIN (SELECT subject_id, device, max(dt) AS history_end FROM dated GROUP BY ALL) USING (subject_id, device)
WHERE dt IS NOT NULL GROUP BY ALL"""

HISTORY_QUALITY = f"""WITH {shared.build_typed_ctes(f"(SELECT subject_id, {NULL_FILLED_COLUMNS} FROM history_rows)")}
SELECT subject_id, count(*) AS n_rows, count(*) - count(dt) AS n_undated,
    count(*) - count(DISTINCT [{CONTENT_COLUMNS_SQL}]) AS n_repeats,
    count(dt) FILTER (glucose_text <> '' AND sg IS NULL) AS n_bad_glucose,
    count(dt) FILTER (sg < 40 OR sg > 400) AS n_out_of_range,
    count(dt) FILTER (sg BETWEEN 40 AND 400) AS n_readings,
    count(dt) FILTER (bolus_text <> '' AND bolus IS NULL) AS n_bad_bolus,
    count(dt) FILTER (bolus IS NOT NULL AND bolus_source IN {MANUAL_SOURCES}) AS n_manual_boluses,
    count(dt) FILTER (bolus IS NOT NULL AND bolus_source NOT IN {MANUAL_SOURCES}) AS n_other_boluses
FROM every_row GROUP BY subject_id"""

SEMANTIC_DUPLICATES = f"""WITH {shared.build_typed_ctes(f"(SELECT row_id, subject_id, {NULL_FILLED_COLUMNS} FROM history_rows)")}
SELECT min(row_id) AS first_row_id, subject_id, dt, sg, bolus, count(*) AS n_rows,
    count(DISTINCT [{CONTENT_COLUMNS_SQL}]) AS n_spellings, bolus * (count(*) - 1) AS excess_units
FROM dated WHERE sg IS NOT NULL OR bolus IS NOT NULL
GROUP BY subject_id, device, dt, sg, bolus, carb, source HAVING count(*) > 1"""

HEADER_LAYOUTS = f"""WITH {PARSED_FILES_CTES}
SELECT * EXCLUDE (header),
    list_sort(list_distinct([h FOR h IN header IF NOT list_contains({STANDARD_HEADER_SQL}, h)])) AS added,
    list_sort([h FOR h IN {STANDARD_HEADER_SQL} IF NOT list_contains(header, h)]) AS absent, header = {STANDARD_HEADER_SQL} AS is_standard
FROM (SELECT array_to_string([{_QUOTED_CELL_EXPR} FOR cell IN header], ';') AS header_text, count(*) AS n_files,
          count(DISTINCT subject_id) AS n_subjects, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
          min(header) AS header
      FROM files WHERE header IS NOT NULL GROUP BY 1)"""

FILE_NAME_WINDOWS = rf"""WITH {PARSED_FILES_CTES},
names AS (
    SELECT file_id, subject_id,
        [try_strptime(regexp_extract(file_path, '(^|/)export_(\d{{8}})_(\d{{8}})\.csv$', 2), '%Y%m%d')::DATE,
         try_strptime(regexp_extract(file_path, '(^|/)export_(\d{{8}})_(\d{{8}})\.csv$', 3), '%Y%m%d')::DATE] AS days,
        year(days[1]) > 0 AND year(days[2]) > 0 AS is_named
    FROM export_files),
counted AS (
    SELECT file_id, n.subject_id, if(is_named, days[1], NULL) AS w_start, if(is_named, days[2], NULL) AS w_end,
        count(dt) AS n_dated,
        if(is_named, count(*) FILTER (dt::DATE < days[1] OR dt::DATE > days[2]), NULL) AS n_outside
    FROM names n LEFT JOIN records USING (file_id) GROUP BY file_id, n.subject_id, days, is_named)
SELECT *, CASE WHEN w_start IS NULL THEN 'unnamed' WHEN w_start > w_end OR w_end - w_start + 1 > 15 THEN 'bad_window'
    WHEN n_outside > 0 THEN 'rows_outside' ELSE 'ok' END AS status
FROM counted"""

FILE_SUMMARIES = f"""WITH {PARSED_FILES_CTES}, {shared.build_typed_ctes(f"(SELECT file_id, {_CELLS_BY_HEADING} FROM records)")}
SELECT file_id, subject_id,
    CASE WHEN header IS NULL THEN 'no_header' WHEN count(sg) = 0 THEN 'no_readings' ELSE 'ok' END AS status,
    first_date, last_date, coalesce(b.n, 0) AS n_boluses, {shared.SUMMARY_AGGS}
FROM files LEFT JOIN readings USING (file_id)
LEFT JOIN (SELECT file_id, min(day) AS first_date, max(day) AS last_date FROM dated GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM boluses GROUP BY ALL) b USING (file_id)
GROUP BY file_id, subject_id, header, first_date, last_date, b.n"""
