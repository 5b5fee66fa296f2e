"""Shared DuckDB SQL fragments for type casting, export file parsing and rounding.

This reference SQL favours readability over performance and uses none of the library's optimizations.
"""

from __future__ import annotations

from glucolake.settings import (
    CONTENT_COLUMNS,
    FRENCH_MONTHS,
    MANUAL_SOURCES,
    STANDARD_HEADER,
)

CONTENT_COLUMNS_SQL = ", ".join(CONTENT_COLUMNS)
NULL_FILLED_COLUMNS = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in CONTENT_COLUMNS
)
STANDARD_HEADER_SQL = str(list(STANDARD_HEADER))
WHITE_SPACE = r"[\s\v\p{Z}\x1c-\x1f\x{85}]"
BIN_EXPR = "(greatest(hour(dt) * 60 + minute(dt) - 1, 0) // 30)::INT"
PERCENTILE_AGGS = """quantile_cont(sg, 0.1) AS p10, quantile_cont(sg, 0.25) AS p25, quantile_cont(sg, 0.5) AS med,
    quantile_cont(sg, 0.75) AS p75, quantile_cont(sg, 0.9) AS p90"""


def parse_timestamp_sql(date_expr: str, time_expr: str) -> str:
    """Return SQL that parses date and time strings into a timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({date_expr}, '\d{{4}}/\d\d?/\d\d?') AND {date_expr} NOT LIKE '0000%'
        AND regexp_full_match({time_expr}, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime({date_expr} || ' ' || {time_expr}, '%Y/%m/%d %H:%M:%S') END"""


def parse_number_sql(text_expr: str) -> str:
    """Return SQL that parses a string into a finite double, or null if invalid."""
    value_expr = rf"try_cast(regexp_replace(replace({text_expr}, ',', '.'), '[\s\v]', '', 'g') AS DOUBLE)"
    number_pattern = r"[\s\v]*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?[\s\v]*"
    return f"CASE WHEN regexp_full_match({text_expr}, '{number_pattern}') AND isfinite({value_expr}) THEN {value_expr} END"


def sum_nanos_sql(value_expr: str) -> str:
    """Return SQL that sums decimal values exactly, as integers scaled by 1e9."""
    return f"coalesce(sum(round({value_expr} * 1e9)::HUGEINT), 0)"


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers, rounding half to even at ``digits`` decimal places."""
    dividend = f"abs(({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"(sign({numerator}) * ({dividend} // {divisor} + ({rounds_up})::INT))::DOUBLE / {10**digits}"


def month_label_sql(month_expr: str) -> str:
    """Return SQL that formats a month key as a French label, leaving GLOBAL unchanged."""
    return f"coalesce({list(FRENCH_MONTHS)}[try_cast({month_expr}[6:7] AS INT)] || ' ' || {month_expr}[1:4], {month_expr})"


def with_global(table: str) -> str:
    """Return a subquery that emits each row twice: with its own month and with month set to GLOBAL."""
    return f"(SELECT * FROM {table} UNION ALL SELECT * REPLACE ('GLOBAL' AS month) FROM {table})"


def build_typed_ctes(source: str) -> str:
    """Build the ``every_row``, ``dated``, ``readings`` and ``boluses`` CTEs from a table of raw records."""
    return f"""
every_row AS (
    SELECT *, {parse_timestamp_sql("date_text", "time_text")} AS dt, strftime(dt, '%Y-%m') AS month, dt::DATE AS day,
        {BIN_EXPR} AS bin, coalesce(device_serial, '') AS device, nullif(bolus_source, '') AS source,
        {parse_number_sql("glucose_text")} AS sg, {parse_number_sql("bolus_text")} AS bolus, {parse_number_sql("carb_text")} AS carb
    FROM {source}),
dated AS (SELECT * FROM every_row WHERE dt IS NOT NULL),
readings AS (SELECT * FROM dated WHERE sg BETWEEN 40 AND 400),
boluses AS (SELECT * FROM dated WHERE bolus IS NOT NULL AND source IN {MANUAL_SOURCES})"""


HISTORY_CTES = build_typed_ctes("history_rows")
DISTINCT_EXPORT_ROWS = (
    f"(SELECT DISTINCT subject_id, {NULL_FILLED_COLUMNS} FROM export_rows)"
)

SUMMARY_AGGS = f"""count(sg) AS n_readings,
    ({rounded_ratio_sql(sum_nanos_sql("sg"), "count(sg) * 1000000000::HUGEINT", 0)})::INT AS mean_glucose,
    {rounded_ratio_sql(f"331000000000000::HUGEINT * count(sg) + 2392 * {sum_nanos_sql('sg')}", "count(sg) * 1e14::HUGEINT", 1)} AS gmi,
    {rounded_ratio_sql("100 * count(*) FILTER (sg < 70)", "count(sg)", 1)} AS hypo_pct,
    {rounded_ratio_sql("100 * count(*) FILTER (sg BETWEEN 70 AND 180)", "count(sg)", 1)} AS target_pct,
    {rounded_ratio_sql("100 * count(*) FILTER (sg > 180)", "count(sg)", 1)} AS hyper_pct"""

MONTHLY_SUMMARY = f"SELECT subject_id, month, {SUMMARY_AGGS} FROM {with_global('readings')} GROUP BY subject_id, month"

# Defines the ``files`` (with each file's header) and ``records`` CTEs. The text is tokenized into cells,
# each with its trailing delimiter, and the cells up to a line terminator form one record.
PARSED_FILES_CTES = rf"""
bodies AS (
    SELECT file_id, regexp_extract(file_text, '(?s)(?:^|[\r\n])\x{{feff}}*(Index;.*)', 1) AS body FROM export_files),
tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT file_id, regexp_extract_all(body, '(?:"(?:[^"]|"")*"?)?[^;\r\n]*(?:;|\r\n|\r|\n|$)') AS found
          FROM bodies WHERE body <> '')),
split_tokens AS (
    SELECT file_id, token_no,
        regexp_extract(token, '(?s)^(?:"((?:[^"]|"")*)"?)?([^;\r\n]*)(.*)', ['quoted', 'plain', 'ending']) AS part
    FROM tokens),
raw_records AS (
    SELECT file_id, raw_no, list(replace(part.quoted, '""', '"') || part.plain ORDER BY token_no) AS cells
    FROM (SELECT *, count(*) FILTER (part.ending <> ';') OVER (
              PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS raw_no
          FROM split_tokens)
    GROUP BY file_id, raw_no),
files AS (
    SELECT f.*, r.cells AS header, regexp_full_match(file_path, 'exports/[^/]*\.csv') AS is_input
    FROM export_files f LEFT JOIN raw_records r ON r.file_id = f.file_id AND r.raw_no = 0),
records AS (
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY raw_no) - 1)::INT AS record_no, subject_id,
        list_resize(r.cells, len(header), '') AS cells, header, is_input,
        {parse_timestamp_sql("r.cells[list_position(header, 'Date')]", "r.cells[list_position(header, 'Time')]")} AS dt
    FROM raw_records r JOIN files USING (file_id)
    WHERE raw_no > 0 AND NOT regexp_full_match(array_to_string(r.cells, ''), '{WHITE_SPACE}*'))"""

STANDARD_RECORDS = f"""SELECT subject_id, {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(CONTENT_COLUMNS, 2))}
    FROM records WHERE is_input AND header = {STANDARD_HEADER_SQL}"""

VALIDATED_FILES_CTES = f"""{PARSED_FILES_CTES},
gate AS (
    SELECT file_id, subject_id,
        CASE WHEN is_input THEN row_number() OVER in_order - 1 END::INT AS file_ord, header,
        CASE WHEN NOT is_input THEN 'ignored' WHEN header IS NULL THEN 'no_header'
             WHEN header = first_value(header IGNORE NULLS) OVER in_order THEN 'accepted'
             ELSE 'other_header' END AS status
    FROM files WINDOW in_order AS (PARTITION BY subject_id, is_input ORDER BY file_path, file_id))"""

# Defines the ``merged`` CTE: deduplicated records from the files marked as accepted in ``gate``.
MERGED_CTE = """
merged AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY dt NULLS LAST, file_ord, record_no) - 1 AS idx
    FROM (SELECT r.*, file_ord FROM records r JOIN gate USING (file_id) WHERE status = 'accepted'
          QUALIFY row_number() OVER (PARTITION BY r.subject_id, cells[2:] ORDER BY file_ord, record_no) = 1))"""

# Defines the ``unseen`` CTE: the first occurrence of each exported record not yet in the history.
NEW_ROWS_CTE = f"""
unseen AS (
    SELECT * FROM (SELECT export_id, line_no, subject_id, index_text, {NULL_FILLED_COLUMNS} FROM export_rows)
    ANTI JOIN (SELECT subject_id, {NULL_FILLED_COLUMNS} FROM history_rows) USING (subject_id, {CONTENT_COLUMNS_SQL})
    QUALIFY row_number() OVER (PARTITION BY subject_id, {CONTENT_COLUMNS_SQL} ORDER BY export_id, line_no) = 1)"""
