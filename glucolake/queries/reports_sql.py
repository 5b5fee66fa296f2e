"""DuckDB reference SQL for the report queries."""

from glucolake.queries import inputs_sql as shared
from glucolake.queries.inputs_sql import (
    HISTORY_CTES,
    month_label_sql,
    sum_nanos_sql,
    rounded_ratio_sql,
    with_global,
)

_PERCENTILE_ARRAY_AGGS = ", ".join(
    f"list({rounded_ratio_sql(f'round({name} * 1e9)', '1000000000', 1)} ORDER BY bin) AS {name}"
    for name in ("p10", "p25", "med", "p75", "p90")
)

# Defines the ``summary``, ``profiles``, ``charts`` and ``doses`` CTEs, each including GLOBAL rollup rows.
REPORT_CTES = f"""
summary AS ({shared.MONTHLY_SUMMARY}),
profiles AS (
    SELECT subject_id, month, bin, bin / 2 AS x, count(sg) AS n_readings, {shared.PERCENTILE_AGGS}
    FROM (SELECT subject_id, month, unnest(range(48))::INT AS bin FROM summary)
    LEFT JOIN {with_global("readings")} USING (subject_id, month, bin)
    GROUP BY subject_id, month, bin),
charts AS (SELECT subject_id, month, list(x ORDER BY bin) AS x, {_PERCENTILE_ARRAY_AGGS} FROM profiles GROUP BY subject_id, month),
dose_days AS (
    SELECT subject_id, month, greatest(count(DISTINCT day), 1)::INT AS n_days
    FROM (SELECT subject_id, month, day FROM {with_global("boluses")}
          UNION SELECT subject_id, 'GLOBAL', NULL FROM every_row)
    GROUP BY subject_id, month),
doses AS (
    SELECT subject_id, month, hour, printf('%02dh', hour) AS hour_label, n_days,
        {rounded_ratio_sql(sum_nanos_sql("bolus"), "n_days * 1000000000::HUGEINT", 2)} AS dose
    FROM (SELECT *, unnest(range(24))::INT AS hour FROM dose_days)
    LEFT JOIN (SELECT *, hour(dt)::INT AS hour FROM {with_global("boluses")}) USING (subject_id, month, hour)
    GROUP BY subject_id, month, hour, n_days)"""

_REPORT_WITH_CLAUSE = f"WITH {HISTORY_CTES}, {REPORT_CTES}"

TYPED_ROWS = f"""WITH {HISTORY_CTES}
SELECT row_id, subject_id, dt, month, hour(dt)::INT AS hour, (hour(dt) * 60 + minute(dt))::INT AS minute_of_day,
    sg, bolus, carb, source
FROM dated"""

VALID_READINGS = (
    f"WITH {HISTORY_CTES} SELECT row_id, subject_id, dt, month, sg FROM readings"
)

MANUAL_BOLUSES = f"""WITH {HISTORY_CTES}
SELECT row_id, subject_id, dt, month, hour(dt)::INT AS hour, source, bolus, carb FROM boluses"""

REPORT_MONTHS = f"""WITH {HISTORY_CTES}
SELECT subject_id, month, (row_number() OVER (PARTITION BY subject_id ORDER BY month) - 1)::INT AS month_no,
    {month_label_sql("month")} AS label
FROM (SELECT DISTINCT subject_id, month FROM readings)"""

MONTHLY_SUMMARY = f"WITH {HISTORY_CTES} {shared.MONTHLY_SUMMARY}"

BAND_SHARES = f"""WITH {HISTORY_CTES},
bands AS (
    SELECT subject_id, month, unnest(['hypo', 'target', 'hyper']) AS band,
        unnest([sg < 70, sg BETWEEN 70 AND 180, sg > 180]) AS inside
    FROM {with_global("readings")})
SELECT subject_id, month, band, count(*) FILTER (inside) AS n_readings,
    {rounded_ratio_sql("100 * count(*) FILTER (inside)", "count(*)", 1)} AS pct
FROM bands GROUP BY subject_id, month, band"""

MEAN_TREND = f"""{_REPORT_WITH_CLAUSE}
SELECT subject_id, m.month, {month_label_sql("m.month")} AS label, m.mean_glucose, g.mean_glucose AS global_mean
FROM summary m JOIN summary g USING (subject_id) WHERE m.month <> 'GLOBAL' AND g.month = 'GLOBAL'"""

PERIOD_SUMMARY = f"""WITH {HISTORY_CTES}
SELECT subject_id, first_date, last_date, first_reading_date, last_reading_date,
    coalesce(r.n, 0) AS n_readings, coalesce(b.n, 0) AS n_boluses, r.n IS NOT NULL AS reportable
FROM (SELECT subject_id, min(day) AS first_date, max(day) AS last_date FROM every_row GROUP BY ALL)
LEFT JOIN (SELECT subject_id, min(day) AS first_reading_date, max(day) AS last_reading_date, count(*) AS n
           FROM readings GROUP BY ALL) r USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM boluses GROUP BY ALL) b USING (subject_id)"""

GLOBAL_PROFILES = f"{_REPORT_WITH_CLAUSE} SELECT * EXCLUDE (month) FROM profiles WHERE month = 'GLOBAL'"

MONTHLY_PROFILES = (
    f"{_REPORT_WITH_CLAUSE} SELECT * FROM profiles WHERE month <> 'GLOBAL'"
)

MEDIAN_COMPARISON = f"""{_REPORT_WITH_CLAUSE}
SELECT subject_id, bin, x, list(month ORDER BY month) AS months, list(med ORDER BY month) AS medians
FROM profiles WHERE month <> 'GLOBAL' GROUP BY subject_id, bin, x"""

PROFILE_CHARTS = f"{_REPORT_WITH_CLAUSE} SELECT * FROM charts"

HOURLY_DOSES = f"{_REPORT_WITH_CLAUSE} SELECT * FROM doses"

HOURLY_DOSES_WIDE = f"""{_REPORT_WITH_CLAUSE}
SELECT subject_id, hour_label,
    coalesce(list(month ORDER BY month) FILTER (month <> 'GLOBAL'), []) AS months,
    coalesce(list(dose ORDER BY month) FILTER (month <> 'GLOBAL'), []) AS doses,
    max(dose) FILTER (month = 'GLOBAL') AS global_dose
FROM doses GROUP BY subject_id, hour_label"""

REPORT_CONTENTS = f"""WITH {HISTORY_CTES},
sizes AS (
    SELECT subject_id, unnest(range(1, 9))::INT AS set_no,
        unnest(['monthly_summary', 'agp_global', 'agp_monthly', 'median_comparison', 'mean_evolution', 'band_shares',
                'hourly_dose', 'hourly_dose_wide']) AS data_set,
        unnest([r.n + 1, 48, 48 * r.n, 48, r.n, 3 * (r.n + 1), 24 * (b.n + 1), 24 * sign(b.n)]) AS n_rows
    FROM (SELECT subject_id, count(DISTINCT month) AS n FROM readings GROUP BY ALL) r
    LEFT JOIN (SELECT subject_id, count(DISTINCT month) AS n FROM boluses GROUP BY ALL) b USING (subject_id))
SELECT *, 'written' AS status FROM sizes WHERE n_rows IS NOT NULL
UNION ALL
SELECT DISTINCT subject_id, 0, NULL, 0, 'no_readings' FROM history_rows ANTI JOIN readings USING (subject_id)"""

REPORT_PAYLOAD = f"""{_REPORT_WITH_CLAUSE},
periods AS (
    SELECT *, {month_label_sql("month")} AS label, month = 'GLOBAL' AS whole,
        {{'x': x, 'p10': p10, 'p25': p25, 'med': med, 'p75': p75, 'p90': p90}} AS agp
    FROM summary JOIN charts USING (subject_id, month)),
glucose_charts AS (
    SELECT subject_id, first(agp) FILTER (whole) AS agp_global,
        list({{'label': label, 'agp': agp}} ORDER BY month) FILTER (NOT whole) AS agp_monthly,
        {{'x': first(x), 'series': list({{'label': label, 'y': med}} ORDER BY month) FILTER (NOT whole)}} AS comparison,
        {{'labels': list(label ORDER BY month) FILTER (NOT whole),
          'means': list(mean_glucose ORDER BY month) FILTER (NOT whole),
          'global': first(mean_glucose) FILTER (whole)}} AS mean_evol,
        list({{'label': label, 'hypo': hypo_pct, 'cible': target_pct, 'hyper': hyper_pct}} ORDER BY whole, month) AS tir
    FROM periods GROUP BY subject_id),
dose_charts AS (
    SELECT subject_id,
        {{'hours': range(24)::INT[],
          'series': list({{'label': {month_label_sql("month")}, 'y': y}} ORDER BY month) FILTER (month <> 'GLOBAL'),
          'global': first(y) FILTER (month = 'GLOBAL')}} AS doses
    FROM (SELECT subject_id, month, list(dose ORDER BY hour) AS y FROM doses GROUP BY ALL)
    GROUP BY subject_id HAVING count(*) > 1)
SELECT * FROM glucose_charts LEFT JOIN dose_charts USING (subject_id)"""

REPORT_TABLE_CELLS = f"""{_REPORT_WITH_CLAUSE}
SELECT subject_id, 1 AS sheet_no, row_no, unnest(range(1, 7))::INT AS col_no, {month_label_sql("month")} AS row_label,
    unnest(['Lectures', 'Moyenne', 'GMI (%)', 'Hypo <70 (%)', 'Cible (%)', 'Hyper >180 (%)']) AS heading,
    unnest([n_readings::DOUBLE, mean_glucose, gmi, hypo_pct, target_pct, hyper_pct]) AS value
FROM (SELECT *, (rank() OVER (PARTITION BY subject_id ORDER BY month = 'GLOBAL', month))::INT AS row_no FROM summary)
UNION ALL
SELECT subject_id, 2, hour + 1, (dense_rank() OVER (PARTITION BY subject_id ORDER BY month = 'GLOBAL', month))::INT,
    hour_label, {month_label_sql("month")}, dose
FROM doses SEMI JOIN readings USING (subject_id)"""

REFRESHED_SUMMARY = f"""WITH {shared.PARSED_FILES_CTES},
refreshed AS ({shared.STANDARD_RECORDS} UNION SELECT subject_id, {shared.NULL_FILLED_COLUMNS} FROM history_rows),
{shared.build_typed_ctes("refreshed")}
{shared.MONTHLY_SUMMARY}"""
