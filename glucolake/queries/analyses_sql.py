"""DuckDB SQL equivalents of the cohort, diary, time-series and overlap queries."""

from glucolake.queries import inputs_sql as shared
from glucolake.queries.inputs_sql import (
    NULL_FILLED_COLUMNS,
    CONTENT_COLUMNS_SQL,
    HISTORY_CTES,
    SUMMARY_AGGS,
    sum_nanos_sql,
    with_global,
)
from glucolake.settings import MANUAL_SOURCES


def _with_clinic(table: str) -> str:
    return f"""(SELECT *, coalesce(clinic_id::VARCHAR, 'NONE') AS clinic
        FROM {table} LEFT JOIN subjects USING (subject_id))"""


def with_cohorts(table: str) -> str:
    """Build a subquery that emits each row of ``table`` twice: once under its ``clinic`` and once under ALL."""
    return f"(SELECT * REPLACE (unnest([clinic, 'ALL']) AS clinic) FROM {_with_clinic(table)})"


def _pct(condition: str) -> str:
    return f"100 * count(*) FILTER ({condition}) / count(*)"


COHORT_SUMMARY = f"""WITH {HISTORY_CTES}
SELECT clinic, month, count(DISTINCT subject_id) AS n_subjects, {SUMMARY_AGGS}
FROM {with_cohorts(with_global("readings"))} GROUP BY clinic, month"""

COHORT_PROFILES = f"""WITH {HISTORY_CTES}, pooled AS {with_cohorts("readings")}
SELECT clinic, bin, count(DISTINCT subject_id) AS n_subjects, count(sg) AS n_readings, {shared.PERCENTILE_AGGS}
FROM (SELECT clinic, unnest(range(48))::INT AS bin FROM (SELECT DISTINCT clinic FROM pooled))
LEFT JOIN pooled USING (clinic, bin) GROUP BY clinic, bin"""

COHORT_DOSES = f"""WITH {HISTORY_CTES}, pooled AS (SELECT *, hour(dt)::INT AS hour FROM {with_cohorts("boluses")})
SELECT clinic, hour, n_subject_days, count(bolus) AS n_boluses, coalesce(sum(bolus), 0) / n_subject_days AS dose
FROM (SELECT *, unnest(range(24))::INT AS hour
      FROM (SELECT clinic, count(DISTINCT (subject_id, day)) AS n_subject_days FROM pooled GROUP BY clinic))
LEFT JOIN pooled USING (clinic, hour) GROUP BY clinic, hour, n_subject_days"""

TOP_HYPO = f"""WITH {HISTORY_CTES},
candidates AS (
    SELECT clinic, month, subject_id, count(*) AS n_readings, count(*) FILTER (sg < 70) AS n_hypo
    FROM {_with_clinic("readings")} GROUP BY ALL HAVING n_readings >= 100 AND n_hypo > 0)
SELECT clinic, month,
    (row_number() OVER (PARTITION BY clinic, month ORDER BY n_hypo / n_readings DESC, subject_id))::INT AS place,
    subject_id, n_readings, n_hypo, 100 * n_hypo / n_readings AS hypo_pct
FROM candidates QUALIFY place <= 5"""

PERSONAL_TARGET_SHARES = f"""WITH {HISTORY_CTES},
bounded AS (
    SELECT *, coalesce(target_low, 70) > coalesce(target_high, 180) AS swapped,
        if(swapped, 70, coalesce(target_low, 70)) AS low, if(swapped, 180, coalesce(target_high, 180)) AS high
    FROM readings LEFT JOIN subjects USING (subject_id))
SELECT subject_id, month, low, high, count(*) AS n_readings, {_pct("sg < low")} AS below_pct,
    {_pct("sg BETWEEN low AND high")} AS within_pct, {_pct("sg > high")} AS above_pct
FROM {with_global("bounded")} GROUP BY subject_id, month, low, high"""

DAILY_SUMMARY = f"""WITH {HISTORY_CTES}
SELECT subject_id, day, coalesce(r.n, 0) AS n_readings, mean_sg, min_sg, max_sg, hypo_pct, target_pct, hyper_pct,
    coalesce(b.n, 0) AS n_boluses, coalesce(b.units, 0) AS units, coalesce(b.grams, 0) AS carb_grams
FROM (SELECT subject_id, day, count(*) AS n, avg(sg) AS mean_sg, min(sg) AS min_sg, max(sg) AS max_sg,
          {_pct("sg < 70")} AS hypo_pct, {_pct("sg BETWEEN 70 AND 180")} AS target_pct, {_pct("sg > 180")} AS hyper_pct
      FROM readings GROUP BY subject_id, day) r
FULL JOIN (SELECT subject_id, day, count(*) AS n, sum(bolus) AS units, sum(carb) AS grams FROM boluses GROUP BY ALL) b
USING (subject_id, day)"""

LOOKBACK_SUMMARY = f"""WITH {HISTORY_CTES},
periods AS (SELECT subject_id, max(day) - 60 AS start_date, max(day) AS end_date FROM readings GROUP BY subject_id),
insulin AS (
    SELECT subject_id, sum(bolus) / count(DISTINCT day) AS per_day FROM boluses JOIN periods USING (subject_id)
    WHERE day BETWEEN start_date AND end_date GROUP BY subject_id)
SELECT subject_id, start_date, end_date, {SUMMARY_AGGS}, count(DISTINCT day)::INT AS n_reading_days,
    coalesce(per_day, 0) AS daily_dose
FROM readings JOIN periods USING (subject_id) LEFT JOIN insulin USING (subject_id)
WHERE day >= start_date GROUP BY subject_id, start_date, end_date, per_day"""

ROLLING_SUMMARY = f"""WITH {HISTORY_CTES}
SELECT d.subject_id, d.day, count(DISTINCT r.day)::INT AS n_days, count(*) AS n_readings, avg(sg) AS mean_sg,
    3.31 + 0.02392 * avg(sg) AS gmi, 100 * stddev_samp(sg) / avg(sg) AS cv_pct,
    {_pct("sg BETWEEN 70 AND 180")} AS target_pct
FROM (SELECT DISTINCT subject_id, day FROM readings) d
JOIN readings r ON r.subject_id = d.subject_id AND r.day BETWEEN d.day - 14 AND d.day
GROUP BY d.subject_id, d.day"""

BOLUS_SOURCE_MIX = f"""WITH {HISTORY_CTES}
SELECT subject_id, month, source, source IN {MANUAL_SOURCES} AS is_manual, n_boluses, total / 1e9 AS units,
    100 * total / nullif(sum(total) OVER (PARTITION BY subject_id, month), 0) AS units_pct
FROM (SELECT subject_id, month, coalesce(source, '') AS source, count(*) AS n_boluses, {sum_nanos_sql("bolus")} AS total
      FROM dated WHERE bolus IS NOT NULL GROUP BY 1, 2, 3)"""

UNUSUAL_DAYS = f"""WITH {HISTORY_CTES},
usual AS (SELECT subject_id, bin, {shared.PERCENTILE_AGGS} FROM readings GROUP BY subject_id, bin),
days AS (
    SELECT subject_id, day, count(*) AS n_readings, count(*) FILTER (sg < p10 - 1e-10) AS n_below,
        count(*) FILTER (sg > p90 + 1e-10) AS n_above, 100 * (n_below + n_above) / n_readings AS outside_pct
    FROM readings JOIN usual USING (subject_id, bin) GROUP BY subject_id, day)
SELECT *, (row_number() OVER (PARTITION BY subject_id ORDER BY outside_pct DESC, day))::INT AS place FROM days"""

SENSOR_GAPS = f"""WITH {HISTORY_CTES}
SELECT subject_id, device, dt AS gap_start, lead(dt) OVER (PARTITION BY subject_id, device ORDER BY dt) AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT DISTINCT subject_id, device, dt FROM readings) QUALIFY gap_seconds > 1800"""

GLUCOSE_EPISODES = f"""WITH {HISTORY_CTES},
points AS (
    SELECT subject_id, device, dt, round(avg(sg), 10) AS level,
        CASE WHEN level < 70 THEN 'hypo' WHEN level > 180 THEN 'hyper' ELSE 'target' END AS kind
    FROM readings GROUP BY subject_id, device, dt),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY subject_id, device ORDER BY dt) AS run
    FROM (SELECT *, kind = lag(kind) OVER series AND dt <= lag(dt) OVER series + INTERVAL 30 MINUTE AS continues
          FROM points WINDOW series AS (PARTITION BY subject_id, device ORDER BY dt)))
SELECT subject_id, device, min(dt) AS start_dt, max(dt) AS end_dt, kind, count(*) AS n_points,
    if(kind = 'hypo', min(level), max(level)) AS extreme_sg
FROM runs WHERE kind <> 'target' GROUP BY subject_id, device, run, kind
HAVING end_dt >= start_dt + INTERVAL 15 MINUTE"""

BOLUS_RESPONSES = f"""WITH {HISTORY_CTES}
SELECT b.row_id, b.subject_id, b.dt, b.bolus,
    last(r.sg ORDER BY r.dt, r.row_id) FILTER (r.dt <= b.dt) AS before_sg, count(*) FILTER (r.dt > b.dt) AS n_after,
    max(r.sg) FILTER (r.dt > b.dt) AS peak_sg, min(r.sg) FILTER (r.dt > b.dt) AS low_sg, peak_sg - before_sg AS rise
FROM boluses b LEFT JOIN readings r ON r.subject_id = b.subject_id AND r.device = b.device
    AND r.dt BETWEEN b.dt - INTERVAL 15 MINUTE AND b.dt + INTERVAL 2 HOUR
GROUP BY b.row_id, b.subject_id, b.dt, b.bolus"""

_OVERLAP_CTES = f"""{shared.build_typed_ctes("export_rows")},
held AS (SELECT DISTINCT subject_id, export_id, {NULL_FILLED_COLUMNS} FROM dated),
pairs AS (
    SELECT subject_id, a.export_id AS export_a, b.export_id AS export_b, count(*) AS n_shared
    FROM held a JOIN held b USING (subject_id, {CONTENT_COLUMNS_SQL}) GROUP BY ALL)"""

EXPORT_OVERLAPS = f"""WITH {_OVERLAP_CTES}
SELECT subject_id, export_a, export_b, n_a, n_b, n_shared, n_shared / (n_a + n_b - n_shared) AS overlap
FROM pairs
JOIN (SELECT subject_id, export_id AS export_a, count(*) AS n_a FROM held GROUP BY ALL) USING (subject_id, export_a)
JOIN (SELECT subject_id, export_id AS export_b, count(*) AS n_b FROM held GROUP BY ALL) USING (subject_id, export_b)
WHERE export_a < export_b"""

OVERLAP_CHAINS = f"""WITH RECURSIVE {_OVERLAP_CTES},
reached AS (
    SELECT DISTINCT subject_id, export_id, export_id AS export_a FROM export_rows
    UNION SELECT subject_id, export_id, export_b FROM reached JOIN pairs USING (subject_id, export_a))
SELECT subject_id, export_id, min(export_a) AS chain_id, count(*) AS n_exports,
    min(earliest) AS first_dt, max(latest) AS last_dt
FROM reached
LEFT JOIN (SELECT subject_id, export_id AS export_a, min(dt) AS earliest, max(dt) AS latest FROM dated GROUP BY ALL)
USING (subject_id, export_a)
GROUP BY subject_id, export_id"""

LINKED_SUBJECTS = f"""WITH RECURSIVE {HISTORY_CTES},
uses AS (SELECT DISTINCT subject_id AS other, device FROM dated WHERE device <> ''),
reached AS (
    SELECT DISTINCT subject_id, subject_id AS other FROM history_rows
    UNION SELECT subject_id, b.other FROM reached r JOIN uses a ON a.other = r.other JOIN uses b ON b.device = a.device)
SELECT subject_id, min(other) AS group_id, count(DISTINCT other) AS n_subjects, count(DISTINCT device) AS n_devices
FROM reached LEFT JOIN uses USING (other) GROUP BY subject_id"""
