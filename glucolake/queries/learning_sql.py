"""DuckDB reference SQL for the machine learning queries: the dose regression and the other models' input data."""

from glucolake.queries.inputs_sql import HISTORY_CTES

_POINTS_CTES = f"{HISTORY_CTES}, points AS (SELECT subject_id, device, dt, round(avg(sg), 10) AS sg FROM readings GROUP BY ALL)"

DOSE_CARB_FIT = f"""WITH {HISTORY_CTES},
meals AS (SELECT * FROM boluses WHERE bolus > 0 AND carb > 0),
fits AS (
    SELECT subject_id, regr_slope(bolus, carb) AS slope, regr_intercept(bolus, carb) AS intercept
    FROM meals GROUP BY subject_id HAVING count(*) >= 10 AND count(DISTINCT carb) > 1)
SELECT subject_id, count(*) AS n_boluses, slope, intercept, sqrt(avg((bolus - slope * carb - intercept) ** 2)) AS rmse
FROM meals JOIN fits USING (subject_id) GROUP BY subject_id, slope, intercept"""

FORECAST_EXAMPLES = f"""WITH {_POINTS_CTES}
SELECT p.*, q.sg AS actual_sg
FROM points p JOIN points q ON q.subject_id = p.subject_id AND q.device = p.device AND q.dt = p.dt + INTERVAL 30 MINUTE
WHERE p.dt >= '2026-02-01'"""

RISK_EXAMPLES = f"""WITH {_POINTS_CTES}
SELECT p.subject_id, p.device, p.dt, p.sg, min(q.sg) < 70 AS goes_low
FROM points p JOIN points q ON q.subject_id = p.subject_id AND q.device = p.device
    AND q.dt > p.dt AND q.dt <= p.dt + INTERVAL 60 MINUTE
WHERE p.dt >= '2026-02-01' AND p.sg >= 70 GROUP BY ALL"""

COMPLETE_DAYS = f"""WITH {HISTORY_CTES}
SELECT subject_id, device, day, list(level ORDER BY block) AS profile
FROM (SELECT subject_id, device, day, hour(dt) // 3 AS block, avg(sg) AS level FROM readings GROUP BY ALL)
GROUP BY ALL HAVING count(*) = 8"""

MEDIAN_PROFILES = f"""WITH {HISTORY_CTES}
SELECT subject_id, list(level ORDER BY bin) AS profile
FROM (SELECT subject_id, bin, median(sg) AS level FROM readings GROUP BY ALL)
GROUP BY ALL HAVING count(*) = 48"""
