"""Reference SQL for the monitoring jobs, run by DuckDB in the tests over the
same tables."""

from gridlens.plans.grid_sql import FEATURES_CTE, RISK_LEVEL
from gridlens.plans.observation_sql import CONFORMED_CTE, STORED_CTE

OBSERVATION_HISTORY_SQL = "WITH " + CONFORMED_CTE + """,
arrivals AS (SELECT DISTINCT * FROM conformed),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS earlier FROM arrivals
  WINDOW w AS (PARTITION BY "timestamp", country_code, metric, source ORDER BY loaded_at, batch_id, line_no))
SELECT "timestamp", country_code, metric, source, value, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY "timestamp", country_code, metric, source
                             ORDER BY loaded_at, batch_id, line_no) AS valid_to, batch_id, line_no
FROM marked WHERE n = 1 OR value IS DISTINCT FROM earlier"""

GENERATION_DROP_ALERTS_SQL = "WITH " + STORED_CTE + """,
readings AS (SELECT * FROM stored WHERE metric = 'generation_mw' AND source IS NOT NULL AND value IS NOT NULL),
based AS (
  SELECT country_code, source, "timestamp", value,
         avg(value) OVER (PARTITION BY country_code, source ORDER BY "timestamp"
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS baseline_mw
  FROM readings)
SELECT *, 100 * (1 - value / baseline_mw) AS drop_pct FROM based WHERE baseline_mw > 0 AND value < 0.5 * baseline_mw"""

RECONCILE_ANNUAL_SOURCES_SQL = "WITH " + STORED_CTE + """,
pairs(measure, w, o) AS (VALUES ('access', 'access_pct', 'access_to_electricity'),
  ('per_capita', 'per_capita_kwh', 'per_capita_electricity'), ('renewables', 'renewables_pct', 'electricity_share_renewables')),
bank AS (SELECT measure, country_code, "timestamp", value FROM stored JOIN pairs ON metric = w AND source = 'worldbank' WHERE value IS NOT NULL),
owid AS (SELECT measure, country_code, "timestamp", value FROM stored JOIN pairs ON metric = o AND source = 'owid' WHERE value IS NOT NULL)
SELECT measure, country_code, "timestamp", b.value, o.value, o.value - b.value,
       CASE WHEN b.value <> 0 THEN 100 * (o.value - b.value) / b.value END
FROM bank b FULL JOIN owid o USING (measure, country_code, "timestamp")"""

MONTHLY_GENERATION_MIX_SQL = "WITH " + STORED_CTE + """,
feeds AS (
  SELECT country_code, date_trunc('month', "timestamp")::DATE AS month, avg(value) AS mw FROM stored
  WHERE metric = 'generation_mw' AND starts_with(source, 'scada/') AND value IS NOT NULL GROUP BY country_code, month, source),
monthly AS (SELECT country_code, month, sum(mw) AS mw FROM feeds GROUP BY ALL),
mixes AS (
  SELECT substr(iso_code, 1, 3) AS code, year, max(fossil_electricity) FILTER (NOT isnan(fossil_electricity)) AS f,
         max(solar_electricity) FILTER (NOT isnan(solar_electricity)) AS s, max(wind_electricity) FILTER (NOT isnan(wind_electricity)) AS w,
         max(hydro_electricity) FILTER (NOT isnan(hydro_electricity)) AS h
  FROM country_years WHERE iso_code IS NOT NULL GROUP BY ALL),
whole AS (SELECT *, f + s + w + h AS t FROM mixes WHERE f + s + w + h > 0)
SELECT country_code, month, mw, x.year, mw * f / t, mw * s / t, mw * w / t, mw * h / t, 100 * (s + w + h) / t
FROM monthly LEFT JOIN whole x ON code = country_code
  AND x.year = (SELECT max(y.year) FROM whole y WHERE y.code = country_code AND y.year <= year(month))"""

COUNTRY_GRID_RISK_SQL = "WITH " + FEATURES_CTE + """,
days AS (
  SELECT p.grid_id, p.date, p.rule_points, """ + RISK_LEVEL.format(s="p.rule_points") + """ AS risk_level, r.outage,
         coalesce(g.country_code, 'UNK') AS country, coalesce(g.region, 'UNK') AS region
  FROM points p JOIN (SELECT DISTINCT grid_id, date, outage FROM grid_readings) r ON r.grid_id = p.grid_id AND r.date = p.date
  LEFT JOIN grids g ON g.grid_id = p.grid_id),
areas AS (SELECT 'country' AS level, country AS area, * FROM days UNION ALL SELECT 'region', region, * FROM days)
SELECT level, area, year(date)::INT, count(DISTINCT grid_id), count(*), avg(rule_points),
       100.0 * count(*) FILTER (risk_level IN ('high', 'critical')) / count(*), avg(outage)
FROM areas GROUP BY level, area, year(date)"""
