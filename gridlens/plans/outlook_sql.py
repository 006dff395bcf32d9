"""Reference SQL for the jobs of ``outlook``, run by DuckDB in the tests over the same tables."""

from gridlens.plans.grid_sql import FEATURES_CTE, RISK_LEVEL
from gridlens.plans.observation_sql import STORED_CTE

READINGS = "readings AS (SELECT DISTINCT * FROM grid_readings)"

PRICE_GRID_DAYS_SQL = "WITH " + STORED_CTE + """,
prices AS (
  SELECT metric, "timestamp" AS t, arg_max(value, (loaded_at, batch_id, line_no)) AS value FROM stored
  WHERE country_code = 'GLOBAL' AND value IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT grid_id, date, oil_price FROM grid_readings)
SELECT grid_id, date, oil_price, b.value, b.t, g.value, g.t FROM days
ASOF LEFT JOIN (FROM prices WHERE metric = 'oil_price_epcbrent') b ON days.date::TIMESTAMPTZ >= b.t
ASOF LEFT JOIN (FROM prices WHERE metric = 'gas_price_henry_hub') g ON days.date::TIMESTAMPTZ >= g.t"""

MAINTENANCE_SURVIVAL_SQL = f"WITH {READINGS}" + """,
spells AS (SELECT grid_id, date AS start FROM readings WHERE maintenance),
days AS (
  SELECT s.grid_id, s.start, r.date - s.start AS day, r.outage,
         bool_and(r.outage IS NOT NULL AND NOT coalesce(r.maintenance, false)) OVER w AS fine, count(*) OVER w AS n,
         coalesce(sum((r.outage = 1)::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed
  FROM spells s JOIN readings r ON r.grid_id = s.grid_id AND r.date > s.start
  WINDOW w AS (PARTITION BY s.grid_id, s.start ORDER BY r.date)),
counted AS (
  SELECT coalesce(region, 'UNK') AS region, day, count(*) AS n_open, count(*) FILTER (outage = 1) AS n_outages
  FROM days LEFT JOIN grids USING (grid_id) WHERE fine AND n = day AND failed = 0 GROUP BY ALL)
SELECT a.region, a.day::INT, a.n_open, a.n_outages,
       (SELECT product(1 - b.n_outages / b.n_open) FROM counted b WHERE b.region = a.region AND b.day <= a.day)
FROM counted a"""

WIDESPREAD_OUTAGES_SQL = f"WITH {READINGS}" + """,
known AS (
  SELECT grid_id, date, (outage = 1)::INT AS out, avg((outage = 1)::INT) OVER (PARTITION BY grid_id) AS usual
  FROM readings WHERE outage IS NOT NULL)
SELECT country_code, date, count(*) AS n, sum(out) AS n_out, 100 * sum(out) / count(*), sum(usual)
FROM known JOIN grids USING (grid_id) WHERE country_code IS NOT NULL
GROUP BY country_code, date HAVING count(*) >= 2 AND 2 * sum(out) > count(*)"""

GRID_CAPACITY_NEED_SQL = f"WITH {READINGS}" + """,
days AS (
  SELECT grid_id, greatest(0, load_mw - generation_mw) AS short,
         row_number() OVER (PARTITION BY grid_id ORDER BY greatest(0, load_mw - generation_mw)) AS place,
         count(*) OVER (PARTITION BY grid_id) AS n
  FROM readings WHERE isfinite(load_mw) AND isfinite(generation_mw))
SELECT grid_id, coalesce(any_value(country_code), 'UNK'), count(*), 100 * count(*) FILTER (short > 0) / count(*), 24 * sum(short),
       min(short) FILTER (100 * place >= 95 * n)
FROM days LEFT JOIN grids USING (grid_id) GROUP BY grid_id"""

PUBLISH_GRID_STATUS_SQL = "WITH " + FEATURES_CTE + """,
r AS (SELECT DISTINCT grid_id, date, outage, (SELECT max(date) FROM grid_readings) AS as_of FROM grid_readings),
last AS (
  SELECT grid_id, r.date, (as_of - r.date)::INT AS silent, rule_points::DOUBLE AS score, days_since_maintenance FROM r JOIN points USING (grid_id, date)
  QUALIFY r.date = max(r.date) OVER (PARTITION BY grid_id)),
outages AS (
  SELECT grid_id, max(date) FILTER (outage = 1) AS last_outage, count(*) FILTER (outage = 1 AND as_of - date < 30)::INT AS n FROM r GROUP BY grid_id)
SELECT grid_id, grid_name, country_code, region, last.date, silent, score, """ + RISK_LEVEL.format(s="score") + """ AS risk_level,
       days_since_maintenance, last_outage, coalesce(n, 0)
FROM grids FULL JOIN last USING (grid_id) LEFT JOIN outages USING (grid_id)"""

SEASONAL_GENERATION_TREND_SQL = f"WITH {READINGS}" + """,
monthly AS (
  SELECT grid_id, date_trunc('month', date)::DATE AS month, avg(generation_mw) AS mw FROM readings
  WHERE isfinite(generation_mw) GROUP BY ALL HAVING count(*) >= 15),
timed AS (SELECT *, 12 * year(month) + month(month) - min(12 * year(month) + month(month)) OVER (PARTITION BY grid_id) AS t FROM monthly),
slopes AS (
  SELECT a.grid_id, median((b.mw - a.mw) / (b.t - a.t)) AS slope FROM timed a
  JOIN timed b ON a.grid_id = b.grid_id AND month(a.month) = month(b.month) AND a.t < b.t GROUP BY a.grid_id),
levels AS (SELECT grid_id, month(month) AS m, median(mw - slope * t) AS level FROM timed JOIN slopes USING (grid_id) GROUP BY ALL),
bases AS (SELECT grid_id, avg(level) AS base FROM levels GROUP BY grid_id)
SELECT grid_id, month, mw, base + slope * t, level - base, mw - (base + slope * t) - (level - base)
FROM timed JOIN slopes USING (grid_id) JOIN bases USING (grid_id) JOIN levels ON levels.grid_id = timed.grid_id AND m = month(month)"""

POPULATION_WITHOUT_ACCESS_SQL = """WITH years AS (
  SELECT iso_code, year, max(access_to_electricity) FILTER (NOT isnan(access_to_electricity)) AS a, max(population) FILTER (NOT isnan(population)) AS p
  FROM country_years WHERE iso_code IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT iso_code, year, last_value(a IGNORE NULLS) OVER w AS a, last_value(p IGNORE NULLS) OVER w AS p
  FROM years WINDOW w AS (PARTITION BY iso_code ORDER BY year)),
known AS (SELECT iso_code, year, least(100, a) AS a, p FROM filled WHERE a IS NOT NULL AND p IS NOT NULL),
people AS (SELECT *, p * (100 - a) / 100 AS without FROM known)
SELECT *, CASE WHEN sum(without) OVER (PARTITION BY year) <> 0 THEN 100 * without / sum(without) OVER (PARTITION BY year) END FROM people"""
