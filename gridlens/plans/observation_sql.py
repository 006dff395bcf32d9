"""Reference SQL for the observation reports, written independently of the
DataFrame code and run by DuckDB in the tests over the same tables (each
registered as a view under its own name). Aggregates are rounded half to
even on both sides so that the two engines agree to the last digit.
"""

# Landed rows that can enter the store, coerced to its schema.
CONFORMED_CTE = """
conformed AS (
  SELECT batch_id, line_no, loaded_at, "timestamp", country_code, country_name, region, metric,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit, source,
         coalesce(quality_flag, 'ok') AS quality_flag
  FROM energy_observations
  WHERE "timestamp" IS NOT NULL AND country_code IS NOT NULL AND metric IS NOT NULL)"""

# First arrival per (timestamp, country_code, metric, source), null sources equal.
STORED_CTE = CONFORMED_CTE + """,
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", country_code, metric, source
                                 ORDER BY loaded_at, batch_id, line_no) AS rn
    FROM conformed) WHERE rn = 1)"""


def _latest_cte(name: str, metric: str) -> str:
    return f""",
{name} AS (
  SELECT country_code,
         max("timestamp") AS "timestamp",
         arg_max(country_name, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE country_name IS NOT NULL) AS country_name,
         arg_max(region, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE region IS NOT NULL) AS region,
         arg_max(value, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE value IS NOT NULL) AS value,
         arg_max(unit, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE unit IS NOT NULL) AS unit,
         arg_max(source, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE source IS NOT NULL) AS source,
         arg_max(quality_flag, {{'t': "timestamp", 'l': loaded_at, 'b': batch_id, 'n': line_no}})
           FILTER (WHERE quality_flag IS NOT NULL) AS quality_flag
  FROM stored WHERE metric = '{metric}' GROUP BY country_code)"""


STORE_STATS_SQL = "WITH " + STORED_CTE + """
SELECT count(*)::BIGINT AS total_rows, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(DISTINCT country_code)::BIGINT AS n_countries
FROM stored"""

ROWS_BY_COUNTRY_SQL = "WITH " + STORED_CTE + """
SELECT country_code, count(*)::BIGINT AS n_rows FROM stored GROUP BY country_code"""

METRIC_COUNTS_SQL = "WITH " + STORED_CTE + """
SELECT metric, count(*)::BIGINT AS n_rows, count(DISTINCT country_code)::BIGINT AS n_countries
FROM stored GROUP BY metric"""

LOAD_COUNTS_BY_SOURCE_SQL = "WITH " + STORED_CTE + """,
a AS (SELECT source, count(*)::BIGINT AS attempted_rows FROM conformed GROUP BY source),
i AS (SELECT source, count(*)::BIGINT AS inserted_rows FROM stored GROUP BY source)
SELECT a.source, attempted_rows, coalesce(inserted_rows, 0)::BIGINT AS inserted_rows,
       (attempted_rows - coalesce(inserted_rows, 0))::BIGINT AS ignored_rows
FROM a LEFT JOIN i ON a.source IS NOT DISTINCT FROM i.source"""

REVISED_VALUE_CONFLICTS_SQL = "WITH " + CONFORMED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER w AS first_rank, row_number() OVER (
    PARTITION BY "timestamp", country_code, metric, source
    ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) AS last_rank
  FROM conformed WINDOW w AS (PARTITION BY "timestamp", country_code, metric, source
                              ORDER BY loaded_at, batch_id, line_no))
SELECT "timestamp", country_code, metric, source,
       max(value) FILTER (WHERE first_rank = 1) AS kept_value,
       max(value) FILTER (WHERE last_rank = 1) AS last_value,
       count(*)::BIGINT AS n_rows,
       (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values
FROM ranked GROUP BY "timestamp", country_code, metric, source
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2"""

LATEST_PER_COUNTRY_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "access_pct") + """
SELECT country_code, "timestamp", country_name, region, value, unit, source, quality_flag FROM latest"""

ACCESS_GAP_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "access_pct") + """
SELECT country_code, country_name, value, 100.0 - value AS no_access_pct,
       CASE WHEN value > 0 AND value <= 30 THEN 'critical'
            WHEN value > 30 AND value <= 60 THEN 'low'
            WHEN value > 60 AND value <= 85 THEN 'medium'
            WHEN value > 85 AND value <= 100 THEN 'good' END AS risk_tier
FROM latest ORDER BY value ASC NULLS LAST, country_code"""

LOWEST_ACCESS_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "access_pct") + """
SELECT country_code, country_name, value,
       CASE WHEN value > 0 AND value <= 30 THEN 'critical'
            WHEN value > 30 AND value <= 60 THEN 'low'
            WHEN value > 60 AND value <= 85 THEN 'medium'
            WHEN value > 85 AND value <= 100 THEN 'good' END AS risk_tier
FROM latest ORDER BY value ASC NULLS LAST, country_code LIMIT 3"""

TRANSITION_SCORE_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "renewables_pct") + """
SELECT country_code, country_name, value,
       CASE WHEN value > 0 AND value <= 10 THEN 'fossil_dominant'
            WHEN value > 10 AND value <= 30 THEN 'early'
            WHEN value > 30 AND value <= 60 THEN 'advanced'
            WHEN value > 60 AND value <= 100 THEN 'leader' END AS transition_score
FROM latest ORDER BY value DESC NULLS LAST, country_code"""

PER_CAPITA_RANKING_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "per_capita_kwh") + """
SELECT country_code, country_name, value, region FROM latest
ORDER BY value DESC NULLS LAST, country_code"""

ENERGY_MIX_TOP_SQL = "WITH " + STORED_CTE + _latest_cte("latest", "renewables_pct") + """
SELECT country_code, country_name, value, 100.0 - value AS fossil_pct FROM latest
WHERE value IS NOT NULL ORDER BY value DESC, country_code LIMIT 15"""

ACCESS_VS_CONSUMPTION_SQL = ("WITH " + STORED_CTE + _latest_cte("pc", "per_capita_kwh")
                             + _latest_cte("acc", "access_pct") + """
SELECT pc.country_code, pc.country_name, pc.value AS per_capita_kwh, acc.value AS access_pct,
       acc.value >= 85 AS high_access, pc.value >= 1000 AS high_consumption
FROM pc JOIN acc ON pc.country_code = acc.country_code
WHERE pc.value IS NOT NULL AND acc.value IS NOT NULL""")

DEMAND_VOLATILITY_SQL = "WITH " + STORED_CTE + """,
agg AS (
  SELECT country_code, avg(value) AS m, stddev_samp(value) AS s, max(value) - min(value) AS swing,
         count(*)::BIGINT AS n
  FROM stored WHERE metric IN ('generation_mw', 'demand_mw') AND value IS NOT NULL
  GROUP BY country_code)
SELECT country_code, round_even(m * 10, 0) / 10 AS mean_mw, round_even(s * 10, 0) / 10 AS std_mw,
       round_even(swing * 10, 0) / 10 AS max_swing_mw,
       CASE WHEN m = 0 THEN NULL ELSE round_even(100 * s / m * 100, 0) / 100 END AS cv_pct,
       n AS n_observations
FROM agg WHERE n >= 3"""

ALIGN_SERIES_SQL = "WITH " + STORED_CTE + """
SELECT y.country_code, y."timestamp", x.value AS oil_price, y.value AS production,
       x.source AS price_source, y.source AS production_source
FROM stored y JOIN stored x ON x."timestamp" = y."timestamp"
WHERE x.metric = 'oil_price_epcbrent' AND x.country_code = 'GLOBAL' AND y.metric = 'oil_production_kbd'"""

SERIES_CORRELATION_SQL = "WITH " + STORED_CTE + """,
pairs AS (
  SELECT y.country_code, x.value AS px, y.value AS py
  FROM stored y JOIN stored x ON x."timestamp" = y."timestamp"
  WHERE x.metric = 'oil_price_epcbrent' AND x.country_code = 'GLOBAL' AND y.metric = 'oil_production_kbd'
    AND x.value IS NOT NULL AND y.value IS NOT NULL),
agg AS (
  SELECT country_code, covar_samp(px, py) AS c, stddev_samp(px) AS sx, stddev_samp(py) AS sy,
         count(*)::BIGINT AS n, avg(px) AS mx, avg(py) AS my
  FROM pairs GROUP BY country_code),
r AS (SELECT *, CASE WHEN sx * sy = 0 THEN NULL ELSE c / (sx * sy) END AS r FROM agg)
SELECT country_code, round_even(r * 1000, 0) / 1000 AS correlation,
       CASE WHEN r IS NULL THEN NULL WHEN r > 0.5 THEN 'strong_positive'
            WHEN r < 0.2 THEN 'weak' ELSE 'moderate' END AS interpretation,
       n AS n_points, round_even(mx * 100, 0) / 100 AS mean_oil_price,
       round_even(my * 10, 0) / 10 AS mean_production
FROM r WHERE n >= 5"""

GENERATION_SERIES_SQL = "WITH " + STORED_CTE + """
SELECT "timestamp", value, source, quality_flag, 13000.0 AS installed_mw, 4500.0 AS available_mw
FROM stored WHERE country_code = 'NGA' AND metric = 'generation_mw'
ORDER BY "timestamp", source"""

QUERY_OBSERVATIONS_SQL = "WITH " + STORED_CTE + """
SELECT "timestamp", country_code, country_name, region, metric, value, unit, source, quality_flag
FROM stored
WHERE country_code IN ('NGA', 'GAB') AND metric IN ('generation_mw', 'demand_mw')
  AND "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 00:00:00+00'
ORDER BY "timestamp", loaded_at, batch_id, line_no"""

RECENT_OBSERVATIONS_SQL = "WITH " + STORED_CTE + """
SELECT "timestamp", country_code, country_name, region, metric, value, unit, source, quality_flag,
       batch_id, line_no
FROM stored WHERE country_code = 'NGA'
ORDER BY "timestamp" DESC, loaded_at DESC, batch_id DESC, line_no DESC LIMIT 20"""

APPEND_DEDUP_SQL = "WITH " + STORED_CTE + """
SELECT batch_id, line_no, loaded_at, "timestamp", country_code, country_name, region, metric, value,
       unit, source, quality_flag FROM stored"""

CONFORM_OBSERVATIONS_SQL = "WITH " + CONFORMED_CTE + " SELECT * FROM conformed"

QUARANTINE_INVALID_OBSERVATIONS_SQL = """
SELECT *, CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp'
               WHEN country_code IS NULL THEN 'missing_country_code'
               ELSE 'missing_metric' END AS reason
FROM energy_observations
WHERE "timestamp" IS NULL OR country_code IS NULL OR metric IS NULL"""

ESTIMATE_MISSING_MONTHS_SQL = "WITH " + STORED_CTE + """,
months AS (
  SELECT make_timestamptz(y, m, 1, 0, 0, 0, 'UTC') AS "timestamp", y, m
  FROM range(2018, 2024) t1(y), range(1, 13) t2(m)),
measured AS (
  SELECT DISTINCT date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS mon FROM stored
  WHERE country_code = 'NGA' AND metric = 'generation_mw' AND value IS NOT NULL
    AND quality_flag <> 'estimated')
SELECT "timestamp", 'NGA' AS country_code, 'Nigeria' AS country_name, 'africa' AS region,
       'generation_mw' AS metric,
       greatest(1500, CASE WHEN m BETWEEN 6 AND 11 THEN 4200 ELSE 3600 END + 80 * (y - 2018))::DOUBLE AS value,
       'MW' AS unit, 'nerc_estimated' AS source, 'estimated' AS quality_flag
FROM months WHERE make_timestamp(y, m, 1, 0, 0, 0) NOT IN (SELECT mon FROM measured)
ORDER BY "timestamp\""""

PRICE_REGIME_SHIFTS_SQL = "WITH " + STORED_CTE + """,
monthly AS (
  SELECT metric, date_trunc('month', "timestamp")::date AS month, avg(value) AS price FROM stored
  WHERE country_code = 'GLOBAL' AND (metric LIKE 'oil\\_price\\_%' ESCAPE '\\' OR metric LIKE 'gas\\_price\\_%' ESCAPE '\\')
    AND value IS NOT NULL GROUP BY ALL),
rolling AS (
  SELECT m.metric, m.month, avg(p.price) AS mean FROM monthly m JOIN monthly p
    ON p.metric = m.metric AND p.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
  GROUP BY m.metric, m.month HAVING count(*) = 12)
SELECT r.metric, r.month, r.mean AS rolling_mean, b.mean AS previous_mean, r.mean / b.mean - 1 AS change
FROM rolling r JOIN rolling b ON b.metric = r.metric AND b.month = r.month - INTERVAL 1 MONTH
WHERE b.mean > 0 AND abs(r.mean / b.mean - 1) > 0.05"""
