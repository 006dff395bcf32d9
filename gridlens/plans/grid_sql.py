"""Reference SQL for the deterministic grid and annual-table jobs, run by
DuckDB in the tests over the same tables (each registered as a view under
its own name)."""

# One row per (grid, day) with the calendar, gap and temporal features.
FEATURES_CTE = """
readings AS (SELECT DISTINCT * FROM grid_readings),
staged AS (
  SELECT *,
         coalesce(generation_mw < 2000, false) AS low,
         lag(date) OVER w AS prev_date,
         lag(coalesce(generation_mw < 2000, false)) OVER w AS prev_low,
         lead(date) OVER w AS next_date,
         lead(outage) OVER w AS next_outage,
         max(CASE WHEN maintenance THEN date END) OVER (w ROWS UNBOUNDED PRECEDING) AS last_maint
  FROM readings WINDOW w AS (PARTITION BY grid_id ORDER BY date)),
runs AS (
  SELECT *, max(CASE WHEN low AND (prev_date IS NULL OR date - prev_date <> 1 OR NOT prev_low)
                     THEN date END) OVER (PARTITION BY grid_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_start
  FROM staged),
features AS (
  SELECT grid_id, date, generation_mw, load_mw, load_mw - generation_mw AS generation_gap, 0 AS hour,
         month(date) AS month, isodow(date) - 1 AS day_of_week,
         CASE WHEN month(date) BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS is_wet_season,
         CAST(date - last_maint AS INTEGER) AS days_since_maintenance,
         voltage_variance, temperature, oil_price,
         CAST(CASE WHEN low THEN date - run_start + 1 ELSE 0 END AS INTEGER) AS consecutive_low_gen,
         CASE WHEN next_date = date + 1 THEN next_outage END AS outage_24h
  FROM runs),
points AS (
  SELECT *, CAST(least(95, 15
        + CASE WHEN generation_gap > 3000 THEN 35 WHEN generation_gap > 2000 THEN 20
               WHEN generation_gap > 1000 THEN 10 ELSE 0 END
        + CASE WHEN days_since_maintenance > 30 THEN 15 ELSE 0 END
        + CASE WHEN voltage_variance > 5 THEN 20 ELSE 0 END
        + CASE WHEN generation_mw < 2000 THEN 25 ELSE 0 END
        + CASE WHEN is_wet_season = 0 THEN 10 ELSE 0 END
        + CASE WHEN temperature > 38 THEN 10 ELSE 0 END) AS INTEGER) AS rule_points
  FROM features)"""

RISK_LEVEL = """CASE WHEN {s} >= 75 THEN 'critical' WHEN {s} >= 50 THEN 'high'
            WHEN {s} >= 25 THEN 'moderate' WHEN {s} IS NOT NULL THEN 'low' END"""

RISK_ACTION = """CASE WHEN {s} >= 75 THEN 'intervene, start backup generators'
            WHEN {s} >= 50 THEN 'alert maintenance, shed load'
            WHEN {s} >= 25 THEN 'watch, plan maintenance'
            WHEN {s} IS NOT NULL THEN 'routine monitoring' END"""

GRID_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT grid_id, date, generation_mw, load_mw, generation_gap, hour, month, day_of_week, is_wet_season
FROM features"""

DAYS_SINCE_MAINTENANCE_SQL = "WITH " + FEATURES_CTE + " SELECT grid_id, date, days_since_maintenance FROM features"

LOW_GENERATION_STREAK_SQL = "WITH " + FEATURES_CTE + " SELECT grid_id, date, consecutive_low_gen FROM features"

OUTAGE_LABEL_SQL = "WITH " + FEATURES_CTE + " SELECT grid_id, date, outage_24h FROM features"

BUILD_GRID_TRAINING_SET_SQL = "WITH " + FEATURES_CTE + """
SELECT grid_id, date, generation_mw, load_mw, generation_gap, hour, month, day_of_week, is_wet_season,
       days_since_maintenance, voltage_variance, temperature, oil_price, consecutive_low_gen, outage_24h
FROM features"""

RULE_RISK_SQL = "WITH " + FEATURES_CTE + """
SELECT grid_id, date, rule_points, rule_points / 100.0 AS rule_probability FROM points"""

RISK_BANDS_SQL = "WITH " + FEATURES_CTE + """
SELECT grid_id, date, CAST(rule_points AS DOUBLE) AS risk_score, """ + RISK_LEVEL.format(s="rule_points") + """ AS risk_level,
       """ + RISK_ACTION.format(s="rule_points") + """ AS recommended_action
FROM points"""

OUTAGE_RATE_SQL = "WITH " + FEATURES_CTE + """
SELECT grid_id, count(*)::BIGINT AS n_rows, count(outage_24h)::BIGINT AS n_labelled,
       round_even(avg(outage_24h) * 1000, 0) / 1000 AS outage_rate
FROM features GROUP BY grid_id"""

OUTAGE_RATE_BY_BAND_SQL = "WITH " + FEATURES_CTE + """
SELECT """ + RISK_LEVEL.format(s="rule_points") + """ AS risk_level, count(*)::BIGINT AS n_rows,
       round_even(avg(outage_24h) * 1000, 0) / 1000 AS outage_rate
FROM points WHERE outage_24h IS NOT NULL GROUP BY 1"""

RULE_SCENARIO_SCORES_SQL = """
WITH p AS (
  SELECT scenario_name, CAST(least(95, 15
        + CASE WHEN generation_gap > 3000 THEN 35 WHEN generation_gap > 2000 THEN 20
               WHEN generation_gap > 1000 THEN 10 ELSE 0 END
        + CASE WHEN days_since_maintenance > 30 THEN 15 ELSE 0 END
        + CASE WHEN voltage_variance > 5 THEN 20 ELSE 0 END
        + CASE WHEN generation_mw < 2000 THEN 25 ELSE 0 END
        + CASE WHEN is_wet_season = 0 THEN 10 ELSE 0 END
        + CASE WHEN temperature > 38 THEN 10 ELSE 0 END) AS INTEGER) AS rule_points
  FROM scenarios)
SELECT scenario_name, rule_points, """ + RISK_LEVEL.format(s="rule_points") + """ AS risk_level FROM p"""

# The fourteen default countries, by their name in the annual statistics.
DEFAULT_COUNTRY_LIST = """('Nigeria', 'Gabon', 'South Africa', 'Kenya', 'Ethiopia', 'Ghana', 'Ivory Coast',
  'Senegal', 'Cameroon', 'Tanzania', 'Democratic Republic of Congo', 'Angola', 'Egypt', 'Morocco')"""

SELECT_COUNTRIES_SQL = "SELECT * FROM country_years WHERE country IN " + DEFAULT_COUNTRY_LIST

UNPIVOT_OBSERVATIONS_SQL = """
WITH long AS (
  UNPIVOT (SELECT country, year, iso_code, electricity_demand, electricity_generation, access_to_electricity,
                  per_capita_electricity, fossil_electricity, solar_electricity, wind_electricity,
                  hydro_electricity, electricity_share_renewables
           FROM country_years WHERE iso_code IS NOT NULL)
  ON COLUMNS(* EXCLUDE (country, year, iso_code)) INTO NAME metric VALUE value)
SELECT make_timestamptz(year, 1, 1, 0, 0, 0, 'UTC') AS "timestamp", substr(iso_code, 1, 3) AS country_code,
       country AS country_name, 'africa' AS region, metric, value,
       CASE WHEN metric IN ('access_to_electricity', 'electricity_share_renewables') THEN 'pct'
            WHEN metric = 'per_capita_electricity' THEN 'kWh' ELSE 'TWh' END AS unit,
       'owid' AS source, 'ok' AS quality_flag
FROM long WHERE value IS NOT NULL"""

GRID_OUTAGE_STREAKS_SQL = """
WITH days AS (SELECT DISTINCT grid_id, date FROM grid_readings WHERE outage = 1),
starts AS (SELECT * FROM days d WHERE NOT EXISTS (
  SELECT 1 FROM days p WHERE p.grid_id = d.grid_id AND p.date = d.date - 1)),
ends AS (SELECT * FROM days d WHERE NOT EXISTS (
  SELECT 1 FROM days n WHERE n.grid_id = d.grid_id AND n.date = d.date + 1))
SELECT s.grid_id, s.date AS start_date, min(e.date) AS end_date, (min(e.date) - s.date + 1)::int AS n_days
FROM starts s JOIN ends e ON e.grid_id = s.grid_id AND e.date >= s.date GROUP BY s.grid_id, s.date"""
