"""Hand-derived expectations for band edges and the semantic corner cases.

All inputs are small rows built here; the country codes, values and payload
bodies are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridlens.functions.bands import risk_level
from gridlens.operators import grid
from gridlens.operators import indicators as ind
from gridlens.operators import observations as obs
from gridlens.operators.store import ObservationStore
from gridlens.session import new_work_dir, use_utc
from gridlens.sources import payloads as pl
from gridlens.sources.tables import ENERGY_OBSERVATIONS

OBS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENERGY_OBSERVATIONS.fields)


def obs_rows(spark, rows):
    """rows: (batch_id, line_no, loaded_at, timestamp, country_code, metric, value, source)."""
    full = [(b, n, la, ts, cc, f"name-{cc}", "africa", m, v, "u", s, None) for b, n, la, ts, cc, m, v, s in rows]
    return spark.createDataFrame(full, OBS_DDL)


T0 = datetime(2024, 1, 1)


def test_latest_skips_nulls_per_column(spark):
    df = obs_rows(spark, [(1, 0, T0, datetime(2020, 1, 1), "AAA", "access_pct", 5.0, "s"),
                          (1, 1, T0, datetime(2021, 1, 1), "AAA", "access_pct", None, "s")])
    out = ind.latest_per_country(obs.stored_observations(obs.conform_observations(df))).collect()
    assert out[0]["value"] == 5.0 and out[0]["timestamp"] == datetime(2021, 1, 1)


def test_access_tiers_right_closed(spark):
    vals = [0.0, 30.0, 30.01, 60.0, 85.0, 100.0, 100.1]
    rows = [(1, i, T0, datetime(2020, 1, 1), f"C{i}", "access_pct", v, "s") for i, v in enumerate(vals)]
    out = {r["country_code"]: r["risk_tier"] for r in ind.access_gap(obs_rows(spark, rows)).collect()}
    assert [out[f"C{i}"] for i in range(len(vals))] == [None, "critical", "low", "low", "medium", "good", None]


def test_volatility_needs_three_points(spark):
    rows = [(1, i, T0, datetime(2020, 1, 1 + i), "AAA", "generation_mw", v, "s")
            for i, v in enumerate([100.0, 200.0, 300.0, None])]
    rows += [(1, 10 + i, T0, datetime(2020, 1, 1 + i), "BBB", "demand_mw", v, "s") for i, v in enumerate([1.0, 2.0])]
    out = ind.demand_volatility(obs.conform_observations(obs_rows(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["country_code"], r["mean_mw"], r["std_mw"], r["cv_pct"], r["max_swing_mw"], r["n_observations"]) == \
        ("AAA", 200.0, 100.0, 50.0, 200.0, 3)


@pytest.mark.parametrize("ys,expected", [
    ([2, 4, 6, 8, 10], (1.0, "strong_positive")),
    ([-1, -2, -3, -4, -5], (-1.0, "weak")),
    ([7, 7, 7, 7, 7], (None, None)),
])
def test_correlation_readings(spark, ys, expected):
    rows = [("AAA", datetime(2020, i + 1, 1), float(i + 1), float(y), "eia", "eia") for i, y in enumerate(ys)]
    aligned = spark.createDataFrame(rows, "country_code string, timestamp timestamp, oil_price double, "
                                          "production double, price_source string, production_source string")
    r = ind.series_correlation(aligned).collect()[0]
    assert (r["correlation"], r["interpretation"]) == expected


def test_correlation_needs_five_points(spark):
    rows = [("AAA", datetime(2020, i + 1, 1), float(i), float(i), "eia", "eia") for i in range(4)]
    aligned = spark.createDataFrame(rows, "country_code string, timestamp timestamp, oil_price double, "
                                          "production double, price_source string, production_source string")
    assert ind.series_correlation(aligned).count() == 0


def test_risk_level_edges(spark):
    df = spark.createDataFrame([(24.9,), (25.0,), (50.0,), (75.0,), (None,)], "s double")
    assert [r[0] for r in df.select(risk_level("s")).collect()] == ["low", "moderate", "high", "critical", None]


def test_estimate_values(spark):
    empty = obs_rows(spark, [(1, 0, T0, datetime(2000, 1, 1), "XXX", "m", 1.0, "s")])
    est = {r["timestamp"]: r["value"] for r in ind.estimate_missing_months(empty).collect()}
    assert len(est) == 72
    assert est[datetime(2018, 1, 1)] == 3600.0 and est[datetime(2020, 6, 1)] == 4360.0


def test_low_generation_streak_gap_ends_run(spark):
    rows = [(1, date(2024, 1, 1), 100.0), (1, date(2024, 1, 2), 100.0), (1, date(2024, 1, 4), 100.0),
            (1, date(2024, 1, 5), 5000.0), (1, date(2024, 1, 6), None)]
    df = spark.createDataFrame([(g, d, v, 0.0, 0.0, 0.0, 0.0, False, 0) for g, d, v in rows],
                               "grid_id long, date date, generation_mw double, load_mw double, "
                               "voltage_variance double, temperature double, oil_price double, "
                               "maintenance boolean, outage int")
    out = grid.with_temporal_features(df).orderBy("date").select("consecutive_low_gen", "outage_24h").collect()
    assert [r[0] for r in out] == [1, 2, 1, 0, 0]
    assert [r[1] for r in out] == [0, None, 0, 0, None]


def test_scenario_points(spark):
    # Made up so that inputs and scores meet the edges of the bands.
    rows = [("calm", 5100.0, 5600.0, 500.0, 7, 0, 1, 5, 3.0, 31.0, 60.0, 0),
            ("nothing_over_its_limit", 2000.0, 3000.0, 1000.0, 1, 3, 0, 30, 5.0, 38.0, 60.0, 0),
            ("strained", 3000.0, 5500.0, 2500.0, 6, 4, 1, 31, 2.0, 30.0, 60.0, 1),
            ("short", 1500.0, 5000.0, 3500.0, 9, 5, 1, 3, 1.0, 29.0, 60.0, 2),
            ("all_at_once", 1900.0, 5200.0, 3300.0, 2, 6, 0, 40, 6.0, 39.0, 60.0, 5)]
    df = spark.createDataFrame(rows, "scenario_name string, generation_mw double, load_mw double, "
                                     "generation_gap double, month int, day_of_week int, is_wet_season int, "
                                     "days_since_maintenance int, voltage_variance double, temperature double, "
                                     "oil_price double, consecutive_low_gen int")
    out = {r[0]: (r[1], r[2]) for r in grid.scenario_scores(df).collect()}
    assert out == {"calm": (15, "low"), "nothing_over_its_limit": (25, "moderate"), "strained": (50, "high"),
                   "short": (75, "critical"), "all_at_once": (95, "critical")}


def test_load_curve_bad_records_dropped_alone(spark):
    # Made-up response bodies: one good, one truncated, one error object.
    good = ('{"consumption": [{"values": [{"start_date": "2024-01-01T00:00:00+01:00", "value": "n/a"}, '
            '{"start_date": "2024-02-30T00:00:00+01:00", "value": 5}, '
            '{"start_date": "2024-01-01T00:30:00+01:00", "value": "42"}]}]}')
    bodies = [(1, T0, "a", "b", good), (2, T0, "a", "b", good[:40]), (3, T0, "a", "b", '{"error": "x"}'),
              (4, T0, "a", "b", None)]
    df = spark.createDataFrame(bodies, "payload_id long, requested_at timestamp, start_date string, "
                                       "end_date string, body string")
    out = pl.flatten_load_curve(df).orderBy("timestamp").collect()
    assert [(r["timestamp"], r["value"], r["type"]) for r in out] == [
        (datetime(2023, 12, 31, 23, 0), None, "D"), (datetime(2023, 12, 31, 23, 30), 42.0, "D")]


def test_indicator_error_bodies_give_no_rows(spark):
    bodies = [(1, "EG.ELC.ACCS.ZS", T0, '[{"message": 1}]'), (2, "EG.ELC.ACCS.ZS", T0, '[{"page": 0}, null]'),
              (3, "EG.ELC.ACCS.ZS", T0, '[{"page": 0}, []]'),
              (4, "EG.ELC.ACCS.ZS", T0, '[{"page": 1}, [{"countryiso3code": "NGA", "country": {"value": "N"}, '
                                        '"date": "2020", "value": 55.4}, {"countryiso3code": "NGA", '
                                        '"date": "2020Q1", "value": 1}, {"date": "2021", "value": null}]]')]
    df = spark.createDataFrame(bodies, "payload_id long, indicator string, requested_at timestamp, body string")
    out = pl.flatten_indicator(df).collect()
    assert [(r["payload_id"], r["country_code"], r["year"], r["value"]) for r in out] == [(4, "NGA", 2020, 55.4)]


def test_commodity_zero_values_kept(spark):
    body = ('{"response": {"data": [{"period": "2024-03", "product": "EPCBRENT", "value": 0}, '
            '{"period": "2024-04", "product": "EPCBRENT", "value": "0"}, {"period": "2024-05", "value": ""}, '
            '{"period": "2024-06", "value": null}, {"period": "2024-07", "value": "NA"}, '
            '{"period": "2024", "value": 3}]}}')
    df = spark.createDataFrame([(1, pl.OIL_PRICE_ROUTE, "monthly", T0, body)],
                               "payload_id long, route string, frequency string, requested_at timestamp, body string")
    out = pl.ingest_oil_prices(df).orderBy("timestamp").collect()
    assert [(r["timestamp"], r["value"], r["metric"]) for r in out] == [
        (datetime(2024, 3, 1), 0.0, "oil_price_epcbrent"), (datetime(2024, 4, 1), 0.0, "oil_price_epcbrent")]


def test_unknown_producer_code(spark):
    df = spark.createDataFrame([("ZZ",), ("NG",), (None,)], "producer_code string")
    out = {r["producer_code"]: (r["iso3"], r["country_name"]) for r in pl.enrich_codes(df).collect()}
    assert out == {"ZZ": ("UNK", "Unknown"), "NG": ("NGA", "Nigeria"), None: ("UNK", "Unknown")}


def test_query_bounds_inclusive_and_empty_lists(spark):
    rows = [(1, i, T0, datetime(2020, 1, 1 + i), "AAA", "m", float(i), "s") for i in range(3)]
    df = obs.stored_observations(obs.conform_observations(obs_rows(spark, rows)))
    out = obs.query_observations(df, [], [], None, "2020-01-02T00:00:00Z").collect()
    assert [r["value"] for r in out] == [0.0, 1.0]


def test_append_first_wins_and_idempotent(spark):
    rows = [(1, 0, T0, datetime(2020, 1, 1), "AAA", "m", 1.0, None),
            (2, 0, datetime(2024, 2, 1), datetime(2020, 1, 1), "AAA", "m", 2.0, None)]
    df = obs.conform_observations(obs_rows(spark, rows))
    path = f"{new_work_dir(spark, 'test-store')}/store"
    store = ObservationStore(spark, path, df.columns)
    first = store.append(df, obs.ARRIVAL, "batch_id")
    again = store.append(df, obs.ARRIVAL, "batch_id")
    stored = store.read().collect()
    assert (first.attempted, first.inserted, again.inserted) == (2, 1, 0)
    assert len(stored) == 1 and stored[0]["value"] == 1.0


def test_conform_keeps_text_and_fills_flag(spark):
    rows = [(1, 0, T0, datetime(2020, 1, 1), " AAA", "m", float("nan"), "s"),
            (1, 1, T0, None, "AAA", "m", 1.0, "s")]
    df = obs_rows(spark, rows)
    out = obs.conform_observations(df).collect()
    assert len(out) == 1 and out[0]["country_code"] == " AAA" and out[0]["value"] is None
    assert out[0]["quality_flag"] == "ok"
    q = obs.quarantine_observations(df).collect()
    assert [r["reason"] for r in q] == ["missing_timestamp"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from gridlens.plans import observation_reports as rep

    base = rep.access_gap(spark, sf0001).collect()
    landed = rep.landed(spark, sf0001).repartition(7, F.rand(3))
    alt = ind.access_gap(obs.stored_observations(obs.conform_observations(landed))).collect()
    assert base == alt


def test_backfill_twice_inserts_nothing_the_second_time(spark, sf0001):
    from gridlens.plans import ingest

    res = ingest.ingest_world_indicators_job(spark, sf0001)
    first = ingest.backfill_estimated_generation_job(spark, res.store_path, res.report_dir)
    second = ingest.backfill_estimated_generation_job(spark, res.store_path, res.report_dir + "-again")
    assert (first.counts["attempted"], first.counts["inserted"]) == (72, 72)
    assert second.counts["inserted"] == 0
    stored = ObservationStore(spark, res.store_path, ingest.STORE_COLUMNS).read()
    est = stored.filter((F.col("source") == "nerc_estimated") & (F.col("country_code") == "NGA"))
    assert est.count() == 72 and est.select("timestamp").distinct().count() == 72


def test_empty_metric_is_stored_once(spark, tmp_path):
    df = spark.createDataFrame([(T0, "NGA", "", "a", 1.0), (T0, "NGA", "x", None, 2.0)],
                               "timestamp timestamp, country_code string, metric string, source string, value double")
    store = ObservationStore(spark, str(tmp_path / "store"), df.columns)
    assert store.append(df.limit(0), ["value"]).inserted == 0 and store.read().count() == 0
    assert [store.append(df, ["value"]).inserted for _ in range(2)] == [2, 0]
    assert {r.metric for r in store.read().collect()} == {"", "x"}


def test_only_numbers_are_prices_and_frequencies_load_apart(spark):
    # Made-up response bodies.
    body = lambda *v: '{"response": {"data": [' + ", ".join(f'{{"period": "2024-03-0{i + 1}", "value": {x}}}' for i, x in enumerate(v)) + "]}}"
    rows = [(1, pl.OIL_PRICE_ROUTE, "daily", T0, body("true", '"NaN"', '"1d"', "80.5", '"7e1"', "0")),
            (2, pl.OIL_PRICE_ROUTE, "monthly", T0, body("79"))]
    df = spark.createDataFrame(rows, "payload_id long, route string, frequency string, requested_at timestamp, body string")
    assert sorted(r.value for r in pl.ingest_oil_prices(df).collect()) == [0.0, 70.0, 79.0, 80.5]
    assert [r.value for r in pl.ingest_oil_prices(df, frequency="monthly").collect()] == [79.0]


def test_bodies_with_a_repeated_key_give_their_rows(spark):
    """The last value of a repeated key counts. Bodies are made up for this test."""
    use_utc(spark)
    curve = '{"x": 1, "x": 2, "consumption": [{"type": "D", "type": "R", "values": [{"start_date": "2024-01-01T00:00:00+01:00", "value": 1, "value": 5}]}]}'
    loads = spark.createDataFrame([(1, T0, "", "", curve)], "payload_id long, requested_at timestamp, start_date string, end_date string, body string")
    assert [tuple(r) for r in pl.flatten_load_curve(loads).select("value", "type").collect()] == [(5.0, "R")]
    record = '[{}, [{"countryiso3code": "NGA", "country": {"value": "Nigeria"}, "date": "2020", "value": 1, "value": 7}]]'
    indicators = spark.createDataFrame([(1, "EG.ELC.ACCS.ZS", T0, record)], "payload_id long, indicator string, requested_at timestamp, body string")
    assert [r.value for r in pl.flatten_indicator(indicators).collect()] == [7.0]
    price = '{"response": {"data": [{"period": "2024-03", "product": "EPCBRENT", "value": 1, "value": 80}]}}'
    prices = spark.createDataFrame([(1, pl.OIL_PRICE_ROUTE, "monthly", T0, price)],
                                   "payload_id long, route string, frequency string, requested_at timestamp, body string")
    assert [r.value for r in pl.ingest_oil_prices(prices).collect()] == [80.0]


def test_wet_season_of_each_year(spark):
    use_utc(spark)
    times = [datetime(2020, 12, 31, 23), datetime(2021, 1, 1), datetime(2021, 7, 1), datetime(2023, 5, 5)]
    bands = ind.wet_season_bands(spark.createDataFrame([(t,) for t in times], "timestamp timestamp"))
    assert sorted(map(tuple, bands.collect())) == [("NGA", y, date(y, 6, 1), date(y, 11, 30)) for y in (2020, 2021, 2023)]


def test_grid_days_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    days = spark.range(900).selectExpr("id % 300 as grid_id", "date_add(date'2024-01-01', cast(id div 300 as int)) as date")
    monkeypatch.setattr("gridlens.operators.grid.READINGS_PER_TASK", 10)
    spread = grid.distinct_readings(days)
    assert spread.count() == 900
    assert spread.rdd.getNumPartitions() == 91
