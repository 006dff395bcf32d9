"""Forecasts, prices, drift, reliability, seasons and shifts against DuckDB SQL, brute
force and small cases."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import asof, calibration, drift, forecasting, seasonality
from gridlens.plans import outlook
from gridlens.plans import outlook_sql as sql
from gridlens.session import new_work_dir
from tests.conftest import data_root, duck_over, rows_equal, spark_rows

CASES = [
    ("price_grid_days", sql.PRICE_GRID_DAYS_SQL),
    ("maintenance_survival", sql.MAINTENANCE_SURVIVAL_SQL),
    ("widespread_outages", sql.WIDESPREAD_OUTAGES_SQL),
    ("grid_capacity_need", sql.GRID_CAPACITY_NEED_SQL),
    ("seasonal_generation_trend", sql.SEASONAL_GENERATION_TREND_SQL),
    ("population_without_access", sql.POPULATION_WITHOUT_ACCESS_SQL),
    ("publish_grid_status", sql.PUBLISH_GRID_STATUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, query, folder):
    base = os.path.join(data_root(), folder)
    expected = duck_over(base).execute(query).fetchall()
    assert expected
    got = getattr(outlook, name)(spark, base)
    rows_equal(spark_rows(got.drop("recommended_action")), expected, abs_tol=1e-6)


# ------------------------------------------------------------ as-of join

@pytest.mark.parametrize("part", [asof.PART, 5_000_000, 1])
def test_last_known_value(spark, part):
    """Ties, gaps longer than a part, instants before the first value, null keys."""
    rng = np.random.default_rng(1)
    start = datetime(2024, 1, 1)
    at = lambda n: start + timedelta(seconds=int(n))
    known = {(k, int(t)): float(v) for v, (k, t) in enumerate(zip(rng.choice(["a", "b"], 40), rng.integers(10, 90, 40)))}
    known |= {(None, 5): -1.0}
    asked = [(i, k, int(t)) for i, (k, t) in enumerate(zip(rng.choice(["a", "b", "c"], 200), rng.integers(0, 100, 200)))] + [(900, None, 9), (901, "a", None)]
    left = spark.createDataFrame([(i, k, None if t is None else at(t)) for i, k, t in asked], "id int, k string, timestamp timestamp")
    right = spark.createDataFrame([(k, at(t), v) for (k, t), v in known.items()], "k string, timestamp timestamp, value double")
    got = {r.id: r.known and (r.known.timestamp, r.known.value) for r in asof.last_known(left, right, ["k"], part=part).collect()}
    want = {}
    for i, k, t in asked:
        times = [u for (j, u) in known if j == k and t is not None and u <= t]
        want[i] = (at(max(times)), known[k, max(times)]) if times else None
    assert got == want


# ------------------------------------------------------------ forecasts

def test_forecasts_beat_the_last_value(spark, sf001):
    out = new_work_dir(spark, "test-forecast")
    outlook.forecast_grid_generation_job(spark, sf001, out)
    errors = {r.horizon_days: r for r in spark.read.parquet(f"{out}/errors").collect()}
    assert set(errors) == {1, 7} and all(e.mean_abs_error_mw <= 0.9 * e.naive_error_mw for e in errors.values())
    tested = spark.read.parquet(f"{out}/tested")
    new = outlook.grid_jobs.readings(spark, sf001).where("date >= '2023-01-01'")
    assert tested.count() == 2 * new.count() and tested.where("forecast_mw < 0 or isnan(forecast_mw)").count() == 0
    ahead = spark.read.parquet(f"{out}/ahead").groupBy("grid_id").agg(F.datediff(F.max("date"), F.min("date")).alias("d"), F.count("*").alias("n"))
    assert ahead.where("d <> 6 or n <> 2").count() == 0
    again = new_work_dir(spark, "test-forecast")
    outlook.forecast_grid_generation_job(spark, sf001, again)
    assert spark.read.parquet(f"{again}/tested").exceptAll(tested).count() == 0


def test_forecasts_use_only_what_was_known(spark):
    """Later readings never change a forecast; without earlier ones there is none."""
    days = [date(2022, 12, 1) + timedelta(n) for n in range(60)]
    rows = [(1, d, float(100 + n)) for n, d in enumerate(days)] + [(2, days[40], None), (2, days[41], float("nan")), (2, days[42], 7.0), (2, days[49], 8.0)]
    model = spark.createDataFrame([(h, f, 0.2) for h in (1, 7) for f in forecasting.MEANS], "horizon_days int, feature string, weight double")

    def forecasts(rows):
        table = spark.createDataFrame(rows, "grid_id long, date date, generation_mw double")
        found = forecasting.forecast(forecasting.with_history(forecasting.days_to_forecast(table)), model)
        return {(r.grid_id, r.date, r.horizon_days): r.forecast_mw for r in found.where("not is_future").collect()}

    whole, first = forecasts(rows), forecasts([r for r in rows if r[1] <= days[45]])
    assert all(whole[k] == pytest.approx(v) if v is not None else whole[k] is None for k, v in first.items())
    assert whole[2, days[42], 1] is None and whole[2, days[49], 7] == pytest.approx(7.0) and whole[1, days[0], 1] is None


# ------------------------------------------------------------ drift

def test_drift_equals_exact_distances(spark, sf001):
    report = {(r.measure, r.month): r for r in outlook.monitor_reading_drift(spark, sf001).collect()}
    rows = outlook.grid_jobs.training_set(spark, sf001).select("date", *drift.MEASURES).toPandas()
    months = rows["date"].map(lambda d: d.replace(day=1))
    new = months[months >= date(2023, 1, 1)].unique()
    assert set(report) == {(m, month) for m in drift.MEASURES for month in new}
    for (measure, month), r in report.items():
        values = rows[measure].astype(float)
        a, b = values[months == month], values[(months < date(2023, 1, 1)) & months.map(lambda d: d.month == month.month)]
        assert r.new_null_pct == pytest.approx(100 * a.isna().mean()) and r.training_null_pct == pytest.approx(100 * b.isna().mean())
        a, b = np.sort(a.dropna()), np.sort(b.dropna())
        points = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)).max()
        assert abs(r.distance - exact) <= 0.01 and r.drifted == (r.distance > 0.2)


def test_planted_shift_is_found(spark):
    rows = [(date(year, 5, 1 + n % 28), float(n % 50 + (30 if year == 2023 else 0))) for year in (2021, 2022, 2023) for n in range(300)]
    table = spark.createDataFrame(rows, "date date, temperature double")
    table = table.withColumns({m: F.lit(None if m == "load_mw" else 1.0).cast("double") for m in drift.MEASURES if m != "temperature"})
    report = {r.measure: r for r in drift.reading_drift(drift.monthly_sketches(table), date(2023, 1, 1)).collect()}
    assert report["temperature"].drifted and report["temperature"].distance == pytest.approx(0.6, abs=0.01)
    assert report["oil_price"].distance == 0 and not report["oil_price"].drifted
    assert report["load_mw"].distance is None and report["load_mw"].drifted is None and report["load_mw"].new_null_pct == 100


# ------------------------------------------------------------ level shifts

def every_cut(x, penalty):
    """The cheapest cut by trying all; of equal costs the fewest spans."""
    best = None
    for k in range(len(x)):
        for inner in combinations(range(1, len(x)), k):
            starts = [0, *inner]
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(starts, [*inner, len(x)]))
            if best is None or cost < best[0] - 1e-9:
                best = (cost, starts)
    return best


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_cut_equals_trying_all(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 11))
    x = rng.normal(size=n) + 4 * (np.arange(n) > n // 2)
    penalty = float(rng.choice([0.0, 0.5, 3.0]))
    cost, starts = every_cut(x, penalty)
    got = seasonality.cheapest_cut(x, penalty)
    spent = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(got, [*got[1:], n]))
    assert spent == pytest.approx(cost) and len(got) == len(starts)
    assert seasonality.cheapest_cut(np.full(9, 5.0), 0.0) == [0]


def test_level_shifts_of_a_lost_plant(spark):
    rng = np.random.default_rng(3)
    months = [date(2018 + n // 12, n % 12 + 1, 1) for n in range(60)]
    rows = [(g, m, float(1000 - 300 * (g == 1 and n >= 25) + rng.normal() * 20), 0.0) for g in (1, 2) for n, m in enumerate(months)] + [(3, months[0], 5.0, 1.0)]
    got = seasonality.level_shifts(spark.createDataFrame(rows, "grid_id long, month date, generation_mw double, season_mw double")).collect()
    spans = {g: sorted(r for r in got if r.grid_id == g) for g in (1, 2, 3)}
    assert [s.start_month for s in spans[1]] == [months[0], months[25]] and spans[1][1].change_mw == pytest.approx(-300, abs=20)
    assert len(spans[2]) == 1 and spans[2][0].n_months == 60 and spans[2][0].change_mw is None
    assert spans[3][0].mean_mw == 4.0


# ------------------------------------------------------------ calibration

def test_calibration_mends_exaggerated_scores(spark):
    rng = np.random.default_rng(9)
    chance = rng.uniform(0, 0.5, 8000)
    rows = [(i, float(min(1, 2 * p)), int(rng.random() < p)) for i, p in enumerate(chance)]
    scored = calibration.split_halves(spark.createDataFrame(rows, "id long, p double, y int"), "y", ["id"])
    sizes = {r["part"]: r["count"] for r in scored.groupBy("part").count().collect()}
    assert abs(sizes["fit"] - sizes["check"]) <= 1
    done = calibration.calibrate(scored, calibration.fit_calibration(scored.where("part = 'fit'"), "p", "y"), "p").toPandas().sort_values("p")
    assert done["calibrated"].between(0, 1).all() and done["calibrated"].is_monotonic_increasing
    table = calibration.reliability_table(spark.createDataFrame(done[done["part"] == "check"]), ["p", "calibrated"], "y")
    error = {r.score: r.error for r in calibration.calibration_error(table).collect()}
    assert error["calibrated"] < 0.05 < error["p"]
