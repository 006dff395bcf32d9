"""Monitoring jobs against independent DuckDB SQL and small cases."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlens.operators import monitoring as ops
from gridlens.plans import monitoring
from gridlens.plans import monitoring_sql as sql
from tests.conftest import data_root, duck_over, rows_equal, spark_rows

CASES = [
    ("observation_history", sql.OBSERVATION_HISTORY_SQL),
    ("generation_drop_alerts", sql.GENERATION_DROP_ALERTS_SQL),
    ("reconcile_annual_sources", sql.RECONCILE_ANNUAL_SOURCES_SQL),
    ("monthly_generation_mix", sql.MONTHLY_GENERATION_MIX_SQL),
    ("country_grid_risk", sql.COUNTRY_GRID_RISK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, query, folder):
    base = os.path.join(data_root(), folder)
    expected = duck_over(base).execute(query).fetchall()
    assert expected
    rows_equal(spark_rows(getattr(monitoring, name)(spark, base)), expected)


def test_gaps_of_a_load_curve(spark):
    start = datetime(2024, 3, 31)
    covered = [0, 1, 1, 4, 5, 7]
    rows = [(start + timedelta(minutes=30 * n), 1.0) for n in covered]
    rows += [(start + timedelta(minutes=60), None), (start + timedelta(minutes=70), 1.0)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    gaps = ops.load_curve_gaps(spark.createDataFrame(rows, "timestamp timestamp, value double"))
    found = gaps.select(F.date_format("gap_start", "HH:mm"), F.date_format("gap_end", "HH:mm"), "n_missing")
    assert sorted(map(tuple, found.collect())) == [("01:00", "01:30", 2), ("03:00", "03:00", 1)]


def test_gaps_and_covered_half_hours_add_up(spark, sf001):
    covered = (monitoring.pl.flatten_load_curve(monitoring.read_table(spark, sf001, "load_payloads"))
               .filter("value is not null and unix_micros(timestamp) % 1800000000 = 0"))
    n, first, last = covered.agg(F.count_distinct("timestamp"), F.unix_seconds(F.min("timestamp")), F.unix_seconds(F.max("timestamp"))).first()
    missing = monitoring.load_curve_gaps(spark, sf001).agg(F.sum("n_missing")).first()[0] or 0
    assert n + missing == (last - first) // 1800 + 1


def test_prices_of_each_frequency_stay_apart(spark, sf001, tmp_path):
    path = f"file://{tmp_path}/prices"
    both = monitoring.ingest_prices_by_frequency(spark, sf001)
    assert both.count() == both.select(*monitoring.PRICE_KEY).distinct().count() > 0
    monthly = both.filter("frequency = 'monthly'")
    assert monitoring.ingest_prices_by_frequency_job(spark, sf001, path, "monthly") == monthly.count() > 0
    assert monitoring.ingest_prices_by_frequency_job(spark, sf001, path) == both.count() - monthly.count()
    assert monitoring.ingest_prices_by_frequency_job(spark, sf001, path) == 0


def test_dashboard_figures(spark, sf001):
    figures = monitoring.export_dashboard_data(spark, sf001)
    key = ["chart", "series", "country_code", "timestamp", "source"]
    assert figures.select(*key).distinct().count() == figures.count()
    assert figures.filter("value is null").count() == 0
    sums = figures.filter("chart = 'energy_mix'").groupBy("country_code").agg(F.sum("value").alias("s"), F.count("*").alias("n"))
    assert sums.count() == 15 and sums.filter("n <> 2 or abs(s - 100) > 1e-9").count() == 0
    assert {r[0] for r in figures.select("chart").distinct().collect()} == {"access_gap", "generation", "energy_mix", "per_capita_gap"}
