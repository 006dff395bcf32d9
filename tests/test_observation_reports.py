"""Observation reports against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os
import re

import pytest

from gridlens.operators import observations as obs
from gridlens.plans import ingest
from gridlens.plans import observation_reports as rep
from gridlens.plans import observation_sql as sql
from tests.conftest import data_root, duck_over, rows_equal, spark_rows

CASES = [
    ("store_stats", sql.STORE_STATS_SQL, False),
    ("rows_by_country", sql.ROWS_BY_COUNTRY_SQL, False),
    ("metric_counts", sql.METRIC_COUNTS_SQL, False),
    ("load_counts_by_source", sql.LOAD_COUNTS_BY_SOURCE_SQL, False),
    ("revised_value_conflicts", sql.REVISED_VALUE_CONFLICTS_SQL, False),
    ("latest_per_country", sql.LATEST_PER_COUNTRY_SQL, False),
    ("access_gap", sql.ACCESS_GAP_SQL, True),
    ("lowest_access", sql.LOWEST_ACCESS_SQL, True),
    ("transition_score", sql.TRANSITION_SCORE_SQL, True),
    ("per_capita_ranking", sql.PER_CAPITA_RANKING_SQL, True),
    ("energy_mix_top", sql.ENERGY_MIX_TOP_SQL, True),
    ("access_vs_consumption", sql.ACCESS_VS_CONSUMPTION_SQL, False),
    ("demand_volatility", sql.DEMAND_VOLATILITY_SQL, False),
    ("align_series", sql.ALIGN_SERIES_SQL, False),
    ("series_correlation", sql.SERIES_CORRELATION_SQL, False),
    ("generation_series", sql.GENERATION_SERIES_SQL, False),
    ("query_observations", sql.QUERY_OBSERVATIONS_SQL, True),
    ("recent_observations", sql.RECENT_OBSERVATIONS_SQL, True),
    ("append_dedup", sql.APPEND_DEDUP_SQL, False),
    ("conform_observations", sql.CONFORM_OBSERVATIONS_SQL, False),
    ("quarantine_invalid_observations", sql.QUARANTINE_INVALID_OBSERVATIONS_SQL, False),
    ("price_regime_shifts", sql.PRICE_REGIME_SHIFTS_SQL, False),
    ("estimate_missing_months", sql.ESTIMATE_MISSING_MONTHS_SQL, True),
]


def job(name):
    """The report, or the ingestion job, of that name."""
    return getattr(rep, name, None) or getattr(ingest, name)


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, query, ordered):
    ours = job(name)(spark, sf001)
    expected = duck.execute(query).fetchall()
    tol = 1e-6 if name in ("demand_volatility", "series_correlation") else 1e-9
    rows_equal(spark_rows(ours), expected, ordered=ordered, rel=tol, abs_tol=tol)


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, query, ordered):
    """The copy with nulls, repeated rows and repeated keys."""
    ours = job(name)(spark, odd_dir)
    expected = duck_over(odd_dir).execute(query).fetchall()
    tol = 1e-6 if name in ("demand_volatility", "series_correlation") else 1e-9
    rows_equal(spark_rows(ours), expected, ordered=ordered, rel=tol, abs_tol=tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_store_stats_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    approx = rep.approx_store_stats(spark, base).first()
    stored = rep.stored(spark, base)
    exact = {"approx_keys": stored.count(),
             "approx_countries": stored.select("country_code").distinct().count(),
             "approx_series": stored.select("country_code", "metric", "source").distinct().count()}
    assert approx["total_rows"] == rep.conformed(spark, base).count()
    for name, value in exact.items():
        assert abs(approx[name] - value) <= 0.05 * value, name


def test_newest_observations_sort_only_rows_that_can_be_among_them(spark, tmp_path):
    # Made-up readings of 40 days, half of which arrive twice.
    spark.range(60).selectExpr(
        "id div 10 as batch_id", "int(id % 10) as line_no", "timestamp'2024-03-01' as loaded_at",
        "timestamp'2024-01-01' + make_dt_interval(int(id % 40)) as timestamp", "'NGA' as country_code", "'Nigeria' as country_name",
        "'africa' as region", "'demand_mw' as metric", "double(id) as value", "'MW' as unit", "'made up' as source",
        "string(null) as quality_flag").write.parquet(f"{tmp_path}/energy_observations.parquet")
    folder = str(tmp_path)
    found = rep.recent_observations(spark, folder)
    whole = obs.recent_observations(rep.stored(spark, folder), 20, ["NGA"]).select(*found.columns)
    assert found.collect() == whole.collect()
    assert [r.value for r in found.collect()] == list(range(39, 19, -1))
    assert re.search(r"timestamp#\d+ >= ", found._jdf.queryExecution().optimizedPlan().toString())
    assert obs.nth_newest_instant(rep.conformed(spark, folder), 20, ["no such country"]) is None
