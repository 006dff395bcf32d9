"""Physical-plan checks: filters and column pruning reach the Parquet scan,
per-grid features need a single shuffle, and only the isolation forest runs
Python workers."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from gridlens.operators.store import ObservationStore
from gridlens.plans import grid_jobs
from gridlens.plans import observation_reports as rep
from gridlens.session import new_work_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(rep.access_gap(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "(metric" in scan and "access_pct" in scan
    assert "quality_flag" not in scan and "unit" not in scan


def test_first_wins_collapses_before_the_shuffle(spark, sf001):
    plan = plan_of(rep.store_stats(spark, sf001))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_grid_features_shuffle_once(spark, sf001):
    plan = plan_of(grid_jobs.training_set(spark, sf001))
    assert plan.count("Exchange") == 1


def test_store_opens_only_the_folders_of_a_metric(spark):
    rows = [(datetime(2024, 1, 1), "NGA", m, 1.0, "s", 1) for m in ("a b/c", "", "x", "y")]
    store = ObservationStore(spark, f"{new_work_dir(spark, 'plan-store')}/store", ["timestamp", "country_code", "metric", "value", "source"])
    store.append(spark.createDataFrame(rows, "timestamp timestamp, country_code string, metric string, value double, source string, n int"), ["n"])
    assert sorted(r.metric for r in store.read().collect()) == ["", "a b/c", "x", "y"]
    scan = [line for line in plan_of(store.read().filter("metric = 'x'")).splitlines() if "FileScan parquet" in line][0]
    assert re.search(r"PartitionFilters: \[[^\]]*metric_folder", scan)


@pytest.mark.parametrize("name", ["access_gap", "country_scorecard", "demand_volatility", "revised_value_conflicts"])
def test_indicators_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(rep, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_grid_scorecard_stays_in_the_jvm(spark, sf001):
    plan = plan_of(grid_jobs.risk_bands(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
