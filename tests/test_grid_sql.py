"""Grid and annual-table jobs against independent DuckDB SQL, on sf0.01 and
on the copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from gridlens.plans import grid_jobs, ingest
from gridlens.plans import grid_sql as sql
from tests.conftest import data_root, duck_over, rows_equal, spark_rows

CASES = [
    ("grid_features", grid_jobs, sql.GRID_FEATURES_SQL),
    ("days_since_maintenance", grid_jobs, sql.DAYS_SINCE_MAINTENANCE_SQL),
    ("low_generation_streak", grid_jobs, sql.LOW_GENERATION_STREAK_SQL),
    ("outage_label", grid_jobs, sql.OUTAGE_LABEL_SQL),
    ("build_grid_training_set", grid_jobs, sql.BUILD_GRID_TRAINING_SET_SQL),
    ("rule_risk", grid_jobs, sql.RULE_RISK_SQL),
    ("risk_bands", grid_jobs, sql.RISK_BANDS_SQL),
    ("outage_rate", grid_jobs, sql.OUTAGE_RATE_SQL),
    ("outage_rate_by_band", grid_jobs, sql.OUTAGE_RATE_BY_BAND_SQL),
    ("rule_scenario_scores", grid_jobs, sql.RULE_SCENARIO_SCORES_SQL),
    ("grid_outage_streaks", grid_jobs, sql.GRID_OUTAGE_STREAKS_SQL),
    ("select_countries", ingest, sql.SELECT_COUNTRIES_SQL),
    ("unpivot_observations", ingest, sql.UNPIVOT_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, module, query, folder):
    base = os.path.join(data_root(), folder)
    ours = getattr(module, name)(spark, base)
    rows_equal(spark_rows(ours), duck_over(base).execute(query).fetchall())
