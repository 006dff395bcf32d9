"""Invariants of the learned models: the outage classifier and the
isolation forest. Their outputs depend on the learner, so the checks are
laws rather than fixed values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import grid
from gridlens.operators import isolation_forest as iforest
from gridlens.operators import outage_model as om
from gridlens.operators.evaluation import classifier_metrics, stratified_split
from gridlens.plans import grid_jobs

KEY = ["grid_id", "date"]


def test_path_length_constants():
    c = iforest.average_path_length(np.array([1, 2, 256]))
    assert c[0] == 0.0 and c[1] == 1.0
    assert c[2] == pytest.approx(2 * (np.log(255) + 0.5772156649015329) - 2 * 255 / 256)


def test_isolation_forest_share_and_planted_outliers(spark, sf001):
    ts = grid_jobs.training_set(spark, sf001)
    forest, scored = iforest.fit_isolation_forest(ts, KEY)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("anomaly_score") < 0).cast("int")).alias("a")).first()
    assert 0.09 <= counts["a"] / counts["n"] <= 0.11
    # Made-up readings far outside the bulk, plus one incomplete row.
    planted = spark.createDataFrame(
        [(1, None, 99999.0, -50000.0, 90.0, 70.0), (2, None, 1500.0, 800.0, None, 30.0)],
        "grid_id long, date date, generation_mw double, generation_gap double, "
        "voltage_variance double, temperature double")
    out = {r["grid_id"]: r["anomaly_score"] for r in iforest.score_rows(forest, planted, ["grid_id"]).collect()}
    assert out[1] < 0 and out[2] is None
    assert iforest.detect_anomalies(forest, planted, ["grid_id"]).count() == 1


def test_forest_save_and_load_score_alike(spark, sf0001, tmp_path):
    ts = grid_jobs.training_set(spark, sf0001)
    forest, scored = iforest.fit_isolation_forest(ts, KEY)
    forest.save(str(tmp_path / "forest"))
    loaded = iforest.IsolationForest.load(spark, str(tmp_path / "forest"))
    again = iforest.score_rows(loaded, ts, KEY).select(*KEY, F.col("anomaly_score").alias("s2"))
    diff = scored.join(again, KEY).select(F.max(F.abs(F.col("anomaly_score") - F.col("s2")))).first()[0]
    assert diff < 1e-12


def test_classifier_invariants_small(spark, sf0001):
    labelled = grid_jobs.training_set(spark, sf0001).filter(F.col("outage_24h").isNotNull() & om.complete())
    split = stratified_split(labelled, "outage_24h", KEY)
    model = om.train_outage_model(split.filter("split = 'train'"), n_trees=5)
    imp = om.feature_importance(spark, model).collect()
    assert len(imp) == 11 and abs(sum(r[1] for r in imp) - 1.0) < 1e-6 and all(r[1] >= 0 for r in imp)
    scored = om.predict_probability(model, grid_jobs.training_set(spark, sf0001)).select(
        "probability", "risk_score", "days_since_maintenance")
    bad = scored.filter(F.col("probability").isNotNull() & ((F.col("probability") < 0) | (F.col("probability") > 1))).count()
    assert bad == 0
    assert scored.filter(F.col("days_since_maintenance").isNull() & F.col("probability").isNotNull()).count() == 0


def test_outage_model_auc_law(spark, sf001):
    """Full default settings (200 trees of depth 6) on sf0.01."""
    labelled = grid_jobs.training_set(spark, sf001).filter(F.col("outage_24h").isNotNull() & om.complete())
    split = stratified_split(labelled, "outage_24h", KEY).persist()
    model = om.train_outage_model(split.filter("split = 'train'"))
    test = split.filter("split = 'test'")
    ours = classifier_metrics(om.predict_probability(model, test)).first()["auc"]
    rule = classifier_metrics(grid.rule_risk(test), "rule_probability").first()["auc"]
    split.unpersist()
    assert ours >= 0.60 and ours >= rule - 0.05


def test_scenarios_are_scored_by_the_saved_model(spark, sf0001, tmp_path):
    # Under another name, so that the small model is not taken for that of the real folder.
    (tmp_path / "tables").symlink_to(sf0001)
    sf0001 = str(tmp_path / "tables")
    labelled = grid_jobs.training_set(spark, sf0001).filter(F.col("outage_24h").isNotNull() & om.complete())
    model = om.train_outage_model(labelled, n_trees=3)
    model.write().overwrite().save(grid_jobs.model_dir(spark, sf0001))
    names = [r[0] for r in grid_jobs.read_table(spark, sf0001, "scenarios").select("scenario_name").orderBy("scenario_name").limit(3).collect()]
    every = {r.scenario_name: r for r in grid_jobs.score_scenarios(spark, sf0001).collect()}
    some = {r.scenario_name: r for r in grid_jobs.score_scenarios(spark, sf0001, [*names, "no such scenario"]).collect()}
    assert some == {n: every[n] for n in names}
    inputs = {r.scenario_name: r for r in grid_jobs.read_table(spark, sf0001, "scenarios").collect()}
    for name, r in every.items():
        missing = any(inputs[name][f] is None or inputs[name][f] != inputs[name][f] for f in grid.FEATURE_COLUMNS)
        assert (r.probability is None) == missing
        if not missing:
            assert r.risk_score == pytest.approx(round(100 * r.probability, 1), abs=0.051)
            assert r.risk_level == ("critical" if r.risk_score >= 75 else "high" if r.risk_score >= 50 else "moderate" if r.risk_score >= 25 else "low")
