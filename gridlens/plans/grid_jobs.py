"""Jobs over daily grid readings and what-if scenarios: features, the
outage scorecard, the boosted-tree outage model and the isolation-forest
anomaly detector. Each takes a session and the landed-table folder.

Fitted models are saved under the shared work root in a folder derived from
the input folder, so the scoring jobs find the model trained on the same
readings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import grid
from gridlens.operators import isolation_forest as iforest
from gridlens.operators import outage_model as om
from gridlens.operators.evaluation import classifier_metrics as metrics_of
from gridlens.operators.evaluation import stratified_split as split_of
from gridlens.operators.store import write_report
from gridlens.session import new_work_dir, stable_work_dir, use_utc
from gridlens.sources.tables import read_table

KEY = ["grid_id", "date"]


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return grid.distinct_readings(read_table(spark, base_dir, "grid_readings"))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return grid.build_grid_training_set(read_table(spark, base_dir, "grid_readings"))


def model_dir(spark: SparkSession, base_dir: str) -> str:
    return stable_work_dir(spark, "outage-model", base_dir)


def forest_dir(spark: SparkSession, base_dir: str) -> str:
    return stable_work_dir(spark, "isolation-forest", base_dir)


# ------------------------------------------------------------ features

def grid_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.grid_features(readings(spark, base_dir))


def days_since_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.with_temporal_features(readings(spark, base_dir)).select(*KEY, "days_since_maintenance")


def low_generation_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.with_temporal_features(readings(spark, base_dir)).select(*KEY, "consecutive_low_gen")


def outage_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.with_temporal_features(readings(spark, base_dir)).select(*KEY, "outage_24h")


def build_grid_training_set_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> str:
    """Write the feature table (Parquet) and return its location."""
    out_path = out_path or f"{new_work_dir(spark, 'grid-training-set')}/features"
    training_set(spark, base_dir).write.mode("overwrite").parquet(out_path)
    return out_path


def build_grid_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(build_grid_training_set_job(spark, base_dir)).select(*grid.TRAINING_SET_COLUMNS)


def rule_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.rule_risk(training_set(spark, base_dir)).select(*KEY, "rule_points", "rule_probability")


def risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = grid.rule_risk(training_set(spark, base_dir)).withColumn(
        "risk_score", F.col("rule_points").cast("double"))
    return grid.risk_bands(scored).select(*KEY, "risk_score", "risk_level", "recommended_action")


def outage_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.outage_rate(training_set(spark, base_dir))


def outage_rate_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.outage_rate_by_band(training_set(spark, base_dir))


def rule_scenario_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.scenario_scores(read_table(spark, base_dir, "scenarios"))


def classifier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard probability evaluated as a classifier on every labelled row."""
    labelled = grid.rule_risk(training_set(spark, base_dir)).filter(F.col("outage_24h").isNotNull())
    return metrics_of(labelled, "rule_probability", "outage_24h")


# ------------------------------------------------------------ outage model

def _labelled_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    ts = training_set(spark, base_dir)
    return ts.filter(F.col("outage_24h").isNotNull() & om.complete())


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_of(_labelled_complete(spark, base_dir), "outage_24h", KEY, 0.2, 42)
    return split.select(*KEY, "outage_24h", "split")


def _fit_and_save(spark: SparkSession, base_dir: str, **params) -> tuple[PipelineModel, DataFrame]:
    """Split, fit on the training rows, save the model; return it with the
    split table (persisted, since both fitting and scoring read it)."""
    split = split_of(_labelled_complete(spark, base_dir), "outage_24h", KEY, 0.2, 42).persist()
    model = om.train_outage_model(split.filter(F.col("split") == "train"), **params)
    model.write().overwrite().save(model_dir(spark, base_dir))
    return model, split


def load_outage_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The saved model trained on this folder's readings; fails if absent."""
    return PipelineModel.load(model_dir(spark, base_dir))


def train_outage_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, and score the held-out rows."""
    model, split = _fit_and_save(spark, base_dir)
    test = split.filter(F.col("split") == "test")
    return om.predict_probability(model, test).select(*KEY, "outage_24h", "probability")


def predict_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    model = load_outage_model(spark, base_dir)
    scored = om.predict_probability(model, training_set(spark, base_dir))
    return scored.select(*KEY, "probability", "risk_score", "generation_mw", "load_mw", "generation_gap", "temperature")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return om.feature_importance(spark, load_outage_model(spark, base_dir))


def score_scenarios(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    model = load_outage_model(spark, base_dir)
    sc = read_table(spark, base_dir, "scenarios")
    if names is not None:
        sc = sc.filter(F.col("scenario_name").isin(names))
    scored = grid.risk_bands(om.predict_probability(model, sc))
    return scored.select("scenario_name", "probability", "risk_score", "risk_level", "recommended_action")


def train_and_evaluate_outage_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                        **params) -> str:
    """Features, split, fit, hold-out metrics. Writes the feature table, the
    model and the metrics row under ``out_dir``; returns ``out_dir``."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "outage-training")
    features_path = build_grid_training_set_job(spark, base_dir, f"{out_dir}/features")
    ts = spark.read.parquet(features_path)
    labelled = ts.filter(F.col("outage_24h").isNotNull() & om.complete())
    split = split_of(labelled, "outage_24h", KEY, 0.2, 42).persist()
    train = split.filter(F.col("split") == "train")
    model = om.train_outage_model(train, **params)
    model.write().overwrite().save(f"{out_dir}/model")
    model.write().overwrite().save(model_dir(spark, base_dir))
    test = om.predict_probability(model, split.filter(F.col("split") == "test"))
    m = metrics_of(test, "probability", "outage_24h", extra_rate_from=labelled)
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    from gridlens.operators.evaluation import attach_single_row

    row = attach_single_row(m, n_train).select("precision", "recall", "auc", "outage_rate", "n_train", "n_test")
    write_report(row, f"{out_dir}/metrics")
    split.unpersist()
    return out_dir


def train_and_evaluate_outage_model(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = train_and_evaluate_outage_model_job(spark, base_dir)
    return spark.read.parquet(f"{out_dir}/metrics")


def score_grid_risk_job(spark: SparkSession, base_dir: str, model_path: str, out_path: str) -> str:
    """Score every grid day with a saved model into levels and actions."""
    use_utc(spark)
    model = PipelineModel.load(model_path)
    scored = grid.risk_bands(om.predict_probability(model, training_set(spark, base_dir)))
    (scored.select(*KEY, "probability", "risk_score", "risk_level", "recommended_action")
     .write.mode("overwrite").parquet(out_path))
    return out_path


def score_grid_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    out = score_grid_risk_job(spark, base_dir, model_dir(spark, base_dir),
                              f"{new_work_dir(spark, 'grid-risk')}/scores")
    return spark.read.parquet(out)


# ------------------------------------------------------------ anomalies

def _fit_forest(spark: SparkSession, base_dir: str) -> tuple[iforest.IsolationForest, DataFrame]:
    ts = training_set(spark, base_dir)
    forest, scored = iforest.fit_isolation_forest(ts, KEY)
    forest.save(forest_dir(spark, base_dir))
    return forest, scored


def isolation_forest_model(spark: SparkSession, base_dir: str) -> iforest.IsolationForest:
    """The saved forest fitted on this folder's readings; fails if absent."""
    return iforest.IsolationForest.load(spark, forest_dir(spark, base_dir))


def fit_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = _fit_forest(spark, base_dir)
    return scored.select(*KEY, "anomaly_score")


def _flag(spark: SparkSession, forest: iforest.IsolationForest, rows: DataFrame, out_dir: str) -> None:
    """Score every row once; write the flagged rows, and their count and share."""
    iforest.score_rows(forest, rows, KEY).write.mode("overwrite").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    (scores.filter(F.col("anomaly_score") < 0).withColumn("is_anomaly", F.lit(True))
     .select(*KEY, *iforest.GRID_ANOMALY_FEATURES, "anomaly_score", "is_anomaly")
     .write.mode("overwrite").parquet(f"{out_dir}/anomalies"))
    write_report(iforest.summarize_scores(scores), f"{out_dir}/summary")


def detect_anomalies_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Flag grid days with the saved forest; fails if there is none. Writes the
    anomalies and a summary with their count and share."""
    out_dir = out_dir or new_work_dir(spark, "anomalies")
    _flag(spark, isolation_forest_model(spark, base_dir), training_set(spark, base_dir), out_dir)
    return out_dir


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{detect_anomalies_job(spark, base_dir)}/anomalies")


def detect_grid_anomalies_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Fit, save the forest, write flagged rows and their count and share."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "grid-anomalies")
    ts = spark.read.parquet(build_grid_training_set_job(spark, base_dir, f"{out_dir}/features"))
    forest, _ = iforest.fit_isolation_forest(ts, KEY)
    forest.save(f"{out_dir}/forest")
    _flag(spark, forest, ts, out_dir)
    return out_dir


def detect_grid_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{detect_grid_anomalies_job(spark, base_dir)}/anomalies")


def grid_outage_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """For maintenance planning: when each grid was out for how many days."""
    return grid.outage_streaks(readings(spark, base_dir))
