"""Outage classifier: gradient-boosted trees (Spark MLlib) on the eleven
daily grid features, scoring with a class-1 probability and a 0-100 risk
score, and the model's feature importances.

Training runs as MLlib's distributed tree learner; scoring is a row-local
``transform`` (no shuffle). Rows with any missing feature are never
trained on and are scored null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.scalar import round_half_even
from gridlens.operators.grid import FEATURE_COLUMNS


def complete(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def outage_pipeline(features: Sequence[str] = FEATURE_COLUMNS, label: str = "outage_24h",
                    n_trees: int = 200, max_depth: int = 6, learning_rate: float = 0.1,
                    row_sampling: float = 0.8, feature_sampling: float = 0.8, seed: int = 42,
                    min_weight_fraction: float = 0.03, checkpoint_interval: int = 10) -> Pipeline:
    """Assembler and boosted-tree learner with the default settings: 200
    trees of depth 6, learning rate 0.1, 80% row and feature sampling, seed
    42, equal class weights, no early stopping.

    MLlib's learner has no L2 penalty on leaf values or minimum child
    hessian; without one, depth-6 trees fit the label noise of daily outage
    data. ``min_weight_fraction`` (each node keeps at least this share of
    the training weight) is the regulariser used instead; being a fraction,
    it means the same at every data size. Predictions and error terms are
    checkpointed every ``checkpoint_interval`` trees, so a lost executor
    recomputes at most that many iterations.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=n_trees, maxDepth=max_depth,
                        stepSize=learning_rate, subsamplingRate=row_sampling,
                        featureSubsetStrategy=str(feature_sampling), seed=seed,
                        minWeightFractionPerNode=min_weight_fraction,
                        checkpointInterval=checkpoint_interval, cacheNodeIds=False,
                        predictionCol="_prediction")
    gbt = gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    return Pipeline(stages=[assembler, gbt])


def train_outage_model(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = "outage_24h",
                       max_rows: int = 100_000, partitions: int = 8, **params) -> PipelineModel:
    """Fit on complete labelled rows, on about ``max_rows`` of them if there
    are more: 200 trees of depth 6 pass over the rows some 1,200 times. The
    rows are drawn by a seeded hash, which keeps the share of each class.

    The rows are laid out in ``partitions`` parts. The learner draws its samples
    part by part, so the same number gives the same model on any cluster.
    """
    rows = train.filter(complete(features) & F.col(label).isNotNull()).select(*features, F.col(label).cast("double").alias("_label"))
    share = min(1.0, max_rows / max(1, rows.count()))
    place = F.xxhash64(*features, "_label")
    drawn = rows.filter(F.shiftrightunsigned(place, 11) <= share * 2.0 ** 53)
    laid_out = drawn.repartition(partitions, place).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return outage_pipeline(features, label, **params).fit(laid_out)
    finally:
        laid_out.unpersist()


def predict_probability(model: PipelineModel, df: DataFrame,
                        features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add ``probability`` (class 1; null when a feature is missing) and
    ``risk_score`` = round(100 * probability, 1)."""
    scored = model.transform(df.withColumn("_complete", complete(features)))
    p = F.when(F.col("_complete"), vector_to_array("_probability")[1])
    out = scored.withColumn("probability", p).withColumn(
        "risk_score", round_half_even(F.col("probability") * F.lit(100.0), 1))
    return out.drop("_features", "_raw", "_probability", "_prediction", "_complete")


def feature_importance(spark: SparkSession, model: PipelineModel,
                       features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature, importance) of the fitted trees, descending; sums to 1.

    Built from the model's parameters (one value per feature), not from data.
    """
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = [(f, float(v) / total) for f, v in zip(features, imp)]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema).orderBy(F.col("importance").desc(), "feature")
