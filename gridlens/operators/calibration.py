"""Turning a classifier's scores into probabilities that match observed rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.evaluation import stratified_split

#: Scores are told apart in so many steps, which bounds what the fit gathers.
STEPS = 10_000
BINS = 10


def split_halves(scored: DataFrame, label: str, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Add ``part``: 'fit' or 'check', half the rows of each label and of all."""
    halves = stratified_split(scored, label, key, 0.5, seed)
    return halves.withColumn("part", F.when(F.col("split") == "train", "fit").otherwise("check")).drop("split")


def fit_calibration(fitted: DataFrame, score: str, label: str) -> IsotonicRegressionModel:
    """The rising step function nearest to the observed rates. Rows of equal score, to
    1 in :data:`STEPS`, are one point with their number as weight."""
    points = fitted.groupBy(F.round(F.col(score) * STEPS).alias("step")).agg(
        F.avg(score).alias("score"), F.avg(label).cast("double").alias("rate"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n").fit(points)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel, score: str, output: str = "calibrated") -> DataFrame:
    """Add ``output``, a probability that never falls as the score rises."""
    raw = model.copy({model.featuresCol: score, model.predictionCol: "_rate"}).transform(scored)
    return raw.withColumn(output, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_rate"))).drop("_rate")


def reliability_table(scored: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """(score, bin, n_rows, mean_score, observed_rate) in ten equal bins from 0 to 1."""
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).alias("value")) for s in scores]))
    rows = scored.select(F.col(label).alias("label"), each.alias("s"))
    bin_ = F.least(F.floor(F.col("s.value") * BINS), F.lit(BINS - 1)).cast("int")
    return rows.groupBy("s.score", bin_.alias("bin")).agg(
        F.count("*").alias("n_rows"), F.avg("s.value").alias("mean_score"), F.avg("label").alias("observed_rate"))


def calibration_error(table: DataFrame) -> DataFrame:
    """(score, error): the mean difference between score and rate, weighted by rows."""
    gap = F.abs(F.col("mean_score") - F.col("observed_rate"))
    return table.groupBy("score").agg((F.sum(gap * F.col("n_rows")) / F.sum("n_rows")).alias("error"))
