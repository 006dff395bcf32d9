"""Forecasts of daily generation: one linear model for all grids per horizon, on means
of what was known so many days before.

All means come from two running totals per grid, read at several distances in
time, so a longer mean costs no more than a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import finite

HORIZONS = (1, 7)
#: Means of generation as features: days before the forecast is made, from and to.
#: The last one is the same season a year earlier.
MEANS = {"week": (0, 7), "month": (0, 28), "half_year": (0, 182), "year": (0, 364), "year_ago": (343, 385)}


def days_to_forecast(readings: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """(grid_id, date, value, horizon_days, is_future): every reading once per horizon, and
    for each horizon the day that lies so far beyond a grid's last reading."""
    known = readings.select("grid_id", "date", finite("generation_mw").alias("value"))
    horizon = F.explode(F.array(*map(F.lit, horizons))).alias("horizon_days")
    ahead = known.groupBy("grid_id").agg(F.max("date").alias("last")).select("grid_id", "last", horizon)
    ahead = ahead.select("grid_id", F.date_add("last", "horizon_days").alias("date"), F.lit(None).cast("double").alias("value"), "horizon_days", F.lit(True).alias("is_future"))
    return known.select("grid_id", "date", "value", horizon, F.lit(False).alias("is_future")).union(ahead)


def with_history(days: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add the means of :data:`MEANS` as known ``horizon_days`` before each day, and
    ``naive``, the value of exactly that day. All are null if nothing was known by then."""
    by_day = Window.partitionBy("grid_id", "horizon_days").orderBy(F.unix_date("date"))
    upto = by_day.rangeBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"total": F.coalesce(F.sum("value").over(upto), F.lit(0.0)), "n": F.count("value").over(upto)})
    at_horizon = lambda column: F.coalesce(*[F.when(F.col("horizon_days") == h, column(h)) for h in horizons])

    def mean(since: int, until: int):
        def of(h: int):
            before = lambda c, d: F.coalesce(F.last(c).over(by_day.rangeBetween(Window.unboundedPreceding, -h - d)), F.lit(0))
            return F.try_divide(before("total", since) - before("total", until), before("n", since) - before("n", until))
        return of

    ever = mean(0, 1 << 20)
    means = {name: at_horizon(mean(*span)) for name, span in MEANS.items()}
    out = days.withColumns({**means, "ever": at_horizon(ever), "naive": at_horizon(lambda h: F.max("value").over(by_day.rangeBetween(-h, -h)))})
    # A gap in the readings is bridged by the next longer mean.
    return out.withColumns({
        "year_ago": F.coalesce("year_ago", "year", "ever"), "week": F.coalesce("week", "month", "half_year", "year", "ever"),
        "month": F.coalesce("month", "half_year", "year", "ever"), "half_year": F.coalesce("half_year", "year", "ever"),
        "year": F.coalesce("year", "ever")}).drop("total", "n", "ever")


def fit(history: DataFrame, until: date, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """The model as a table (horizon_days, feature, weight), learned from days before ``until``.

    One pass over the days per horizon gives the exact least-squares solution. Weights
    are rounded, so that reruns agree however the cluster adds up. Without
    any day to learn from, the mean of the last four weeks is the forecast.
    """
    features = list(MEANS)
    known = history.where(F.col("value").isNotNull() & F.col("month").isNotNull() & ~F.col("is_future") & (F.col("date") < F.lit(until)))
    rows = []
    for h in horizons:
        learned = VectorAssembler(inputCols=features, outputCol="features").transform(known.where(F.col("horizon_days") == h))
        weights = [float(f == "month") for f in features]
        if not learned.isEmpty():
            model = LinearRegression(labelCol="value", fitIntercept=False, solver="normal", regParam=1e-6).fit(learned.select("features", "value"))
            weights = [round(float(w), 5) for w in model.coefficients]
        rows += [(h, f, w) for f, w in zip(features, weights)]
    return history.sparkSession.createDataFrame(rows, "horizon_days int, feature string, weight double")


def forecast(history: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_mw``: null if nothing was known in time, never negative."""
    weights = {(r["horizon_days"], r["feature"]): r["weight"] for r in model.collect()}  # a few numbers per horizon
    total = F.coalesce(*[F.when(F.col("horizon_days") == h, sum((F.col(f) * weights[h, f] for f in MEANS), F.lit(0.0)))
                         for h in sorted({h for h, _ in weights})])
    return history.withColumn("forecast_mw", F.when(F.col("month").isNotNull(), F.greatest(F.lit(0.0), total)))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per horizon, beside that of repeating the value of
    ``horizon_days`` before, on days for which both exist."""
    known = forecasts.where("value is not null and naive is not null")
    return known.groupBy("horizon_days").agg(
        F.count("*").alias("n_days"), F.avg(F.abs(F.col("forecast_mw") - F.col("value"))).alias("mean_abs_error_mw"),
        F.avg(F.abs(F.col("naive") - F.col("value"))).alias("naive_error_mw"))
