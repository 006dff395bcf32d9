"""Monthly generation per grid: trend, season and rest, and lasting shifts of its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import finite


def seasonal_trend(readings: DataFrame, least_days: int = 15) -> DataFrame:
    """(grid_id, month, generation_mw, trend_mw, season_mw, rest_mw), which add up.

    The slope is the median change between the same months of different years, and each
    month's level a median over the years, so that single bad months bend neither.
    A grid has one row per calendar month here, so its lists stay short.
    """
    month = F.trunc("date", "month")
    value = finite("generation_mw")
    monthly = readings.groupBy("grid_id", month.alias("month")).agg(F.avg(value).alias("generation_mw"), F.count(value).alias("n"))
    number = 12 * F.year("month") + F.month("month")
    monthly = monthly.where(F.col("n") >= least_days).drop("n").withColumn("t", number - F.min(number).over(Window.partitionBy("grid_id")))
    same_month = monthly.groupBy("grid_id", F.month("month")).agg(F.collect_list(F.struct("t", "generation_mw")).alias("years"))
    changes = F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["t"] > a["t"]), lambda b: (b["generation_mw"] - a["generation_mw"]) / (b["t"] - a["t"])))
    slopes = same_month.select("grid_id", F.explode(F.flatten(changes)).alias("change")).groupBy("grid_id").agg(F.median("change").alias("slope"))
    sloped = monthly.join(slopes, "grid_id")
    levels = sloped.groupBy("grid_id", F.month("month").alias("m")).agg(F.median(F.col("generation_mw") - F.col("slope") * F.col("t")).alias("level"))
    levels = levels.withColumn("base", F.avg("level").over(Window.partitionBy("grid_id")))
    trend, season = F.col("base") + F.col("slope") * F.col("t"), F.col("level") - F.col("base")
    return sloped.withColumn("m", F.month("month")).join(levels, ["grid_id", "m"]).select(
        "grid_id", "month", "generation_mw", trend.alias("trend_mw"), season.alias("season_mw"),
        (F.col("generation_mw") - trend - season).alias("rest_mw"))


def cheapest_cut(x: np.ndarray, penalty: float) -> list[int]:
    """Starts of the spans into which ``x`` is cut at least cost: the squared distances
    from each span's mean plus ``penalty`` per span; of equal costs the fewest spans."""
    n = len(x)
    x = x - x.mean()
    total, square = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)[None]
    length = np.maximum(end - start, 1)
    spans = np.where(end > start, np.maximum(square[end] - square[start] - (total[end] - total[start]) ** 2 / length, 0), np.inf)
    cost, cuts = spans[0], []  # of the first rows, by their number less one, in one span
    best, chosen = cost[-1] + penalty, 0
    equal = 1e-9 * (square[-1] + penalty)
    for k in range(2, n + 1):
        if k * penalty >= best - equal or best <= equal:
            break
        longer = np.concatenate([[np.inf], cost[:-1]])[:, None] + spans
        cuts.append(longer.argmin(0))
        cost = longer.min(0)
        if cost[-1] + k * penalty < best - equal:
            best, chosen = cost[-1] + k * penalty, k - 1
    starts, last = [], n - 1
    for cut in reversed(cuts[:chosen]):
        starts.append(int(cut[last]))
        last = starts[-1] - 1
    return [0, *reversed(starts)]


def level_shifts(seasonal: DataFrame) -> DataFrame:
    """Spans of months between which a grid's generation, less its season, keeps one
    level: (grid_id, start_month, end_month, n_months, mean_mw, change_mw).

    The penalty per span follows the noise from month to month. The groups hold one
    row per calendar month.
    """

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        x = rows["adjusted"].to_numpy()
        noise = (np.diff(x) ** 2).mean() / 2 if len(x) > 1 else 0.0
        starts = cheapest_cut(x, 3 * np.log(len(x)) * noise)
        ends = [*starts[1:], len(x)]
        means = [x[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "grid_id": rows["grid_id"].iloc[0], "start_month": rows["month"].iloc[starts].to_numpy(),
            "end_month": rows["month"].iloc[[b - 1 for b in ends]].to_numpy(), "n_months": np.diff([*starts, len(x)]),
            "mean_mw": means, "change_mw": pd.array([None, *np.diff(means)], "Float64")})

    rows = seasonal.select("grid_id", "month", (F.col("generation_mw") - F.col("season_mw")).alias("adjusted"))
    return rows.groupBy("grid_id").applyInPandas(
        spans, "grid_id bigint, start_month date, end_month date, n_months int, mean_mw double, change_mw double")
