"""How far new readings have moved away from those that a model was trained on.

Every measure is summed up by one quantile sketch per calendar month. Sketches merge, so
months seen before need not be read again, and the distance between two groups
follows from their sketches alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import finite

MEASURES = ["generation_mw", "load_mw", "generation_gap", "voltage_variance", "temperature", "oil_price",
            "days_since_maintenance", "consecutive_low_gen"]
#: Values kept per level of a sketch: shares are then off by about 0.002.
SKETCH_SIZE = 3000
#: Quantiles by which two groups are compared.
STEPS = 1000


def monthly_sketches(training_set: DataFrame) -> DataFrame:
    """(month, measure, sketch, n, n_null): one row per calendar month and measure."""
    values = training_set.select(F.trunc("date", "month").alias("month"), *[finite(F.col(m).cast("double")).alias(m) for m in MEASURES])
    wide = values.groupBy("month").agg(F.count("*").alias("n"), *[c for m in MEASURES for c in (
        F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(f"s_{m}"), F.count_if(F.isnull(m)).alias(f"n_{m}"))])
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("sketch"), F.col(f"n_{m}").alias("n_null")) for m in MEASURES]))
    return wide.select("month", "n", rows.alias("r")).select("month", "r.measure", "r.sketch", "n", "r.n_null")


def reading_drift(sketches: DataFrame, since: date, limit: float = 0.2) -> DataFrame:
    """(measure, month, distance, drifted, new_null_pct, training_null_pct) for each month from
    ``since`` on, compared with the same month of all years before.

    The distance (two-sample Kolmogorov-Smirnov) is the largest difference between the
    groups' shares of values at or below any number. Each group stands there as
    :data:`STEPS` evenly spread quantiles of its sketch.
    """
    new = sketches.where(F.col("month") >= F.lit(since)).withColumn("m", F.month("month"))
    old = sketches.where(F.col("month") < F.lit(since)).groupBy("measure", F.month("month").alias("m")).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("training"), F.sum("n").alias("old_n"), F.sum("n_null").alias("old_null"))
    both = new.join(old, ["measure", "m"], "left")

    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    key = ["measure", "month"]
    filled = both.where("n > n_null and old_n > old_null")  # empty sketches have no quantiles
    points = lambda sketch, side: filled.select(*key, F.explode(F.kll_sketch_get_quantile_double(sketch, middles)).alias("value"), F.lit(side).alias("side"))
    upto = Window.partitionBy(*key).orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    apart = points("sketch", 1).union(points("training", -1)).withColumn("apart", F.abs(F.sum("side").over(upto)) / STEPS)
    distances = apart.groupBy(*key).agg(F.max("apart").alias("distance"))
    return both.join(distances, key, "left").select(
        *key, "distance", (F.col("distance") > limit).alias("drifted"), (100 * F.col("n_null") / F.col("n")).alias("new_null_pct"),
        (100 * F.col("old_null") / F.col("old_n")).alias("training_null_pct"))
