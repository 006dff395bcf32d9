"""Model evaluation on DataFrames: a reproducible stratified split and
classifier metrics (precision, recall, exact ROC AUC).

Neither step sends rows through the driver or through a single task: the
split ranks rows inside hash buckets, and the AUC accumulates counts inside
score buckets, carrying bucket totals across with a prefix sum over a table
whose size is the bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import round_half_even


def stratified_split(df: DataFrame, label: str, id_cols: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42, buckets: int = 65536) -> DataFrame:
    """Add ``split`` ('train' or 'test'), reproducibly and by class.

    The test set has ``ceil(test_fraction * n)`` rows. Per class the test
    count is ``floor(test_fraction * n_c)`` plus at most one, handed to the
    classes with the largest remainders, so every class is within one row of
    its exact share. Inside a class, rows are ordered by a seeded hash of
    their identifiers and the first ones go to test; the order does not
    depend on partitioning.

    No class is ever ranked as a whole: rows fall into ``buckets`` hash
    buckets (in hash order), and a prefix sum over the (class x bucket)
    count table, at most ``classes x buckets`` rows and broadcast, tells for
    each bucket whether it lies wholly inside the class's test quota, wholly
    outside it, or straddles it. Only the single straddling bucket of each
    class is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    # Bucket by the high bits of the hash, so bucket order is hash order.
    bucket = F.floor((h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64 / buckets)).cast("int")
    staged = df.withColumns({"_h": h, "_b": F.least(bucket, F.lit(buckets - 1))})
    counts = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # Targets per class by largest remainder, on a table of one row per class.
    per_class = counts.groupBy(label).agg(F.sum("_cnt").alias("_n"))
    exact = F.col("_n") * F.lit(test_fraction)
    per_class = per_class.withColumns({"_floor": F.floor(exact).cast("long"),
                                       "_frac": exact - F.floor(exact)})
    total = F.sum("_n").over(Window.partitionBy()) * F.lit(test_fraction)
    short = F.ceil(total - F.lit(1e-9)).cast("long") - F.sum("_floor").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("_frac").desc(), F.col(label)))
    targets = per_class.withColumn("_target", F.col("_floor") + F.when(rank <= short, 1).otherwise(0))
    # Rows of each class before each bucket.
    before = F.sum("_cnt").over(Window.partitionBy(label).orderBy("_b")
                                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_before", F.coalesce(before, F.lit(0)))
               .join(targets.select(label, "_target"), label)
               .withColumn("_whole", F.when(F.col("_before") + F.col("_cnt") <= F.col("_target"), "test")
                           .when(F.col("_before") >= F.col("_target"), "train")))
    tagged = staged.join(F.broadcast(offsets.select(label, "_b", "_before", "_target", "_whole")), [label, "_b"])
    settled = tagged.filter(F.col("_whole").isNotNull()).withColumn("split", F.col("_whole"))
    pos = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *id_cols))
    straddling = (tagged.filter(F.col("_whole").isNull())
                  .withColumn("split", F.when(F.col("_before") + pos <= F.col("_target"), "test")
                              .otherwise("train")))
    out = settled.unionByName(straddling)
    return out.drop("_h", "_b", "_before", "_target", "_whole")


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (an aggregate) to every row, as a
    broadcast equi-join on a constant key."""
    key = "_attach"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key))


def _auc(scored: DataFrame, score: str, label: str, buckets: int = 1024) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties
    counting one half; null when a class is absent. One row."""
    per_score = scored.groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg"))
    # Between quantile borders: no bucket is crowded, however the scores lie.
    borders = sorted(set(per_score.approxQuantile(score, [i / buckets for i in range(1, buckets)], 0.25 / buckets)))
    inf = float("inf")
    placed = Bucketizer(splits=[-inf, *borders, inf] if borders else [-inf, 0.0, inf], inputCol=score, outputCol="_k", handleInvalid="keep")
    per_score = placed.transform(per_score)
    per_bucket = per_score.groupBy("_k").agg(F.sum("_neg").alias("_bneg"))
    prior = F.sum("_bneg").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("_prior", F.coalesce(prior, F.lit(0)))
    within = F.sum("_neg").over(Window.partitionBy("_k").orderBy(score).rowsBetween(Window.unboundedPreceding, -1))
    cum = (per_score.join(F.broadcast(per_bucket.select("_k", "_prior")), "_k")
           .withColumn("_below", F.col("_prior") + F.coalesce(within, F.lit(0))))
    return cum.agg(
        F.try_divide(F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * F.lit(0.5))),
                     F.sum("_pos").cast("double") * F.sum("_neg").cast("double")).alias("auc"))


def classifier_metrics(scored: DataFrame, score: str = "probability", label: str = "outage_24h",
                       cut: float = 0.5, extra_rate_from: DataFrame | None = None) -> DataFrame:
    """Precision and recall of class 1 at ``score > cut``, ROC AUC and the
    mean label, rounded to 3 decimals, with the row count ``n_test``.

    ``extra_rate_from``, when given, is the table the outage rate is taken
    from instead of ``scored``.
    """
    pred = F.col(score) > F.lit(cut)
    y = F.col(label) == 1
    counts = scored.agg(
        F.sum((pred & y).cast("long")).alias("_tp"),
        F.sum(pred.cast("long")).alias("_pp"),
        F.sum(y.cast("long")).alias("_ap"),
        F.avg(F.col(label).cast("double")).alias("_rate"),
        F.count(F.lit(1)).alias("n_test"))
    if extra_rate_from is not None:
        rate = extra_rate_from.agg(F.avg(F.col(label).cast("double")).alias("_rate2"))
        counts = attach_single_row(counts, rate).withColumn("_rate", F.col("_rate2")).drop("_rate2")
    auc = _auc(scored, score, label)

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    return attach_single_row(counts, auc).select(
        round_half_even(ratio("_tp", "_pp"), 3).alias("precision"),
        round_half_even(ratio("_tp", "_ap"), 3).alias("recall"),
        round_half_even("auc", 3).alias("auc"),
        round_half_even("_rate", 3).alias("outage_rate"),
        "n_test")
