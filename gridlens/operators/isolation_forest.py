"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting:

* every tree draws ``psi = min(max_samples, n)`` rows: the rows with the
  smallest seeded hash for that tree. A cheap pre-filter on the same hash
  (an array expression evaluated JVM-side) keeps only a few times ``psi``
  candidates per tree, so the table is read once and never copied per tree;
* one small group per tree (at most a few times ``psi`` rows) grows that
  tree in a Python worker with ``applyInPandas``: random feature, uniform
  split point, down to depth ``ceil(log2(psi))``;
* the forest is a table of nodes (trees x at most ``2 psi - 1`` rows), small
  by construction whatever the data size.

Scoring broadcasts the node table and walks all trees for a whole Arrow
batch at once with NumPy (``mapInPandas``), with no shuffle. The path length
of a row in a tree is its leaf depth plus ``c(leaf size)``; its score is
``-2 ** (-mean path / c(psi))`` and ``anomaly_score`` subtracts the
``contamination`` quantile of the training scores, so that negative means
anomalous. The quantile is approximate (``percentile_approx``), with bounded
memory per task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329

GRID_ANOMALY_FEATURES = ["generation_mw", "generation_gap", "voltage_variance", "temperature"]

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search
    tree of n points; c(1) = 0, c(2) = 1."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


@dataclass
class IsolationForest:
    """A fitted forest: node table, feature names, sample size and offset."""

    nodes: DataFrame
    features: list[str]
    psi: int
    offset: float
    n_trees: int

    def save(self, path: str) -> None:
        self.nodes.coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        params = {"features": self.features, "psi": self.psi, "offset": self.offset, "n_trees": self.n_trees}
        spark = self.nodes.sparkSession
        spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/params")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForest":
        params = json.loads(spark.read.parquet(f"{path}/params").first()["params"])
        nodes = spark.read.parquet(f"{path}/nodes")
        return IsolationForest(nodes, params["features"], int(params["psi"]), float(params["offset"]),
                               int(params["n_trees"]))


def _grow_tree(features: Sequence[str], max_depth: int, seed: int):
    """Returns the function that grows one tree from its sample (a pandas
    DataFrame holding the tree id and the feature columns)."""
    feats = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[feats].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        rows: list[tuple] = []
        # Iterative growth; each stack entry: (node id, row indices, depth).
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            if depth >= max_depth or len(idx) <= 1:
                rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            f = int(usable[rng.integers(usable.size)])
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] <= thr
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, f, thr, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def _complete(features: Sequence[str]):
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def sample_per_tree(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str], n: int,
                    n_trees: int, psi: int, seed: int) -> DataFrame:
    """For each tree, the ``psi`` rows with the smallest seeded hash.

    Candidates are pre-selected with probability about ``3 psi / n`` per tree
    by an array filter over tree ids, so only those (row, tree) pairs are
    materialised; the exact ``psi`` smallest are then kept per tree.
    """
    keep = min(1.0, (3.0 * psi + 64.0) / max(n, 1))
    ids = ", ".join(f"`{c}`" for c in id_cols)
    trees = F.expr(f"filter(sequence(0, {n_trees - 1}), t -> "
                   f"shiftrightunsigned(xxhash64({seed}, t, {ids}), 11) < {keep * 2.0 ** 53!r}D)")
    cand = rows.select(*features, *id_cols, F.explode(trees).alias("tree"))
    cand = cand.withColumn("_h", F.expr(f"xxhash64({seed + 1}, tree, {ids})"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy("_h", *id_cols))
    return cand.withColumn("_r", rank).filter(F.col("_r") <= psi).drop("_r", "_h")


def fit_isolation_forest(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str] = GRID_ANOMALY_FEATURES,
                         n_trees: int = 100, max_samples: int = 256, contamination: float = 0.1,
                         seed: int = 42) -> tuple[IsolationForest, DataFrame]:
    """Fit on the complete rows; return the forest and the training rows with
    their ``anomaly_score``."""
    train = rows.filter(_complete(features)).select(*id_cols, *features)
    n = train.count()
    if n == 0:
        raise ValueError("no complete rows to fit an isolation forest on")
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    sample = sample_per_tree(train, id_cols, features, n, n_trees, psi, seed)
    nodes = (sample.select("tree", *features)
             .groupBy("tree").applyInPandas(_grow_tree(features, max_depth, seed), NODE_SCHEMA))
    nodes = nodes.checkpoint(eager=True)
    forest = IsolationForest(nodes, list(features), psi, 0.0, n_trees)
    raw = score_rows(forest, train, id_cols, shifted=False)
    offset = raw.agg(F.percentile_approx("_raw_score", contamination, 100000)).first()[0]
    forest.offset = float(offset)
    scored = raw.withColumn("anomaly_score", F.col("_raw_score") - F.lit(forest.offset)).drop("_raw_score")
    return forest, scored


def _forest_arrays(forest: IsolationForest) -> dict:
    pdf = forest.nodes.toPandas().sort_values(["tree", "node"])
    out = {}
    for tree, g in pdf.groupby("tree"):
        size = g["size"].to_numpy(dtype="float64")
        out[int(tree)] = (
            g["feature"].to_numpy(dtype="int64"), g["threshold"].to_numpy(dtype="float64"),
            g["left"].to_numpy(dtype="int64"), g["right"].to_numpy(dtype="int64"),
            g["depth"].to_numpy(dtype="float64") + average_path_length(size),
        )
    return out


def score_rows(forest: IsolationForest, df: DataFrame, keep_cols: Sequence[str], shifted: bool = True) -> DataFrame:
    """Add ``anomaly_score`` (or the unshifted ``_raw_score``) to rows.

    The node table is collected once (it is bounded by trees x (2 psi - 1))
    and shipped to executors as a broadcast variable.
    """
    spark = df.sparkSession
    arrays = spark.sparkContext.broadcast(_forest_arrays(forest))
    feats = list(forest.features)
    c_psi = float(average_path_length(np.array([forest.psi]))[0]) or 1.0
    offset = forest.offset if shifted else 0.0
    out_col = "anomaly_score" if shifted else "_raw_score"
    cols = list(dict.fromkeys([*keep_cols, *feats]))
    base = df.select(*cols)
    schema = T.StructType([*[base.schema[c] for c in cols], T.StructField(out_col, T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = arrays.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype="float64", na_value=np.nan)
            ok = ~np.isnan(x).any(axis=1)
            xs = x[ok]
            total = np.zeros(len(xs))
            for feature, thr, left, right, leaf_len in trees.values():
                node = np.zeros(len(xs), dtype="int64")
                while True:
                    f = feature[node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    fi = np.where(inner, f, 0)
                    val = xs[np.arange(len(xs)), fi]
                    nxt = np.where(val <= thr[node], left[node], right[node])
                    node = np.where(inner, nxt, node)
                total += leaf_len[node]
            mean = total / max(len(trees), 1)
            s = np.full(len(x), np.nan)
            s[ok] = -np.power(2.0, -mean / c_psi) - offset
            res = pdf[cols].copy()
            res[out_col] = s
            yield res

    scored = base.mapInPandas(score, schema)
    return scored.withColumn(out_col, F.when(~F.isnan(out_col), F.col(out_col)))


def detect_anomalies(forest: IsolationForest, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Rows scored below zero, with their score and ``is_anomaly`` true.
    Rows missing a feature are scored null and never returned."""
    scored = score_rows(forest, df, keep_cols)
    return (scored.filter(F.col("anomaly_score") < 0)
            .withColumn("is_anomaly", F.lit(True)))


def anomaly_summary(forest: IsolationForest, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Count and share of anomalous rows among scored (complete) rows."""
    return summarize_scores(score_rows(forest, df, keep_cols))


def summarize_scores(scored: DataFrame) -> DataFrame:
    """Count and share of anomalies among rows with an ``anomaly_score``."""
    return scored.agg(
        F.count("anomaly_score").alias("scored_rows"),
        F.sum((F.col("anomaly_score") < 0).cast("long")).alias("anomalies"),
    ).withColumn("anomaly_share", F.try_divide(F.col("anomalies").cast("double"), F.col("scored_rows")))
