"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length one, so a cosine of ``least`` is a distance of
sqrt(2 - 2 * least). Each half of a vector has a small book of centroids, and a pair of
them, one per half, names an inverted list: the number of lists is the square of what
has to be kept. A vector belongs to the list of its nearest centroids and keeps a code of
its residual: for each of a few subspaces the number of the nearest codeword.

A query visits a fixed number of lists, the nearest first, so its work does not grow with
the table. There a table of its distances to all codewords gives the distance to
each coded vector by table lookup; what the code's own error leaves possible is
compared exactly in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.storage import written

#: Vectors that a list holds on average.
LIST = 256
#: Vectors of a list, and queries, that one task compares at once.
BLOCK = 2048


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres, but for the rows' own length."""
    return (centre ** 2).sum(1) - 2 * x @ centre.T


@dataclass(frozen=True)
class Quantiser:
    """halves: centroids of the first and the second half of a vector; codewords:
    subspace x code x dimension."""

    halves: tuple[np.ndarray, np.ndarray]
    codewords: np.ndarray

    def lists(self, x: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` nearest lists of every row, its own first."""
        kept = []
        for part, centre in zip(np.array_split(x, 2, axis=1), self.halves):
            far = _squares(part, centre)
            order = np.argsort(far, axis=1, kind="stable")[:, :probes]
            kept.append((np.take_along_axis(far, order, 1), order))
        (far, first), (more, second) = kept
        # A list among the nearest has both halves among their nearest.
        total = (far[:, :, None] + more[:, None, :]).reshape(len(x), -1)
        number = (first[:, :, None] * len(self.halves[1]) + second[:, None, :]).reshape(len(x), -1)
        return np.take_along_axis(number, np.argsort(total, axis=1, kind="stable")[:, :probes], 1)

    def centre(self, number: np.ndarray) -> np.ndarray:
        first, second = np.divmod(number, len(self.halves[1]))
        return np.concatenate([self.halves[0][first], self.halves[1][second]], axis=-1)

    def encode(self, residual: np.ndarray) -> np.ndarray:
        parts = np.split(residual, len(self.codewords), axis=1)
        return np.stack([_squares(p, c).argmin(1) for p, c in zip(parts, self.codewords)], axis=1).astype(np.uint8)

    def error(self, residual: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """How far each coded residual lies from the real one."""
        return np.linalg.norm(residual - np.concatenate([c[codes[:, n]] for n, c in enumerate(self.codewords)], axis=1), axis=1)

    def possible(self, queries: np.ndarray, codes: np.ndarray, error: np.ndarray, number: int, distance: float) -> np.ndarray:
        """Query x member of list ``number``: whether the coded distance, less the code's
        own error, allows a distance of at most ``distance``."""
        total = np.zeros((len(queries), len(codes)))
        for n, (part, words) in enumerate(zip(np.split(queries - self.centre(np.array(number)), len(self.codewords), axis=1), self.codewords)):
            total += ((part ** 2).sum(1)[:, None] + _squares(part, words))[:, codes[:, n]]
        return total <= (distance + error + 1e-6) ** 2


def _means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means with empty groups left at their last place."""
    centre = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = _squares(x, centre).argmin(1)
        size = np.bincount(own, minlength=len(centre))
        total = np.zeros_like(centre)
        np.add.at(total, own, x)
        centre = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centre)
    return centre


def fit(x: np.ndarray, lists: int, codes: int = 64, seed: int = 5) -> Quantiser:
    """About ``lists`` inverted lists and at most 256 ``codes`` per subspace."""
    rng = np.random.default_rng(seed)
    first, second = (_means(half, max(1, round(lists ** 0.5)), rng) for half in np.array_split(x, 2, axis=1))
    coarse = Quantiser((first, second), np.empty(0))
    residual = x - coarse.centre(coarse.lists(x, 1)[:, 0])
    subspaces = next(m for m in (8, 4, 2, 1) if x.shape[1] % m == 0)
    return Quantiser((first, second), np.stack([
        np.pad(c := _means(p, codes, rng), ((0, codes - len(c)), (0, 0)), mode="edge") for p in np.split(residual, subspaces, axis=1)]))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small components would not be numbers
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicates(table: DataFrame, least: float = 0.9, sample: int = 20_000, probes: int = 12) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table``
    (vec_id, embedding).

    Two vectors of equal length are linked if their cosine is ``least`` or more. Vectors
    that are null, empty or zero or hold a null or non-finite component link with
    nothing. Rows with a null id are left out of the links but returned. ``component_id``
    is the smallest id reachable by links.

    The quantisers, one for each length of vector, are fitted on about ``sample``
    different vectors drawn by hash. A link is found if either of its vectors
    has the other's list among its ``probes`` nearest ones, and then counts for both.
    """
    spark = table.sparkSession
    kind = table.schema["embedding"].dataType.elementType.simpleString()
    kind, real = ("float", np.float32) if kind == "float" else ("double", np.float64)
    sound = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                   "and exists(embedding, x -> x <> 0)")
    rows = table.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    ready = rows.where(F.col("vec_id").isNotNull() & sound)
    # Equal vectors are compared once and counted by their number.
    distinct = written(ready.groupBy("embedding").agg(F.min("vec_id").alias("v"), F.count("*").alias("n")), "distinct-vectors")
    sizes = {r["size"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("size")).count().collect()}  # one row per length
    if not sizes:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = F.create_map(*[F.lit(x) for size, n in sizes.items() for x in (size, min(1.0, sample / n))])[F.size("embedding")]
    drawn = distinct.where((F.pmod(F.xxhash64("v", F.lit(3)), F.lit(1 << 30)) < (1 << 30) * share) | (share == 1)).select("v", "embedding").toPandas()
    by_size = drawn.sort_values("v").groupby(drawn["embedding"].map(len))["embedding"]
    models = spark.sparkContext.broadcast({size: fit(_unit(np.stack(x.to_list())), n / LIST) for size, x in by_size for n in (sizes[size],)})
    distance = float(np.sqrt(2 - 2 * least))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            length = np.diff(vectors.offsets.to_numpy())
            values, start = vectors.flatten().to_numpy(), np.cumsum(length) - length
            for size in np.unique(length):
                model, at = models.value[size], np.flatnonzero(length == size)
                x = values[start[at][:, None] + np.arange(size)]
                unit = _unit(x)
                lists = model.lists(unit, probes)
                residual = unit - model.centre(lists[:, 0])
                codes = model.encode(residual)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)), batch.column(2).take(pa.array(at)), pa.array(np.full(len(at), size, np.int32)),
                    pa.array([r.tobytes() for r in x]), pa.array(lists.tolist(), pa.list_(pa.int64())), pa.array([c.tobytes() for c in codes]),
                    pa.array(model.error(residual, codes))], ["v", "n", "size", "x", "lists", "code", "error"])

    placed = distinct.select("v", "embedding", "n").mapInArrow(
        listed, "v bigint, n bigint, size int, x binary, lists array<bigint>, code binary, error double")
    placed = written(placed.withColumn("own", F.col("lists")[0]), "vector-lists")
    # Long lists and many queries are dealt out in blocks, each pair of blocks once.
    asked = placed.select("size", F.explode("lists").alias("list")).groupBy("size", "list").agg(F.count("*").alias("q"))
    held = placed.groupBy("size", F.col("own").alias("list")).agg(F.count("*").alias("m"))
    parts = lambda c: F.ceil(F.col(c) / BLOCK).cast("int")
    blocks = written(held.join(asked, ["size", "list"]).select("size", "list", parts("m").alias("mb"), parts("q").alias("qb")), "list-blocks")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n, seed: F.pmod(F.xxhash64("v", F.lit(seed)), F.col(n)).cast("int")
    none = F.lit(None)
    members = placed.withColumn("list", F.col("own")).join(blocks, ["size", "list"]).select(
        "size", "list", dealt("mb", 1).alias("m"), spread("qb").alias("q"), "v", "x", "n", "own", "lists", "code", "error")
    queries = placed.select("size", "v", "x", "n", "own", F.explode("lists").alias("list")).join(blocks, ["size", "list"]).select(
        "size", "list", spread("mb").alias("m"), dealt("qb", 2).alias("q"), "v", "x", "n", "own",
        none.cast("array<bigint>").alias("lists"), none.cast("binary").alias("code"), none.cast("double").alias("error"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """For every linked vector its links here and the smallest id that links
        within this block lead to."""
        asks = block["code"].isna()
        q, m = block[asks], block[~asks]
        empty = pd.DataFrame({"v": [], "links": [], "to": []}).astype("int64")
        if q.empty or m.empty:
            return empty
        size = int(block["size"].iloc[0])
        matrix = lambda column, of: np.frombuffer(b"".join(column), of).reshape(len(column), -1)
        a, b = _unit(matrix(q["x"], real)), _unit(matrix(m["x"], real))
        i, j = np.nonzero(models.value[size].possible(a, matrix(m["code"], np.uint8), m["error"].to_numpy(), int(block["list"].iloc[0]), distance))
        close = np.zeros(len(i), bool)
        for at in range(0, len(i), 1 << 16):
            s = slice(at, at + (1 << 16))
            close[s] = np.einsum("ij,ij->i", a[i[s]], b[j[s]]) >= least
        qv, mv = q["v"].to_numpy(), m["v"].to_numpy()
        close &= qv[i] != mv[j]
        i, j = i[close], j[close]
        if not len(i):
            return empty
        # A member that visits the query's own list finds the link there for itself.
        visits = np.stack(m["lists"].to_list())
        own, missed = q["own"].to_numpy(), np.zeros(len(i), bool)
        for at in range(0, len(i), 1 << 16):
            s = slice(at, at + (1 << 16))
            missed[s] = (visits[j[s]] != own[i[s]][:, None]).all(1)
        links_q = np.bincount(i, m["n"].to_numpy()[j], len(q)).astype(np.int64)
        links_m = np.bincount(j[missed], q["n"].to_numpy()[i[missed]], len(m)).astype(np.int64)
        to_q, to_m = qv.copy(), mv.copy()
        while True:  # labels shrink along the links until they rest
            before = to_q.sum(dtype=object) + to_m.sum(dtype=object)
            np.minimum.at(to_q, i, to_m[j])
            np.minimum.at(to_m, j, to_q[i])
            if before == to_q.sum(dtype=object) + to_m.sum(dtype=object):
                break
        i, j = np.unique(i), np.unique(j)
        return pd.DataFrame({"v": np.concatenate([qv[i], mv[j]]), "links": np.concatenate([links_q[i], links_m[j]]), "to": np.concatenate([to_q[i], to_m[j]])})

    found = written(members.union(queries).groupBy("size", "list", "m", "q").applyInPandas(compare, "v bigint, links bigint, to bigint"), "vector-links")
    counts = found.groupBy("v").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("v").alias("a"), F.col("to").alias("b")), "vector-components")
    answer = distinct.join(counts, "v", "left").join(groups.withColumnRenamed("node", "v"), "v", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "v").alias("component"))
    usable = F.when(F.col("vec_id").isNotNull() & sound, F.col("embedding"))
    joined = rows.select("vec_id", usable.alias("embedding")).join(answer, "embedding", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))
