"""Exact ranked search: the documents that score highest for each query text.

A document is a sparse vector with one whole number for each term, a query one with
the weights of its terms, and the score is their inner product. Every task
puts its documents into ball trees. No document of a ball can score more than the
query's product with the ball's centre plus the query's length times the ball's radius.
Queries have few terms, so the radius is also kept term by term: centre and
radius then add up to each term's largest value in the ball, and the lesser bound counts.
Subtrees are searched best first, and those that cannot reach a query's worst kept
score are never opened. Bounds are rounded up; the scores themselves are
counted in whole numbers at the leaves, so nothing is lost.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import written

#: Queries, and different terms of theirs, that one pass over the documents serves: what is
#: sent to all tasks stays below some 20 MB. A query with more terms has its own pass.
QUERIES, TERMS = 512, 1 << 14
#: Documents of a tree, and of a leaf.
TREE, LEAF = 2048, 32
#: Letters and digits of ASCII and all other characters; A-Z become small, the rest parts terms.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


@dataclass
class Rows:
    """Sparse vectors one after another: ``start`` of each row in ``term`` and ``value``. No row is empty."""

    start: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        size = np.diff(self.start, append=len(self.term))[rows]
        start = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.start[rows] - start, size)
        return Rows(start, self.term[at], self.value[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.value * vector[self.term], self.start)


@dataclass
class Node:
    """``number`` is its row in the tables of centres and radii."""

    number: int
    rows: np.ndarray
    vectors: Rows | None = None
    children: tuple[Node, ...] = ()


class BallTree:
    def __init__(self, vectors: Rows, terms: int, leaf: int = LEAF) -> None:
        self.centres: list[np.ndarray] = []
        self.tops: list[np.ndarray] = []
        self.radii: list[float] = []
        self.terms, self.leaf = terms, leaf
        self.root = self._grown(vectors, np.arange(len(vectors.start)))
        self.centre, self.top, self.radius = np.array(self.centres), np.array(self.tops), np.array(self.radii)

    def _grown(self, vectors: Rows, rows: np.ndarray) -> Node:
        value = vectors.value.astype(np.float64)
        real = Rows(vectors.start, vectors.term, value)
        square = np.add.reduceat(value * value, real.start)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared, and never too small by rounding."""
            own = point @ point
            return np.maximum(square + own - 2 * real.times(point), 0) + 1e-10 * (square + own)

        def dense(row: int) -> np.ndarray:
            one = real.take(np.array([row]))
            return np.bincount(one.term, one.value, self.terms)

        centre = np.bincount(real.term, value, self.terms) / len(rows)
        away = distances(centre)
        node = Node(len(self.radii), rows)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(away.max())))
        top = np.zeros(self.terms)
        np.maximum.at(top, real.term, value)
        self.tops.append(top)
        if len(rows) <= self.leaf:
            node.vectors = vectors
            return node
        # Two far points share out the rows, each its nearer ones, and an eighth at least.
        one = distances(dense(int(away.argmax())))
        lead = one - distances(dense(int(one.argmax())))
        nearer = np.argsort(lead, kind="stable")
        cut = int(np.clip((lead < 0).sum(), len(rows) // 8 + 1, len(rows) - len(rows) // 8 - 1))
        node.children = tuple(self._grown(vectors.take(part), rows[part]) for part in np.split(nearer, [cut]))
        return node


class Best:
    """The ``k`` rows with the highest scores so far, equal scores by smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, best: list[Best]) -> int:
    """Add the tree's rows to the ``best`` of each query; returns the leaves opened."""
    length = np.sqrt((queries * queries).sum(1))
    balls = queries @ tree.centre.T + length[:, None] * tree.radius
    bounds = (np.minimum(balls, queries @ tree.top.T) * (1 + 1e-9)).tolist()
    opened = 0
    for query, bound, found in zip(queries, bounds, best):
        weights = query.astype(np.int64)
        ahead = [(-bound[0], 0, tree.root)]
        while ahead and -ahead[0][0] >= found.least:
            node = heapq.heappop(ahead)[2]
            if node.vectors is not None:
                opened += 1
                found.add(node.vectors.times(weights), ids[node.rows])
            for child in node.children:
                if bound[child.number] >= found.least:
                    heapq.heappush(ahead, (-bound[child.number], child.number, child))
    return opened


def _query_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The queries (item_id, Counter of terms) in blocks of bounded size."""
    block, terms = [], set()
    for r in items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary")).toLocalIterator():
        count = Counter(terms_of(bytes(r[1] or b"")))
        if block and (len(block) == QUERIES or len(terms | count.keys()) > TERMS):
            yield block
            block, terms = [], set()
        block.append((r[0], count))
        terms |= count.keys()
    if block:
        yield block


def _best_of_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*(c for _, c in items))))}
    size = len(vocabulary)
    known = spark.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            length, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py() or b"")
                count = Counter(words)
                found = count.keys() & number.keys()
                length.append(len(words))
                terms.append([number[t] for t in found])
                times.append([count[t] for t in found])
            columns = [batch.column(0), pa.array(length, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    vectors = written(texts.mapInArrow(counted, "doc_id bigint, length bigint, terms array<int>, times array<bigint>"), "term-counts")
    total = vectors.agg(F.count_if(F.col("length") > 0).alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    held = np.zeros(size, np.int64)  # one row per term of the queries
    for r in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        held[r[0]] = r[1]
    weight = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(h) + 1))) for h in held]
    queries = np.zeros((len(items), size))
    for n, (_, count) in enumerate(items):
        for t, times in count.items():
            queries[n, vocabulary[t]] = weight[vocabulary[t]] * times
    asked = spark.sparkContext.broadcast((np.array([i for i, _ in items], object), queries))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = asked.value
        best = [Best(k) for _ in names]
        held: list[pa.RecordBatch] = []

        def settle() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            terms, times = rows["terms"].combine_chunks(), rows["times"].combine_chunks()
            sizes = np.diff(terms.offsets.to_numpy())
            length = np.repeat(rows["length"].to_numpy(), sizes)
            tf = times.flatten().to_numpy()
            # More terms than usual in a document count for less each.
            m = 100 - 75 + 75 * length * total["docs"] // total["terms"]
            vector = Rows(np.cumsum(sizes) - sizes, terms.flatten().to_numpy(), 1_000_000_000 * tf // (1000 * tf + 8 * m))
            search(BallTree(vector, size), rows["doc_id"].to_numpy(), queries, best)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TREE:
                settle()
        if held:
            settle()
        sizes = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)), pa.array(np.repeat(names, sizes), pa.int64()),
            pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], ["item", "item_id", "doc_id", "score"])

    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(
        searched, "item int, item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring rows of ``docs``
    (doc_id, text) for every row of ``items`` (item_id, text), equal scores by smaller
    doc_id. A query finds fewer rows if fewer score above 0, and none if its text is
    null or has no terms.

    Terms are weighted by their rarity, and by how often a document holds them for its
    length. Repeated rows are documents of their own; rows without a
    doc_id count for the weights but are not found. Queries are served in blocks of
    bounded size, each with its own pass over the documents.
    """
    found = [_best_of_block(docs, block, k) for block in _query_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found)
