"""Connected components of a link table by alternating star contraction.

Each round hangs every node's larger neighbours below its smallest neighbour
(large star) and then its smaller neighbours below the smallest of them
(small star). Links only ever move towards the smallest node of their
component, so the table does not grow, and after a few rounds every node
links straight to that smallest node. No component is ever gathered in one
place: the rounds are aggregations with partial results and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import written


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), ``component``
    being the smallest node reachable. Links with a null end and links of a
    node to itself connect nothing and are left out."""

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a > b from here on
    e = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e = written(e, purpose)
    now = state(e)
    while now[0]:
        both = e.union(e.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        e = written(small.select("e.a", "e.b").where("a <> b").distinct(), purpose)
        before, now = now, state(e)
        if now == before:
            break
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
