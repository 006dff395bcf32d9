"""Mixing the documents of many sources to target weights by fair queueing.

Every source is a queue of its documents in shuffled order, repeated a few times
at most. All queues are served side by side, each at the speed of its target, so
that all reach their targets at time 1, when the budget is used up. A document's
virtual finish time is what its source has served by then, divided by the
source's target. Sorted by that time, the documents form the mix; it ends where
the budget does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import written

#: Parts into which a queue, and the time from 0 to 1, are divided for running
#: totals. No task then sorts more than a small share of a source.
PARTS = 4096


def source_targets(totals: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(source, source_size, target, budget) from (source, source_size).

    Sources take the weights in turn, by code point, null last. They share the sum
    of all sizes by weight; no target exceeds ``most`` times its source's
    size, and what is left over goes to the others by weight. The table has one row
    per source, and only such rows are ranked here.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[number % len(weights)].cast("double")
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # At level x a source has x times its weight, up to its limit at level full_at.
    # The final level is the one that the sources not yet full then share.
    shared = totals.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit")).withColumns({
        "full_at": F.col("limit") / F.col("weight"), "budget": F.sum("source_size").over(everything)})
    before = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = shared.withColumn("level", (F.col("budget") - before) / left)
    level = level.withColumn("final", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    target = F.least(F.col("limit").cast("double"), F.col("final") * F.col("weight"))
    return level.select("source", "source_size", F.coalesce(target, F.col("limit").cast("double")).alias("target"), "budget")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 11) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source): (doc_id, source, size,
    source_size, target, place, round, position, words).

    One row for each time that the mix takes a document; a document that it never
    takes has one row with 0 ``words``. ``position`` counts the words before it in
    the mix, ``round`` its earlier uses, ``size`` all its words. The document that is
    being served when its source reaches the target is cut there, so
    each source gives its target to the word. ``place`` tells rows apart that are
    equal in all columns. Null and blank texts have size 0, null ids and sources are
    values like any other, and the same rows always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    shuffled = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = docs.select("doc_id", "source", size.alias("size"), shuffled.alias("turn"))
    rows = written(rows.withColumn("part", F.pmod("turn", F.lit(PARTS))), "document-sizes")

    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, w: F.coalesce(F.sum(column).over(upto(w)), F.lit(0))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    parts = parts.withColumn("part_start", before("part_size", Window.partitionBy("source").orderBy("part")))
    parts = parts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "part_size")
    parts = parts.withColumnsRenamed({"source": "s", "part": "p"})
    queue = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size")
    queued = rows.withColumns({"start": before("size", queue), "place": F.row_number().over(queue)})
    queued = queued.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))

    start = F.col("part_start") + F.col("start") + F.col("round") * F.col("source_size")
    words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
    served = queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn("words", words).where("words > 0 or round = 0")
    # Rows that take nothing change no total; they are dealt over all spans.
    finish = F.when(F.col("words") > 0, F.least(F.lit(1.0), (start + F.col("words")) / F.col("target"))).otherwise(F.col("part") / PARTS)
    served = served.withColumn("finish", finish).withColumn("span", F.floor(F.col("finish") * PARTS))
    spans = served.groupBy(F.col("span").alias("at")).agg(F.sum("words").alias("n"))
    spans = spans.select("at", before("n", Window.orderBy("at")).alias("span_start"))  # at most PARTS + 1 rows
    in_time = Window.partitionBy("span").orderBy("finish", "source", "part", "place", "round")
    mixed = served.join(spans, F.col("span") == F.col("at")).withColumn("position", F.col("span_start") + before("words", in_time))
    kept = F.greatest(F.lit(0), F.least("words", F.col("budget") - F.col("position")))
    return mixed.withColumn("words", kept).where("words > 0 or round = 0").select(
        "doc_id", "source", "size", "source_size", "target", F.struct("part", "place").alias("place"), "round", "position", "words")


def taken(mixed: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    return mixed.groupBy("source", "place", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))


def texts_in_order(mixed: DataFrame, docs: DataFrame) -> DataFrame:
    """(position, doc_id, text) of the mix, range-sorted by position. Texts are looked
    up by doc_id, which must be unique here. A document that the mix cuts
    keeps its first words, joined by one space."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    first = F.array_join(F.slice(F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"), 1, F.col("words").cast("int")), " ")
    rows = mixed.where("words > 0").join(texts, F.col("doc_id").eqNullSafe(F.col("id")))
    return rows.select("position", "doc_id", F.when(F.col("words") < F.col("size"), first).otherwise(F.col("text")).alias("text")).orderBy("position")
