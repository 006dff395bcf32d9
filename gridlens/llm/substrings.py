"""Removing passages that occur more than once: count-min prefilter, then
exact grouping.

A window is ``window`` consecutive words. The first pass over the texts merges
count-min sketches, which never underestimate how often a window occurs. The
second pass looks every window up and sends on only those estimated to occur
twice or more. These are grouped exactly, in two steps that keep the data
small: neighbouring windows with one key travel together as a stretch, and
stretches that are equal as a whole need no closer look. Only where different
stretches share a key are their windows grouped one by one. Words covered by a
repeated window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import written, written_for_now
from gridlens.llm.windows import each_text, gram_hashes, repeated_windows, sketch_bits, window_keys

GRAM = 8
#: Windows in a stretch at most.
STRETCH = 64
def word_hashes(text: str) -> np.ndarray:
    words, digest = text.encode().split(), xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, words), np.uint64, len(words))


def covered(starts: np.ndarray, lengths: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` elements lie in one of the spans."""
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:total]) > 0


def _stretches(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """Stretches of windows that can be repeated.

    ``id`` and ``mark`` (a hash of the text) name the document, ``at`` and
    ``n`` the windows; ``whole`` identifies the stretch by all its windows.
    ``windows`` holds their hashes, 8 bytes each, and is null where the task
    has already sent on an equal stretch. ``inner`` tells that a window occurs
    twice within the stretch.
    """
    def grams(text: str) -> np.ndarray:
        tokens = word_hashes(text)
        return window_keys(tokens, window, GRAM)[1] if len(tokens) >= window else tokens[:0]

    sketch = docs.sparkSession.sparkContext.broadcast(repeated_windows(docs, each_text(grams), bits))
    schema = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("key", pa.int64()),
                        ("whole", pa.int64()), ("inner", pa.bool_()), ("windows", pa.binary())])

    def of_text(tokens: np.ndarray, sent: set[int]) -> Iterator[tuple]:
        keys = window_keys(tokens, window, GRAM)[0]
        edge = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        runs = np.flatnonzero(sketch.value.repeated(keys[edge[:-1]]))
        if not len(runs):
            return
        hashes = gram_hashes(tokens, window)
        loops, packed = len(np.unique(hashes)) < len(hashes), hashes.tobytes()
        for a, b, key in zip(edge[runs].tolist(), edge[runs + 1].tolist(), keys[edge[runs]].view(np.int64).tolist()):
            for at in range(a, b, STRETCH):
                end = min(b, at + STRETCH)
                windows = packed[8 * at:8 * end]
                whole = xxhash.xxh3_64_intdigest(windows)
                inner = loops and len(np.unique(hashes[at:end])) < end - at
                yield at, end - at, key, whole - (whole >> 63 << 64), inner, None if whole in sent else windows
                sent.add(whole)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for i, mark, text in zip(*(c.to_pylist() for c in part.columns)):
                    tokens = word_hashes(text or "")
                    if len(tokens) >= window:
                        rows += [(i, mark, *r) for r in of_text(tokens, sent)]
                if len(sent) > 1 << 20:
                    sent.clear()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        found, "id bigint, mark bigint, at int, n int, key bigint, whole bigint, inner boolean, windows binary")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(id, mark, spans): where the repeated windows of each document start;
    ``hits`` picks single windows of a span, null means all of them."""
    bits = sketch_bits(docs, text_bytes_per_gram=90)
    found, delete_found = written_for_now(_stretches(docs, window, bits), "repeated-stretches")
    kinds = found.groupBy("key", "whole").agg(F.count("*").alias("times"), F.max("windows").alias("windows"), F.max("inner").alias("inner"))
    kinds, delete_kinds = written_for_now(kinds, "stretch-kinds")
    # The windows are most of the data: they are gone before the texts are shuffled.
    places = written(found.drop("inner", "windows"), "stretch-places")
    delete_found()
    # Keys that different stretches share: their windows are grouped one by one.
    several = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("inner").alias("loops")).where("kinds > 1 or loops")
    single = kinds.join(several, "key", "left_semi").select(
        "key", "whole", "times", F.posexplode(F.expr("transform(sequence(0, length(windows) div 8 - 1), i -> substring(windows, 8 * i + 1, 8))")).alias("i", "w"))
    twice = single.groupBy("key", "w").agg(F.sum("times").alias("n")).where("n > 1").select("key", "w")
    hits = single.where("times = 1").join(twice, ["key", "w"]).groupBy("key", "whole").agg(F.collect_list("i").alias("hits"))
    whole = kinds.where("times > 1").select("key", "whole", F.lit(None).cast("array<int>").alias("hits"))
    repeated = written(whole.union(hits), "repeated-kinds")
    delete_kinds()
    spans = places.join(repeated, ["key", "whole"])
    return spans.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "n", "hits")).alias("spans"))


def _cut(text: Column, spans: Column, window: int) -> Column:
    """struct(text, n_words, n_removed): the words no repeated window covers."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut(text: str | None, spans: list[dict] | None) -> dict:
        words = (text or "").encode().split()
        if not spans:
            return {"text": b" ".join(words).decode(), "n_words": len(words), "n_removed": 0}
        starts = np.concatenate([s["at"] + (np.arange(s["n"]) if s["hits"] is None else np.array(s["hits"])) for s in spans])
        gone = covered(starts, np.full(len(starts), window), len(words))
        kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()
        return {"text": kept, "n_words": len(words), "n_removed": int(gone.sum())}

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], kind)

    return cut_all(text, spans)


def remove_repeats(docs: DataFrame, window: int = 35, output: str = "cut") -> DataFrame:
    """``docs`` with the added column ``output``: struct(text, n_words, n_removed).

    Every word covered by a window of ``window`` words that also starts
    anywhere else, in the same document or another, is removed; windows are
    judged on the input. The remaining words are joined by single spaces. A
    null text has no words; texts shorter than a window stay whole. Rows that
    repeat an id or have none are documents of their own, so an exact copy of
    a row counts as a repetition. An input column of that name is replaced.
    """
    spans = repeated_spans(docs, window).withColumnsRenamed({"id": "__id", "mark": "__mark", "spans": "__spans"})
    match = [docs["doc_id"].cast("long").eqNullSafe(spans["__id"]), F.xxhash64(docs["text"]) == spans["__mark"]]
    joined = docs.drop(output).join(spans, match, "left")
    return joined.withColumn(output, _cut(F.col("text"), F.col("__spans"), window)).drop("__id", "__mark", "__spans")


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """The documents with repeated passages cut from their texts, all other
    columns as they were; ``n_chars``, where it exists, follows the new text. A
    null text stays null; a text with nothing to remove keeps its white space."""
    cut = remove_repeats(docs, window, "__cut")
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.text")).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else F.length(text).cast(t).alias(c) if c == "n_chars" else F.col(c)
               for c, t in docs.dtypes]
    return cut.select(columns)
