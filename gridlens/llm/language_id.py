"""Language identification: averaged hashed subword embeddings and a linear
softmax, trained by stochastic gradient descent, with calibrated rejection.

A text is lower-cased and every character that is no letter becomes a space.
Its subwords are the character 2-, 3- and 4-grams that do not reach across a
space (a leading or trailing space marks the edge of a word). Each subword is
hashed to one of ``buckets`` embeddings; the average of a text's embeddings
feeds the softmax. After training, embeddings and softmax weights collapse
into one small table of bucket x language scores, which is all the executors
need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters of a text that are hashed at once; bounds memory for very long texts.
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """languages: learned labels; table: bucket x language scores; bias: per
    language; temperature: softens the softmax to match held-back accuracy."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subwords(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Bucket of every subword of the whole text, in blocks."""
    text = f" {text.lower()} "
    for at in range(0, len(text) - 1, BLOCK):
        # Three characters of overlap keep the 4-grams across the seam; the few
        # shorter ones counted twice there do not move an average of millions.
        part = text[at:at + BLOCK + 3]
        code = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[code]
        code = np.where(letter, code, 32).astype(np.uint32)
        gram = code[:-1] * np.uint32(0x9E3779B1) ^ code[1:] * np.uint32(0x85EBCA77)
        inner = letter[1:]  # every character between the first and the last is a letter
        found = [gram[letter[:-1] | letter[1:]]]
        for n in (3, 4):
            if len(code) < n:
                break
            gram = (gram[:len(code) - n + 1] * np.uint32(0xC2B2AE3D)) ^ (code[n - 1:] * np.uint32(0x27D4EB2F))
            found.append(gram[inner[:len(gram)]])
            inner = inner[:-1] & letter[n - 1:]
        h = np.concatenate(found)
        h ^= h >> np.uint32(15)
        yield (h * np.uint32(0x2C1B3C6D) >> np.uint32(12)) % np.uint32(buckets)


def _counted(text: str, buckets: int) -> bytes:
    """A training text as packed (bucket, share of its subwords) pairs."""
    total = np.zeros(buckets)
    for h in subwords(text, buckets):
        total += np.bincount(h, minlength=buckets)
    used = np.flatnonzero(total)
    pairs = np.empty(len(used), [("bucket", "<u4"), ("share", "<f4")])
    pairs["bucket"], pairs["share"] = used, total[used] / max(1.0, total.sum())
    return pairs.tobytes()


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[np.ndarray], labels: np.ndarray, languages: tuple[str, ...], buckets: int,
          dimensions: int = 16, epochs: int = 12, rate: float = 20.0, seed: int = 17) -> LanguageModel:
    """Stochastic gradient descent over packed texts; every fifth text is held
    back to choose the temperature."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (buckets, dimensions))
    weights = np.zeros((dimensions, len(languages)))
    bias = np.zeros(len(languages))
    order = rng.permutation(len(texts))
    held, used = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 10 else (order, order)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            rows, share = texts[i]["bucket"], texts[i]["share"]
            mean = share @ embedding[rows]
            error = _softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * 0.05 * np.outer(mean, error)
            bias -= 0.01 * error
            embedding[rows] -= step * share[:, None] * back
    table = embedding @ weights
    logits = np.array([texts[i]["share"] @ table[texts[i]["bucket"]] + bias for i in held])
    truth = labels[held]
    choices = np.geomspace(0.25, 16, 25)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in choices]
    return LanguageModel(languages, table.astype(np.float32), bias, float(choices[int(np.argmin(loss))]))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        texts_per_language: int = 600, buckets: int = 1 << 14) -> LanguageModel:
    """Learn from labelled rows.

    About ``texts_per_language`` whole texts of each label, drawn by a hash of
    the id, are reduced to subword shares on the executors and sent to the
    Spark driver, which trains on them; that bound does not depend on the
    number of documents. Rows whose label is null or whose text has no letter
    teach nothing. Without labelled rows the model knows no language.
    """
    rows = docs.select(F.col(doc_id).alias("i"), F.col(text).alias("t"), F.col(lang).alias("l"))
    rows = rows.where(F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}"))
    counts = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((buckets, 0), np.float32), np.zeros(0), 1.0)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("i", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([_counted(t, buckets) for t in texts.to_pylist()], pa.binary())

    drawn = rows.where(draw < share[F.col("l")]).select("i", "l", counted("t").alias("packed")).toPandas()
    drawn = drawn.sort_values(["i", "l"], kind="stable")
    packed = [np.frombuffer(p, [("bucket", "<u4"), ("share", "<f4")]) for p in drawn["packed"]]
    number = {k: n for n, k in enumerate(languages)}
    if not packed:  # the draw can miss only where a handful of rows are labelled
        return fit(docs, text, lang, doc_id, 1 << 30, buckets)
    return train(packed, np.array([number[k] for k in drawn["l"]]), languages, buckets)


def predict(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) for a text column.

    ``score`` is the calibrated probability that ``lang`` is right. A null
    text, a text without a letter, or a model without languages gives
    (``und``, 0).
    """

    def best(t: str | None) -> tuple[str, float]:
        total, n = np.zeros(len(model.languages)), 0
        if t and model.languages:
            for h in subwords(t, len(model.table)):
                total += model.table[h].sum(axis=0, dtype=np.float64)
                n += len(h)
        if not n:
            return UNKNOWN, 0.0
        p = _softmax((total / n + model.bias) / model.temperature)
        return model.languages[int(p.argmax())], float(p.max())

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [best(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            fields=list(kind))

    return predicted(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of ids that training never sees; a null id is in it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def identify(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled rows outside the
    held-out fold: (doc_id, held_out, lang_pred, score).

    An empty table gives an empty result; rows with a repeated or null id are
    predicted one by one like all others.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    Rejected are texts without a letter and those whose calibrated score is
    below ``least``: there the prediction is more likely wrong than right. A
    table without a single label teaches no language and is returned whole.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    return docs.where(predict(F.col("text"), model)["score"] >= least)
