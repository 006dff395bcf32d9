"""Packing token sequences without padding: power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: as many
full-length pieces as fit, then one piece for each binary digit of the rest.
A piece is a sequence of its own, so no sequence crosses documents and none
needs padding. Training reads sequences of one length at a time: the column
``length`` names the bucket.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000


#: A word that ends in a letter followed by punctuation other than an apostrophe.
ENDED = re.compile(rb"(.*[A-Za-z])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)


class WordTokenizer:
    """Ids of whole texts, joined from the remembered ids of their words.

    Only for vocabularies that drop white space, never merge across it, and
    keep letters and punctuation apart; there the ids of a text are those of
    its words in turn.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [t.content.encode() for t in added.values()]
        # A token that is cut out before anything else keeps joined words apart.
        self.mark = next(i for i, t in added.items() if not (t.single_word or t.lstrip or t.rstrip or t.normalized))
        self.mark_text = added[self.mark].content

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words; 64 at a time are encoded as one text."""
        known = self.known
        special = [w for w in words if any(a in w for a in self.added)]
        for w in special:
            known[w] = np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        ended = {w: m.groups() for w in words if w not in known and (m := ENDED.fullmatch(w))}
        rest = dict.fromkeys(p for w in words if w not in known for p in ended.get(w, (w,)))
        plain = [w for w in rest if w not in known]
        texts = [w.decode() for w in plain]
        joined = [self.mark_text.join(texts[at:at + 64]) for at in range(0, len(texts), 64)]
        for n, found in enumerate(self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array([self.mark, *found.ids, self.mark], "<u4")
            cut, packed = (np.flatnonzero(ids == self.mark) * 4).tolist(), ids.tobytes()
            known.update(zip(plain[n * 64:n * 64 + 64], (packed[a + 4:b] for a, b in zip(cut, cut[1:])), strict=True))
        known.update((w, known[core] + known[end]) for w, (core, end) in ended.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, split = self.known, [(t or "").encode().split() for t in texts]
        new = {w for words in split for w in words if w not in known}
        if new:
            self._learn(list(new))
        return [b"".join([known[w] for w in words]) for words in split]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, kept from task to task."""
    return WordTokenizer(path)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full-length pieces and falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """One row per piece of every document:
    (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit
    integers; ``start`` counts the document's tokens before it; each piece is
    alone in its sequence, at offset 0. ``longest`` must be a power of two. A
    null or blank text is one piece that holds the end id. Rows with a null or
    repeated id are packed like all others, each row by itself.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def pieces(ids: bytes) -> list[dict]:
        n, start, out = len(ids) // 4, 0, []
        for length in piece_lengths(n, longest):
            out.append({"start": start, "length": length, "ids": ids[4 * start:4 * (start + length)], "doc_tokens": n})
            start += length
        return out

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary,doc_tokens:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(tokenizer_path)
        parts = (texts[at:at + 500].to_pylist() for at in range(0, len(texts), 500))
        return pa.array([pieces(ids + end) for part in parts for ids in tokenizer.encode(part)], pa.list_(piece))

    # No document is without pieces. explode() would add a filter that says so
    # and cut every text twice.
    rows = docs.select("doc_id", cut("text").alias("pieces")).select("doc_id", F.explode_outer("pieces").alias("p"))
    return rows.select("doc_id", "p.start", "p.length", "p.ids", "p.doc_tokens",
                       F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
