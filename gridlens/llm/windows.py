"""Windows over sequences of hashed tokens, and a count-min sketch that tells
which of them can occur more than once.

A window's key is the smallest hash among the short grams inside it. Equal
windows have equal keys, and neighbouring windows mostly share theirs, so only
about one gram in fifteen has to be counted to cover every window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grams that a task gathers before it passes on their counts.
GATHERED = 1 << 21
#: Bits in one bitmap of Spark's bitmap functions.
BITMAP = 32768


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` tokens, by doubling."""
    total, done, power, size = None, 0, tokens, 1
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                n = len(tokens) - done - size + 1
                total = mixed(total[:n] * np.uint64(0x9E3779B97F4A7C15) + power[done:done + n])
            done += size
        if done == length:
            return total
        power = mixed(power[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + power[size:])
        size *= 2


def sliding(x: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """np.minimum or np.maximum over every run of ``width`` elements."""
    size = 1
    while size * 2 <= width:
        x = least(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return least(x[:len(x) - rest], x[rest:]) if rest else x


def window_keys(tokens: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(key of every window, grams to be counted). Needs len(tokens) >= window."""
    g = gram_hashes(tokens, gram)
    width = window - gram + 1
    keys = sliding(g, width, np.minimum)
    # A gram is counted if it is the smallest of some window that holds it.
    pad = np.zeros(width - 1, np.uint64)
    return keys, g[sliding(np.concatenate([pad, keys, pad]), width, np.maximum) == g]


class Sketch:
    """Which counters of the merged sketch have reached two."""

    def __init__(self, rows: list[np.ndarray], bits: int) -> None:
        self.rows, self.bits = rows, bits

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether the estimate for each key is two or more; never wrongly false."""
        out = np.ones(len(keys), bool)
        for n, row in enumerate(self.rows):
            cell = cells(keys, n, self.bits)
            out &= (row[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return out


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mixed(keys + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def sketch_bits(docs: DataFrame, text_bytes_per_gram: float, most: int = 30) -> int:
    """Counters per row as a power of two: eight for each expected gram, at
    most 2**``most``. Two rows of single bits are then 256 MB, whatever the
    input; beyond that size more windows are passed on to the exact step."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(min(most, max(18, np.ceil(np.log2(8 * total / text_bytes_per_gram + 1)))))


def each_text(grams: Callable[[str], np.ndarray]) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """``grams`` of one text, applied to every text of a column."""
    return lambda texts: (grams(t) for t in (x.as_py() for x in texts) if t)


def repeated_windows(docs: DataFrame, grams: Callable[[pa.Array], Iterator[np.ndarray]], bits: int, depth: int = 2) -> Sketch:
    """Count what ``grams`` finds in the texts of ``docs`` in a count-min sketch
    of ``depth`` rows; a gram's estimate is its smallest counter.

    Every task counts its own grams and passes on the counters it touched;
    adding them up merges the sketches. Only one bit per counter, whether it
    has reached two, comes back to be sent to all tasks.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flushed() -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            found = [np.unique(cells(keys, n, bits) + (n << bits) + 1, return_counts=True) for n in range(depth)]
            cell, times = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.minimum(times, 2).astype(np.int8))], ["cell", "n"])

        size = 0
        for batch in batches:
            for g in grams(batch.column(0)):
                if len(g):
                    held.append(g)
                    size += len(g)
                    if size > GATHERED:
                        yield flushed()
                        size = 0
        if held:
            yield flushed()

    counts = docs.select("text").mapInArrow(counted, "cell bigint, n tinyint").groupBy("cell").agg(F.sum("n").alias("n"))
    maps = counts.where("n > 1").groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("map"))
    # Spark's bitmap number 1 starts with cell 1.
    whole = np.zeros((depth << bits) // 8, np.uint8)
    for r in maps.toLocalIterator():
        at = (r["bucket"] - 1) * (BITMAP // 8)
        whole[at:at + len(r["map"])] = np.frombuffer(r["map"], np.uint8)
    size = (1 << bits) // 8
    return Sketch([whole[n * size:(n + 1) * size] for n in range(depth)], bits)
