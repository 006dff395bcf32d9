"""Removing repeated byte strings by a distributed merge sort of suffixes that
never compares a known common prefix twice.

A byte is removed if a string of ``window`` bytes that covers it also starts
in a document with a smaller id. Sorting every suffix of a corpus would move
dozens of times its size, so only suffixes that can matter are sorted: a
sketch of short grams rules out the strings that occur in one document only,
and the sort runs twice. First come suffixes at content-defined places, each
up to where the next one takes over; long copies fall into equal pieces there, and
a copy that ends inside a piece shares its start with another one. Copies that begin
inside a piece are left. For them the second sort takes suffixes at anchors, places
that equal windows have in common, and each brings along the few bytes before it:
one suffix then settles all windows around its anchor, on both sides.

Each task sorts its suffixes into runs and cuts them by value into ranges.
Runs travel front-coded: of each suffix only what differs from its predecessor.
For each range a loser tree merges the runs. It keeps for every candidate the
length of its common prefix with the last winner: the longer one wins, and
only where two are equal are bytes compared, from that length on.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import free_shuffles, written
from gridlens.llm.substrings import covered
from gridlens.llm.windows import Sketch, each_text, mixed, repeated_windows, sketch_bits, sliding

#: Bytes in the grams that sketches count: short ones for whole texts, of which
#: few cover all windows, and nearly whole windows for the pieces that are left.
GRAM = 24
LONG_GRAM = 44
#: About every so many grams a suffix of the first sort begins.
SPACING = 4
#: Windows in one suffix of the first sort at most.
LONGEST = 4096
#: Memory for the suffixes of one sorted run, and the number of settled places.
RUN_BYTES = 24 << 20
RUN = 200_000
#: Bits for a place within a piece.
LOW = np.uint64(0xFFFF)
#: Where a suffix stands: document, hash of its text, first window, windows.
PLACE = np.dtype([("id", "<i8"), ("mark", "<i8"), ("at", "<i4"), ("n", "<i4")])
PLACE_DDL = "id bigint, mark bigint, at int, n int"
#: A place with, for a suffix that goes on to the next sort, its text and its
#: further places under the same id.
FOUND_DDL = f"{PLACE_DDL}, text binary, others binary"
#: A front-coded run of one range, with the places of its suffixes.
RUN_COLUMNS = ["part", "shared", "lengths", "rests", "places"]
RUN_DDL = "part int, shared binary, lengths binary, rests binary, places binary"


class SentSketch(Sketch):
    """A sketch that is compressed on its way to the tasks: it is mostly zeros,
    and every executor keeps a copy on disk."""

    def __getstate__(self) -> tuple[int, list[bytes]]:
        return self.bits, [zlib.compress(row, 1) for row in self.rows]

    def __setstate__(self, state: tuple[int, list[bytes]]) -> None:
        self.bits, rows = state
        self.rows = [np.frombuffer(zlib.decompress(row, bufsize=(1 << self.bits) // 8), np.uint8) for row in rows]


def byte_grams(raw: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes: a polynomial, by doubling, mixed at the end."""
    base, total, done, power, size = 0x9E3779B97F4A7C15, None, 0, raw.astype(np.uint64) + np.uint64(1), 1
    while True:
        if length & size:
            n = len(raw) - done - size + 1
            total = power if total is None else total[:n] * np.uint64(base) + power[done:done + n]
            done += size
        if done == length:
            return mixed(total)
        power = power[:-size] * np.uint64(base) + power[size:]
        base, size = base * base % (1 << 64), size * 2


def packed(places: np.ndarray) -> bytes:
    """Places byte by byte: first bytes together, then second ones. Most of
    these columns are constant, so shuffles compress them away."""
    return np.ascontiguousarray(places).view(np.uint8).reshape(-1, PLACE.itemsize).T.tobytes()


def unpacked(places: bytes) -> np.ndarray:
    columns = np.frombuffer(places, np.uint8).reshape(PLACE.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(PLACE).ravel()


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 32], b[known:known + 32]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return known + size - (differ.bit_length() + 7) // 8
        known += 32
    return end


def front_coded(texts: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted texts as (common prefixes, lengths of the rests, rests)."""
    shared = [0, *map(common_prefix, texts, texts[1:])]
    rests = [t[s:] for t, s in zip(texts, shared)]
    return np.array(shared, "<u2").tobytes(), np.fromiter(map(len, rests), "<u2", len(rests)).tobytes(), b"".join(rests)


def decoded(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """Each text of a run with its common prefix with the one before."""
    text, at = b"", 0
    for s, n in zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(lengths, "<u2").tolist()):
        text = text[:s] + rests[at:at + n]
        at += n
        yield text, s


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs by a loser tree: (text, common prefix with the text
    before, number of the run)."""
    k = 1 << max(0, len(runs) - 1).bit_length()
    runs = [*runs, *[iter(())] * (k - len(runs))]
    # The heads of all runs, and their common prefix with the last winner; -1 at the end of a run.
    heads = [next(run, (None, -1)) for run in runs]
    text, known = [t for t, _ in heads], [h for _, h in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); afterwards the loser knows its prefix with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = text[a], text[b]
        if x is None:
            return a, b
        h = common_prefix(x, y, known[a])
        if h == len(x) or h < len(y) and x[h] < y[h]:
            known[b] = h
            return a, b
        known[a] = h
        return b, a

    losers, level = [0] * k, list(range(k))
    node = k
    while len(level) > 1:
        node //= 2
        pairs = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node:node + len(pairs)] = [p[1] for p in pairs]
        level = [p[0] for p in pairs]
    winner = level[0]
    while text[winner] is not None:
        yield text[winner], known[winner], winner
        text[winner], known[winner] = next(runs[winner], (None, -1))
        at = (winner + k) // 2
        while at:
            other = losers[at]
            if known[other] > known[winner]:
                winner, losers[at] = other, winner
            elif known[other] == known[winner]:
                winner, losers[at] = play(winner, other)
            at //= 2


def _runs_of_pieces(produce: Callable[[pa.RecordBatch], Iterator[tuple[bytes, tuple]]], borders: list[bytes]) -> Callable:
    """Sort the suffixes of a task, which differ in length, into runs.

    A suffix that occurs again in the same run, with a greater id, is settled
    at once. Only the places in the document with the smallest id travel with
    the run, so that even the most common suffix travels for one document of
    each run. Settled places travel in rows of their own, with a negative part.
    """
    def flushed(first: dict[bytes, list[tuple]], done: list[tuple]) -> pa.RecordBatch:
        texts = sorted(first)
        cut = [0, *(bisect_right(texts, b) for b in borders), len(texts)]
        rows = [_settled_row(np.array(done, PLACE), len(cut))] if done else []
        for part, (a, b) in enumerate(zip(cut, cut[1:])):
            if a < b:
                each = [(t, p) for t in texts[a:b] for p in first[t]]
                rows.append((part, *front_coded([t for t, _ in each]), packed(np.array([p for _, p in each], PLACE))))
        return _run_rows(rows)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, list[tuple]] = {}
        done: list[tuple] = []
        size = 0
        for batch in batches:
            for text, place in produce(batch):
                held = first.get(text)
                if held is None:
                    first[text] = [place]
                    size += len(text) + 200
                elif held[0][0] == place[0]:
                    held.append(place)
                    size += 100
                elif held[0][0] < place[0]:
                    done.append(place)
                else:
                    done += held
                    first[text] = [place]
                if size > RUN_BYTES or len(done) > RUN:
                    yield flushed(first, done)
                    first, done, size = {}, [], 0
        if first:
            yield flushed(first, done)

    return runs


def _settled_row(places: np.ndarray, ranges: int) -> tuple:
    return -1 - int(places["id"][0]) % ranges, None, None, None, packed(places)


def _run_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RUN_COLUMNS)


def shared_with_smaller(ids: list[int], prefixes: list[int]) -> list[int]:
    """For each of some sorted texts, the longest prefix that it shares with a
    text of a smaller id; ``prefixes`` holds each one's with the text before."""
    def one_way(ids: list[int], prefixes: list[int]) -> list[int]:
        out: list[int] = []
        open_: list[tuple[int, int]] = []  # rising ids, each with its prefix with the one below
        for i, h in zip(ids, prefixes):
            while open_ and open_[-1][0] >= i:
                h = min(h, open_.pop()[1])
            out.append(h if open_ else 0)
            open_.append((i, h))
        return out

    back = one_way(ids[::-1], [0, *prefixes[:0:-1]])
    return list(map(max, one_way(ids, prefixes), back[::-1]))


def _in_order(rows: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The merged runs of a range: texts, the common prefix of each with the one
    before, and their places."""
    texts, known, source = [], [], []
    for text, shared, run in merged([decoded(*r) for r in zip(rows["shared"], rows["lengths"], rows["rests"])]):
        texts.append(text)
        known.append(shared)
        source.append(run)
    # Each run was used up in order, so a stable sort by run finds the places.
    order = np.empty(len(texts), np.int64)
    order[np.argsort(source, kind="stable")] = np.arange(len(texts))
    return texts, np.array(known), _places(rows)[order]


def _places(rows: pd.DataFrame) -> np.ndarray:
    return np.concatenate([unpacked(p) for p in rows["places"]])


def _settle_pieces(runs: DataFrame, window: int) -> DataFrame:
    """Merge the runs of every range: places of pieces that a smaller id has too
    and what is left of each different piece, with all its places under the
    smallest id (``text`` is null for the former).

    The merge knows the common prefix of neighbours. Windows that lie in one
    shared with a smaller id are settled by it; only those behind it are left.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iloc[0] < 0:
            return pd.DataFrame(_places(rows)).assign(text=None, others=None)
        texts, prefix, places = _in_order(rows)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        new = np.concatenate([[True], (prefix[1:] < size[1:]) | (size[1:] != size[:-1])])
        begins, group = np.flatnonzero(new), np.cumsum(new) - 1
        least = np.minimum.reduceat(places["id"], begins)
        later = places["id"] > least[group]
        settled = [places[later]]

        done = np.zeros(len(begins), np.int64)  # windows settled by a known prefix
        prefix = prefix[begins]
        near = prefix >= window
        near[0] = False
        linked = np.flatnonzero(near | np.append(near[1:], False))
        if len(linked):
            found = shared_with_smaller(least[linked].tolist(), np.where(near, prefix, 0)[linked].tolist())
            done[linked] = np.maximum(np.array(found) - window + 1, 0)
        first = places[~later]
        group = group[~later]
        known_part, rest = first.copy(), first
        known_part["n"] = done[group]
        rest["n"] -= known_part["n"]
        rest["at"] += known_part["n"]
        settled.append(known_part[known_part["n"] > 0])
        first, group = first[first["n"] > 0], group[first["n"] > 0]
        head = np.concatenate([[True], group[1:] != group[:-1]])[:len(group)]
        ends = np.append(np.flatnonzero(head)[1:], len(group))
        left = pd.DataFrame(first[head])
        left["text"] = pd.Series([texts[begins[g]][done[g]:] for g in group[head].tolist()], dtype=object)
        left["others"] = pd.Series([packed(first[a + 1:b]) for a, b in zip(np.flatnonzero(head).tolist(), ends.tolist())], dtype=object)
        return pd.concat([pd.DataFrame(np.concatenate(settled)).assign(text=None, others=None), left])

    return runs.groupBy("part").applyInPandas(merge, FOUND_DDL)


def turned(raw: bytes, start: int, anchor: int, end: int) -> bytes:
    """The bytes from ``anchor`` on, then those before it read backwards, and
    how many these are."""
    return raw[anchor:end] + raw[start:anchor][::-1] + (anchor - start).to_bytes(2, "little")


def windows_of_smaller(texts: list[bytes], prefix: np.ndarray, places: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Places of the windows in sorted :func:`turned` texts that a smaller id has too.

    Equal windows have their anchor at the same place. So two of them with ``back``
    bytes before it agree in the first ``window - back`` bytes of their texts, which
    the common prefixes tell, and in the ``back`` bytes read backwards. The latter
    are numbered byte by byte, so no byte is looked at twice.
    """
    ids, width = places["id"], window - gram + 1
    raw = np.frombuffer(b"".join(texts), np.uint8)
    tail = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) - 2
    before = raw[tail] + raw[tail + 1].astype(np.int64) * 256
    near = np.append(prefix[1:] >= gram, False)
    near[1:] |= near[:-1]
    left = np.flatnonzero(near)  # texts that share their anchor's gram
    alike = np.zeros(len(left), np.int64)
    found = np.zeros((len(texts), width + 2), np.int8)
    for back in range(width):
        if back:
            longer = before[left] >= back
            left = left[longer]
            alike = np.unique(alike[longer] * 256 + raw[tail[left] - before[left] + back - 1], return_inverse=True)[1]
        holds = before[left] - places["n"][left] < back
        here = left[holds]
        if not len(here):
            continue
        key = np.cumsum(prefix < window - back)[here] * len(texts) + alike[holds]
        order = np.argsort(key, kind="stable")
        here, key = here[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        least = np.minimum.reduceat(ids[here], np.flatnonzero(new))
        found[here[ids[here] > least[np.cumsum(new) - 1]], width - back] = 1
    edge = np.diff(found, axis=1)
    (text, begin), end = np.nonzero(edge == 1), np.nonzero(edge == -1)[1]
    out = places[text]
    out["at"] += before[text] - width + 1 + begin
    out["n"] = end - begin
    return out


def _settle_windows(runs: DataFrame, window: int, gram: int) -> DataFrame:
    """Merge the runs of every range of :func:`turned` texts: places of windows
    that a smaller id has too."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_places(rows) if rows["part"].iloc[0] < 0 else windows_of_smaller(*_in_order(rows), window, gram))

    return runs.groupBy("part").applyInPandas(merge, PLACE_DDL)


def _borders(suffixes: DataFrame, starts: Callable[[pa.RecordBatch], list[bytes]], sample: int = 2000) -> list[bytes]:
    """Borders between ranges of about 150,000 suffixes: quantiles of the
    ``starts`` of the suffixes in about ``sample`` rows."""
    def drawn_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = starts(batch)
            picked = texts[::max(1, len(texts) // 2000)]
            yield pa.RecordBatch.from_arrays([pa.array(picked, pa.binary()), pa.array([len(texts) / max(1, len(picked))] * len(picked), pa.float64())],
                                             ["t", "n"])

    share = min(1.0, sample / max(1, suffixes.count()))
    drawn = suffixes.where(F.pmod(F.xxhash64("id", "at", F.lit(9)), F.lit(1 << 30)) <= share * (1 << 30))
    seen = drawn.mapInArrow(drawn_starts, "t binary, n double").toPandas()
    ranges = int(np.clip(seen["n"].sum() / share / 150_000, 12, 20_000))
    order = sorted(bytes(t) for t in seen["t"])
    return sorted({order[len(order) * i // ranges] for i in range(1, ranges)}) if order else []


def repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """(id, mark, at, n): windows that a document with a smaller id has too."""
    gram = min(GRAM, window)

    def keys_of(raw: np.ndarray, gram: int) -> np.ndarray:
        """The least hash among the grams of each window."""
        return sliding(byte_grams(raw, gram), window - gram + 1, np.minimum)

    def grams(text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), np.uint8)
        if len(raw) < window:
            return np.zeros(0, np.uint64)
        keys = keys_of(raw, gram)
        return np.unique(keys[np.concatenate([[True], keys[1:] != keys[:-1]])])

    def joined_keys(pieces: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces as one string, where each begins, and the places and keys
        of the windows that lie in one piece. Pieces are short: one pass over
        them all is many times faster than one pass each."""
        texts = pieces.to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        begins = np.concatenate([[0], ends[:-1]])
        raw = b"".join(texts)
        inside = np.zeros(len(raw) + 1, np.int8)
        inside[begins] += 1
        inside[ends - window + 1] -= 1
        at = np.flatnonzero(np.cumsum(inside[:len(raw) - window + 1], dtype=np.int8))
        return raw, begins, at, keys_of(np.frombuffer(raw, np.uint8), min(LONG_GRAM, window))[at]

    def long_grams(pieces: pa.Array) -> Iterator[np.ndarray]:
        if len(pieces):
            _, begins, at, keys = joined_keys(pieces)
            # Neighbouring windows of a piece mostly share their key: count it once.
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            yield keys[new | np.isin(at, begins)]

    def sent(table: DataFrame, find: Callable[[pa.Array], Iterator[np.ndarray]]) -> Broadcast[SentSketch]:
        sketch = repeated_windows(table, find, bits, depth=1)
        return docs.sparkSession.sparkContext.broadcast(SentSketch(sketch.rows, sketch.bits))

    # Four times the usual counters, as each false repeat is a suffix to sort,
    # but 64 MB at most: a Python worker can hold two of these sketches.
    bits = sketch_bits(docs, text_bytes_per_gram=3.5, most=29)
    shared = sent(docs, each_text(grams))

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple]]:
        """Suffixes at content-defined places, each up to the next one."""
        for i, mark, text in zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist(), batch.column("text")):
            raw = (text.as_py() or "").encode()
            if len(raw) < window:
                continue
            keys = keys_of(np.frombuffer(raw, np.uint8), gram)
            edge = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
            likely = shared.value.repeated(keys[edge])
            begins = np.concatenate([[True], (likely[1:] != likely[:-1]) | (keys[edge[1:]] % np.uint64(SPACING) == 0)])
            first, likely = edge[begins].tolist(), likely[begins].tolist()
            for a, b, use in zip(first, [*first[1:], len(keys)], likely):
                for at in range(a, b, LONGEST) if use else ():
                    n = min(b - at, LONGEST)
                    yield raw[at:at + n + window - 1], (i, mark, at, n)

    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("mark"), F.lit(0).alias("at"), "text")
    borders = _borders(texts, lambda batch: [t[:window] for t, _ in pieces(batch)])
    runs = texts.mapInArrow(_runs_of_pieces(pieces, borders), RUN_DDL)
    coarse = written(_settle_pieces(runs, window), "suffix-pieces")
    shared.unpersist()
    different = coarse.where("text is not null")
    alike = sent(different, long_grams)
    free_shuffles(docs.sparkSession)

    def around(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple]]:
        """Windows that share a long gram with another piece, those with the same
        anchor in one text. The anchor is the first of the least grams in a window."""
        if not batch.num_rows:
            return
        raw, begins, at, keys = joined_keys(batch.column("text"))
        at = at[alike.value.repeated(keys)]
        if not len(at):
            return
        # The place within the piece in the lowest bits decides between equal grams.
        inside = (np.arange(len(raw)) - np.repeat(begins, np.diff(np.append(begins, len(raw))))).astype(np.uint64)
        places = byte_grams(np.frombuffer(raw, np.uint8), gram) & ~LOW | inside[:len(raw) - gram + 1]
        piece = np.searchsorted(begins, at, "right") - 1
        anchor = begins[piece] + (sliding(places, window - gram + 1, np.minimum)[at] & LOW).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(anchor) != 0) | (np.diff(piece) != 0)]))
        sizes = np.diff(np.append(new, len(at)))
        ids, marks, ats, others = (batch.column(c).to_pylist() for c in ("id", "mark", "at", "others"))
        for p, a, middle, n, offset in zip(*(x.tolist() for x in (piece[new], at[new], anchor[new], sizes, (at - begins[piece])[new]))):
            text = turned(raw, a, middle, a + n + window - 1)
            yield text, (ids[p], marks[p], ats[p] + offset, n)
            for id_, mark, at_, _ in unpacked(others[p]).tolist() if others[p] else ():
                yield text, (id_, mark, at_ + offset, n)

    # Texts with the same gram at their anchor stay in one range.
    borders = _borders(different, lambda batch: [t[:gram] for t, _ in around(batch)])
    runs = different.mapInArrow(_runs_of_pieces(around, borders), RUN_DDL)
    fine = written(_settle_windows(runs, window, gram), "suffix-places")
    return coarse.where("text is null").drop("text", "others").union(fine)


def _cut(text: Column, places: Column, window: int) -> Column:
    """struct(kept, n_bytes, n_removed, n_spans) of a text."""
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(text: str | None, places: list[dict] | None) -> dict:
        raw = (text or "").encode()
        if not places:
            return {"kept": raw, "n_bytes": len(raw), "n_removed": 0, "n_spans": 0}
        gone = covered(np.array([p["at"] for p in places]), np.array([p["n"] for p in places]) + window - 1, len(raw))
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return {"kept": kept, "n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": spans}

    @F.arrow_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut_all(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), p.as_py()) for t, p in zip(texts, places)], kind)

    return cut_all(text, places)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the added column ``cut``: struct(kept, n_bytes, n_removed,
    n_spans).

    ``kept`` holds the UTF-8 bytes of the text that no string of ``window``
    bytes covers which also starts in a document with a smaller id; strings are
    judged on the input and never cross documents. A null text has no bytes. A
    row without an id neither loses bytes nor makes others lose any; rows that
    share an id do not count against each other. An input column ``cut`` is
    replaced.
    """
    places = repeated_places(docs.select("doc_id", "text"), window)
    spans = places.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "n")).alias("__places")).withColumnsRenamed(
        {"id": "__id", "mark": "__mark"})
    match = [docs["doc_id"].cast("long") == spans["__id"], F.xxhash64(docs["text"]) == spans["__mark"]]
    joined = docs.drop("cut").join(spans, match, "left")
    return joined.withColumn("cut", _cut(F.col("text"), F.col("__places"), window)).drop("__id", "__mark", "__places")
