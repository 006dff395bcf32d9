"""Encoding with merge-type sentencepiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs, best score first and
leftmost among equals. It takes the best pair, merges it, and enters the two
pairs that the new symbol forms with its neighbours, until no pair of the
vocabulary is left. Symbols outside the vocabulary become byte pieces.

No piece of these vocabularies has a space mark after another character or
punctuation after a letter, so no merge reaches across such a seam, and a
worker encodes each distinct word once. Every newly encoded word is checked against the
sentencepiece library, one call for each Arrow batch.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "\u2581"
#: Latin letters, as a character class.
LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000


class PieceEncoder:
    def __init__(self, path: str) -> None:
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {lib.id_to_piece(i): i for i in range(lib.get_piece_size())
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.ids = pieces
        self.scores = {p: lib.get_score(i) for p, i in pieces.items() if len(p) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = lib.eos_id()
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        marks = re.escape(punctuation)
        crossing = re.compile(rf"[^{SPACE}]{SPACE}|\n|[{LETTERS}][{marks}]")
        if any(crossing.search(p) for p in pieces):
            raise ValueError("the vocabulary merges across word starts, line breaks or into punctuation")
        self.words = re.compile(rf"{SPACE}*[{LETTERS}]+(?![^{SPACE}\n{marks}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.line_break = lib.encode("\n")

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the agenda of adjacent pairs."""
        score = self.scores.get
        symbols: list[str] = [*word, ""]  # the last one ends every chain
        n = len(word)
        before, after = list(range(-1, n)), list(range(1, n + 2))
        agenda = [(-s, i, p) for i in range(n - 1) if (s := score(p := word[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            a = symbols[left]
            if not a or right >= n or a + symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = nxt = after[right]
            before[nxt] = left
            if (s := score(p := pair + symbols[nxt])) is not None and nxt < n:
                heappush(agenda, (-s, left, p))
            prev = before[left]
            if prev >= 0 and (s := score(p := symbols[prev] + pair)) is not None:
                heappush(agenda, (-s, prev, p))
        ids, out = self.ids, []
        for s in symbols:
            if s:
                if (i := ids.get(s)) is None:
                    out += [self.bytes[b] for b in s.encode()]
                else:
                    out.append(i)
        return out

    def check(self, words: list[str]) -> None:
        """Compare new words with the library, each behind a line break, where
        it puts no space mark of its own."""
        skip = len(self.line_break)
        for word, found in zip(words, self.library.encode([f"\n{w}" for w in words], num_threads=1)):
            if found[skip:] != np.frombuffer(self.known[word], np.int32).tolist():
                raise ValueError(f"ids of {word[:80]!r} differ from the sentencepiece library's")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, each with the end id; null counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, new, out, end = self.known, [], [], np.array([self.end], np.int32).tobytes()
        for text in texts:
            words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
            for word in words:
                if word not in known:
                    known[word] = np.array(self.merge(word), np.int32).tobytes()
                    new.append(word)
            out.append(np.frombuffer(b"".join([known[w] for w in words]) + end, np.int32))
        self.check(new)
        return out


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One for each Python worker, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(text: Column, model_path: str) -> Column:
    """struct(ids array<int>, decoded string) of a text column.

    ``ids`` ends with the end id and equals what the sentencepiece library
    gives for the whole text; ``decoded`` is the library's decode(ids). A null
    text is treated as empty: only the end id, decoded to an empty text.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("ids array<int>, decoded string")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_path)
        ids, decoded = [], []
        for at in range(0, len(texts), 500):
            part = encoder.encode(texts[at:at + 500].to_pylist())
            decoded += [encoder.library.decode(x.tolist()) for x in part]
            ids.append(pa.array(part, pa.list_(pa.int32())))
        whole = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([whole, pa.array(decoded, pa.string())], fields=list(kind))

    return encoded(text)
