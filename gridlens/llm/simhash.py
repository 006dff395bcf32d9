"""Near-duplicates by 64-bit similarity fingerprints (SimHash).

Fingerprints that differ in at most ``distance`` = 2 bits differ in at most two
of their eight bytes, so they share at least six bytes at their positions. An
inverted index of byte positions finds such pairs. A posting list for one byte
would hold a 256th of all fingerprints, so each key of the index is made of
the bytes at four positions: the eight positions form four neighbouring
couples, and of any two differing bytes at least one of the six choices of two
couples is free. Within a posting list every pair's shared positional bytes
are tallied; pairs that reach the guaranteed minimum are verified bit by bit.

Near copies in their thousands fill posting lists with fingerprints that are
all different. For lists above ``short_list`` no pairs are formed: two
fingerprints are within two bits exactly if some 64-bit word is within one bit
of both, so each is filed under itself and its 64 neighbours, and the at most
65 fingerprints filed under one word are linked in a row.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.storage import written

#: Shingles hashed at once; bounds memory for very long texts.
BLOCK = 1 << 18


def fingerprint_of(text: str, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), signed=True)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The signed 64-bit fingerprint of a whole text; texts without a word
    (null, empty, blank) have fingerprint 0."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return fingerprint(text)


COUPLES = (0xFFFF << 48, 0xFFFF << 32, 0xFFFF << 16, 0xFFFF)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(distinct: DataFrame, distance: int = 2, short_list: int = 128) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``f`` within
    ``distance`` (0, 1 or 2) bits of each other, directly or through others."""
    if not 0 <= distance <= 2:
        raise ValueError("the index guarantees shared bytes for at most two differing bits")
    masks = [_signed(x | y) for x, y in combinations(COUPLES, 2)]
    posting = distinct.select("f", F.explode(F.array(*(
        F.struct(F.lit(n).alias("slot"), F.col("f").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(masks)))).alias("p"))
    posting = posting.select("p.slot", "p.key", "f")
    length = posting.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1")
    listed = written(posting.join(length, ["slot", "key"]), "simhash-lists")

    a, b = (listed.where(F.col("n") <= short_list).alias(x) for x in "ab")
    x = F.col("a.f").bitwiseXOR(F.col("b.f"))
    shared = reduce(lambda s, i: s + F.when(x.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0), range(8), F.lit(0))
    short = a.join(b, (F.col("a.slot") == F.col("b.slot")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.f") < F.col("b.f"))
                   & (shared >= 8 - distance) & (F.bit_count(x) <= distance))
    links = short.select(F.col("a.f").alias("a"), F.col("b.f").alias("b"))

    crowded = listed.where(F.col("n") > short_list).select("f").distinct()
    near = F.array(F.col("f"), *(F.col("f").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    if distance == 2:
        filed = crowded.select("f", F.explode(near).alias("word"))
    else:  # within one bit: one of the two is filed under the other itself
        filed = crowded.select("f", F.explode(near if distance else F.array("f")).alias("word"))
        filed = filed.join(crowded.select(F.col("f").alias("word")), "word", "left_semi")
    rows = filed.groupBy("word").agg(F.min("f").alias("b"), F.collect_list("f").alias("all")).where(F.size("all") > 1)
    if distance == 1:
        rows = rows.withColumn("b", F.col("word"))
    return links.union(rows.select(F.explode("all").alias("a"), "b").where("a <> b"))


def _grouped(docs: DataFrame, shingle_words: int, distance: int, *more: Column) -> DataFrame:
    """(doc_id, *more, f, component, component_id) for every document;
    ``component`` tells groups apart even where they share their smallest id."""
    prints = written(docs.select("doc_id", *more, fingerprints(F.col("text"), shingle_words).alias("f")), "fingerprints")
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first"))
    found = connected_components(close_pairs(first.select("f"), distance), "simhash-components")
    member = first.join(found.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "first", F.coalesce("component", "f").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(smallest, "component").select("f", "component", "component_id"), "f")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached by links
    between fingerprints within ``distance`` bits, the document itself
    included. Documents without a word share fingerprint 0 and are linked like
    any other. A row with a null id gets the component of its fingerprint; where
    no document of a fingerprint has an id, its component is null. Repeated
    rows count as one document.
    """
    return _grouped(docs, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, one with the smallest id, with
    all its columns. Different texts under one id are judged apart. Rows without
    an id are kept."""
    mark = F.xxhash64("text").alias("__mark")
    groups = _grouped(docs, shingle_words, distance, mark).where("doc_id is not null")
    texts = groups.groupBy("doc_id", "__mark").agg(F.count("*").alias("n"), F.first("component").alias("component"))
    texts = written(texts, "simhash-texts")
    first = texts.groupBy("component").agg(F.min(F.struct("doc_id", "__mark")).alias("f")).select("f.*", F.lit(True).alias("leads"))
    others = texts.join(first, ["doc_id", "__mark"], "left").where("leads is null or n > 1")
    others = written(others.select(F.col("doc_id").alias("__id"), "__mark", F.col("leads").isNotNull().alias("leads")), "simhash-copies")
    marked = docs.withColumn("__text_mark", mark)
    same = (F.col("doc_id") == F.col("__id")) & (F.col("__text_mark") == F.col("__mark"))
    kept = marked.join(others, same, "left_anti")
    repeated = others.where("leads")
    if not repeated.isEmpty():  # of equal rows that lead a group, one stays
        kept = kept.union(marked.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "__text_mark"]))
    return kept.select(docs.columns)
