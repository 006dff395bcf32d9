"""Finding the faults of conversations and repairing them with the fewest edits.

A sound conversation has an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Every turn is kept, given another role
or deleted, and turns without text may be inserted. The edits of least cost are
found from the end of the conversation backwards; the audit spells them by their
initials: Delete, Insert, Keep, Rerole.

Where several lists of edits cost the same, the one whose audit sorts first
counts. To find it, all nodes on cheapest ways are ranked by their audits of length
1, 2, 4 and so on: a node's rank for twice the length follows from its own rank and
that of the node to which its pointer leads, and pointers double at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import written

EDITS = "DIKR"
ROLES = {2: "user", 3: "assistant"}
#: What was said last: nothing, system, user, assistant. An inserted or reroled turn
#: takes the role that may follow, and leads here:
FOLLOWS = np.array([2, 2, 3, 2])
#: Where keeping a turn leads, by its initial (s, u, a, other) and what was said last.
KEEPS = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
#: A turn as one number: its initial, plus these.
MUST_GO, CUT_OFF = 4, 8
#: Turns whose nodes are ranked at once.
BLOCK = 4096
NEVER = 1 << 30
SPACE = " \t\n\x0b\x0c\r"


def _costs_to_end(codes: bytes) -> np.ndarray:
    """Turn x last said: the least cost of all edits from there on."""
    follows, keeps = FOLLOWS.tolist(), KEEPS.tolist()

    def with_inserts(cost: list[int]) -> list[int]:
        for _ in range(2):  # a third turn in a row is never worth inserting
            cost = [min(c, 2 + cost[f]) for c, f in zip(cost, follows)]
        return cost

    cost = with_inserts([0, NEVER, NEVER, 0])
    table = np.empty((len(codes) + 1, 4), np.int64)
    table[-1] = cost
    for i in range(len(codes) - 1, -1, -1):
        code = codes[i]
        row = [3 + c for c in cost]
        if not code & MUST_GO:
            extra = 1 if code & CUT_OFF else 0
            for said, to in enumerate(keeps[code & 3]):
                row[said] = min(row[said], extra + 2 + cost[follows[said]], extra + cost[to] if to >= 0 else NEVER)
        cost = with_inserts(row)
        table[i] = cost
    return table


def _cheapest_ways(codes: np.ndarray, cost: np.ndarray, last: bool) -> np.ndarray:
    """Node x edit: the node it leads to, or -1 where it is not on a cheapest way.
    Node 4 * i + s stands before turn i, with s said last."""
    n = len(codes)
    to = np.full((n + 1, 4, 4), -1)
    column = 4 * np.arange(n + 1)[:, None]
    lead = np.where(cost == 2 + cost[:, FOLLOWS], column + FOLLOWS, -1)
    to[:, :, 1] = lead
    if not last:  # what is inserted at the border belongs to the next block
        to[n] = -1
    here, after, following = cost[:n], cost[1:], column[1:]
    to[:n, :, 0] = np.where(here == 3 + after, following + np.arange(4), -1)
    extra = (codes & CUT_OFF > 0)[:, None]
    stays = (codes & MUST_GO == 0)[:, None]
    keep = KEEPS[codes & 3]
    to[:n, :, 2] = np.where(stays & (keep >= 0) & (here == extra + np.take_along_axis(after, np.maximum(keep, 0), 1)), following + keep, -1)
    to[:n, :, 3] = np.where(stays & (here == extra + 2 + after[:, FOLLOWS]), following + FOLLOWS, -1)
    return to.reshape(-1, 4)


def least_path(to: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """The edits of the path from ``start`` whose audit sorts first, and its last
    node. An edit leads from a node to one other node at most."""
    nodes = np.arange(len(to))
    ends = (to < 0).all(1)

    def pointers(edit: np.ndarray) -> np.ndarray:
        return np.where(ends, nodes, to[nodes, edit])

    # Ranks of all nodes by their least audits, for lengths 1, 2, 4 ...
    first = (to >= 0).argmax(1)
    rank, pointer = np.where(ends, 0, first + 1), pointers(first)
    while not ends[pointer].all():
        rank = np.unique(rank * (len(to) + 5) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    # The least edit, then the least rank behind it, selects every node's way on.
    edit = np.where(to >= 0, np.arange(4) * (len(to) + 5) + rank[to], np.iinfo(np.int64).max).argmin(1)
    doubled = [pointers(edit)]
    while not ends[doubled[-1][start]]:
        doubled.append(doubled[-1][doubled[-1]])
    path = np.array([start])
    for pointer in reversed(doubled):
        path = np.stack([path, pointer[path]], axis=1).ravel()
    return edit[path[~ends[path]]], int(doubled[-1][start])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair."""
    cost = _costs_to_end(codes)
    turns = np.frombuffer(codes, np.uint8).astype(np.int64)
    audit, said = [], 0
    for at in range(0, max(1, len(codes)), BLOCK):
        part = turns[at:at + BLOCK]
        edits, end = least_path(_cheapest_ways(part, cost[at:at + len(part) + 1], at + len(part) == len(codes)), said)
        audit.append(np.frombuffer(EDITS.encode(), np.uint8)[edits].tobytes())
        said = end % 4
    return int(cost[0, 0]), b"".join(audit).decode()


@lru_cache(1 << 16)
def _remembered(codes: bytes) -> tuple[int, str]:
    """Short conversations mostly look like one before."""
    return cheapest_edits(codes)


def _prepared(turns: DataFrame) -> DataFrame:
    """Null roles and texts are one space. Turns with one number sort by role, then by text
    (its first 64 characters, then a digest)."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumns({"head": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), "role", "head", "digest"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for every
    conversation of ``turns`` (conv_id, turn, role, text).

    Turns count in order of ``turn``, null first. ``gaps`` are numbers missing between
    the first and the last turn. Each turn counts for its first fault: ``blank`` text, a
    ``duplicate`` of an earlier turn's role and text, or ``truncated``, not ending
    with a full stop, question or exclamation mark. ``illegal`` are neighbours whose
    roles may not follow each other. Deleting costs 3 and is required for
    blank and duplicate turns; another role or an inserted turn costs 2, and a
    truncated turn that stays 1.

    Only digests are sorted here, not texts. A conversation of any length passes through
    its task as a stream that keeps one byte per turn.
    """
    rows = _prepared(turns).withColumn("end", F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))).drop("text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    end = F.col("end")
    rows = rows.withColumn("copy", F.row_number().over(same)).sortWithinPartitions("conv_id", *_order(), "copy")
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    fault = F.when(end == "", 1).when(F.col("copy") > 1, 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.select("conv_id", "turn", F.when(initial > 0, initial - 1).otherwise(3).cast("int").alias("initial"), fault.alias("fault"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        codes, faults, conv, open_, id_type = bytearray(), [0] * 4, None, False, None
        first = last = None
        distinct = illegal = 0
        done: list[tuple] = []

        def close() -> None:
            cost, audit = (_remembered if len(codes) < 64 else cheapest_edits)(bytes(codes))
            gaps = last - first + 1 - distinct if distinct else 0
            done.append((conv, gaps, *faults[1:], illegal, cost, audit))

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            done.clear()
            types = [id_type, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for c, turn, initial, fault in zip(*(x.to_pylist() for x in batch.columns)):
                if not open_ or c != conv:
                    if open_:
                        close()
                    codes, faults, conv, open_ = bytearray(), [0] * 4, c, True
                    first = last = None
                    distinct = illegal = 0
                elif (codes[-1] & 3, initial) not in ((0, 1), (1, 2), (2, 1)):
                    illegal += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                faults[fault] += 1
                codes.append(initial + (MUST_GO if fault in (1, 2) else CUT_OFF if fault == 3 else 0))
            yield flushed()
        if open_:
            close()
            yield flushed()

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return rows.mapInArrow(judged, f"conv_id {kind}, {counts}, audit string")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of every conversation after the edits
    that its row of ``audits`` spells. Each conversation's turns lie together and in order.
    An audit precedes its conversation in the sorted stream, so no
    conversation is ever held as a whole."""
    rows = _prepared(turns)
    empty = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema}
    lead = audits.select("conv_id", *[empty[c] for c in rows.columns[1:]], "audit")
    both = lead.unionByName(rows.withColumn("audit", F.lit(None).cast("string"))).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()).select("conv_id", "role", "text", "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, said, position, id_type = None, "", 0, 0, 0, None
        out: list[tuple] = []

        def say(role: str | None, text: str) -> None:
            """Add a turn; without a role it takes the one that may follow."""
            nonlocal said, position
            said = int(FOLLOWS[said]) if role is None else int(KEEPS["sua".index(role[0])][said])
            out.append((conv, position, ROLES[said] if role is None else role, text))
            position += 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                say(None, "")
                at += 1

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), pa.string(), pa.string()))],
                                              ["conv_id", "position", "role", "text"])

        for batch in batches:
            id_type = batch.column(0).type
            for c, role, text, leading in zip(*(x.to_pylist() for x in batch.columns)):
                if leading is not None:
                    insert()  # what the conversation before still lacks at its end
                    conv, audit, at, said, position = c, leading, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    say(role if edit == "K" else None, text)
            yield flushed()
        insert()
        if out:
            yield flushed()

    return both.mapInArrow(edited, f"conv_id {kind}, position bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, for rows that lie
    together and in order, as :func:`repair_conversations` returns them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, id_type = None, None, None
        for batch in batches:
            id_type, done = batch.column(0).type, []
            for c, position, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = c, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], id_type), pa.array([d for _, d in done])], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], id_type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(hashed, f"conv_id {kind}, sha256 string")


def audited_and_repaired(turns: DataFrame) -> DataFrame:
    """Every conversation's faults, its cheapest edits and ``repaired_sha256``, the
    digest of what they leave."""
    audits = written(audit_conversations(turns), "conversation-audits")
    digests = conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "id")
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.select(*audits.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
