"""Mixing, ranked search and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import conversations, jobs, mixing, ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLASHES = ("size", "words", "part", "start", "place", "rank", "score", "item_id", "terms", "copy", "audit", "fault")


def with_clashing_columns(df):
    return df.withColumns({c: F.lit(1) for c in CLASHES if c not in df.columns})


# ------------------------------------------------------------ mixing

@pytest.fixture(scope="module")
def mixed_rows():
    """Made-up rows: one source of very few words, null and blank texts, repeated rows."""
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(60), rng.choice(("b", "c", "c", None))) for i in range(300)]
    return [*rows, (900, "tiny source", "a"), (900, "tiny source", "a"), (901, None, "b"), (None, " \n", "c"), (None, "x " * 4000, "c")]


def test_mix_gives_sources_their_targets(spark, mixed_rows):
    docs = with_clashing_columns(spark.createDataFrame(mixed_rows, "doc_id long, text string, source string"))
    mixed = mixing.mix(docs).collect()
    size = Counter()
    for _, text, source in mixed_rows:
        size[source] += len(WORD.findall(text or ""))
    total = sum(size.values())
    # "a" (weight 5) is full at three times its size; b, c and null weigh 2, 1 and 5.
    want = {"a": 3 * size["a"]}
    for source, weight in (("b", 2), ("c", 1), (None, 5)):
        want[source] = (total - want["a"]) * weight / 8
    if want[None] > 3 * size[None]:
        want[None] = 3 * size[None]
        for source, weight in (("b", 2), ("c", 1)):
            want[source] = (total - want["a"] - want[None]) * weight / 3
    assert all(math.isclose(r.target, want[r.source]) for r in mixed)
    given = Counter()
    for r in mixed:
        given[r.source] += r.words
    assert all(abs(given[s] - want[s]) <= len(want) for s in want) and sum(given.values()) <= total
    used = sorted((r.position, r.words) for r in mixed if r.words)
    assert all(a + n == b for (a, n), (b, _) in zip(used, used[1:])) and used[0][0] == 0
    assert len(mixing.taken(mixing.mix(docs)).collect()) == len(mixed_rows)


def test_mix_interleaves_sources(spark):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(3, 1)).where("words > 0").collect()
    half = [r for r in mixed if r.position < 2000]
    assert abs(sum(r.words for r in half if r.source == "a") - 1500) <= 20


def test_mix_is_repeatable_and_keeps_texts(spark):
    rows = [(i, " ".join(f"{i}-{j}" for j in range(i % 7)), "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.texts_in_order(mixing.mix(docs), docs).collect()
    again = mixing.texts_in_order(mixing.mix(docs.orderBy(F.desc("doc_id"))), docs).collect()
    assert first == again and [r.position for r in first] == sorted(r.position for r in first)
    texts = dict(r[:2] for r in rows)
    assert all(texts[r.doc_id].startswith(r.text) for r in first)


# ------------------------------------------------------------ ranked search

def test_search_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n)) + rng.choice(("!", "", "-Z9", "\x00"))
    docs = [(i, text(rng.randrange(80))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, text(30_000)), (5, docs[5][1])]
    items = [(i, text(12)) for i in range(15)] + [(20, None), (21, "unseen-term"), (22, "a a a b")]
    # Several trees, and one query block after another.
    monkeypatch.setattr(ranking, "QUERIES", 7)
    table = lambda rows, key: with_clashing_columns(spark.createDataFrame(rows, f"{key} long, text string"))
    got = ranking.best_documents(table(docs, "doc_id"), table(items, "item_id").select("item_id", "text"), k=10)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    want = []
    for item, query in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(query) if c[t])
            scores += [(-score, doc)] * (score > 0)
        want += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:10])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_ball_tree_leaves_most_leaves_closed():
    rng = np.random.default_rng(2)
    groups = rng.integers(0, 16, 2000)
    term = np.concatenate([g * 20 + np.sort(rng.choice(20, 8, replace=False)) for g in groups])
    vectors = ranking.Rows(np.arange(2000) * 8, term, rng.integers(500, 1000, len(term)))
    tree = ranking.BallTree(vectors, 320)
    queries = np.zeros((16, 320))
    for g in range(16):
        queries[g, g * 20:g * 20 + 8] = 1000
    best = [ranking.Best(10) for _ in queries]
    opened = ranking.search(tree, np.arange(2000), queries, best)
    leaves = sum(len(r) <= ranking.LEAF for r in leaf_rows(tree.root))
    assert opened < 0.5 * leaves * len(queries)
    for query, found in zip(queries, best):
        scores = vectors.times(query.astype(np.int64))
        order = np.lexsort([np.arange(2000), -scores])[:10]
        assert found.ids.tolist() == order.tolist() and found.scores.tolist() == scores[order].tolist()


def leaf_rows(node):
    return [r for c in node.children for r in leaf_rows(c)] if node.children else [node.rows]


# ------------------------------------------------------------ conversations

def cheapest(turns):
    """(cost, audit, repaired lines) by search in order of cost, then audit."""
    follow = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
    ahead, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, said, lines = heapq.heappop(ahead)
        if (i, said) in seen:
            continue
        seen.add((i, said))
        if i == len(turns) and said in (0, 3):
            return cost, audit, lines
        options = []
        for role in ("user", "assistant"):
            options.append((2, "I", i, role, ""))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(ahead, (cost + 3, audit + "D", i + 1, said, lines))
            if fault in (0, 3):
                extra = int(fault == 3)
                options += [(extra, "K", i + 1, role, text)] + [(extra + 2, "R", i + 1, r, text) for r in ("user", "assistant")]
        for price, edit, to, role, text in options:
            if (role[:1], said) in follow:
                heapq.heappush(ahead, (cost + price, audit + edit, to, follow[role[:1], said], (*lines, f"{role}:{text}")))


def judged(rows):
    """All columns of one conversation's result by the rules."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    seen, turns, faults = set(), [], [0] * 4
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = 1 if not end else 2 if (role, text) in seen else 0 if end[-1] in ".!?" else 3
        seen.add((role, text))
        turns.append((role, text, fault))
        faults[fault] += 1
    numbers = {n for n, *_ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    return (gaps, *faults[1:], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_search(spark):
    """Turns made up for this test, with every kind of fault."""
    rng = random.Random(5)
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "Yes!  ", "é."]
    rows = [(c, rng.choice((None, *range(9))), rng.choice(("user", "assistant", "system", "tool", "", None)) if rng.random() < 0.3
             else ("user", "assistant")[i % 2], rng.choice(texts)) for c in (None, *range(150)) for i in range(rng.randrange(1, 11))]
    table = with_clashing_columns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    by_conversation = {}
    for c, *turn in rows:
        by_conversation.setdefault(c, []).append(turn)
    got = {r[0]: tuple(r)[1:] for r in jobs.repaired_conversations(table).collect()}
    assert got == {c: judged(turns) for c, turns in by_conversation.items()}
    assert jobs.repaired_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_long_conversations_are_ranked_in_blocks(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    names = ("system", "user", "assistant", "tool")
    for length in (0, 1, 2, 7, 400):
        codes = bytes(rng.choice((0, 1, 1, 2, 2, 3)) + rng.choice((0, 0, conversations.MUST_GO, conversations.CUT_OFF)) for _ in range(length))
        turns = [(names[c & 3], "x", 1 if c & conversations.MUST_GO else 3 if c & conversations.CUT_OFF else 0) for c in codes]
        assert conversations.cheapest_edits(codes) == cheapest(turns)[:2]
