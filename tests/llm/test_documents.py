"""Operators on documents against brute-force versions over small made-up texts."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridlens.llm import components, language_id, packing, piece_bpe, pseudonyms, quality, simhash, substrings, suffixes
from gridlens.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ordered(rows):
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: nulls, blanks, loops, copies, near copies, a repeated row."""
    rng = random.Random(7)
    rows = [(i if i % 9 else None, " ".join(rng.choice(("ab", "cd", "É")) for _ in range(rng.randrange(50)))) for i in range(50)]
    long = " ".join(f"w{i}" for i in range(300))
    return [*rows, (100, "x y " * 80), (101, "z " * 50), (102, None), (103, ""), (1, rows[1][1]), (104, long), (99, long + " End"),
            (105, long.replace("w150", "V")), (106, " \n\t ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like those the operators add."""
    df = spark.createDataFrame(texts, "doc_id long, text string")
    return df.withColumns({c: F.lit(1) for c in ("cut", "spans", "component_id", "f", "id", "mark", "n_words", "lang_pred", "places")})


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprint_groups(docs, texts):
    def fingerprint(text):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(i, t): fingerprint(t) for i, t in texts}
    ids = {}
    for (i, _), f in prints.items():
        if i is not None:
            ids[f] = min(i, ids.get(f, i))
    found = groups(sorted(ids), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for f, root in found.items():
        least[root] = min(ids[f], least.get(root, ids[f]))
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert got == {(i, f"{f:016x}", least[found[f]]) for (i, _), f in prints.items() if i is not None}


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, c), (None, a), (None, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_representatives(table)
    assert ordered(map(tuple, kept.collect())) == ordered([(1, a), (2, b), (3, c), (None, a), (None, a)])


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("short_list", [3, 1000])
def test_crowded_posting_lists_lose_no_link(spark, distance, short_list):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({simhash._signed(c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))})) for c in centres for _ in range(60)})
    links = simhash.close_pairs(spark.createDataFrame([(f,) for f in prints], "f long"), distance, short_list)
    got = {(r.node, r.component) for r in components.connected_components(links).collect()}
    want = groups(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    size = Counter(want.values())
    assert got == {(n, c) for n, c in want.items() if size[c] > 1}


@pytest.mark.parametrize("window", [12, 35])
def test_repeated_passages(docs, texts, window):
    words = [WORD.findall(t or "") for _, t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    want = []
    for (doc, _), w in zip(texts, words):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        want.append((doc, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = substrings.remove_repeats(docs, window).select("doc_id", "cut.n_words", "cut.n_removed", "cut.text")
    assert ordered(map(tuple, got.collect())) == ordered(want)


def test_window_hashes_leave_the_disk_before_texts_are_shuffled(spark, docs):
    def tables():
        return {e.path for e in os.scandir(checkpoint_root(spark).removeprefix("file:")) if e.name.startswith(("repeated-", "stretch-"))}

    before = tables()
    substrings.remove_repeats(docs, 12)
    kept = [spark.read.parquet(path).columns for path in tables() - before]
    assert kept and not any("windows" in columns for columns in kept)


def assert_bytes_as_counted(docs, texts, window):
    first = {}
    for doc, text in texts:
        raw = (text or "").encode()
        for i in range(len(raw) - window + 1) if doc is not None else ():
            first[raw[i:i + window]] = min(doc, first.get(raw[i:i + window], doc))
    want = []
    for doc, text in texts:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - window + 1) if doc is not None and first[raw[i:i + window]] < doc for j in range(i, i + window)}
        spans = sum(j - 1 not in gone for j in gone)
        want.append((doc, len(raw), len(gone), spans, bytes(b for j, b in enumerate(raw) if j not in gone)))
    got = suffixes.remove_repeats(docs, window).select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
    assert ordered((*r[:4], bytes(r[4])) for r in got.collect()) == ordered(want)


@pytest.mark.parametrize("window", [30, 50])
def test_repeated_bytes(docs, texts, window):
    assert_bytes_as_counted(docs, texts, window)


def test_repeated_bytes_go_from_every_place_in_a_document(spark):
    """Made-up documents that repeat a passage of which an earlier one has a part."""
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    rows = []
    for i in range(20):
        passage = noise(300)
        rows.append((i, noise(80) + passage[rng.randrange(60):-rng.randrange(1, 60)] + noise(80)))
        rows.append((100 + i, "".join(noise(70) + passage for _ in range(3))))
    assert_bytes_as_counted(spark.createDataFrame(rows, "doc_id long, text string"), rows, 50)


def test_copies_that_begin_inside_a_piece_are_few_places(spark):
    """Made-up documents, each with a part of an earlier one between other bytes."""
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    rows = []
    for i in range(30):
        text = noise(1000)
        rows += [(i, text), (100 + i, noise(200).upper() + "_" + text[150 + i:850] + "_" + noise(200).upper())]
    found = suffixes.repeated_places(spark.createDataFrame(rows, "doc_id long, text string"), 50).toPandas()
    assert found["n"].sum() == sum(700 - i - 49 for i in range(30))
    assert (found["n"] == 1).sum() < 30


def test_longest_prefix_shared_with_a_smaller_id():
    rng = random.Random(2)
    for _ in range(200):
        texts = sorted({bytes(rng.choices(b"ab", k=8)) for _ in range(rng.randrange(1, 30))})
        ids = [rng.randrange(12) for _ in texts]
        before = [0, *map(suffixes.common_prefix, texts, texts[1:])]
        want = [max((suffixes.common_prefix(t, u) for u, j in zip(texts, ids) if j < i), default=0) for t, i in zip(texts, ids)]
        assert suffixes.shared_with_smaller(ids, before) == want


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(40))) for _ in range(5)]
    got = list(suffixes.merged([suffixes.decoded(*suffixes.front_coded(r)) for r in runs]))
    assert [t for t, _, _ in got] == sorted(t for r in runs for t in r)
    assert all(suffixes.common_prefix(a[0], b[0]) == b[1] for a, b in zip(got, got[1:]))


def test_one_suffix_settles_all_windows_around_its_anchor():
    rng = random.Random(3)
    window, gram = 8, 3
    texts = [bytes(rng.choices(b"ab", k=40)) for _ in range(12)]
    rows = []
    for i, raw in enumerate(texts):
        anchors = [min(range(a, a + window - gram + 1), key=lambda j: raw[j:j + gram]) for a in range(len(raw) - window + 1)]
        for anchor in sorted(set(anchors)):
            a, n = anchors.index(anchor), anchors.count(anchor)
            rows.append((suffixes.turned(raw, a, anchor, a + n + window - 1), (i, 0, a, n)))
    rows.sort()
    turned = [t for t, _ in rows]
    prefix = np.array([0, *map(suffixes.common_prefix, turned, turned[1:])])
    found = suffixes.windows_of_smaller(turned, prefix, np.array([p for _, p in rows], suffixes.PLACE), window, gram)
    got = sorted((i, at + k) for i, _, at, n in found.tolist() for k in range(n))
    want = [(i, a) for i, raw in enumerate(texts) for a in range(len(raw) - window + 1) if any(raw[a:a + window] in t for t in texts[:i])]
    assert got == want and 0 < len(want)


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [(1000, "x<|endoftext|>. İ. é don't o'. a b \x1c日本"), (1001, "<|startoftext|>a")]
    table = docs.sparkSession.createDataFrame([*texts, *odd], "doc_id long, text string").where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(table, path, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.offset == 0 and r.length & (r.length - 1) == 0 and r.length <= 64 for r in rows)
    joined = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(joined.setdefault(r.doc_id, [])) == r.start
        joined[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert joined == {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [2] for r in table.collect()}


def test_piece_ids_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = ["", None, " ", "  two  spaces ", "a\n\n b▁c <s>", "का, ab”. x_y it’s 2².", "日本🙂 naïve--code();\r\n\tx", "word " * 50]
    got = spark.createDataFrame([(t,) for t in rows], "t string").select("t", piece_bpe.encode_pieces(F.col("t"), path).alias("c")).collect()
    for r in got:
        ids = library.encode(r.t or "") + [library.eos_id()]
        assert r.c.ids == ids and r.c.decoded == library.decode(ids)


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for this test.
    text = ("card 4041894974608795 mail a.b@mail8.example.com ip 42.144.35.254 tel +1 (017) 555-7713!! on 1999-02-28 "
            "and 28/02/1999, account DE89370400440532013000, token = \"1beb58b8af68854f\", not 4041894974608796 or 999.1.1.1 or 1999-02-30")
    rows = [(1, text), (2, text), (3, None), (4, "plain"), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.p for r in table.select("doc_id", pseudonyms.pseudonymise(F.col("text"), "k").alias("p")).collect()}
    assert found[1] == found[2] and found[1].n_values == 8
    assert (found[3].text, found[4].text, found[5].text) == (None, "plain", "")
    new = found[1].text
    assert re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", new)) != "" and "4041894974608796" in new and "1999-02-30" in new
    for value in ("4041894974608795", "a.b@mail8", "42.144.35.254", "555-7713", "1999-02-28", "28/02/1999", "DE8937", "1beb58b8af68854f"):
        assert value not in new
    card = re.search(r"card (\d{16})", new)[1]
    assert pseudonyms._luhn(card[:-1]) == int(card[-1])
    other = table.select(pseudonyms.pseudonymise(F.col("text"), "other").alias("p")).first().p.text
    assert other != new


@pytest.mark.parametrize("text", ["4111 1111 1111 1111 123", "4111111111111111 12/27", "no. 12 4111-1111-1111-1111", "77 4111111111111111-123"])
def test_card_numbers_beside_other_numbers(text):
    # Card numbers for trials, which no bank gives out.
    card = re.search(r"4111.?1111.?1111.?1111", text)[0]
    alone = pseudonyms.replacer(b"k")(card)[0]
    assert alone != card and pseudonyms.replacer(b"k")(text) == (text.replace(card, alone), 1)


@pytest.mark.parametrize("value", [
    "(415) 555-2671", "415-555-2671", "415.555.2671", "1 415 555 2671", "030 1234567", "(0171) 123 45 67", "0171/1234567", "01 23 45 67 89",
    "020 7946 0958", "0049 30 1234567", "+14155552671", "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034", "2024/03/05", "2024.03.05", "2024-03-05"])
def test_spellings(value):
    # Values made up for this test, or examples that belong to nobody.
    replace = pseudonyms.replacer(b"k")
    new, n = replace(value)
    assert n == 1 and new != value and re.sub(r"\w", "x", new) == re.sub(r"\w", "x", value)
    for text in ("see {}.", "({}), then", "{} EUR 5", "{} 4111 1111 1111 1111"):
        assert replace(text.format(value))[0].startswith(text.format(new)[:text.index("{") + len(new)])
    assert "1111 1111" not in replace(f"{value} 4111 1111 1111 1111")[0]


def test_values_in_other_spellings_stay_linked():
    # Examples that belong to nobody.
    replace = pseudonyms.replacer(b"k")
    assert replace("DE89 3704 0044 0532 0130 00")[0].replace(" ", "") == replace("DE89370400440532013000")[0]
    assert replace("+1 415 555 2671")[0] == "+1 " + replace("415 555 2671")[0]
    day = replace("2024-03-05")[0]
    assert replace("2024-03-05T10:00") == (f"{day}T10:00", 1) and replace("2024/03/05")[0] == day.replace("-", "/")


def test_rows_of_figures_are_no_cards():
    years = " ".join(map(str, range(1950, 2030)))
    assert pseudonyms.replacer(b"k")(years) == (years, 0)


def test_dates_move_by_different_numbers_of_days():
    days = [date(1999, 1, 1) + timedelta(n) for n in range(365)]
    new = [date.fromisoformat(pseudonyms._date(d.isoformat(), b"k") or d.isoformat()) for d in days]
    assert len(set(new)) == 365 and all(d.year // 100 == 19 for d in new)
    assert len({b - a for a, b in zip(days, new)}) > 300


@pytest.mark.parametrize("text,n", [
    ("x" * 1_000_000 + " a@b.example.com", 1), ("x" * 1_000_000 + "@", 0), ("me@mail.example.com, " * 100_000, 100_000), ("a." * 300_000 + "@b.example.com", 1)])
def test_long_texts_take_linear_time(text, n):
    # Addresses made up for this test.
    start = time.monotonic()
    new, found = pseudonyms.replacer(b"k")(text)
    assert found == n and len(new) == len(text) and time.monotonic() - start < 10


@pytest.mark.parametrize("text,values", [
    ("a@b@c.example.com", ["b@c.example.com"]), ("-.x.y@c.example.com-z@d.example.org", ["x.y@c.example.com", "z@d.example.org"]), ("@c.example.com", []),
    ("@c.example.com@d.example.org", ["c.example.com@d.example.org"])])
def test_where_addresses_begin(text, values):
    # Addresses made up for this test.
    want = text
    for value in values:
        want = want.replace(value, pseudonyms.replacer(b"k")(value)[0])
    assert pseudonyms.replacer(b"k")(text) == (want, len(values))


def test_feistel_is_a_permutation():
    assert sorted(pseudonyms.permute(v, 7, 11, b"k", "t") for v in range(77)) == list(range(77))


def test_text_counts():
    text = "a b c d e f\na b c d e f\n# x$\n\n a"
    assert quality.count_text(text) == (15, 16, 2, 1, 12, 4)
    assert quality.count_text("") == (0, 0, 0, 0, 0, 0)
    for seed in range(30):
        words = random.Random(seed).choices([b"a", b"b"], k=seed * 2)
        count = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        assert quality.repeated_words(words) == len({j for i in range(len(words) - 4) if count[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)})


def test_quality_rejects_outliers_of_their_source(spark):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(60))
    rows = [(i, plain(), "en", "s") for i in range(150)]
    rows += [(200 + i, plain().replace(" ", "%%% "), "en", "s") for i in range(5)]
    rows += [(300, None, None, None), (301, "short", "en", None), (302, plain(), None, None)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(150)) and not any(got[200 + i].kept for i in range(5))
    assert got[300].base_failed and got[301].base_failed and got[302].kept


def test_quality_rejects_junk_of_a_rare_language(spark):
    """Texts made up for this test: too few rows to set a standard of their own."""
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(60))
    rows = [(i, plain(), "en", "s") for i in range(150)] + [(200 + i, plain().replace(" ", "%%% "), "xx", "s") for i in range(20)]
    rows += [(300 + i, plain(), "xx", "t") for i in range(20)]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(got[200 + i] for i in range(20)) and all(got[i] for i in (*range(150), *range(300, 320)))


def test_cutting_passages_keeps_all_columns(docs):
    kept = substrings.without_repeats(docs, 12)
    assert kept.dtypes == docs.dtypes and kept.where("cut <> 1 or spans <> 1").count() == 0


def test_languages(spark):
    """Two made-up languages with different letters; held-out rows are right."""
    rng = random.Random(3)
    letters = {"p": "abcdeklm", "q": "eiourstv"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang) for i in range(200) for lang in ("pq"[i % 2],)]
    rows += [(500, None, "p"), (501, "12 !?", "q"), (502, "kalm belak", None), (None, "sort vistu", "q")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(table).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[502].lang_pred == "p" and got[None].lang_pred == "q"
    kept = language_id.keep_identified(table)
    assert kept.columns == table.columns and kept.count() == len(rows) - 2
    assert language_id.identify(table.limit(0)).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert simhash.near_duplicates(empty).count() == substrings.remove_repeats(empty).count() == 0
    assert suffixes.remove_repeats(empty).count() == quality.judge(empty).count() == 0
