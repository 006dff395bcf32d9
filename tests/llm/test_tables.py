"""Web archives, vectors and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from gridlens.llm import vectors, warc
from gridlens.llm.storage import new_work_dir


def test_archives_round_trip(spark):
    # Payloads made up to hold whole records and bare version lines.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "u", "x" * 150 + inner + "y"), (2, None, None), (3, "a\r\nb", inner), (4, "u", "WARC/1.1\r\n" * 3), (5, "u", "\r\n\r\n"),
            (None, "u", "x" * 150), (6, "u", "é" * 200), (7, "u", "é" * 200), (8, "u", "x" * 150 + inner + "y"), (9, "u", "short"), (10, "u", "short")]
    path = new_work_dir(spark, "archives-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {7: 6, 8: 1}
    for page, _, html in rows:
        assert got[page].payload_bytes == len((html or "").encode())
        if page not in (7, 8):
            assert bytes(got[page].payload).decode() == (html or "")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_with_odd_urls_in_many_splits(spark, compression):
    """URLs and pages made up to look like headers after characters that some take for line ends."""
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nab"
    urls = [f"http://x.example/{c}Content-Length: 3" for c in ("\u2028", "\u0085", "\u2029", "\r\n", "é ü", "%41?a=b&c+d")]
    rows = [(i, urls[i % 6], f"{i} " + inner * (i % 3) + "\u2028Content-Length: 1\r\n" * 20) for i in range(120)]
    path = new_work_dir(spark, "archives-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i: html for i, _, html in rows}
    assert spark.read.text(path).where(r"value like 'WARC-Target-URI%' and value rlike '[^\\x20-\\x7E\r]'").count() == 0


def test_archives_keep_every_payload_of_an_id(spark):
    rows = [(1, "u", "a" * 200), (2, "u", "a" * 200), (2, "u", "b" * 200)]
    path = new_work_dir(spark, "archives-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {(r.page_id, r.record_type, bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()}
    assert got == {(1, "response", "a" * 200), (2, "revisit", ""), (2, "response", "b" * 200)}


def test_vector_links_count_at_both_ends(spark):
    """On a circle all differences point straight across the lists' borders."""
    angle = np.random.default_rng(6).uniform(0, 2 * np.pi, 400)
    x = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    assert [got[i] for i in range(400)] == ((x @ x.T >= 0.9).sum(1) - 1).tolist()


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.3])).tolist()) for i in range(400)]
    x = np.array([e for _, e in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    label = np.arange(400)
    for _ in range(400):
        np.minimum.at(label, np.nonzero(close)[0], label[np.nonzero(close)[1]])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(400)] == list(zip(close.sum(1).tolist(), label.tolist()))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_vector_links_across_many_lists(spark, monkeypatch):
    """Partners at every cosine from 0.9 on, in lists so short that most pairs are parted."""
    monkeypatch.setattr(vectors, "LIST", 40)
    monkeypatch.setattr(vectors, "BLOCK", 100)
    rng = np.random.default_rng(8)
    one = rng.normal(size=(2000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 1, 2000)[:, None]
    x = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * away])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in vectors.near_duplicates(table).orderBy("vec_id").collect()])
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum()
    # Whoever finds a link, it counts for both ends.
    assert (got[:2000] == got[2000:])[want[:2000] + want[2000:] == 2].all()
    whole = np.array([r.n_links for r in vectors.near_duplicates(table, probes=10_000).orderBy("vec_id").collect()])
    assert (whole == want).all()


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(5)] + [(10, [1.0, 0.01]), (11, [1.0, 0.0]), (12, [0.0, 1.0]), (13, [5.0]), (14, [1e-30]), (15, [1e200, 1e198])]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in (10, 11, 12, 13, 14, 15)] == [2, 2, 0, 1, 1, 2]
    assert got[11].component_id == got[15].component_id == 10 and got[14].component_id == 13


def test_pipeline_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == columns, name
    packed = corpus_pipeline.run(spark, odd_dir)
    totals = packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert totals and all(r["sum(length)"] == r["max(doc_tokens)"] for r in totals)
