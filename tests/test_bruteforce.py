"""The Spark jobs against straightforward Python versions of the same rules,
over the sf0.01 tables (small enough to loop over in the test process)."""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timedelta, timezone

import pandas as pd
import pytest

from gridlens.plans import grid_jobs, ingest
from tests.conftest import rows_equal, spark_rows


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return None if math.isnan(f) or v.strip().lower() in ("nan", "inf", "-inf", "infinity") else f
    return None


def _parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def _iso_utc(s):
    if not isinstance(s, str):
        return None
    try:
        d = datetime.fromisoformat(s)
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(timezone.utc).replace(tzinfo=None)
    return d


def _pdf(duck, table):
    return duck.execute(f"SELECT * FROM {table}").fetchdf()


def test_flatten_load_curve(spark, duck, sf001):
    expected = []
    for pid, body in duck.execute("SELECT payload_id, body FROM load_payloads").fetchall():
        doc = _parse(body)
        if not isinstance(doc, dict) or not isinstance(doc.get("consumption"), list):
            continue
        for entry in doc["consumption"]:
            if not isinstance(entry, dict) or not isinstance(entry.get("values"), list):
                continue
            kind = entry.get("type") or "D"
            for rec in entry["values"]:
                if not isinstance(rec, dict):
                    continue
                ts = _iso_utc(rec.get("start_date"))
                if ts is None:
                    continue
                expected.append((pid, ts, _num(rec.get("value")), kind))
    ours = spark_rows(ingest.flatten_load_curve(spark, sf001))
    rows_equal(ours, expected)


def test_flatten_indicator(spark, duck, sf001):
    expected = []
    for pid, indicator, body in duck.execute("SELECT payload_id, indicator, body FROM indicator_payloads").fetchall():
        doc = _parse(body)
        if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
            continue
        for rec in doc[1]:
            if not isinstance(rec, dict):
                continue
            d, v = rec.get("date"), _num(rec.get("value"))
            if v is None or not isinstance(d, str) or not re.fullmatch(r"\d{4}", d) or not 2000 <= int(d) <= 2023:
                continue
            country = rec.get("country") if isinstance(rec.get("country"), dict) else {}
            expected.append((pid, rec.get("countryiso3code"), country.get("value"), int(d), v, indicator))
    rows_equal(spark_rows(ingest.flatten_indicator(spark, sf001)), expected)


def _period(p):
    if not isinstance(p, str):
        return None
    if re.fullmatch(r"\d{4}-\d{2}", p):
        p = p + "-01"
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", p):
        return None
    try:
        return datetime.strptime(p, "%Y-%m-%d")
    except ValueError:
        return None


def test_commodity_bundle(spark, duck, sf001):
    codes = {"NG": ("NGA", "Nigeria"), "GA": ("GAB", "Gabon"), "AO": ("AGO", "Angola"), "LY": ("LBY", "Libya"),
             "DZ": ("DZA", "Algeria"), "GQ": ("GNQ", "Equatorial Guinea"), "CG": ("COG", "Congo")}
    expected = []
    for pid, route, body in duck.execute("SELECT payload_id, route, body FROM commodity_payloads").fetchall():
        doc = _parse(body)
        data = doc.get("response", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("response"), dict) else None
        if not isinstance(data, list):
            continue
        for rec in data:
            ts, v = _period(rec.get("period")), _num(rec.get("value"))
            if ts is None or v is None:
                continue
            if route == "petroleum/pri/spt/data":
                metric = "oil_price_" + (rec.get("product") or "crude").lower()
                expected.append((pid, ts, "GLOBAL", "Global", "global", metric, v, "USD_per_barrel", "eia", "ok"))
            elif route == "natural-gas/pri/fut/data" and rec.get("series") in (None, "RNGC1"):
                expected.append((pid, ts, "GLOBAL", "Global", "global", "gas_price_henry_hub", v, "USD_per_mmbtu",
                                 "eia", "ok"))
            elif route == "international/data" and str(rec.get("productId")) in ("None", "53"):
                iso, name = codes.get(rec.get("countryRegionId"), ("UNK", "Unknown"))
                expected.append((pid, ts, iso, name, "africa", "oil_production_kbd", v, "thousand_barrels_per_day",
                                 "eia", "ok"))
    rows_equal(spark_rows(ingest.commodity_bundle(spark, sf001)), expected)


def _grid_expected(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.drop_duplicates(["grid_id", "date"]).sort_values(["grid_id", "date"])
    out = []
    for gid, g in pdf.groupby("grid_id"):
        by_day = {r.date: r for r in g.itertuples(index=False)}
        last_maint, run, prev = None, 0, None
        for r in g.itertuples(index=False):
            if r.maintenance is True or (r.maintenance is not None and not pd.isna(r.maintenance) and bool(r.maintenance)):
                last_maint = r.date
            low = r.generation_mw is not None and not pd.isna(r.generation_mw) and r.generation_mw < 2000
            run = (run + 1 if prev is not None and r.date - prev == timedelta(days=1) else 1) if low else 0
            prev = r.date if low else None
            nxt = by_day.get(r.date + timedelta(days=1))
            label = None if nxt is None or pd.isna(nxt.outage) else int(nxt.outage)
            dsm = (r.date - last_maint).days if last_maint is not None else None
            out.append((int(gid), r.date, dsm, run, label))
    return out


def test_temporal_features(spark, duck, sf001):
    pdf = _pdf(duck, "grid_readings")
    pdf["date"] = pd.to_datetime(pdf["date"]).dt.date
    expected = _grid_expected(pdf)
    ts = grid_jobs.training_set(spark, sf001).select("grid_id", "date", "days_since_maintenance",
                                                     "consecutive_low_gen", "outage_24h")
    rows_equal(spark_rows(ts), expected)


def test_stratified_split_is_exact_and_stable(spark, sf001):
    split = grid_jobs.stratified_split(spark, sf001)
    rows = spark_rows(split)
    n = len(rows)
    test = [r for r in rows if r[3] == "test"]
    assert len(test) == math.ceil(0.2 * n - 1e-9)
    for label in (0, 1):
        n_c = sum(1 for r in rows if r[2] == label)
        t_c = sum(1 for r in test if r[2] == label)
        assert abs(t_c - 0.2 * n_c) <= 1
    again = spark_rows(grid_jobs.stratified_split(spark, sf001).repartition(5))
    assert sorted(rows) == sorted(again)


def test_auc_matches_pairwise_count(spark, sf0001):
    from gridlens.operators import grid as g
    from gridlens.operators.evaluation import classifier_metrics

    labelled = g.rule_risk(grid_jobs.training_set(spark, sf0001)).filter("outage_24h is not null")
    got = classifier_metrics(labelled, "rule_probability").collect()[0]
    pairs = [(r[0], r[1]) for r in labelled.select("rule_probability", "outage_24h").collect()]
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y != 1]
    wins = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg)
    assert got["auc"] == pytest.approx(round(wins / (len(pos) * len(neg)), 3), abs=1e-9)
    tp = sum(1 for p, y in pairs if p > 0.5 and y == 1)
    pp = sum(1 for p, _ in pairs if p > 0.5)
    assert got["precision"] == pytest.approx(round(tp / pp, 3), abs=1e-9)
    assert got["recall"] == pytest.approx(round(tp / len(pos), 3), abs=1e-9)


def _first_per_key(records):
    """records: (order, key, row); keep the row with the smallest order per key."""
    best = {}
    for order, key, row in records:
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [row for _, row in best.values()]


def test_ingest_load_curves_first_wins(spark, duck, sf001):
    recs = []
    for pid, at, body in duck.execute("SELECT payload_id, requested_at, body FROM load_payloads").fetchall():
        doc = _parse(body)
        if not isinstance(doc, dict) or not isinstance(doc.get("consumption"), list):
            continue
        for ei, entry in enumerate(doc["consumption"]):
            if not isinstance(entry, dict) or not isinstance(entry.get("values"), list):
                continue
            for vi, rec in enumerate(entry["values"]):
                ts = _iso_utc(rec.get("start_date")) if isinstance(rec, dict) else None
                if ts is None:
                    continue
                row = (ts, "FR", "France", "europe", "demand_mw", _num(rec.get("value")), "MW", "rte", "ok")
                recs.append(((at, pid, ei, vi), ts, row))
    rows_equal(spark_rows(ingest.ingest_load_curves(spark, sf001)), _first_per_key(recs))


def test_ingest_world_indicators_first_wins(spark, duck, sf001):
    codes = {"EG.USE.ELEC.KH.PC": ("per_capita_kwh", "kWh"), "EG.ELC.ACCS.ZS": ("access_pct", "pct"),
             "EG.ELC.RNEW.ZS": ("renewables_pct", "pct")}
    recs = []
    for pid, ind_code, at, body in duck.execute(
            "SELECT payload_id, indicator, requested_at, body FROM indicator_payloads").fetchall():
        doc = _parse(body)
        if ind_code not in codes or not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
            continue
        metric, unit = codes[ind_code]
        for ri, rec in enumerate(doc[1]):
            if not isinstance(rec, dict):
                continue
            d, v, cc = rec.get("date"), _num(rec.get("value")), rec.get("countryiso3code")
            if v is None or cc is None or not isinstance(d, str) or not re.fullmatch(r"\d{4}", d) \
                    or not 2000 <= int(d) <= 2023:
                continue
            ts = datetime(int(d), 1, 1)
            country = rec.get("country") if isinstance(rec.get("country"), dict) else {}
            row = (ts, cc, country.get("value"), "africa", metric, v, unit, "worldbank", "ok")
            recs.append(((at, pid, ri), (ts, cc, metric), row))
    rows_equal(spark_rows(ingest.ingest_world_indicators(spark, sf001)), _first_per_key(recs))


def test_ingest_commodity_feeds_first_wins(spark, duck, sf001):
    expected_bundle = {}
    for r in spark_rows(ingest.commodity_bundle(spark, sf001)):
        expected_bundle.setdefault(r[0], []).append(r)
    recs = []
    meta = {pid: at for pid, at in duck.execute("SELECT payload_id, requested_at FROM commodity_payloads").fetchall()}
    for pid, route, body in duck.execute("SELECT payload_id, route, body FROM commodity_payloads").fetchall():
        doc = _parse(body)
        data = doc.get("response", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("response"), dict) else None
        if not isinstance(data, list):
            continue
        kept = 0
        for ri, rec in enumerate(data):
            ts, v = _period(rec.get("period")), _num(rec.get("value"))
            if ts is None or v is None:
                continue
            if route == "natural-gas/pri/fut/data" and rec.get("series") not in (None, "RNGC1"):
                continue
            if route == "international/data" and str(rec.get("productId")) not in ("None", "53"):
                continue
            if route not in ("petroleum/pri/spt/data", "natural-gas/pri/fut/data", "international/data"):
                continue
            row = expected_bundle[pid][kept]
            kept += 1
            recs.append(((meta[pid], pid, ri), (row[1], row[2], row[5]), row[1:]))
    rows_equal(spark_rows(ingest.ingest_commodity_feeds(spark, sf001)), _first_per_key(recs))
