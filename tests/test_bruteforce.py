"""Queries without a SQL statement, checked against plain Python / pandas re-derivations."""

import datetime as dt
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import sequential
from tickframe.plans import ingest, options

SHFE = "local_time exchange_time symbol bp0 bz0 ap0 az0 last lastsize volume turnover".split()
KRX = "local_time exchange_time symbol kind strike expiry bp0 bz0 ap0 az0 last lastsize volume turnover".split()
INTS = {"local_time", "bz0", "az0", "lastsize", "volume"}
DECS = {"bp0", "ap0", "last", "turnover", "strike"}
FIRST = {"SHFE": dt.date(2016, 5, 1), "KRX": dt.date(2017, 1, 1)}


def _date(text):
    if not re.fullmatch(r"2\d{7}", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def _parse(fields, names):
    if len(fields) != len(names):
        return None
    row = {}
    for name, value in zip(names, fields):
        if name in INTS:
            if not re.fullmatch(r"[+-]?\d+", value) or not -(2**63) <= int(value) < 2**63:
                return None
            row[name] = int(value)
        elif name in DECS:
            if value == "nan":
                row[name] = None
            elif re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value):
                row[name] = float(value)
            else:
                return None
        elif name == "exchange_time":
            ok = re.fullmatch(r"[+-]?\d+", value) and 0 <= int(value) < 4102444800000
            row[name] = int(value) if ok else None
        elif name == "symbol":
            if not value:
                return None
            row[name] = value
        elif name == "kind":
            if value not in ("F", "C", "P", "KTB"):
                return None
            row[name] = value
        elif name == "expiry":
            if not re.fullmatch(r"\d{8}", value):
                return None
            try:
                row[name] = dt.datetime.strptime(value, "%Y%m%d").date()
            except ValueError:
                return None
    return row


def brute_ingest(root):
    lines = pd.read_parquet(os.path.join(root, "dump_lines.parquet"))
    landing = pd.read_parquet(os.path.join(root, "landing_files.parquet"))
    manifest = pd.read_parquet(os.path.join(root, "store_manifest.parquet"))
    done = set(manifest[(manifest.store == "md") & manifest.complete].file_id)
    accepted, rejected = [], []
    for f in landing.itertuples():
        day = _date(f.file_name[:8])
        if f.market not in FIRST or day is None or day < FIRST[f.market] or f.file_id in done:
            continue
        if f.market == "SHFE" and f.has_metadata is not True:
            continue
        names = SHFE if f.market == "SHFE" else KRX
        seq = 0
        for ln in lines[lines.file_id == f.file_id].sort_values("line_no").itertuples():
            text = ln.line.rstrip(" ")
            if text == "" or text == " ".join(names):
                continue
            row = _parse(text.split(" "), names)
            if row is None:
                rejected.append((f.file_id, ln.line_no, seq, ln.line))
            else:
                accepted.append({"file_id": f.file_id, "seq": seq, "source_date": day, "market": f.market, **row})
            seq += 1
    return accepted, rejected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_plain_parser(spark, request, which):
    root = request.getfixturevalue(which)
    accepted, rejected = brute_ingest(root)
    got_rejects = sorted(tuple(r) for r in ingest.ingest_rejects(spark, root).collect())
    assert got_rejects == sorted(rejected)
    shfe = ingest.ingest_shfe_dumps(spark, root).drop("local_ts", "exchange_ts").collect()
    want = sorted((a["file_id"], a["seq"], a["symbol"], a["local_time"], a["exchange_time"], a["bp0"], a["turnover"]) for a in accepted if a["market"] == "SHFE")
    assert sorted((r.file_id, r.seq, r.symbol, r.local_time, r.exchange_time, r.bp0, r.turnover) for r in shfe) == want
    krx = ingest.ingest_krx_dumps(spark, root).collect()
    want = sorted((a["file_id"], a["seq"], a["kind"], a["strike"], a["expiry"]) for a in accepted if a["market"] == "KRX" and a["kind"] in ("F", "C", "P"))
    assert sorted((r.file_id, r.seq, r.kind, r.strike, r.expiry) for r in krx) == want


def _cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def _price(f, k, t, s, call):
    a = (math.log(f / k) + s * s * t / 2) / (s * math.sqrt(t))
    b = a - s * math.sqrt(t)
    return f * _cdf(a) - k * _cdf(b) if call else k * _cdf(-b) - f * _cdf(-a)


def test_option_chain_matches_pandas(spark, sf0001):
    root = sf0001
    ticks = pd.read_parquet(os.path.join(root, "option_ticks.parquet")).drop_duplicates(["file_id", "seq"]).sort_values(["file_id", "seq"])
    # Forward: the nearest future's latest two-sided quote strictly before each option row.
    fwd = {}
    for fid, g in ticks.groupby("file_id"):
        futs = g[(g.kind == "F") & (g.expiry >= g.source_date)]
        if futs.empty:
            continue
        sym = futs.sort_values(["expiry", "symbol"]).symbol.iloc[0]
        last = None
        for r in g.itertuples():
            if r.kind in ("C", "P"):
                fwd[(fid, r.seq)] = last
            if r.symbol == sym and r.bp0 > 0 and r.ap0 > 0:
                last = (r.bp0 + r.ap0) / 2
    got = {(r.file_id, r.seq): r.forward for r in options.option_forward(spark, root).collect()}
    assert {k: v for k, v in got.items() if v is not None} == {k: v for k, v in fwd.items() if v is not None}

    vols = options.tick_implied_vols(spark, root).toPandas()
    front = options.option_front_ticks(spark, root).toPandas().merge(vols, on=["file_id", "seq"])
    # Law: repricing at raw_vol returns the mid.
    for r in front.dropna(subset=["raw_vol"]).itertuples():
        t = (r.expiry - r.source_date).days / 365
        assert _price(r.forward, r.strike, t, r.raw_vol, r.kind == "C") == pytest.approx(r.mid, abs=1e-6)

    # Knots: per file, minute and strike, the latest out-of-the-money row with a vol.
    front["bucket"] = front.local_time // 60_000_000_000
    bf = front.sort_values("seq").groupby(["file_id", "bucket"]).forward.last().dropna().rename("bfwd").reset_index()
    k = front.dropna(subset=["raw_vol"]).merge(bf, on=["file_id", "bucket"])
    k = k[k.kind == np.where(k.strike < k.bfwd, "P", "C")].sort_values("seq").groupby(["file_id", "bucket", "strike"]).tail(1)
    snaps = options.option_vol_snapshots(spark, root).toPandas()
    assert len(snaps) == len(k)
    assert set(zip(snaps.file_id, snaps.seq)) == set(zip(k.file_id, k.seq))

    # Linear smile at every listed strike equals numpy interpolation (flat beyond the ends).
    smile = options.option_smile_linear(spark, root).toPandas()
    for (fid, start), g in smile.groupby(["file_id", "bucket_start"]):
        kn = snaps[(snaps.file_id == fid) & (snaps.bucket_start == start)].sort_values("moneyness")
        want = np.interp(g.moneyness, kn.moneyness, kn.raw_vol)
        assert np.allclose(g.vol, want, atol=1e-12)

    # Theoretical quotes and greeks from the previous minute's cubic smile.
    theo = options.theo_quotes(spark, root).toPandas()
    greeks = options.option_greeks(spark, root).toPandas()
    fq = options.option_forward(spark, root).toPandas()
    rows = front.merge(theo, on=["file_id", "seq"]).merge(greeks, on=["file_id", "seq"]).merge(fq[["file_id", "seq", "fut_bid", "fut_ask"]], on=["file_id", "seq"])
    checked = 0
    for r in rows.dropna(subset=["smile_vol", "fut_bid"]).itertuples():
        t = (r.expiry - r.source_date).days / 365
        pb, pa = _price(r.fut_bid, r.strike, t, r.smile_vol, r.kind == "C"), _price(r.fut_ask, r.strike, t, r.smile_vol, r.kind == "C")
        assert r.theo_bid == pytest.approx(min(pb, pa), abs=1e-9)
        assert r.theo_ask == pytest.approx(max(pb, pa), abs=1e-9)
        d1 = (math.log(r.forward / r.strike) + r.smile_vol**2 * t / 2) / (r.smile_vol * math.sqrt(t))
        assert r.delta == pytest.approx(_cdf(d1) - (0 if r.kind == "C" else 1), abs=1e-9)
        assert r.vega == pytest.approx(r.forward * math.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi) * math.sqrt(t), rel=1e-9)
        checked += 1
    assert checked > 0


def test_latest_values_at_several_offsets_match_a_plain_search(spark):
    rng = random.Random(4)
    values = [(rng.choice("ab"), rng.randrange(0, 400), k, float(k)) for k in range(300)]
    probes = [(rng.choice("abc"), rng.randrange(-20, 420), k) for k in range(80)]
    offsets = [-70, -5, 0, 5, 60]
    found = sequential.latest_at(
        spark.createDataFrame(probes, "key string, t long, n long"),
        spark.createDataFrame(values, "key string, t long, seq long, v double"),
        ["key"], "t", "seq", "v", offsets, 50,
    )
    for row in found.collect():
        before = lambda x: max(((t, seq, v) for key, t, seq, v in values if key == row.key and t <= x), default=(0, 0, None))[2]
        assert row._at == [before(row.t + offset) for offset in offsets]
    assert found.count() == len(probes)
