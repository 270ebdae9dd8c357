"""Queries without a SQL statement: brute-force re-derivations, exact rank checks for the quantile
sketches, a NumPy least-squares fit, and consistency between layouts of the same panel."""

import datetime as dt
import math
import os
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import timeline, training
from tickframe.plans import futures, ingest, options
from tickframe.sources.tables import read_table
from test_bruteforce import brute_ingest

OFFSETS = (-300, -60, -30, -10, -5, -1, 5, 10, 30, 60, 300)


def _wmid(r, tick):
    if not (r.bp0 > 0 and r.ap0 > 0 and r.bz0 + r.az0 > 0) or tick is None:
        return None
    if r.ap0 - r.bp0 < 1.5 * tick:
        return (r.bp0 * r.az0 + r.ap0 * r.bz0) / (r.bz0 + r.az0)
    return (r.bp0 + r.ap0) / 2


def test_jump_moves_match_brute_force(spark, sf001):
    ticks = pd.read_parquet(os.path.join(sf001, "futures_ticks.parquet")).drop_duplicates(["file_id", "seq"])
    specs = pd.read_parquet(os.path.join(sf001, "contract_specs.parquet")).set_index("product").tick_size.to_dict()
    ticks["wmid"] = [_wmid(r, specs.get(r.symbol[:2])) for r in ticks.itertuples()]
    jumps = futures.jump_ticks(spark, sf001).toPandas()
    active = ticks.groupby(["file_id", "symbol"]).volume.max()
    active = active[active > 50000].reset_index()
    quotes = ticks.dropna(subset=["wmid"]).sort_values(["local_time", "seq"])
    want = {}
    for j in jumps.itertuples():
        for direction, size in (("up", j.up), ("down", j.down)):
            if size is None or (isinstance(size, float) and math.isnan(size)):
                continue
            tick = specs.get(j.symbol[:2])
            for resp in active[active.file_id == j.file_id].symbol:
                q = quotes[(quotes.file_id == j.file_id) & (quotes.symbol == resp)]
                times = q.local_time.to_numpy()

                def w(x):
                    i = np.searchsorted(times, x, side="right") - 1
                    return q.wmid.iloc[i] if i >= 0 else None

                base = w(j.local_time)
                want[(j.file_id, j.seq, direction, resp)] = [
                    None if base is None or w(j.local_time + b * 1_000_000_000) is None or tick is None
                    else (w(j.local_time + b * 1_000_000_000) - base) / tick
                    for b in OFFSETS
                ]
    got = futures.jump_moves(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        exp = want[(r.file_id, r.seq, r.direction, r.responder)]
        vals = [r[f"mv_{'m' if b < 0 else 'p'}{abs(b)}s"] for b in OFFSETS]
        for a, b in zip(vals, exp):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def _rank_ok(values, q, reported):
    values = np.sort(np.asarray(values))
    n = len(values)
    exact = math.ceil(q * n)
    lo = np.searchsorted(values, reported, side="left") + 1
    hi = np.searchsorted(values, reported, side="right")
    return reported in values and lo - 0.01 * n - 1e-9 <= exact <= hi + 0.01 * n + 1e-9


def test_response_quantiles_rank_error(spark, sf001):
    moves = futures.jump_moves(spark, sf001)
    longs = {}
    for r in moves.collect():
        for b in OFFSETS:
            v = r[f"mv_{'m' if b < 0 else 'p'}{abs(b)}s"]
            if v is not None:
                longs.setdefault((r.trigger_symbol[:2], r.responder[:2], r.direction, b * 1000), []).append(v)
    got = futures.response_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(longs)
    for r in got:
        vals = longs[(r.trigger_product, r.responder_product, r.direction, r.offset_ms)]
        assert r.n == len(vals)
        assert r.q10 <= r.q50 <= r.q90
        for q, rep in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert _rank_ok(vals, q, rep)
    profile = {(r.trigger_product, r.responder_product, r.direction, r.offset_ms): r for r in futures.jump_response_profile(spark, sf001).collect()}
    for key, vals in longs.items():
        assert profile[key].n == len(vals) and profile[key].mean_move == pytest.approx(np.mean(vals))


def test_spread_quantiles_rank_error(spark, odd):
    ticks = pd.read_parquet(os.path.join(odd, "futures_ticks.parquet")).drop_duplicates(["file_id", "seq"])
    specs = pd.read_parquet(os.path.join(odd, "contract_specs.parquet")).set_index("product").tick_size.to_dict()
    ticks = ticks[(ticks.bp0 > 0) & (ticks.ap0 > 0)]
    ticks = ticks[ticks.symbol.str[:2].isin(specs)]
    ticks["st"] = (ticks.ap0 - ticks.bp0) / ticks.symbol.str[:2].map(specs)
    groups = {k: g.st.to_numpy() for k, g in ticks.groupby([ticks.file_id, ticks.symbol.str[:2]])}
    got = futures.spread_quantiles_approx(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.file_id, r.product)]
        assert r.quotes == len(vals) and r.q50 <= r.q90 <= r.q99
        for q, rep in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(vals, q, rep)


def test_linear_model_matches_numpy(spark, sf001):
    rows = futures._training_rows(spark, sf001)
    got = {r.product: r for r in training.future_move_linear_model(rows).collect()}
    data = rows.select("product", *training.PAST_COLUMNS, "p5s").dropna().toPandas()
    assert got
    for product, g in data.groupby("product"):
        if len(g) < 50:
            assert product not in got
            continue
        x = np.column_stack([np.ones(len(g)), g[list(training.PAST_COLUMNS)].to_numpy()])
        y = g.p5s.to_numpy()
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = got[product]
        assert r.n == len(g)
        fitted = [r.intercept] + [r[f"b_{c}"] for c in training.PAST_COLUMNS]
        assert np.allclose(fitted, beta, rtol=1e-5, atol=1e-7)
        r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r.r2 == pytest.approx(r2, abs=1e-6)


def test_clock_text_matches_python(spark, odd):
    rows = futures.decoded_tick_times(spark, odd).collect()
    raw = pd.read_parquet(os.path.join(odd, "futures_ticks.parquet")).drop_duplicates(["file_id", "seq"]).set_index(["file_id", "seq"])
    tz = ZoneInfo("Asia/Shanghai")
    for r in rows:
        src = raw.loc[(r.file_id, r.seq)]
        local = dt.datetime.fromtimestamp(int(src.local_time) // 1000 / 1e6, tz)
        assert r.local_clock == local.strftime("%Y-%m-%d %H:%M:%S.%f")
        if pd.isna(src.exchange_time):
            assert r.exchange_clock is None and r.exchange_ts is None
        else:
            ex = dt.datetime.fromtimestamp(int(src.exchange_time) / 1000, tz)
            assert r.exchange_clock == ex.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def test_panel_layouts_agree(spark, sf0001):
    ticks, specs = read_table(spark, sf0001, "futures_ticks"), read_table(spark, sf0001, "contract_specs")
    p = timeline.FuturesPanel(ticks, specs)
    panel = p.panel().toPandas()
    long = timeline.panel_long(p.panel()).toPandas()
    assert len(long) == 12 * len(panel)
    wide = timeline.wide_prices(p.panel()).collect()
    px = {(r.file_id, r.session, r.t, r.label): r.px_0s for r in panel.itertuples()}
    labels = panel.groupby("file_id").label.apply(set).to_dict()
    for r in wide:
        assert set(r.prices) == labels[r.file_id]
        for label, value in r.prices.items():
            want = px[(r.file_id, r.session, r.t, label)]
            assert (value is None and (want is None or np.isnan(want))) or value == pytest.approx(want)


def test_training_layouts_agree(spark, sf0001):
    past = futures.training_past(spark, sf0001).toPandas()
    future = futures.training_future(spark, sf0001).toPandas()
    now = futures.training_now(spark, sf0001).toPandas()
    keys = ["file_id", "session", "t", "product"]
    assert len(past) == len(future) == len(now)
    merged = past.merge(future, on=keys).merge(now, on=keys)
    assert len(merged) == len(past)
    assert (merged.session < 3).all()
    first = now.dropna(subset=["now"]).sort_values("t").groupby(["file_id", "session", "product"]).now.first()
    assert np.allclose(first, 1.0)
    wide = futures.training_features_wide(spark, sf0001).collect()
    one = merged.set_index(["file_id", "session", "t", "product"])
    for r in wide[:200]:
        for key, value in r.features.items():
            product = key[:2]
            row = one.loc[(r.file_id, r.session, r.t, product)]
            col = "now" if key == product else {f"{product}{b}": c for b, c in zip((-300000, -60000, -30000, -10000, -5000, -1000, 5000, 10000, 30000, 60000, 300000), training.PAST_COLUMNS + training.FUTURE_COLUMNS)}[key]
            want = row[col]
            assert (value is None and pd.isna(want)) or value == pytest.approx(want)


def test_reject_counts_and_repair(spark, sf001):
    accepted, rejected = brute_ingest(sf001)
    counts = {r.file_id: (r.accepted, r.rejected) for r in ingest.ingest_reject_counts(spark, sf001).collect()}
    for fid, (a, rj) in counts.items():
        assert a == sum(1 for x in accepted if x["file_id"] == fid)
        assert rj == sum(1 for x in rejected if x[0] == fid)
    repaired = ingest.receive_time_repair(spark, sf001).toPandas().sort_values(["file_id", "seq"])
    assert (repaired.groupby("file_id").local_time.diff().dropna() >= 0).all()
    assert ((repaired.local_time != repaired.raw_local_time) == repaired.repaired).all()


def test_implied_futures_follow_delta(spark, sf0001):
    e = options._analytics(spark, sf0001).enriched.toPandas().rename(columns={"_theo": "theo"})
    ok = e.dropna(subset=["delta"])
    ok = ok[ok.delta.abs() >= 0.01]
    assert len(ok) > 0
    for r in ok.itertuples():
        call = r.kind == "C"
        bid_px, bid_sz = (r.bp0, r.bz0) if call else (r.ap0, r.az0)
        if bid_px > 0:
            assert r.imp_fut_bp == pytest.approx(r.forward + (bid_px - r.theo) / r.delta)
            assert r.imp_fut_bz == pytest.approx(bid_sz * abs(r.delta))
        if r.lastsize == 0 or pd.isna(r.last):
            assert pd.isna(r.imp_fut_tp) and pd.isna(r.imp_fut_tz)
    nope = e[e.delta.isna() | (e.delta.abs() < 0.01)]
    assert nope[["imp_fut_bp", "imp_fut_ap", "imp_fut_tp"]].isna().all().all()
    wide = options.implieds_wide(spark, sf0001).toPandas()
    assert len(wide) == len(e)
    # The last row of each file holds every symbol's latest implied bid.
    for fid, g in e.sort_values("seq").groupby("file_id"):
        latest = g.dropna(subset=["imp_fut_bp"]).groupby("symbol").imp_fut_bp.last().to_dict()
        last_row = wide[(wide.file_id == fid) & (wide.seq == g.seq.max())].iloc[0]
        assert dict(last_row.bids) == pytest.approx(latest)


def test_band_and_enrichment_agree(spark, sf0001):
    band = options.price_band_dataset(spark, sf0001).toPandas()
    assert ((band.ap0 > 0.5) & (band.ap0 < 2.0)).all()
    enriched = options._analytics(spark, sf0001).enriched.toPandas()
    assert len(band) == ((enriched.ap0 > 0.5) & (enriched.ap0 < 2.0)).sum()
    pending = options.enrich_options_front(spark, sf0001).toPandas()
    assert set(pending.file_id) <= set(enriched.file_id)
