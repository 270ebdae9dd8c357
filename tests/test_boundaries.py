"""Hand-worked boundary cases for the futures operators, on small tick tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.operators import jumps, ticks, timeline, training, universe

SCHEMA = (
    "file_id bigint, seq bigint, source_date date, local_time bigint, exchange_time bigint, symbol string, "
    "bp0 double, bz0 bigint, ap0 double, az0 bigint, last double, lastsize bigint, volume bigint, turnover double"
)
DAY = dt.date(2024, 1, 2)
NS = 1_000_000_000


def tick(seq, symbol="rb2405", local_time=0, exchange_time=0, bp0=100.0, bz0=1, ap0=101.0, az0=1, volume=0, turnover=0.0, file_id=1):
    return (file_id, seq, DAY, local_time, exchange_time, symbol, bp0, bz0, ap0, az0, None, 0, volume, turnover)


@pytest.fixture(scope="module")
def specs(spark):
    # The product dimension's values for two products used below.
    return spark.createDataFrame([("rb", 10.0, 1.0), ("cu", 5.0, 10.0)], "product string, multiplier double, tick_size double")


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_vwap_and_weighted_mid(spark, specs):
    rows = [
        tick(0, bp0=3900.0, bz0=30, ap0=3901.0, az0=10, volume=20, turnover=780200.0),
        tick(1, bp0=3900.0, bz0=30, ap0=3903.0, az0=10, volume=0, turnover=0.0),
        tick(2, bp0=0.0, bz0=0, ap0=3901.0, az0=10),
        tick(3, symbol="xx2401", bp0=10.0, ap0=11.0, volume=5, turnover=50.0),
    ]
    out = {r.seq: r for r in ticks.enrich_futures(frame(spark, rows), specs).collect()}
    assert out[0].vwap == pytest.approx(3901.0)
    assert out[0].wmid == pytest.approx(3900.75)
    assert out[1].vwap is None
    assert out[1].wmid == pytest.approx(3901.5)
    assert out[2].wmid is None
    assert out[3].multiplier is None and out[3].vwap is None and out[3].wmid is None


def test_active_threshold_is_strict(spark):
    rows = [tick(0, symbol="rb2405", volume=50000), tick(1, symbol="cu2405", volume=50001)]
    got = {r.symbol for r in universe.active_symbols(frame(spark, rows)).collect()}
    assert got == {"cu2405"}


def test_lead_contract_ties_go_to_first_reach(spark):
    rows = [tick(7, symbol="rb2405", volume=900), tick(4, symbol="rb2410", volume=900), tick(1, symbol="rb2501", volume=10)]
    lead = universe.lead_contracts(frame(spark, rows)).collect()
    assert [(r.symbol, r.seq) for r in lead] == [("rb2410", 4)]


def test_liquid_selection(spark):
    vols = [("cu2405", 10000), ("cu2406", 1000), ("rb2405", 20000), ("rb2410", 2001), ("rb2501", 2000), ("wr2405", 9999), ("ag2406", 15000)]
    rows = [tick(i, symbol=s, volume=v) for i, (s, v) in enumerate(vols)]
    got = {(r.symbol, r.is_leader) for r in universe.liquid_contracts(frame(spark, rows)).collect()}
    assert got == {("cu2405", True), ("rb2405", True), ("rb2410", False), ("ag2406", True)}


def test_dedup_keeps_first_row_even_with_other_quotes(spark):
    rows = [tick(3, exchange_time=5, turnover=1.0, bp0=99.0), tick(1, exchange_time=5, turnover=1.0, bp0=100.0), tick(2, exchange_time=None, turnover=1.0), tick(4, exchange_time=None, turnover=1.0)]
    got = sorted(r.seq for r in ticks.dedup_ticks(frame(spark, rows)).collect())
    assert got == [1, 2]


def _series(spark, specs, rows):
    t = frame(spark, rows)
    liquid = universe.liquid_contracts(t, min_volume=0)
    return timeline.price_series(t, specs, liquid, ticks.day_start(t))


def test_rollover_moves_stamps_before_day_start(spark, specs):
    start = 1704146400 * NS  # 2024-01-01 22:00 UTC+8 is 14:00 UTC; any instant works
    base_ms = start // 1_000_000
    rows = [
        tick(0, local_time=start, exchange_time=base_ms - 3_600_000, turnover=1.0, volume=1),
        tick(1, local_time=start + 1, exchange_time=base_ms - 1000, turnover=2.0, volume=2),
        tick(2, local_time=start + 2, exchange_time=base_ms, turnover=3.0, volume=3),
    ]
    got = {r.seq: r.t for r in _series(spark, specs, rows).collect()}
    assert got[0] == base_ms - 3_600_000 + 86_400_000
    assert got[1] == base_ms - 1000 + 86_400_000
    assert got[2] == base_ms


def test_collision_bump_and_last_row_per_time(spark, specs):
    rows = [tick(i, exchange_time=e, turnover=float(i + 1), volume=i + 1, bp0=100.0 + i, ap0=101.0 + i) for i, e in enumerate([0, 0, 1000])]
    got = sorted((r.t, r.seq) for r in _series(spark, specs, rows).collect())
    assert got == [(0, 0), (500, 1), (1000, 2)]
    rows = [tick(i, exchange_time=0, turnover=float(i + 1), volume=i + 1, bp0=100.0 + i, ap0=101.0 + i) for i in range(3)]
    got = sorted((r.t, r.seq) for r in _series(spark, specs, rows).collect())
    assert got == [(0, 0), (500, 2)]


def test_session_gap_is_strict(spark):
    series = spark.createDataFrame([(1, "rb2405", t) for t in (0, 1_200_000, 2_400_001)], "file_id bigint, symbol string, t bigint")
    got = sorted((r.t, r.session) for r in timeline.session_timeline(series).collect())
    assert got == [(0, 0), (1_200_000, 0), (2_400_001, 1)]


def _panel_case(spark, specs):
    # Prices 100, 102, 101 at 0, 4 and 10 s, as one-tick-wide quotes so the weighted mid is exact.
    rows = []
    for i, (sec, px) in enumerate([(0, 100.0), (4, 102.0), (10, 101.0)]):
        rows.append(tick(i, exchange_time=sec * 1000, bp0=px, bz0=1, ap0=px, az0=1, volume=i + 1, turnover=float(i + 1)))
    t = frame(spark, rows)
    p = timeline.FuturesPanel(t, specs)
    p.liquid = universe.liquid_contracts(t, min_volume=0)
    p.series = timeline.price_series(t, specs, p.liquid, p.starts)
    p.timeline = timeline.session_timeline(p.series)
    return p


def test_offset_prices(spark, specs):
    panel = _panel_case(spark, specs).panel()
    row = panel.filter(F.col("t") == 4000).collect()[0]
    assert row.px_m5s is None
    assert row.px_m1s == pytest.approx(100.0)
    assert row.px_0s == pytest.approx(102.0)
    assert row.px_p5s == pytest.approx(102.0)
    assert row.px_p10s == pytest.approx(101.0)
    assert row.px_p300s == pytest.approx(101.0)


def test_training_moves(spark, specs):
    rows = training.training_rows(_panel_case(spark, specs).panel())
    row = rows.filter(F.col("t") == 4000).collect()[0]
    assert row.now == pytest.approx(1.02)
    assert row.m1s == pytest.approx(-0.02)
    assert row.p5s == pytest.approx(0.0)
    assert row.p10s == pytest.approx(-0.01)


def test_jump_detection_example(spark):
    quotes = [(0, 100, 101), (1, 103, 104), (2, 0, 104), (3, 100, 101), (63, 105, 106), (64, 106, 107)]
    rows = [tick(i, local_time=s * NS, bp0=float(b), ap0=float(a)) for i, (s, b, a) in enumerate(quotes)]
    rows.append(tick(1, local_time=1 * NS, bp0=103.0, ap0=104.0))  # an exact repeated row
    got = sorted((r.seq, r.up, r.down) for r in jumps.detect_jumps(frame(spark, rows), seq_bucket_width=2).collect())
    assert got == [(1, 2.0, None), (3, None, 2.0)]


def test_jump_response_in_trigger_ticks(spark, specs):
    rows = [
        tick(0, symbol="cu2405", local_time=0, bp0=1000.0, ap0=1010.0, volume=60000),
        tick(1, symbol="rb2405", local_time=0, bp0=100.0, ap0=100.0, volume=60000),
        tick(2, symbol="cu2405", local_time=1 * NS, bp0=1020.0, ap0=1030.0, volume=60001),
        tick(3, symbol="rb2405", local_time=3 * NS, bp0=105.0, ap0=105.0, volume=60001),
    ]
    moves = jumps.jump_moves(frame(spark, rows), specs).filter("responder = 'rb2405' AND trigger_symbol = 'cu2405'").collect()
    assert len(moves) == 1
    assert moves[0].trigger_symbol == "cu2405" and moves[0].direction == "up"
    assert moves[0].mv_p5s == pytest.approx(0.5)
    assert moves[0].mv_m1s == pytest.approx(0.0)


def test_rollover_tolerance_keeps_preopen_prints(spark, specs):
    start = 1704146400 * NS
    base_ms = start // 1_000_000
    rows = [
        tick(0, local_time=start, exchange_time=base_ms - 400, turnover=1.0, volume=1),
        tick(1, local_time=start + 1, exchange_time=base_ms + 1000, turnover=2.0, volume=2),
    ]
    t = frame(spark, rows)
    liquid = universe.liquid_contracts(t, min_volume=0)
    plain = {r.seq: r.t for r in timeline.price_series(t, specs, liquid, ticks.day_start(t)).collect()}
    tolerant = {r.seq: r.t for r in timeline.price_series(t, specs, liquid, ticks.day_start(t), tolerance_ms=500).collect()}
    assert plain[0] == base_ms - 400 + 86_400_000
    assert tolerant[0] == base_ms - 400


def test_responses_in_responder_steps(spark, specs):
    rows = [
        tick(0, symbol="cu2405", local_time=0, bp0=1000.0, ap0=1010.0, volume=60000),
        tick(1, symbol="rb2405", local_time=0, bp0=100.0, ap0=100.0, volume=60000),
        tick(2, symbol="cu2405", local_time=1 * NS, bp0=1020.0, ap0=1030.0, volume=60001),
        tick(3, symbol="rb2405", local_time=3 * NS, bp0=105.0, ap0=105.0, volume=60001),
    ]
    moves = jumps.jump_moves(frame(spark, rows), specs, steps_of="responder")
    row = moves.filter("responder = 'rb2405' AND trigger_symbol = 'cu2405'").collect()[0]
    assert row.mv_p5s == pytest.approx(5.0)


@pytest.mark.parametrize("means, half", [((1, 2, 3, 3, 4), 10.0), ((4, 4, 4, 4, 4), 2.5), ((1, -1, 0, 0, 0), None), ((0, 0, 0, 0, 2), 180.0)])
def test_jump_decay_finds_the_first_half(spark, means, half):
    rows = [("rb2405", "up", *map(float, means)), ("rb2410", "down", *[-float(m) for m in means])]
    moves = spark.createDataFrame(rows, "trigger_symbol string, direction string, mv_p5s double, mv_p10s double, mv_p30s double, mv_p60s double, mv_p300s double")
    (row,) = jumps.jump_decay(moves).collect()
    assert (row.trigger_product, row.n, row.final_move, row.half_seconds) == ("rb", 2, means[-1], half)
