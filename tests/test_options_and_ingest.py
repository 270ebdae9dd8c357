"""Boundary cases for option maths, dump parsing and the landing catalog, on rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.functions import black76
from tickframe.operators import catalog, options
from tickframe.plans import options as option_plans
from tickframe.sources import dumps


def _vol_frame(spark, rows):
    return spark.createDataFrame(rows, "target double, fwd double, strike double, years double, is_call boolean")


def test_implied_vol_examples(spark):
    solve = black76.implied_vol_udf()
    rows = [(7.965567, 100.0, 100.0, 1.0, True), (9.0, 110.0, 100.0, 1.0, True), (None, 100.0, 100.0, 1.0, True), (5.0, 100.0, 100.0, 0.0, False)]
    got = _vol_frame(spark, rows).select(solve("target", "fwd", "strike", "years", "is_call").alias("v")).collect()
    assert got[0].v == pytest.approx(0.2, abs=1e-6)
    assert got[1].v is None or np.isnan(got[1].v)
    assert got[2].v is None or np.isnan(got[2].v)
    assert got[3].v is None or np.isnan(got[3].v)


def test_greeks_example_and_parity(spark):
    df = spark.createDataFrame([(100.0, 100.0, 1.0, 0.2, True), (100.0, 100.0, 1.0, 0.2, False)], "fwd double, strike double, years double, vol double, is_call boolean")
    out = black76.with_greeks(df, "fwd", "strike", "years", "vol", "is_call").collect()
    call, put = out
    assert call.delta == pytest.approx(0.539828, abs=1e-6)
    assert call.vega == pytest.approx(39.695255, abs=1e-6)
    assert call.delta - put.delta == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("seed", [1, 2])
def test_price_vol_round_trip(spark, seed):
    rng = np.random.default_rng(seed)
    n = 200
    rows = [
        (float(f), float(k), float(t), float(v), bool(c))
        for f, k, t, v, c in zip(
            rng.uniform(300, 400, n), rng.uniform(300, 400, n), rng.uniform(5, 60, n) / 365, rng.uniform(0.05, 1.0, n), rng.integers(0, 2, n)
        )
    ]
    df = spark.createDataFrame(rows, "fwd double, strike double, years double, vol double, is_call boolean")
    priced = black76.with_price(df, "px", "fwd", "strike", "years", "vol", "is_call")
    solved = priced.withColumn("back", black76.implied_vol_udf()("px", "fwd", "strike", "years", "is_call"))
    solved = black76.with_price(solved.filter(~F.isnan("back")), "repriced", "fwd", "strike", "years", "back", "is_call")
    got = solved.select("px", "repriced").collect()
    assert len(got) > n // 2
    assert all(abs(r.px - r.repriced) < 1e-6 for r in got)


def test_ask_band_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (2.0,), (0.0,)], "ap0 double")
    assert [r.ap0 for r in options.ask_price_band(df, 0.5, 2.0).collect()] == [0.51]


def test_linear_and_cubic_smiles_pass_through_knots(spark):
    knots = [(1, 0, True, None, m, v) for m, v in [(-0.1, 0.30), (0.0, 0.20), (0.05, 0.22), (0.12, 0.35)]]
    evals = [(1, 0, False, float(k), m, None) for k, m in [(1.0, -0.2), (2.0, -0.1), (3.0, 0.0), (4.0, 0.025), (5.0, 0.12), (6.0, 0.3)]]
    single = [(1, 1, True, None, 0.0, 0.25), (1, 1, False, 7.0, 0.4, None)]
    groups = spark.createDataFrame(knots + evals + single, "file_id bigint, bucket bigint, is_knot boolean, strike double, m double, v double")
    for fit in (options.linear_smile, options.natural_cubic_smile):
        got = {(r.bucket, r.strike): r.vol for r in fit(groups).collect()}
        assert got[(0, 1.0)] == pytest.approx(0.30)
        assert got[(0, 2.0)] == pytest.approx(0.30)
        assert got[(0, 3.0)] == pytest.approx(0.20)
        assert got[(0, 5.0)] == pytest.approx(0.35)
        assert got[(0, 6.0)] == pytest.approx(0.35)
        assert got[(1, 7.0)] == pytest.approx(0.25)
    lin = {(r.bucket, r.strike): r.vol for r in options.linear_smile(groups).collect()}
    assert lin[(0, 4.0)] == pytest.approx(0.21)


LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
FILES_SCHEMA = "file_id bigint, market string, source_date date"


def test_shfe_parsing_accepts_trailing_space_and_rejects_bad_price(spark):
    header = " ".join(dumps.SHFE_FIELDS)
    # Made-up dump lines for the test, including a corrupted price and a tool log line.
    lines = [
        (1, 1, header),
        (1, 2, "1711717140019432192 1711717140000 rb2405 3462.0 48 3463.0 46 nan 0 0 0.0"),
        (1, 3, "1711717140025755648 1711717140000 rb2405 3462.0 48 3463.0 46 3462.0 5 5 173100.0 "),
        (1, 4, "1711717140032946176 1711717140000 rb2405 3605.O 48 3463.0 46 nan 0 0 0.0"),
        (1, 5, ""),
        (1, 6, "WARN seqgap channel=1 expected=31 got=72"),
        (1, 7, header),
        (1, 8, "1711717140040000000 x rb2405 3462.0 48 3463.0 46 nan 0 5 173100.0"),
    ]
    files = spark.createDataFrame([(1, "SHFE", dt.date(2024, 4, 1))], FILES_SCHEMA)
    parsed = dumps.parse_lines(dumps.data_lines(spark.createDataFrame(lines, LINE_SCHEMA), files, line_bucket=2), "SHFE")
    got = {r.line_no: (r.seq, r.accepted, r.exchange_time, r.last) for r in parsed.collect()}
    assert got[2] == (0, True, 1711717140000, None)
    assert got[3][:2] == (1, True) and got[3][3] == 3462.0
    assert got[4][:2] == (2, False)
    assert got[6][:2] == (3, False)
    assert got[8] == (4, True, None, None)
    assert 1 not in got and 5 not in got and 7 not in got


def test_krx_parsing_checks_kind_and_expiry(spark):
    # Made-up KRX dump lines for the test.
    lines = [
        (2, 1, "1713225612992928512 1713225612990 KC2405_362.5 C 362.5 20240509 4.6 19 4.62 14 nan 0 0 0.0 "),
        (2, 2, "1713225626464796928 1713225626464 KB2406 KTB nan 20240618 105.2 22 105.21 143 105.2 27 27 2840400000.0 "),
        (2, 3, "1713225626464796928 1713225626464 KB2406 ktb nan 20240618 105.2 22 105.21 143 105.2 27 27 2840400000.0 "),
        (2, 4, "1713225633841041152 1713225633839 KF2406 F nan 20241345 360.05 52 360.1 58 360.05 1 1 90012500.0 "),
    ]
    files = spark.createDataFrame([(2, "KRX", dt.date(2024, 4, 16))], FILES_SCHEMA)
    parsed = dumps.parse_lines(dumps.data_lines(spark.createDataFrame(lines, LINE_SCHEMA), files), "KRX")
    got = {r.line_no: (r.accepted, r.kind, r.strike) for r in parsed.collect()}
    assert got[1] == (True, "C", 362.5)
    assert got[2] == (True, "KTB", None)
    assert got[3][0] is False
    assert got[4][0] is False


def test_eligibility_and_pending(spark):
    landing = spark.createDataFrame(
        [
            (1, "SHFE", "20160430_shfe.txt", True),
            (2, "SHFE", "20160501_shfe.txt", True),
            (3, "SHFE", "20160502_shfe.txt", True),
            (4, "SHFE", "20160503_shfe.txt", False),
            (5, "SHFE", "notes", True),
            (6, "SHFE", "2024xx01_gw00.txt", None),
            (7, "KRX", "20170101_krx.txt", None),
        ],
        "file_id bigint, market string, file_name string, has_metadata boolean",
    )
    manifest = spark.createDataFrame(
        [("md", 3, dt.datetime(2024, 1, 1), True), ("md", 2, dt.datetime(2024, 1, 1), False), ("md", 3, dt.datetime(2024, 1, 2), True)],
        "store string, file_id bigint, written_at timestamp, complete boolean",
    )
    eligible = sorted(r.file_id for r in catalog.eligible_landing_files(landing).collect())
    assert eligible == [2, 3, 7]
    pending = sorted(r.file_id for r in catalog.pending_files(landing, manifest, "md").collect())
    assert pending == [2, 7]
    status = {(r.file_id, r.store): r.status for r in catalog.store_status(landing, manifest).collect()}
    assert status[(3, "md")] == "complete" and status[(2, "md")] == "partial" and status[(3, "panel")] == "missing"


def test_dump_text_round_trip(spark, tmp_path):
    # Made-up dump text for the test: a header, data lines, an empty line and a trailing-space line.
    lines = [" ".join(dumps.SHFE_FIELDS)] + [
        f"{1711717140000000000 + i} 1711717140000 rb2405 3462.0 {i} 3463.0 1 nan 0 0 0.0" for i in range(2000)
    ] + ["", "1711717150000000000 1711717150000 cu2405 1.0 1 2.0 1 nan 0 0 0.0 "]
    path = tmp_path / "20240401_shfe_gw00.txt"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = dumps.read_dump_text(spark, str(path)).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in got] == lines
    assert [r.line_no for r in got] == list(range(1, len(lines) + 1))


def test_latest_quotes_by_symbol_equal_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for file_id in (1, 2):
        bids, asks = {}, {}
        for seq in sorted(rng.choice(4000, 1500, replace=False).tolist()):
            symbol = f"s{rng.integers(0, 30)}"
            bid, ask = (None if rng.random() < 0.4 else float(rng.random()) for _ in range(2))
            bids |= {} if bid is None else {symbol: bid}
            asks |= {} if ask is None else {symbol: ask}
            rows.append((file_id, seq, symbol, bid, ask))
            want[file_id, seq] = (dict(bids), dict(asks))
    df = spark.createDataFrame(rows, "file_id bigint, seq bigint, symbol string, bid double, ask double").repartition(5)
    for width in (97, 1 << 18):
        got = options.latest_by_symbol(df, width).collect()
        assert len(got) == len(rows)
        assert {(r.file_id, r.seq): (r.bids, r.asks) for r in got} == want


def test_forward_reads_only_the_kinds_it_needs(spark, sf0001):
    plan = option_plans.option_forward(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
    assert "PushedFilters: [In(kind, [C,P])]" in plan
