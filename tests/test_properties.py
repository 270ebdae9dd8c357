"""Properties: bucketed lookups equal brute force, results do not depend on partitioning or bucket
width, and plans carry no Cartesian product or row-at-a-time Python UDF."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.operators import jumps, sequential, ticks, timeline, training, universe
from tickframe.plans import futures, options
from tickframe.runtime import cut_lineage


groups = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 60), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=groups, width=st.integers(1, 9))
def test_prior_last_and_max_equal_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, pos int, v int")
    bucket = F.floor(F.col("pos") / F.lit(width))
    last = sequential.prior_last(df, ["g"], ["pos"], "v", "p_last", bucket)
    both = sequential.prior_max(last, ["g"], ["pos"], "v", "p_max", bucket)
    got = {(r.g, r.pos): (r.p_last, r.p_max) for r in both.collect()}
    for g, pos, _ in rows:
        earlier = sorted((p, v) for gg, p, v in rows if gg == g and p < pos and v is not None)
        want_last = earlier[-1][1] if earlier else None
        want_max = max((v for _, v in earlier), default=None)
        assert got[(g, pos)] == (want_last, want_max)


@settings(max_examples=10, deadline=None)
@given(rows=groups, width=st.integers(1, 9))
def test_positions_equal_row_number(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, pos int, v int")
    got = sequential.positions(df, ["g"], ["pos"], "rank", F.floor(F.col("pos") / F.lit(width)))
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("pos")) - 1)
    assert sorted(got.select("g", "pos", "rank").collect()) == sorted(want.select("g", "pos", "rank").collect())


def test_jumps_do_not_depend_on_partitioning_or_bucket_width(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/futures_ticks.parquet")
    base = sorted(jumps.detect_jumps(ticks).collect())
    shuffled = ticks.repartition(7, F.rand(seed=3))
    assert sorted(jumps.detect_jumps(shuffled, seq_bucket_width=97).collect()) == base


def test_fills_never_cross_sessions(spark, sf001):
    panel = futures.session_panel(spark, sf001)
    firsts = panel.groupBy("file_id", "session", "symbol").agg(F.min("t").alias("t0"))
    first_rows = panel.join(firsts, ["file_id", "session", "symbol"]).filter(F.col("t") == F.col("t0"))
    # At a session's first moment nothing before it in the same session exists, so look-backs are empty.
    assert first_rows.filter(F.col("px_m1s").isNotNull() | F.col("px_m300s").isNotNull()).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [futures.session_panel, futures.jump_moves, futures.training_features_wide, options.option_forward, options.tick_implied_vols],
)
def test_plans_have_no_cartesian_product_or_row_udf(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@settings(max_examples=10, deadline=None)
@given(rows=groups, width=st.integers(1, 9))
def test_running_sum_equals_brute_force(spark, rows, width):
    df = spark.createDataFrame([(g, p, 0 if v is None else v) for g, p, v in rows], "g int, pos int, v int")
    got = sequential.running_sum(df, ["g"], ["pos"], "v", "acc", F.floor(F.col("pos") / F.lit(width)))
    for r in got.collect():
        assert r.acc == sum((0 if v is None else v) for g, p, v in rows if g == r.g and p <= r.pos)


def test_panel_prices_across_blocks_equal_brute_force(spark):
    # Made-up quotes up to two hours apart, so that prices are carried over several blocks of a session.
    quotes = {"rb2405": [(0, 1.0), (899_999, 2.0), (900_000, 3.0), (7_000_000, 4.0)], "ag2406": [(1_199_999, 5.0), (1_200_000, 6.0)]}
    series = [(1, s, t, p, True) for s, rows in quotes.items() for t, p in rows]
    times = sorted({t for _, _, t, _, _ in series} | set(range(300_000, 7_200_000, 450_000)))
    tables = (
        spark.createDataFrame(series, "file_id bigint, symbol string, t bigint, wmid double, is_leader boolean"),
        spark.createDataFrame([(1, t, 0) for t in times], "file_id bigint, t bigint, session int"),
        spark.createDataFrame([(1, s, True) for s in quotes], "file_id bigint, symbol string, is_leader boolean"),
        spark.createDataFrame([(1, None, None)], "file_id bigint, source_date date, trade_date date"),
    )
    for keep in ((), ("first_px", "block")):
        rows = timeline.session_panel(*tables, keep=keep).collect()
        assert len(rows) == len(times) * len(quotes)
        for r in rows:
            for b, column in zip(timeline.OFFSETS_MS, timeline.PX_COLUMNS):
                assert r[column] == next((p for t, p in reversed(quotes[r.symbol]) if t <= r.t + b), None)
            assert not keep or r.first_px == quotes[r.symbol][0][1]


@pytest.mark.parametrize("query", [futures.training_features_wide, futures.wide_prices])
def test_rows_of_a_moment_are_grouped_where_they_lie(spark, sf0001, query):
    above = _plan(query(spark, sf0001)).split("Exchange")[0]
    assert "collect_list" in above and "Window" in above


@pytest.mark.parametrize("query", [futures.panel_long, futures.training_past, futures.session_panel])
def test_panel_grid_is_made_after_the_shuffle(spark, sf0001, query):
    above = _plan(query(spark, sf0001)).split("Exchange")[0]
    assert "inline(_rows" in above and "moments" in above


def _dealt_by(df):
    return [re.sub(r"#\d+L?", "", keys).split(", ") for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(df))]


def test_a_busy_contract_is_spread_over_tasks_of_a_fixed_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    rows = spark.read.parquet(f"{sf0001}/futures_ticks.parquet")
    liquid, starts = cut_lineage(universe.liquid_contracts(rows)), cut_lineage(ticks.day_start(rows))
    dealt = _dealt_by(timeline.price_series(rows, spark.read.parquet(f"{sf0001}/contract_specs.parquet"), liquid, starts))
    assert all({"exchange_time", "r", "t"} & set(keys) for keys in dealt)
    assert [keys[-1] for keys in dealt if "exchange_time" in keys] == [str(rows.count() // 100)]


def test_a_long_history_gives_more_tasks_not_larger_ones(spark, sf0001, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    rows, specs = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("futures_ticks", "contract_specs"))
    liquid, starts = cut_lineage(universe.liquid_contracts(rows)), cut_lineage(ticks.day_start(rows))
    series = timeline.price_series(rows, specs, liquid, starts)
    assert {keys[-1] for keys in _dealt_by(series)} == {str(rows.count() // 100)}
    series = cut_lineage(series)
    times = timeline.session_timeline(series)
    assert {keys[-1] for keys in _dealt_by(times) if "_hour" in keys} == {str(series.count() // 100)}
    dealt = _dealt_by(timeline.session_panel(series, cut_lineage(times), liquid, starts))
    n_tasks = {keys[-1] for keys in dealt if "t" in keys}  # quotes and the times that they meet
    assert len(n_tasks) == 1 and int(*n_tasks) > series.count() // 100
    assert {keys[-1] for keys in dealt if keys[:-1] == ["file_id", "session", "symbol", "is_leader", "block"]} == n_tasks


def test_contract_ranks_do_not_sort_ticks(spark):
    # Made-up ticks: the greatest volume is first reached at position 7, and large numbers keep their order.
    big = 2**62
    rows = [(1, None, "rb2405", seq, volume) for seq, volume in [(5, big - 1), (9, big), (7, big), (8, big), (2**40, 3)]]
    ranks = universe.symbol_volume_ranks(spark.createDataFrame(rows, "file_id long, source_date date, symbol string, seq long, volume long"))
    assert [(r.max_volume, r.first_seq) for r in ranks.collect()] == [(big, 7)]
    assert "SortAggregate" not in _plan(ranks)


def test_lead_lag_deals_moments_once(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_TASK", 10)
    # Made-up moves of two products at 20 moments.
    rows = [(1, 0, t, p, -float(t), float(t * t)) for t in range(20) for p in ("ag", "rb")]
    found = training.lead_lag_correlation(spark.createDataFrame(rows, "file_id long, session int, t long, product string, m5s double, p5s double"))
    assert [keys for keys in _dealt_by(found) if "t" in keys] == [["file_id", "session", "t", "4"]]
    assert [r.n for r in found.collect()] == [20] * 4
