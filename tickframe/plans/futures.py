"""Futures research queries over a table folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``futures_ticks`` and ``contract_specs`` as Parquet. These functions only read, select
and compose operators; the logic lives in ``tickframe.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import jumps as jump_ops
from tickframe.operators import bars, quality, timeline, training, universe
from tickframe.operators import ticks as tick_ops
from tickframe.runtime import cut_lineage
from tickframe.sources.tables import CONTRACT_SPECS, FUTURES_TICKS, OPTION_TICKS, read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FUTURES_TICKS)


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONTRACT_SPECS)


def _panel(spark: SparkSession, root: str) -> timeline.FuturesPanel:
    return timeline.FuturesPanel(_ticks(spark, root), _specs(spark, root))


def enrich_futures(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct futures tick with product, contract specs, VWAP and weighted mid."""
    return tick_ops.enrich_futures(_ticks(spark, root), _specs(spark, root)).select(
        "file_id", "seq", "source_date", "symbol", "product", "multiplier", "tick_size", "vwap", "wmid"
    )


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's traded lots per dump file."""
    return universe.daily_volume(_ticks(spark, root)).select("file_id", "source_date", "product", "symbol", "max_volume")


def active_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with more than 50,000 lots traded in a file."""
    return universe.active_symbols(_ticks(spark, root)).select("file_id", "symbol", "max_volume")


def lead_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per file and product, the contract first reaching the product's highest volume."""
    return universe.lead_contracts(_ticks(spark, root))


def liquid_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per file and product, the leader and possibly one runner-up kept for price panels."""
    return universe.liquid_contracts(_ticks(spark, root))


def daily_contract_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file and contract: rows, two-sided share, traded lots, day VWAP and receive-time span."""
    return universe.daily_contract_summary(_ticks(spark, root), _specs(spark, root))


def front_contract_rolls(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a product's lead contract changes."""
    return universe.front_contract_rolls(_ticks(spark, root))


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The first row of each repeated quote per file."""
    return tick_ops.dedup_ticks(_ticks(spark, root)).select("file_id", "seq", "symbol", "exchange_time", "turnover")


def day_start(spark: SparkSession, root: str) -> DataFrame:
    """Per file, its first receive time and the Shanghai trade date it implies."""
    return tick_ops.day_start(_ticks(spark, root))


def decoded_tick_times(spark: SparkSession, root: str) -> DataFrame:
    """Receive and exchange clocks as instants and Shanghai wall-clock text."""
    return tick_ops.decoded_tick_times(_ticks(spark, root))


DEFAULT_SLICE_DATES = tuple(dt.date(2024, 4, 8) + dt.timedelta(days=i) for i in range(5))


def tick_store_slice(spark: SparkSession, root: str, dates=DEFAULT_SLICE_DATES, symbols=None) -> DataFrame:
    """Distinct futures ticks of chosen dates (and optionally contracts)."""
    return tick_ops.tick_store_slice(_ticks(spark, root), dates, symbols)


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """Each liquid contract's repaired exchange-time price series."""
    return _panel(spark, root).series


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trading sessions per file, split at gaps over 20 minutes."""
    return _panel(spark, root).sessions()


def session_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every liquid contract's price at twelve offsets around each session moment."""
    return _panel(spark, root).panel()


def panel_long(spark: SparkSession, root: str) -> DataFrame:
    """The session panel with one row per offset."""
    return timeline.panel_long(_panel(spark, root).panel())


def wide_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per session moment, a map of every liquid label to its filled price."""
    return timeline.wide_prices(_panel(spark, root).panel(offsets_ms=(0,), keep=("block",)))


def _training_rows(spark: SparkSession, root: str, keep: tuple[str, ...] = ("first_px",)) -> DataFrame:
    panel = _panel(spark, root).panel(leaders_only=True, max_session=training.MAX_SESSIONS, keep=keep)
    return training.training_rows(panel)


def training_past(spark: SparkSession, root: str) -> DataFrame:
    """Normalised past moves of each lead contract (sessions 0 to 2)."""
    return training.training_past(_training_rows(spark, root))


def training_future(spark: SparkSession, root: str) -> DataFrame:
    """Normalised future moves of each lead contract (sessions 0 to 2)."""
    return training.training_future(_training_rows(spark, root))


def training_now(spark: SparkSession, root: str) -> DataFrame:
    """Each lead contract's price relative to its first price of the session."""
    return training.training_now(_training_rows(spark, root))


def training_features_wide(spark: SparkSession, root: str) -> DataFrame:
    """The training set with product-and-offset named features in one map per moment."""
    return training.training_features_wide(_training_rows(spark, root, keep=("first_px", "block")))


def future_move_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Per product OLS of the +5 s move on the six past moves."""
    return training.future_move_linear_model(_training_rows(spark, root))


def jump_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of active contracts that jump through the previous opposite quote."""
    return jump_ops.jump_ticks(_ticks(spark, root))


def jump_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every active contract's move, in trigger ticks, around each jump."""
    return jump_ops.jump_moves(_ticks(spark, root), _specs(spark, root))


def jump_counts(spark: SparkSession, root: str) -> DataFrame:
    """Up and down jump counts per active contract and file."""
    return jump_ops.jump_counts(jump_ops.jump_ticks(_ticks(spark, root)))


def jump_response_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean response of each product to jumps of each product, per direction and offset."""
    return jump_ops.jump_response_profile(jump_moves(spark, root))


def response_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile responses."""
    return jump_ops.response_quantiles_approx(jump_moves(spark, root))


def spread_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file and listed product, quoted spread width and crossing in ticks."""
    return quality.spread_profile(_ticks(spark, root), _specs(spark, root))


def spread_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile spread in ticks."""
    return quality.spread_quantiles_approx(_ticks(spark, root), _specs(spark, root))


def tick_store_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per stored futures file, counts of the data faults the jobs must handle."""
    return quality.tick_store_quality(_ticks(spark, root), _specs(spark, root))


def session_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file and session, how many lead contracts have prices."""
    p = _panel(spark, root)
    return quality.session_quality(p.sessions(), p.panel(leaders_only=True, offsets_ms=(0,)), p.liquid)


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute trade bars of every contract of both markets."""
    return bars.minute_bars(_ticks(spark, root), read_table(spark, root, OPTION_TICKS))


def session_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Lots and average price of each liquid contract in each session."""
    return bars.session_vwap(_panel(spark, root))


def continuous_futures(spark: SparkSession, root: str) -> DataFrame:
    """One daily price history per product, without jumps where its lead contract changes."""
    return bars.continuous_futures(_ticks(spark, root), _specs(spark, root))


def jump_decay(spark: SparkSession, root: str) -> DataFrame:
    """How soon the mean response to a product's jumps is half its five-minute value."""
    return jump_ops.jump_decay(jump_moves(spark, root))


def future_move_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """How well the five-second move model predicts each date from all earlier ones."""
    return training.future_move_walk_forward(_training_rows(spark, root))


def lead_lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which products' last five seconds go with which products' next five."""
    return training.lead_lag_correlation(cut_lineage(_training_rows(spark, root).select("file_id", "session", "t", "product", "m5s", "p5s")))


def tick_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Minute-long silences of contracts inside sessions, and how long the whole feed was silent in them."""
    return quality.tick_gaps(_panel(spark, root))


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """How did each lead contract's price move before and after each moment of a session?

    Past moves of the training set, in long form: the minimum end-to-end slice of the pipeline.
    """
    return training_past(spark, root)

