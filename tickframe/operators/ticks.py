"""Row-level tick preparation: specs, VWAP, weighted mid, repeated quotes, day starts and clocks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import prices
from tickframe.functions import time as clocks
from tickframe.sources.tables import distinct_ticks

# Default bucket widths for the order-splitting helpers in ``sequential``: positions of a dump file's
# rows, and receive-time nanoseconds.
SEQ_BUCKET = 1 << 18
TIME_BUCKET_NS = 600 * 1_000_000_000


def seq_bucket(width: int = SEQ_BUCKET, col: str = "seq") -> Column:
    return F.floor(F.col(col) / F.lit(width))


def time_bucket(width_ns: int = TIME_BUCKET_NS, col: str = "local_time") -> Column:
    return F.floor(F.col(col) / F.lit(width_ns))


def attach_specs(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``product`` and look up its ``multiplier`` and ``tick_size``.

    The specs table is a product dimension (one row per product code), so it is broadcast. A product
    missing from it keeps its rows with NULL specs.
    """
    dim = specs.select("product", "multiplier", "tick_size")
    return ticks.withColumn("product", prices.product_code()).join(dim, "product", "left")


def with_wmid(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Ticks with ``product``, specs, ``vwap`` and ``wmid`` (see ``prices.weighted_mid``)."""
    return attach_specs(ticks, specs).withColumns({"vwap": prices.vwap(), "wmid": prices.weighted_mid()})


def enrich_futures(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per distinct tick with product, multiplier, tick size, VWAP and weighted mid added."""
    return with_wmid(distinct_ticks(ticks), specs)


def dedup_ticks(ticks: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Drop repeated quotes: per file, keep the first row (lowest ``seq``) of each group of rows with
    equal ``exchange_time``, ``symbol`` and ``turnover``, even when later rows quote other prices.

    NULL exchange times group together. It is one aggregate with map-side combining, so a hot contract
    never lands in one task. ``carry`` names extra columns taken from the kept row.
    """
    extra = [c for c in carry if c not in ("seq",)]
    keys = ["file_id", "symbol", "exchange_time", "turnover"]
    first = [F.min_by(c, "seq").alias(c) for c in extra]
    return ticks.groupBy(*keys).agg(F.min("seq").alias("seq"), *first)


def day_start(ticks: DataFrame, tz: str = clocks.SHANGHAI) -> DataFrame:
    """Per file, the receive time of its first row in file order and the local trade date it implies.

    ``trade_date`` is the calendar date of ``start_ns`` in ``tz``: a file opening with the evening
    night session belongs to the previous calendar day.
    """
    first = ticks.groupBy("file_id", "source_date").agg(F.min("seq").alias("start_seq"), F.min_by("local_time", "seq").alias("start_ns"))
    return first.select(
        "file_id",
        "source_date",
        "start_seq",
        "start_ns",
    ).withColumn("trade_date", clocks.ns_local_date("start_ns", tz))


def decoded_tick_times(ticks: DataFrame, tz: str = clocks.SHANGHAI) -> DataFrame:
    """Decode the receive clock (epoch ns) and exchange clock (epoch ms) into instants and local text.

    No repair is applied: night-session exchange stamps after midnight keep the previous date.
    """
    return distinct_ticks(ticks.select("file_id", "seq", "local_time", "exchange_time")).select(
        "file_id",
        "seq",
        clocks.ns_to_instant("local_time").alias("local_ts"),
        clocks.ms_to_instant("exchange_time").alias("exchange_ts"),
        clocks.ns_clock_text("local_time", tz).alias("local_clock"),
        clocks.ms_clock_text("exchange_time", tz).alias("exchange_clock"),
    )


def tick_store_slice(ticks: DataFrame, dates: Iterable, symbols: Iterable[str] | None = None) -> DataFrame:
    """Distinct ticks of the chosen trading dates and, unless ``symbols`` is None, chosen contracts.

    Both filters are on plain columns, so they reach the Parquet scan (and prune ``source_date``
    partitions of a partitioned store). Absent dates simply contribute nothing.
    """
    wanted = [F.lit(d).cast("date") for d in dates]
    sel = ticks.filter(F.col("source_date").isin(wanted)) if wanted else ticks.filter(F.lit(False))
    if symbols is not None:
        names = list(symbols)
        sel = sel.filter(F.col("symbol").isin(names)) if names else sel.filter(F.lit(False))
    return distinct_ticks(sel)
