"""Prices and volumes over time: minute bars, session averages and one price history per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import ticks as tick_ops
from tickframe.operators import timeline, universe
from tickframe.operators.options import bucket_start, minute_bucket
from tickframe.sources.tables import distinct_ticks


def minute_bars(futures: DataFrame, options: DataFrame) -> DataFrame:
    """One-minute trade bars of every contract of both markets, by receive time.

    Only rows that report a trade count, exact repeated rows once. Minutes without a trade have no bar.
    """
    columns = ["file_id", "seq", "source_date", "symbol", "local_time", "last", "lastsize"]
    markets = []
    for market, ticks in (("SHFE", futures), ("KRX", options)):
        trades = ticks.filter((F.col("lastsize") > 0) & F.col("last").isNotNull()).select(*columns)
        markets.append(distinct_ticks(trades).withColumn("market", F.lit(market)))
    rows = markets[0].unionByName(markets[1]).withColumn("bucket", minute_bucket())
    bars = rows.groupBy("market", "file_id", "source_date", "symbol", "bucket").agg(
        F.min_by("last", "seq").alias("open"),
        F.max("last").alias("high"),
        F.min("last").alias("low"),
        F.max_by("last", "seq").alias("close"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("lastsize").alias("lots"),
        F.sum(F.col("last") * F.col("lastsize")).alias("_value"),
    )
    return bars.select(
        "market", "file_id", "source_date", "symbol", bucket_start().alias("bar_start"),
        "open", "high", "low", "close", "trades", "lots", (F.col("_value") / F.col("lots")).alias("vwap"),
    )


def session_vwap(panel: timeline.FuturesPanel) -> DataFrame:
    """Lots traded and average price of each liquid contract in each session of its file.

    Volume and turnover are cumulative, so a session's share is what their greatest values rose by since
    the sessions before. A session without trades of a contract has 0 lots and no average.
    """
    timed = timeline.with_repaired_time(panel.ticks.filter(F.col("exchange_time").isNotNull()), panel.starts)
    # One row for each contract and exchange time, before sessions are looked up.
    tops = timed.join(panel.liquid.select("file_id", "symbol"), ["file_id", "symbol"], "left_semi").groupBy("file_id", "symbol", "r").agg(
        F.max("volume").alias("volume"), F.max("turnover").alias("turnover")
    )
    sessions = panel.sessions().select("file_id", "session", "start_t", "end_t")
    seen = tops.join(sessions, "file_id").filter(F.col("r").between(F.col("start_t"), F.col("end_t")))
    seen = seen.groupBy("file_id", "session", "symbol").agg(F.max("volume").alias("volume"), F.max("turnover").alias("turnover"))
    grid = sessions.select("file_id", "session").join(panel.liquid.select("file_id", "source_date", "product", "symbol"), "file_id")
    before = Window.partitionBy("file_id", "symbol").orderBy("session").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rise(column: str):
        return F.coalesce(F.max(column).over(upto), F.lit(0)) - F.coalesce(F.max(column).over(before), F.lit(0))

    shares = grid.join(seen, ["file_id", "session", "symbol"], "left").withColumns({"lots": rise("volume"), "value": rise("turnover")})
    return shares.join(panel.specs.select("product", "multiplier"), "product", "left").select(
        "file_id", "source_date", "session", "symbol", "lots", "value",
        F.try_divide(F.try_divide("value", "lots"), F.col("multiplier")).alias("vwap"),
    )


def continuous_futures(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Each product's daily closes of its lead contracts, joined without jumps where the leader changes.

    At a roll, ``factor`` is the new leader's close over the old one's, both on the leader's last earlier
    date; ``adj_close`` multiplies a close by the factors of all later dates.
    """
    priced = tick_ops.with_wmid(ticks, specs).filter(F.col("wmid").isNotNull())
    closes = priced.groupBy("source_date", "symbol").agg(F.max_by("wmid", F.struct("local_time", "file_id", "seq")).alias("close"))
    turn = Window.partitionBy("product").orderBy("source_date")
    leaders = universe.date_leaders(ticks).withColumns({"_date": F.lag("source_date").over(turn), "_old": F.lag("leader").over(turn)})

    def close_of(symbol: str, date: str, name: str) -> DataFrame:
        return closes.select(F.col("symbol").alias(symbol), F.col("source_date").alias(date), F.col("close").alias(name))

    rows = leaders.join(close_of("leader", "source_date", "close"), ["leader", "source_date"], "left")
    rows = rows.join(close_of("leader", "_date", "_new_close"), ["leader", "_date"], "left")
    rows = rows.join(close_of("_old", "_date", "_old_close"), ["_old", "_date"], "left")
    ratio = F.try_divide("_new_close", "_old_close")
    rows = rows.withColumn("factor", F.when(F.col("_old") != F.col("leader"), F.coalesce(ratio, F.lit(1.0))).otherwise(1.0))
    later = F.product("factor").over(turn.rowsBetween(1, Window.unboundedFollowing))
    adjusted = F.col("close") * F.coalesce(later, F.lit(1.0))
    return rows.select("product", "source_date", "leader", "close", "factor", adjusted.alias("adj_close"))
