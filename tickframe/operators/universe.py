"""Which contracts matter in a file: traded volume, active, lead and liquid contracts, and rolls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import prices

MIN_ACTIVE_VOLUME = 50_000
MIN_LIQUID_VOLUME = 10_000
RUNNER_UP_RATIO = 0.1


def daily_volume(ticks: DataFrame) -> DataFrame:
    """Per file and symbol, the greatest cumulative volume: the lots traded in that file.

    A maximum is unaffected by repeated rows, so no deduplication is needed.
    """
    return (
        ticks.groupBy("file_id", "source_date", "symbol")
        .agg(F.max("volume").alias("max_volume"))
        .withColumn("product", prices.product_code())
    )


def active_symbols(ticks: DataFrame, min_volume: int = MIN_ACTIVE_VOLUME) -> DataFrame:
    """Symbols whose traded volume in the file is strictly above ``min_volume``."""
    return daily_volume(ticks).filter(F.col("max_volume") > min_volume)


def lead_contracts(ticks: DataFrame) -> DataFrame:
    """Per file and product, the contract whose row first (lowest ``seq``) reaches the product's
    greatest volume. One aggregate: ``max_by`` over ``(volume, -seq)`` combines map-side."""
    rows = ticks.withColumn("product", prices.product_code())
    best = rows.groupBy("file_id", "product").agg(
        F.max(F.struct(F.col("volume"), (-F.col("seq")).alias("neg_seq"), F.col("symbol"))).alias("_b")
    )
    return best.select(
        "file_id",
        "product",
        F.col("_b.symbol").alias("symbol"),
        (-F.col("_b.neg_seq")).alias("seq"),
        F.col("_b.volume").alias("max_volume"),
    )


def symbol_volume_ranks(ticks: DataFrame) -> DataFrame:
    """Per file and symbol: ``max_volume``, the ``seq`` of the first row reaching it, and the symbol's
    rank within its product (volume descending, earlier first reach winning ties).

    Volume and position are ordered as one number: for the greatest of structs, Spark would sort all ticks.
    """
    reach = F.col("volume").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") - F.col("seq")
    per_symbol = ticks.groupBy("file_id", "source_date", "symbol").agg(
        F.max("volume").alias("max_volume"), F.max_by("seq", reach).alias("first_seq")
    )
    per_symbol = per_symbol.select(
        "file_id",
        "source_date",
        "symbol",
        prices.product_code().alias("product"),
        "max_volume",
        "first_seq",
    )
    w = Window.partitionBy("file_id", "product").orderBy(F.desc("max_volume"), F.asc("first_seq"), F.asc("symbol"))
    top = Window.partitionBy("file_id", "product")
    return per_symbol.withColumns(
        {"rank": F.row_number().over(w).cast("int"), "top_volume": F.max("max_volume").over(top)}
    )


def select_liquid(ranked: DataFrame, min_volume: int = MIN_LIQUID_VOLUME, ratio: float = RUNNER_UP_RATIO) -> DataFrame:
    """Keep the leader when its volume is at least ``min_volume``, and the runner-up when the leader is
    kept and the runner-up's volume is strictly over ``ratio`` times the leader's."""
    leader_ok = F.col("top_volume") >= min_volume
    keep = ((F.col("rank") == 1) & leader_ok) | (
        (F.col("rank") == 2) & leader_ok & (F.col("max_volume") > F.lit(ratio) * F.col("top_volume"))
    )
    return ranked.filter(keep).withColumn("is_leader", F.col("rank") == 1)


def liquid_contracts(
    ticks: DataFrame, min_volume: int = MIN_LIQUID_VOLUME, ratio: float = RUNNER_UP_RATIO
) -> DataFrame:
    """Per file and product, the contracts kept for price panels: the leader and possibly one
    runner-up. The leader is the same contract ``lead_contracts`` picks."""
    return select_liquid(symbol_volume_ranks(ticks), min_volume, ratio).select(
        "file_id", "source_date", "product", "symbol", "max_volume", "rank", "is_leader"
    )


def date_leaders(ticks: DataFrame, min_volume: int = MIN_LIQUID_VOLUME) -> DataFrame:
    """``product, source_date, leader``: each trading date's lead contracts.

    The leader is the symbol with the greatest volume summed over the date's files (ties to the smallest
    symbol), counted only when that sum is at least ``min_volume``.
    """
    per_date = (
        daily_volume(ticks)
        .groupBy("product", "source_date", "symbol")
        .agg(F.sum("max_volume").alias("volume"))
    )
    # Ties go to the lexicographically smallest symbol: rank inside the (small) per-date group.
    w = Window.partitionBy("product", "source_date").orderBy(F.desc("volume"), F.asc("symbol"))
    return (
        per_date.withColumn("_r", F.row_number().over(w))
        .filter((F.col("_r") == 1) & (F.col("volume") >= min_volume))
        .select("product", "source_date", F.col("symbol").alias("leader"))
    )


def front_contract_rolls(ticks: DataFrame, min_volume: int = MIN_LIQUID_VOLUME) -> DataFrame:
    """Dates on which a product's leader differs from that of its latest earlier date."""
    leaders = date_leaders(ticks, min_volume)
    prev = Window.partitionBy("product").orderBy("source_date")
    return (
        leaders.withColumns(
            {"prev_date": F.lag("source_date").over(prev), "prev_leader": F.lag("leader").over(prev)}
        )
        .filter(F.col("prev_leader").isNotNull() & (F.col("prev_leader") != F.col("leader")))
        .select("product", "source_date", "leader", "prev_date", "prev_leader")
    )


def daily_contract_summary(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file and contract, a one-row activity summary for choosing and monitoring contracts.

    ``rows`` distinct ticks; ``two_sided_share`` the share quoted on both sides; ``lots`` the traded
    volume (greatest cumulative volume); ``day_vwap`` the day's average traded price, greatest
    turnover / greatest volume / multiplier (NULL without trades or specs); ``first_ns``/``last_ns``
    the first and last receive times. One aggregate after collapsing exact repeated rows.
    """
    dim = specs.select("product", "multiplier")
    rows = ticks.dropDuplicates(["file_id", "seq"]).withColumn("product", prices.product_code())
    per = rows.groupBy("file_id", "source_date", "product", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(prices.two_sided().cast("double")).alias("two_sided_share"),
        F.max("volume").alias("lots"),
        F.max("turnover").alias("_turnover"),
        F.min("local_time").alias("first_ns"),
        F.max("local_time").alias("last_ns"),
    )
    return per.join(dim, "product", "left").select(
        "file_id",
        "source_date",
        "product",
        "symbol",
        "rows",
        "two_sided_share",
        "lots",
        F.try_divide(F.try_divide(F.col("_turnover"), F.col("lots")), F.col("multiplier")).alias("day_vwap"),
        "first_ns",
        "last_ns",
    )
