"""Data-quality reports over the tick stores: spreads, faults per file and session coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import prices
from tickframe.operators import sequential
from tickframe.operators import ticks as tick_ops
from tickframe.operators.timeline import FuturesPanel
from tickframe.runtime import cut_lineage
from tickframe.sources.tables import distinct_ticks


def _listed_two_sided(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    dim = specs.select("product", "tick_size")
    return (
        distinct_ticks(ticks.filter(prices.two_sided()).select("file_id", "seq", "symbol", "bp0", "ap0"))
        .withColumn("product", prices.product_code())
        .join(dim, "product")
        .withColumn("spread_ticks", prices.spread_ticks())
    )


def spread_profile(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file and listed product, over two-sided quotes: count, mean spread in ticks, share of
    one-tick spreads and share of crossed or locked quotes (ask at or below bid)."""
    q = _listed_two_sided(ticks, specs)
    one_tick = F.abs(F.col("spread_ticks") - 1) <= 1e-6
    return q.groupBy("file_id", "product").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("spread_ticks").alias("mean_spread_ticks"),
        F.avg(one_tick.cast("double")).alias("one_tick_share"),
        F.avg((F.col("ap0") <= F.col("bp0")).cast("double")).alias("crossed_share"),
    )


def spread_quantiles_approx(ticks: DataFrame, specs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile spread in ticks per file and listed product, from
    a mergeable quantile sketch (rank error at most quotes / ``accuracy``)."""
    q = _listed_two_sided(ticks, specs)
    return (
        q.groupBy("file_id", "product")
        .agg(F.count(F.lit(1)).alias("quotes"), F.percentile_approx("spread_ticks", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select("file_id", "product", "quotes", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))])
    )


def tick_store_quality(ticks: DataFrame, specs: DataFrame, seq_bucket_width: int = tick_ops.SEQ_BUCKET) -> DataFrame:
    """Per stored futures file: distinct rows, surplus copies, one-sided quotes, NULL exchange times,
    rows of unlisted products, late rows (exchange time below the greatest exchange time of the
    contract's earlier rows) and distinct contracts."""
    totals = ticks.groupBy("file_id").agg(F.count(F.lit(1)).alias("_all"))
    keys = ["file_id", "symbol"]
    bucket = tick_ops.seq_bucket(seq_bucket_width)
    rows = sequential.drop_repeats(
        ticks.select("file_id", "source_date", "seq", "symbol", "bp0", "ap0", "exchange_time"), keys, ["seq"], bucket
    )
    rows = sequential.prior_max(rows, keys, ["seq"], "exchange_time", "_prior_max", bucket)
    listed = specs.select("product").withColumn("_listed", F.lit(True))
    rows = rows.withColumn("product", prices.product_code()).join(listed, "product", "left")
    per_file = rows.groupBy("file_id", "source_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~prices.two_sided()).alias("one_sided"),
        F.count_if(F.col("exchange_time").isNull()).alias("null_exchange_time"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted_product"),
        F.count_if(F.col("exchange_time") < F.col("_prior_max")).alias("late_rows"),
        F.countDistinct("symbol").alias("symbols"),
    )
    return per_file.join(totals, "file_id").select(
        "file_id",
        "source_date",
        "rows",
        (F.col("_all") - F.col("rows")).alias("repeated_rows"),
        "one_sided",
        "null_exchange_time",
        "unlisted_product",
        "late_rows",
        "symbols",
    )


def option_store_quality(ticks: DataFrame) -> DataFrame:
    """Per stored option file: distinct rows, surplus copies, missing bids and asks, NULL exchange
    times, option rows, options without strike, expired options and distinct symbols."""
    totals = ticks.groupBy("file_id").agg(F.count(F.lit(1)).alias("_all"))
    rows = distinct_ticks(ticks)
    is_option = F.col("kind").isin("C", "P")
    per_file = rows.groupBy("file_id", "source_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bp0") <= 0).alias("no_bid"),
        F.count_if(F.col("ap0") <= 0).alias("no_ask"),
        F.count_if(F.col("exchange_time").isNull()).alias("null_exchange_time"),
        F.count_if(is_option).alias("options"),
        F.count_if(is_option & F.col("strike").isNull()).alias("missing_strike"),
        F.count_if(is_option & (F.col("expiry") < F.col("source_date"))).alias("expired"),
        F.countDistinct("symbol").alias("symbols"),
    )
    return per_file.join(totals, "file_id").select(
        "file_id",
        "source_date",
        "rows",
        (F.col("_all") - F.col("rows")).alias("repeated_rows"),
        "no_bid",
        "no_ask",
        "null_exchange_time",
        "options",
        "missing_strike",
        "expired",
        "symbols",
    )


def session_quality(sessions: DataFrame, leader_panel: DataFrame, liquid: DataFrame) -> DataFrame:
    """Per file and session: duration, number of the file's leaders, how many have a price in the
    session, and the sorted list of those that never do."""
    leaders = liquid.filter("is_leader").select("file_id", "symbol")
    priced = (
        leader_panel.filter(F.col("is_leader") & F.col("px_0s").isNotNull())
        .select("file_id", "session", "symbol")
        .distinct()
        .withColumn("_priced", F.lit(True))
    )
    grid = sessions.select("file_id", "session", "start_t", "end_t").join(leaders, "file_id", "left")
    marked = grid.join(priced, ["file_id", "session", "symbol"], "left")
    return marked.groupBy("file_id", "session", "start_t", "end_t").agg(
        F.count("symbol").alias("leaders"),
        F.count("_priced").alias("leaders_priced"),
        F.array_sort(F.collect_list(F.when(F.col("symbol").isNotNull() & F.col("_priced").isNull(), F.col("symbol")))).alias(
            "unpriced"
        ),
    ).select(
        "file_id",
        "session",
        (F.col("end_t") - F.col("start_t")).alias("duration_ms"),
        "leaders",
        "leaders_priced",
        "unpriced",
    )


def tick_gaps(panel: FuturesPanel, threshold_ns: int = 60 * 1_000_000_000) -> DataFrame:
    """Silences of each contract of ``threshold_ns`` or more inside a trading session, to find feed outages.

    A session spans the receive times of its price rows. ``feed_gap_ns`` is the longest time within the gap
    without a tick of any contract of the file; it equals ``gap_ns`` when the whole feed was silent.

    The feed's own silences are summed up by time bucket, as long as the threshold, so that no gap lies within one.
    A gap then takes the greatest of three: the rest of its first bucket, the buckets between, and the start of
    its last one. No file or contract is sorted in one task.
    """
    width = F.lit(threshold_ns)
    bucket = F.floor(F.col("local_time") / width)
    ticks = panel.ticks.select("file_id", "source_date", "symbol", "seq", "local_time")
    times = panel.series.join(panel.timeline, ["file_id", "t"]).select("file_id", "seq", "session").join(ticks, ["file_id", "seq"])
    spans = times.groupBy("file_id", "session").agg(F.min("local_time").alias("_from"), F.max("local_time").alias("_to"))
    keys, order = ["file_id", "symbol"], ["local_time", "seq"]
    each = sequential.prior_last(sequential.drop_repeats(ticks, keys, order, bucket), keys, order, "local_time", "gap_start", bucket)
    each = each.withColumn("gap_ns", F.col("local_time") - F.col("gap_start")).filter(F.col("gap_ns") >= threshold_ns)
    inside = (F.col("gap_start") >= F.col("_from")) & (F.col("local_time") <= F.col("_to"))
    gaps = each.join(spans, "file_id").filter(inside).groupBy("file_id", "source_date", "symbol", "gap_start", F.col("local_time").alias("gap_end"), "gap_ns").agg(F.min("session").alias("session"))
    gaps = cut_lineage(gaps)

    feed = sequential.prior_last(ticks.select("file_id", "local_time").distinct(), ["file_id"], ["local_time"], "local_time", "_before", bucket)
    silent = cut_lineage(feed.select("file_id", F.col("local_time").alias("at"), bucket.alias("bucket"), (F.col("local_time") - F.col("_before")).alias("ns")))
    within = Window.partitionBy("file_id", "bucket").orderBy("at")
    edges = silent.select(
        "file_id",
        "at",
        F.max("ns").over(within.rowsBetween(1, Window.unboundedFollowing)).alias("rest"),
        F.max("ns").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("start"),
    )
    whole = silent.groupBy("file_id", "bucket").agg(F.max("ns").alias("ns"))
    first, last = F.floor(F.col("gap_start") / width), F.floor(F.col("gap_end") / width)
    between = gaps.select("file_id", "symbol", "gap_start", F.explode(F.filter(F.sequence(first, last), lambda b: (b > first) & (b < last))).alias("bucket"))
    between = between.join(whole, ["file_id", "bucket"]).groupBy("file_id", "symbol", "gap_start").agg(F.max("ns").alias("_between"))
    found = gaps.join(edges.select("file_id", F.col("at").alias("gap_start"), "rest"), ["file_id", "gap_start"])
    found = found.join(edges.select("file_id", F.col("at").alias("gap_end"), "start"), ["file_id", "gap_end"]).join(between, ["file_id", "symbol", "gap_start"], "left")
    return found.select("file_id", "source_date", "symbol", "session", "gap_start", "gap_end", "gap_ns", F.greatest("rest", "_between", "start").alias("feed_gap_ns"))
