"""Price-jump report: quotes that jump through the previous opposite quote, and every active
contract's response around each jump.

A two-sided quote (bid and ask both positive) is *contiguous* when the contract's previous two-sided
quote, in file order, was received under a minute earlier. An up jump is a contiguous quote whose bid
is above the previous ask; a down jump one whose ask is below the previous bid. Sizes are in price
units. The previous quote is found with ``sequential.prior_last``, which splits a hot contract's file
into position buckets, so no contract's day is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import runtime
from tickframe.functions import prices
from tickframe.operators import sequential
from tickframe.operators import ticks as tick_ops
from tickframe.operators import universe

CONTIGUOUS_NS = 60 * 1_000_000_000
RESPONSE_OFFSETS_MS = (-300_000, -60_000, -30_000, -10_000, -5_000, -1_000, 5_000, 10_000, 30_000, 60_000, 300_000)
NS_PER_MS = 1_000_000
#: Several times the longest offset, so that few quotes are needed in two buckets.
RESPONSE_BUCKET_NS = 3600 * 1_000_000_000


def offset_label(ms: int) -> str:
    sec = ms // 1000
    return f"{'m' if sec < 0 else 'p'}{abs(sec)}s"


MOVE_COLUMNS = tuple(f"mv_{offset_label(b)}" for b in RESPONSE_OFFSETS_MS)


def detect_jumps(
    ticks: DataFrame,
    max_gap_ns: int = CONTIGUOUS_NS,
    seq_bucket_width: int = tick_ops.SEQ_BUCKET,
) -> DataFrame:
    """Jump rows of every contract in ``ticks``: ``file_id, source_date, seq, symbol, local_time, up,
    down``, one row per quote with an up or a down jump (both can be set).

    Exact repeated rows are dropped in the same shuffle as the previous-quote lookup.
    """
    keys = ["file_id", "symbol"]
    quotes = ticks.filter(prices.two_sided()).select(
        "file_id", "source_date", "seq", "symbol", "local_time", "bp0", "ap0"
    )
    bucket = tick_ops.seq_bucket(seq_bucket_width)
    quotes = sequential.drop_repeats(quotes, keys, ["seq"], bucket)
    quotes = quotes.withColumn("_q", F.struct("local_time", "bp0", "ap0"))
    quotes = sequential.prior_last(quotes, keys, ["seq"], "_q", "_prev", bucket)
    contiguous = F.col("_prev").isNotNull() & ((F.col("local_time") - F.col("_prev.local_time")) < max_gap_ns)
    up = F.when(contiguous & (F.col("bp0") > F.col("_prev.ap0")), F.col("bp0") - F.col("_prev.ap0"))
    down = F.when(contiguous & (F.col("ap0") < F.col("_prev.bp0")), F.col("_prev.bp0") - F.col("ap0"))
    return (
        quotes.select("file_id", "source_date", "seq", "symbol", "local_time", up.alias("up"), down.alias("down"))
        .filter(F.col("up").isNotNull() | F.col("down").isNotNull())
    )


def jump_ticks(ticks: DataFrame, min_volume: int = universe.MIN_ACTIVE_VOLUME, **kw) -> DataFrame:
    """Jumps of the file's active contracts (traded volume above ``min_volume``)."""
    active = universe.active_symbols(ticks, min_volume).select("file_id", "symbol")
    return detect_jumps(ticks.join(active, ["file_id", "symbol"], "left_semi"), **kw)


def jump_counts(jumps: DataFrame) -> DataFrame:
    """Per file and contract with at least one jump: up, down and jump-row counts."""
    return jumps.groupBy("file_id", "symbol").agg(
        F.count("up").alias("n_up"), F.count("down").alias("n_down"), F.count(F.lit(1)).alias("n_rows")
    )


def jump_moves(
    ticks: DataFrame,
    specs: DataFrame,
    jumps: DataFrame | None = None,
    min_volume: int = universe.MIN_ACTIVE_VOLUME,
    offsets_ms: tuple[int, ...] = RESPONSE_OFFSETS_MS,
    time_bucket_ns: int = RESPONSE_BUCKET_NS,
    steps_of: str = "trigger",
) -> DataFrame:
    """Every active contract's weighted-mid move around each jump, in the trigger's price steps.

    For a jump received at ``tau`` and a responder contract of the same file, ``w(x)`` is the
    responder's weighted mid on its row with the greatest ``(local_time, seq)`` at or before receive
    time ``x`` (one-sided rows carry no mid). ``mv_b = (w(tau + b) - w(tau)) / trigger tick size``;
    the trigger's tick size is used for every responder, so responses are in the trigger's steps
    (``steps_of="responder"`` measures each responder in its own price steps instead).

    A jump and responder are one row, which meets the responder's quotes once for all offsets, time bucket
    by time bucket, so a busy contract's day is never one task. Each jump fans out to the file's active
    contracts only (an equi-join on ``file_id``, not a cross join). The active set
    and the jumps, which several branches read, are checkpointed once.
    """
    active = runtime.cut_lineage(universe.active_symbols(ticks, min_volume).select("file_id", "symbol"))
    if jumps is None:
        jumps = runtime.cut_lineage(detect_jumps(ticks.join(active, ["file_id", "symbol"], "left_semi")))
    events = jumps.select(
        "file_id",
        "seq",
        F.col("symbol").alias("trigger_symbol"),
        F.col("local_time").alias("tau"),
        F.explode(
            F.array(
                F.when(F.col("up").isNotNull(), F.lit("up")),
                F.when(F.col("down").isNotNull(), F.lit("down")),
            )
        ).alias("direction"),
    ).filter(F.col("direction").isNotNull())
    specs_dim = specs.select(F.col("product").alias("_tp"), F.col("tick_size").alias("trigger_tick"))
    events = events.withColumn("_tp", prices.product_code("trigger_symbol")).join(specs_dim, "_tp", "left").drop("_tp")
    pairs = events.join(active.withColumnRenamed("symbol", "responder"), "file_id")
    if steps_of == "responder":
        responder_dim = specs.select(F.col("product").alias("_rp"), F.col("tick_size").alias("_rt"))
        pairs = (
            pairs.withColumn("_rp", prices.product_code("responder"))
            .join(responder_dim, "_rp", "left")
            .withColumn("trigger_tick", F.col("_rt"))
            .drop("_rp", "_rt")
        )
    elif steps_of != "trigger":
        raise ValueError(f"steps_of must be 'trigger' or 'responder', not {steps_of!r}")
    quotes = (
        tick_ops.with_wmid(ticks.join(active, ["file_id", "symbol"], "left_semi"), specs)
        .filter(F.col("wmid").isNotNull())
        .select("file_id", F.col("symbol").alias("responder"), F.col("local_time").alias("tau"), F.col("seq").alias("quote_seq"), "wmid")
    )
    all_offsets = [b * NS_PER_MS for b in (0, *offsets_ms)]
    looked = sequential.latest_at(pairs, quotes, ["file_id", "responder"], "tau", "quote_seq", "wmid", all_offsets, time_bucket_ns)
    moves = [
        F.try_divide(F.col("_at")[i] - F.col("_at")[0], F.col("trigger_tick")).alias(f"mv_{offset_label(b)}")
        for i, b in enumerate(offsets_ms, 1)
    ]
    return looked.select("file_id", "seq", "direction", "responder", "trigger_symbol", *moves)


def _long_moves(moves: DataFrame, offsets_ms: tuple[int, ...] = RESPONSE_OFFSETS_MS) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(b).cast("bigint").alias("offset_ms"), F.col(f"mv_{offset_label(b)}").alias("move"))
            for b in offsets_ms
        ]
    )
    return moves.select(
        prices.product_code("trigger_symbol").alias("trigger_product"),
        prices.product_code("responder").alias("responder_product"),
        "direction",
        F.inline(entries),
    ).filter(F.col("move").isNotNull())


def jump_response_profile(moves: DataFrame) -> DataFrame:
    """Mean response per trigger product, responder product, direction and offset, over all files."""
    return (
        _long_moves(moves)
        .groupBy("trigger_product", "responder_product", "direction", "offset_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("move").alias("mean_move"))
    )


def response_quantiles_approx(moves: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile response per product pair, direction and offset.

    ``percentile_approx`` is a mergeable sketch (partial aggregation, no sort of a whole group); with
    ``accuracy`` 10000 its rank error is at most n / 10000, well inside 1% of the group.
    """
    q = F.percentile_approx("move", [0.1, 0.5, 0.9], accuracy)
    return (
        _long_moves(moves)
        .groupBy("trigger_product", "responder_product", "direction", "offset_ms")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "trigger_product",
            "responder_product",
            "direction",
            "offset_ms",
            "n",
            F.col("_q")[0].alias("q10"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q90"),
        )
    )


def jump_decay(moves: DataFrame) -> DataFrame:
    """Per trigger product, the seconds after which the mean response is first half its five-minute value.

    Responses to downward jumps change sign, so that following the jump is positive. Between the offsets
    the mean response runs in a straight line, from 0 at the jump. Without a response after five minutes
    there is no half of it.
    """
    after = [b for b in RESPONSE_OFFSETS_MS if b > 0]
    sign = F.when(F.col("direction") == "down", -1).otherwise(1)
    means = moves.groupBy(prices.product_code("trigger_symbol").alias("trigger_product")).agg(
        F.count(f"mv_{offset_label(after[-1])}").alias("n"),
        *[F.avg(F.col(f"mv_{offset_label(b)}") * sign).alias(f"_m{b}") for b in after],
    )
    final = F.col(f"_m{after[-1]}")
    points = [F.struct(F.lit(b / 1000).alias("s"), m.alias("m")) for b, m in [(0, F.lit(0.0)), *((b, F.col(f"_m{b}")) for b in after)]]
    known = means.filter("n > 0").withColumn("_points", F.filter(F.array(*points), lambda p: p["m"].isNotNull()))

    def reached(a, b):
        share = F.try_divide(final / 2 - a["m"], b["m"] - a["m"])
        return F.when(share.between(0, 1), a["s"] + share * (b["s"] - a["s"]))

    times = F.zip_with(F.slice("_points", 1, F.size("_points") - 1), F.slice("_points", 2, F.size("_points") - 1), reached)
    return known.select("trigger_product", "n", final.alias("final_move"), F.when(final != 0, F.array_min(times)).alias("half_seconds"))
