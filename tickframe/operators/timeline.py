"""Exchange-time price series, sessions and the per-session offset panel.

The order of steps matters: day start, repeated-quote removal,
contract ranking, rollover repair, collision bump, union timeline, sessions, forward fill, offsets.
Runner-up contracts stay in until the end because their times add timeline rows and can bridge a gap.

Scale notes. Every step is keyed by ``file_id`` (one dump file = one trading date of one feed):
repeated quotes and collisions are aggregates or windows over fine keys (file, symbol, timestamp),
so a hot contract never lands in one task. Sessions are cut on the *distinct* timestamps of the
file's liquid contracts, hour by hour with the carry-over helpers of ``sequential``. Panel prices are looked
up per contract and quarter hour, which the exchange clock bounds (500 ms steps) however many ticks arrive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import time as clocks
from tickframe.operators import sequential
from tickframe.operators import ticks as tick_ops
from tickframe.operators import universe

ROLLOVER_MS = clocks.MS_PER_DAY
BUMP_MS = 500
SESSION_GAP_MS = 1_200_000
# Ticks that one task takes or panel rows that it makes, so that its memory stays the same however long the history is.
ROWS_PER_TASK = 250_000

# Panel offsets in milliseconds and the column each fills.
OFFSETS_MS = (-300_000, -60_000, -30_000, -10_000, -5_000, -1_000, 0, 5_000, 10_000, 30_000, 60_000, 300_000)


def offset_name(ms: int) -> str:
    """``px_m300s`` for -300 s, ``px_0s`` for 0, ``px_p5s`` for +5 s."""
    sec = ms // 1000
    if sec == 0:
        return "0s"
    return f"{'m' if sec < 0 else 'p'}{abs(sec)}s"


PX_COLUMNS = tuple(f"px_{offset_name(b)}" for b in OFFSETS_MS)


def with_repaired_time(rows: DataFrame, starts: DataFrame, tolerance_ms: int = 0) -> DataFrame:
    """Adds ``r``: the exchange time, a day later if it lies before the file's first receive time."""
    start_ms = starts.select("file_id", (clocks.ns_ceil_ms("start_ns") - F.lit(tolerance_ms)).alias("_start_ms"))
    stamp = F.col("exchange_time")
    # Sent to all tasks: dealt by file, a whole day's ticks would lie in one.
    return rows.join(F.broadcast(start_ms), "file_id").withColumn("r", F.when(stamp < F.col("_start_ms"), stamp + ROLLOVER_MS).otherwise(stamp))


def price_series(
    ticks: DataFrame,
    specs: DataFrame,
    liquid: DataFrame | None = None,
    starts: DataFrame | None = None,
    tolerance_ms: int = 0,
) -> DataFrame:
    """Each liquid contract's repaired exchange-time price series, one price per time.

    1. Keep the first row of each repeated quote (``dedup_ticks``) with a known exchange time.
    2. Rollover: an exchange time before the file's first receive time gets 24 hours added, because
       night-session stamps carry the evening's date. ``tolerance_ms`` moves that cut earlier, so a
       pre-open print stamped just before the first receive time (ordinary feed latency) is not
       pushed a day ahead into a one-row session of its own; the default 0 keeps the plain rule.
    3. Order by ``(r, seq)``; a row whose ``r`` equals the previous row's gets 500 ms added.
    4. Keep the highest ``seq`` per contract and repaired time ``t``.

    Every step deals its rows by contract and time to tasks of a fixed size, so neither a busy contract nor a long history
    makes a task larger. Of the rows of one ``r`` only the first and the last can be the highest of a ``t``, so only these go on.

    Returns ``file_id, symbol, t, seq, wmid, is_leader, label`` (``label`` is the symbol, with ``$``
    appended for a runner-up).
    """
    liquid = liquid if liquid is not None else universe.liquid_contracts(ticks)
    starts = starts if starts is not None else tick_ops.day_start(ticks)
    n_tasks = max(2, ticks.count() // ROWS_PER_TASK)
    priced = tick_ops.with_wmid(ticks.filter(F.col("exchange_time").isNotNull()), specs)
    dealt = priced.select("file_id", "symbol", "exchange_time", "turnover", "seq", "wmid")
    first = tick_ops.dedup_ticks(dealt.repartition(n_tasks, "file_id", "symbol", "exchange_time"), carry=["wmid"])
    members = liquid.select("file_id", "symbol", "is_leader")
    rows = with_repaired_time(first.join(F.broadcast(members), ["file_id", "symbol"]), starts, tolerance_ms)
    contract = ["file_id", "symbol", "is_leader"]
    ends = rows.repartition(n_tasks, *contract, "r").groupBy(*contract, "r").agg(
        F.min("seq").alias("_first"), F.min_by("wmid", "seq").alias("_first_wmid"), F.max("seq").alias("_last"), F.max_by("wmid", "seq").alias("_last_wmid")
    )
    plain = F.struct(F.col("r").alias("t"), F.col("_first").alias("seq"), F.col("_first_wmid").alias("wmid"))
    bumped = F.struct((F.col("r") + BUMP_MS).alias("t"), F.col("_last").alias("seq"), F.col("_last_wmid").alias("wmid"))
    both = ends.select(*contract, F.inline(F.when(F.col("_last") > F.col("_first"), F.array(plain, bumped)).otherwise(F.array(plain))))
    last = both.repartition(n_tasks, *contract, "t").groupBy(*contract, "t").agg(F.max("seq").alias("seq"), F.max_by("wmid", "seq").alias("wmid"))
    return last.select(
        "file_id",
        "symbol",
        "t",
        "seq",
        "wmid",
        "is_leader",
        F.concat(F.col("symbol"), F.when(F.col("is_leader"), F.lit("")).otherwise(F.lit("$"))).alias("label"),
    )


SESSION_BUCKET_MS = 3_600_000


def session_timeline(series: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """The distinct times ``t`` of each file's series with their session number.

    A session starts at the first time and at every time more than ``gap_ms`` after the previous
    distinct time; exactly ``gap_ms`` does not split. Sessions count from 0 within each file. The
    previous time and the running count of session starts are found per hour of ``t`` and carried
    across hours (``sequential``), so no file's timeline is sorted in one task. Hours are dealt once, to as many tasks
    as the series needs.
    """
    n_tasks, bucket = max(2, series.count() // ROWS_PER_TASK), F.col("_hour")
    times = series.select("file_id", "t", F.floor(F.col("t") / F.lit(bucket_ms)).alias("_hour"))
    times = times.repartition(n_tasks, "file_id", "_hour").distinct()
    prev = sequential.prior_last(times, ["file_id"], ["t"], "t", "_prev", bucket)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | ((F.col("t") - F.col("_prev")) > gap_ms), 1).otherwise(0)
    )
    numbered = sequential.running_sum(starts, ["file_id"], ["t"], "_start", "_n", bucket)
    return numbered.select("file_id", "t", (F.col("_n") - 1).cast("int").alias("session"))


def sessions(timeline: DataFrame) -> DataFrame:
    """One row per file and session: first and last time and the number of distinct times."""
    return timeline.groupBy("file_id", "session").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count(F.lit(1)).alias("n_times")
    )


BLOCK_MS = 900_000


def _latest_prices(offsets_ms: tuple[int, ...]):
    """A function of two arrays, moments and quotes ``(t, px)`` of one contract: for each moment ``t``, the price of the
    latest quote at or before ``t`` plus each offset. It is made here so that it is shipped by value."""
    names = ["t", *[f"px_{offset_name(b)}" for b in offsets_ms]]
    shifts = np.array(offsets_ms, dtype=np.int64)[:, None]

    def look_up(moments: pa.Array, quotes: pa.Array) -> pa.Array:
        at, px = moments.values.to_numpy(), np.empty((len(names) - 1, len(moments.values)))
        missing = np.ones(px.shape, dtype=bool)
        times, prices = (x.to_numpy() for x in quotes.values.flatten())
        ends, quote_ends = moments.offsets.to_numpy(), quotes.offsets.to_numpy()
        for start, end, first, last in zip(ends, ends[1:], quote_ends, quote_ends[1:]):
            if first < last:
                order = np.argsort(times[first:last])
                found = np.searchsorted(times[first:last][order], at[start:end] + shifts, side="right") - 1
                px[:, start:end], missing[:, start:end] = prices[first:last][order][found], found < 0
        columns = [moments.values, *[pa.array(x, mask=gone) for x, gone in zip(px, missing)]]
        return pa.ListArray.from_arrays(moments.offsets, pa.StructArray.from_arrays(columns, names))

    fields = ", ".join(f"{name}: {'bigint' if name == 't' else 'double'}" for name in names)
    return F.arrow_udf(look_up, f"array<struct<{fields}>>")


def session_panel(
    series: DataFrame,
    timeline: DataFrame,
    liquid: DataFrame,
    starts: DataFrame,
    offsets_ms: tuple[int, ...] = OFFSETS_MS,
    leaders_only: bool = False,
    max_session: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every liquid contract's price at each offset around each moment of its session's timeline.

    The grid is every (session time, liquid contract of the file); ``px_b`` is the contract's last
    non-NULL price at a time ``<= t + b`` within the same session. Forward offsets past the session end keep the
    session's last price. ``leaders_only`` and ``max_session`` trim the grid.

    Sessions are cut into blocks of a quarter hour. A block gets its moments, the quotes that its offsets reach and
    each contract's latest quote before those; the grid is made from them after the shuffle, so only moments and
    quotes are shuffled. ``keep`` names further columns: ``first_px``, the contract's first price of the session, and
    ``block``, with which a moment's rows can be grouped where they lie (``moment_keys``).
    """
    tl = timeline if max_session is None else timeline.filter(F.col("session") < max_session)
    members = liquid.select("file_id", "symbol", "is_leader")
    prices = series.filter(F.col("wmid").isNotNull())
    if leaders_only:
        members = members.filter("is_leader")
        prices = prices.filter("is_leader")
    sizes = tl.groupBy("file_id").count().join(members.groupBy("file_id").agg(F.count(F.lit(1)).alias("members")), "file_id")
    # Two at least: Spark would deal a single partition anew for the join below.
    n_tasks = max(2, (sizes.agg(F.sum(F.col("count") * F.col("members"))).first()[0] or 0) // ROWS_PER_TASK)

    def block(shift: int = 0):
        return F.floor((F.col("t") + F.lit(shift)) / F.lit(BLOCK_MS))

    place, contract = ["file_id", "session", "block"], ["file_id", "session", "symbol", "is_leader"]
    early, late = max(0, -min(offsets_ms)), max(0, max(offsets_ms))
    known_times = tl.select("file_id", "t", "session").repartition(n_tasks, "file_id", "t")
    quotes = prices.repartition(n_tasks, "file_id", "t").join(known_times, ["file_id", "t"]).select(
        *contract, F.struct("t", F.col("wmid").alias("px")).alias("quote"), block(-late).alias("_from"), block(early).alias("_to")
    )
    near = quotes.select(*contract, "quote", F.explode(F.sequence("_from", "_to")).alias("block"))

    # One row for each contract and block, with the latest quote from before the block's reach.
    grid = tl.select("file_id", "session", block().alias("block")).distinct().join(members, "file_id").withColumn("_grid", F.lit(True))
    latest = quotes.select(*contract, "quote", F.col("_to").alias("block")).repartition(n_tasks, *contract, "block")
    ends = latest.groupBy(*contract, "block").agg(F.max("quote").alias("_last"), F.min("quote").alias("_first"))
    whole = Window.partitionBy(*contract)
    earlier = whole.orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    carried = ends.unionByName(grid, allowMissingColumns=True).select(
        *contract, "block", "_grid", F.max("_last").over(earlier).alias("quote"), F.min("_first").over(whole)["px"].alias("first_px")
    )
    known = near.unionByName(carried.filter("_grid"), allowMissingColumns=True).repartition(n_tasks, *place)
    known = known.groupBy(*contract, "block").agg(
        F.collect_list("quote").alias("quotes"), F.max("first_px").alias("first_px"), F.max("_grid").alias("_grid")
    )
    moments = tl.select("file_id", "session", "t", block().alias("block")).repartition(n_tasks, *place)
    moments = moments.groupBy(*place).agg(F.sort_array(F.collect_list("t")).alias("moments"))
    moments = moments.join(F.broadcast(starts.select("file_id", "source_date", "trade_date")), "file_id")

    known = known.filter("_grid").join(moments, place)
    label = F.concat(F.col("symbol"), F.when(F.col("is_leader"), F.lit("")).otherwise(F.lit("$"))).alias("label")
    known = known.select(*contract, "block", "first_px", "source_date", "trade_date", label, "moments", "quotes")
    names = [f"px_{offset_name(b)}" for b in offsets_ms]
    if "block" in keep:
        # Spark forgets how rows are dealt when they pass through Python, so here windows find the prices. A RANGE
        # frame takes all rows with t' <= t + b, peers included, and only quotes carry a price.
        asked = F.transform("moments", lambda t: F.struct(t.alias("t"), F.lit(None).cast("double").alias("px")))
        rows = known.withColumn("_rows", F.explode(F.array(asked, F.col("quotes")))).drop("moments", "quotes")
        w = Window.partitionBy(*contract, "block").orderBy("t")
        upto = [w.rangeBetween(Window.unboundedPreceding, b) for b in offsets_ms]
        found = {name: F.last("px", ignorenulls=True).over(frame) for name, frame in zip(names, upto)}
        rows = rows.select("*", F.inline("_rows")).withColumns(found).filter("px IS NULL")
    else:
        # Not ``inline``: Spark would look the prices up twice, to filter out empty blocks first. There are none.
        rows = known.withColumn("_rows", _latest_prices(offsets_ms)("moments", "quotes")).select("*", F.inline_outer("_rows"))
    return rows.select("file_id", "source_date", "trade_date", "session", "symbol", "t", "label", "is_leader", *names, *keep)


def moment_keys(rows: DataFrame) -> list[str]:
    """Columns that name a moment. The rows of a block lie in one task, so grouping by ``block`` too, where there is
    one, needs no shuffle."""
    return [c for c in ("file_id", "session", "block", "t") if c in rows.columns]


def panel_long(panel: DataFrame, offsets_ms: tuple[int, ...] = OFFSETS_MS) -> DataFrame:
    """The panel with one row per offset: ``offset_ms`` and ``px``, NULL prices kept."""
    entries = F.array(
        *[
            F.struct(F.lit(b).cast("bigint").alias("offset_ms"), F.col(f"px_{offset_name(b)}").alias("px"))
            for b in offsets_ms
        ]
    )
    return panel.select("file_id", "session", "symbol", "t", F.inline(entries))


def wide_prices(panel: DataFrame) -> DataFrame:
    """Time by contract price table: at each session time a map from every liquid label of the file to
    that contract's filled price ``px_0s`` (NULL before its first price in the session)."""
    moments = panel.groupBy(*moment_keys(panel)).agg(F.map_from_entries(F.collect_list(F.struct("label", "px_0s"))).alias("prices"))
    return moments.select("file_id", "session", "t", "prices")


class FuturesPanel:
    """The shared intermediate tables of the futures research pipeline, each built once.

    The liquid universe, day starts, price series and session timeline each feed several later steps.
    Left lazy, every consumer would re-derive them from the raw ticks (column pruning makes each copy
    a slightly different plan, so shuffle reuse cannot dedupe them), multiplying full scans of the
    tick store. With ``materialize`` they are checkpointed in the shared folder as they are built, so
    the raw ticks are scanned once per table and later steps read the small checkpoints.
    """

    def __init__(self, ticks: DataFrame, specs: DataFrame, materialize: bool = True, tolerance_ms: int = 0):
        from tickframe import runtime

        keep = runtime.cut_lineage if materialize else (lambda df: df)
        self.ticks = ticks
        self.specs = specs
        self.liquid = keep(universe.liquid_contracts(ticks))
        self.starts = keep(tick_ops.day_start(ticks))
        self.series = keep(price_series(ticks, specs, self.liquid, self.starts, tolerance_ms=tolerance_ms))
        self.timeline = keep(session_timeline(self.series))

    def sessions(self) -> DataFrame:
        return sessions(self.timeline)

    def panel(self, **options) -> DataFrame:
        """The session panel; ``options`` are those of ``session_panel``."""
        return session_panel(self.series, self.timeline, self.liquid, self.starts, **options)
