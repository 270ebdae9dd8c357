"""Option analytics over the KRX tick store: front expiry, forward, implied vols, smiles, greeks and
implied futures prices.

All formulas here are this library's own definitions: Black-76 at rate 0 on the option mid, the
forward as the mid of the nearest future's latest two-sided quote, one-minute receive-time buckets,
out-of-the-money knots (puts below the forward, calls at or above), a natural cubic or linear smile in
log-moneyness ``ln(K / F)``, and theoretical quotes and greeks taken from the *previous* bucket's
smile so nothing looks ahead.

Scale notes: every lookup is keyed by file. The forward as-of lookup and the per-symbol latest
implied-futures values use ``sequential.prior_last`` (position buckets), so no file is sorted in one
task; the smile is fitted per (file, quarter hour) group, whose size is bounded by the listed strikes
and the minutes of a quarter hour. The priced front rows, the smiles and the enriched front are
checkpointed once, because several outputs read each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import runtime
from tickframe.functions import black76
from tickframe.functions import prices
from tickframe.operators import sequential
from tickframe.operators import ticks as tick_ops
from tickframe.sources.tables import distinct_ticks

OPTION_KINDS = ("C", "P")
BUCKET_NS = 60 * 1_000_000_000
MIN_ABS_DELTA = 0.01

FRONT_COLUMNS = [
    "file_id",
    "seq",
    "source_date",
    "symbol",
    "kind",
    "strike",
    "expiry",
    "bp0",
    "bz0",
    "ap0",
    "az0",
    "last",
    "lastsize",
    "local_time",
]
ENRICHED_COLUMNS = FRONT_COLUMNS[:-1] + [
    "theo_bid",
    "theo_ask",
    "delta",
    "vega",
    "raw_vol",
    "imp_fut_bp",
    "imp_fut_bz",
    "imp_fut_ap",
    "imp_fut_az",
    "imp_fut_tp",
    "imp_fut_tz",
]


def minute_bucket(col: str = "local_time", width_ns: int = BUCKET_NS) -> Column:
    return F.floor(F.col(col) / F.lit(width_ns))


def bucket_start(col: str = "bucket", width_ns: int = BUCKET_NS) -> Column:
    return F.timestamp_seconds(F.col(col) * F.lit(width_ns // 1_000_000_000))


def option_mid() -> Column:
    return F.when(prices.two_sided(), (F.col("bp0") + F.col("ap0")) / 2)


def years_to_expiry() -> Column:
    return F.datediff(F.col("expiry"), F.col("source_date")) / F.lit(365.0)


def front_options(opts: DataFrame) -> DataFrame:
    """Option rows (kind C or P) of each file's front expiry: the earliest expiry strictly after the
    file's trading date."""
    options = opts.filter(F.col("kind").isin(*OPTION_KINDS))
    front = (
        options.filter(F.col("expiry") > F.col("source_date"))
        .groupBy("file_id")
        .agg(F.min("expiry").alias("_front"))
    )
    return options.join(front, "file_id").filter(F.col("expiry") == F.col("_front")).drop("_front")


def nearest_futures(futures: DataFrame) -> DataFrame:
    """``file_id, fut_symbol``: each file's future with the earliest expiry on or after the trading date
    (ties to the smallest symbol)."""
    listed = futures.filter(F.col("expiry") >= F.col("source_date")).select("file_id", "expiry", "symbol").distinct()
    return listed.groupBy("file_id").agg(F.min(F.struct("expiry", "symbol")).alias("_f")).select("file_id", F.col("_f.symbol").alias("fut_symbol"))


def with_forward(rows: DataFrame, futures: DataFrame, seq_bucket_width: int = tick_ops.SEQ_BUCKET) -> DataFrame:
    """``rows`` with the futures quote in force at each: ``fut_symbol, fut_seq, fut_bid, fut_ask, forward``.

    A row gets the latest two-sided quote of its file's nearest future with a lower ``seq``; ``forward``
    is its mid. ``rows`` must be distinct per ``(file_id, seq)``; ``futures`` may hold exact copies.
    """
    nearest = nearest_futures(futures)
    quote = F.struct(F.col("seq").alias("fut_seq"), F.col("bp0").alias("fut_bid"), F.col("ap0").alias("fut_ask"))
    quotes = (
        futures.filter(prices.two_sided())
        .join(nearest.withColumnRenamed("fut_symbol", "symbol"), ["file_id", "symbol"], "left_semi")
        .select("file_id", "seq", quote.alias("_quote"))
    )
    both = rows.withColumn("_wanted", F.lit(True)).unionByName(quotes, allowMissingColumns=True)
    looked = sequential.prior_last(both, ["file_id"], ["seq"], "_quote", "_prev", tick_ops.seq_bucket(seq_bucket_width))
    return looked.filter("_wanted").join(nearest, "file_id", "left").select(
        *rows.columns,
        "fut_symbol",
        "_prev.fut_seq",
        "_prev.fut_bid",
        "_prev.fut_ask",
        ((F.col("_prev.fut_bid") + F.col("_prev.fut_ask")) / 2).alias("forward"),
    )


def latest_by_symbol(rows: DataFrame, seq_bucket_width: int = tick_ops.SEQ_BUCKET) -> DataFrame:
    """``file_id, seq, bids, asks``: at every row, each symbol's latest non-NULL bid and ask in the file so far.

    ``rows`` holds ``file_id, seq, symbol, bid, ask``, one row per ``(file_id, seq)``. A file is read in
    order, one bucket of positions at a time; the values in force when a bucket starts are put before its
    rows. So the shuffle moves single rows, and the maps are built where they are returned.
    """
    schema = "file_id bigint, seq bigint, bids map<string,double>, asks map<string,double>"
    rows = rows.select("file_id", "seq", "symbol", "bid", "ask", tick_ops.seq_bucket(seq_bucket_width).alias("bucket"))
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in ("bid", "ask")]
    tails = rows.groupBy("file_id", "symbol", "bucket").agg(*last)
    grid = rows.select("file_id", "symbol").distinct().join(rows.select("file_id", "bucket").distinct(), "file_id")
    earlier = Window.partitionBy("file_id", "symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = grid.join(tails, ["file_id", "symbol", "bucket"], "left").select(
        "file_id", F.lit(None).cast("bigint").alias("seq"), "symbol", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ("bid", "ask")], "bucket"
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes = None, {}
        values, known = np.zeros((2, 0)), np.zeros((2, 0), bool)
        for batch in batches:
            keys = np.stack([batch.column("file_id").to_numpy(), batch.column("bucket").to_numpy()])
            borders = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            cuts = sorted({*range(0, len(batch), 1000), *borders.tolist(), len(batch)})
            for begin, end in zip(cuts, cuts[1:]):
                if current != tuple(keys[:, begin]):
                    current, codes = tuple(keys[:, begin]), {}
                    values, known = np.zeros((2, 0)), np.zeros((2, 0), bool)
                part = batch.slice(begin, end - begin)
                code = np.array([codes.setdefault(symbol, len(codes)) for symbol in part.column("symbol").to_pylist()])
                more = ((0, 0), (0, len(codes) - values.shape[1]))
                values, known = np.pad(values, more), np.pad(known, more)
                ticks = part.column("seq").is_valid()
                wanted, names, maps = ticks.to_numpy(zero_copy_only=False), pa.array(list(codes), pa.string()), []
                for k, side in enumerate(("bid", "ask")):
                    column = part.column(side)
                    at = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
                    # For every row and symbol, the latest row with a value, counted from 1; 0 is before this part.
                    source = np.zeros((len(part) + 1, len(codes)), np.int32)
                    source[at + 1, code[at]] = at + 1
                    source = np.maximum.accumulate(source, axis=0)[1:]
                    table = np.where(source > 0, column.to_numpy(zero_copy_only=False)[source - 1], values[k])
                    filled = (source > 0) | known[k]
                    values[k], known[k] = table[-1], filled[-1]
                    table, filled = table[wanted], filled[wanted]
                    offsets = np.append(0, np.cumsum(filled.sum(axis=1)))
                    maps.append(pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), names.take(pa.array(np.nonzero(filled)[1])), pa.array(table[filled])))
                yield pa.RecordBatch.from_arrays([part.column("file_id").filter(ticks), part.column("seq").filter(ticks), *maps], ["file_id", "seq", "bids", "asks"])

    ordered = rows.unionByName(starts).repartition("file_id", "bucket").sortWithinPartitions("file_id", "bucket", "seq")
    return ordered.mapInArrow(fill, schema)


def _spline():
    """The natural cubic spline through ``(x, y)`` at ``q``, as a function that is shipped to executors by value."""

    def spline(x: np.ndarray, y: np.ndarray, q: np.ndarray) -> np.ndarray:
        n = len(x)
        q = np.clip(q, x[0], x[-1])
        if n == 1:
            return np.full(len(q), y[0])
        h = np.diff(x)
        curv = np.zeros(n)
        if n > 2:
            a = np.zeros((n - 2, n - 2))
            idx = np.arange(n - 2)
            a[idx, idx] = 2 * (h[:-1] + h[1:])
            a[idx[1:], idx[:-1]] = h[1:-1]
            a[idx[:-1], idx[1:]] = h[1:-1]
            curv[1:-1] = np.linalg.solve(a, 6 * np.diff(np.diff(y) / h))
        i = np.clip(np.searchsorted(x, q, side="right") - 1, 0, n - 2)
        hi = h[i]
        left = x[i + 1] - q
        right = q - x[i]
        vol = (
            curv[i] * left**3 / (6 * hi)
            + curv[i + 1] * right**3 / (6 * hi)
            + (y[i] / hi - curv[i] * hi / 6) * left
            + (y[i + 1] / hi - curv[i + 1] * hi / 6) * right
        )
        exact = np.isin(q, x)
        if exact.any():
            vol[exact] = y[np.searchsorted(x, q[exact])]
        return vol

    return spline


def natural_cubic_smile(groups: DataFrame, buckets_per_task: int = 15) -> DataFrame:
    """Evaluate a natural cubic spline per (file, bucket) with a grouped pandas function.

    ``groups`` holds knot rows (``is_knot``, ``m``, ``v``) and evaluation rows (``is_knot`` false,
    ``strike``, ``m``) keyed by ``file_id, bucket``. The spline has zero second derivative at both end
    knots and is flat beyond them; fewer than three knots give straight lines, one knot a constant.
    Buckets are handed to Python ``buckets_per_task`` at a time (a quarter hour of one file, at most
    a few thousand rows), which keeps the per-call overhead small while no group is unbounded.
    """

    spline = _spline()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # Defined inside the job so it is shipped by value: executors need no copy of this package.
        pdf = pdf.sort_values(["bucket", "m"], kind="stable")
        bucket = pdf["bucket"].to_numpy()
        knot = pdf["is_knot"].to_numpy(dtype=bool)
        m = pdf["m"].to_numpy(dtype=float)
        v = pdf["v"].to_numpy(dtype=float, na_value=np.nan)
        strike = pdf["strike"].to_numpy(dtype=float, na_value=np.nan)
        file_id = pdf["file_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(bucket)]
        out_idx, out_vol = [], []
        for a, b in zip(starts, ends):
            k = knot[a:b]
            if not k.any() or k.all():
                continue
            e = np.flatnonzero(~k) + a
            out_idx.append(e)
            out_vol.append(spline(m[a:b][k], v[a:b][k], m[e]))
        if not out_idx:
            return pd.DataFrame(columns=["file_id", "bucket", "strike", "moneyness", "vol"])
        idx = np.concatenate(out_idx)
        return pd.DataFrame(
            {"file_id": file_id[idx], "bucket": bucket[idx], "strike": strike[idx], "moneyness": m[idx], "vol": np.concatenate(out_vol)}
        )

    chunk = F.floor(F.col("bucket") / F.lit(buckets_per_task)).alias("_chunk")
    return groups.groupBy("file_id", chunk).applyInPandas(
        fit, schema="file_id bigint, bucket bigint, strike double, moneyness double, vol double"
    )


def leave_one_out_residuals(knots: DataFrame, buckets_per_task: int = 15) -> DataFrame:
    """``file_id, bucket, knots, rms_residual, max_residual``: how well the knots of each minute's smile agree.

    Each knot (``moneyness``, ``raw_vol``) is compared with the natural cubic curve through the minute's other
    knots. The outermost ones have no residual, so fewer than three knots have none at all.
    """
    spline = _spline()

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (file_id, bucket), part in pdf.sort_values("moneyness").groupby(["file_id", "bucket"]):
            x, y = part["moneyness"].to_numpy(), part["raw_vol"].to_numpy()
            off = np.array([y[k] - spline(np.delete(x, k), np.delete(y, k), x[k : k + 1])[0] for k in range(1, len(x) - 1)])
            out.append([file_id, bucket, len(x), np.sqrt((off**2).mean()) if len(off) else None, np.abs(off).max() if len(off) else None])
        return pd.DataFrame(out, columns=["file_id", "bucket", "knots", "rms_residual", "max_residual"])

    rows = knots.select("file_id", "bucket", "moneyness", "raw_vol")
    chunk = F.floor(F.col("bucket") / F.lit(buckets_per_task)).alias("_chunk")
    return rows.groupBy("file_id", chunk).applyInPandas(test, "file_id bigint, bucket bigint, knots bigint, rms_residual double, max_residual double")


def linear_smile(groups: DataFrame) -> DataFrame:
    """Straight-line interpolation between neighbouring knots in moneyness, flat beyond the ends.

    Built from two windows over each (file, bucket) group, ordered by moneyness: the last knot at or
    before each point and the first knot at or after it.
    """
    knot = F.when(F.col("is_knot"), F.struct(F.col("m").alias("m"), F.col("v").alias("v")))
    base = Window.partitionBy("file_id", "bucket")
    before = base.orderBy(F.col("m"), F.col("is_knot").desc()).rowsBetween(Window.unboundedPreceding, 0)
    after = base.orderBy(F.col("m"), F.col("is_knot").asc()).rowsBetween(0, Window.unboundedFollowing)
    g = groups.withColumns(
        {"_lo": F.last(knot, ignorenulls=True).over(before), "_hi": F.first(knot, ignorenulls=True).over(after)}
    ).filter(~F.col("is_knot") & (F.col("_lo").isNotNull() | F.col("_hi").isNotNull()))
    lo, hi = F.col("_lo"), F.col("_hi")
    interp = lo["v"] + (hi["v"] - lo["v"]) * (F.col("m") - lo["m"]) / (hi["m"] - lo["m"])
    vol = (
        F.when(lo.isNull(), hi["v"])
        .when(hi.isNull(), lo["v"])
        .when(hi["m"] == lo["m"], lo["v"])
        .otherwise(interp)
    )
    return g.select("file_id", "bucket", "strike", F.col("m").alias("moneyness"), vol.alias("vol"))


class OptionAnalytics:
    """The option tables of one computation, built lazily from the option tick store.

    ``opts`` is the raw store; exact repeated rows are collapsed after each table's filters, unless
    ``repeats`` says that there are none. Each property is a DataFrame keyed as its docstring says;
    buckets are one-minute receive-time intervals.
    """

    def __init__(
        self,
        opts: DataFrame,
        smile_method: str = "cubic",
        seq_bucket_width: int = tick_ops.SEQ_BUCKET,
        materialize: bool = True,
        repeats: bool = True,
    ):
        if smile_method not in ("cubic", "linear"):
            raise ValueError(f"unknown smile method {smile_method!r}")
        self.raw = opts
        self.repeats = repeats
        self.smile_method = smile_method
        self.seq_bucket_width = seq_bucket_width
        self.materialize = materialize
        self._smiles: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a costly intermediate that several outputs read (see ``runtime.cut_lineage``)."""
        return runtime.cut_lineage(df) if self.materialize else df

    def _distinct(self, rows: DataFrame) -> DataFrame:
        return distinct_ticks(rows) if self.repeats else rows

    @cached_property
    def front(self) -> DataFrame:
        """Front-expiry option rows, keyed ``file_id, seq``."""
        return self._distinct(front_options(self.raw))

    @cached_property
    def futures(self) -> DataFrame:
        """The futures' rows, as far as the forward needs them; exact copies may remain."""
        futures = self.raw.filter(F.col("kind") == "F")
        return self._keep(futures.select("file_id", "seq", "source_date", "symbol", "expiry", "bp0", "ap0"))

    @cached_property
    def forward(self) -> DataFrame:
        """``und``: the futures quote in force at every option row, keyed ``file_id, seq``."""
        options = self.raw.filter(F.col("kind").isin(*OPTION_KINDS)).select("file_id", "seq")
        return with_forward(self._distinct(options), self.futures, self.seq_bucket_width)

    @cached_property
    def front_priced(self) -> DataFrame:
        """Front rows with forward quote, mid, years to expiry, bucket and implied vol ``raw_vol``."""
        f = with_forward(self.front, self.futures, self.seq_bucket_width).drop("fut_symbol", "fut_seq")
        f = f.withColumns(
            {
                "mid": option_mid(),
                "years": years_to_expiry(),
                "bucket": minute_bucket(),
                "is_call": F.col("kind") == "C",
            }
        )
        solve = black76.implied_vol_udf()
        vol = solve(F.col("mid"), F.col("forward"), F.col("strike"), F.col("years"), F.col("is_call"))
        return self._keep(f.withColumn("raw_vol", F.when(~F.isnan(vol), vol)))

    @cached_property
    def price_snapshots(self) -> DataFrame:
        """``raw``: per file, bucket and front symbol, the latest row's quote (highest ``seq``)."""
        last = self.front.withColumn("bucket", minute_bucket()).groupBy("file_id", "bucket", "symbol").agg(
            F.max_by(F.struct("seq", "kind", "strike", "bp0", "ap0"), F.col("seq")).alias("_l")
        )
        return last.select(
            "file_id",
            "bucket",
            bucket_start().alias("bucket_start"),
            "symbol",
            "_l.seq",
            "_l.kind",
            "_l.strike",
            "_l.bp0",
            "_l.ap0",
        ).withColumn("mid", option_mid())

    @cached_property
    def bucket_forward(self) -> DataFrame:
        """Per file and bucket, the forward at the bucket's last front row; buckets where it is NULL
        are left out."""
        return (
            self.front_priced.groupBy("file_id", "bucket")
            .agg(F.max_by(F.col("forward"), F.col("seq")).alias("forward"))
            .filter(F.col("forward").isNotNull())
        )

    @cached_property
    def vol_snapshots(self) -> DataFrame:
        """``vols``: per file, bucket and strike, the latest out-of-the-money row with an implied vol."""
        rows = self.front_priced.filter(F.col("raw_vol").isNotNull()).select(
            "file_id", "bucket", "strike", "kind", "seq", "raw_vol"
        )
        otm = rows.join(self.bucket_forward, ["file_id", "bucket"]).filter(
            F.col("kind") == F.when(F.col("strike") < F.col("forward"), F.lit("P")).otherwise(F.lit("C"))
        )
        last = otm.groupBy("file_id", "bucket", "strike").agg(
            F.max_by(F.struct("kind", "seq", "raw_vol", "forward"), F.col("seq")).alias("_l")
        )
        return last.select(
            "file_id",
            "bucket",
            bucket_start().alias("bucket_start"),
            "strike",
            "_l.kind",
            "_l.seq",
            "_l.raw_vol",
            "_l.forward",
            F.log(F.col("strike") / F.col("_l.forward")).alias("moneyness"),
        )

    @cached_property
    def smile_fit_quality(self) -> DataFrame:
        """Per file and minute with a front row, the smile's number of knots and how well they agree."""
        minutes = self.front_priced.select("file_id", "bucket").distinct()
        found = minutes.join(leave_one_out_residuals(self.vol_snapshots), ["file_id", "bucket"], "left")
        n = F.coalesce("knots", F.lit(0).cast("bigint"))
        return found.select("file_id", bucket_start().alias("bucket_start"), n.alias("knots"), "rms_residual", "max_residual", (n < 3).alias("too_few"))

    @cached_property
    def strikes(self) -> DataFrame:
        """``k``: listed strikes of each file's front expiry with distinct call and put symbols."""
        return (
            self.front.filter(F.col("strike").isNotNull())
            .groupBy("file_id", "strike")
            .agg(
                F.countDistinct(F.when(F.col("kind") == "C", F.col("symbol"))).alias("n_calls"),
                F.countDistinct(F.when(F.col("kind") == "P", F.col("symbol"))).alias("n_puts"),
            )
        )

    @cached_property
    def moneyness(self) -> DataFrame:
        """``moneys``: every listed strike in every bucket with a forward, ``ln(strike / forward)``."""
        return self.bucket_forward.join(self.strikes.select("file_id", "strike"), "file_id").select(
            "file_id",
            "bucket",
            bucket_start().alias("bucket_start"),
            "strike",
            "forward",
            F.log(F.col("strike") / F.col("forward")).alias("moneyness"),
        )

    def smile(self, method: str | None = None) -> DataFrame:
        """``splined_vols``: the bucket's smile evaluated at every listed strike's moneyness."""
        method = method or self.smile_method
        if method not in self._smiles:
            self._smiles[method] = self._keep(self._fit_smile(method))
        return self._smiles[method]

    def _fit_smile(self, method: str) -> DataFrame:
        knots = self.vol_snapshots.select(
            "file_id", "bucket", F.lit(True).alias("is_knot"), F.lit(None).cast("double").alias("strike"),
            F.col("moneyness").alias("m"), F.col("raw_vol").alias("v"),
        )
        with_knots = knots.select("file_id", "bucket").distinct()
        evals = self.moneyness.join(with_knots, ["file_id", "bucket"], "left_semi").select(
            "file_id", "bucket", F.lit(False).alias("is_knot"), "strike", F.col("moneyness").alias("m"),
            F.lit(None).cast("double").alias("v"),
        )
        groups = knots.unionByName(evals)
        fitted = natural_cubic_smile(groups) if method == "cubic" else linear_smile(groups)
        return fitted.withColumn("bucket_start", bucket_start())

    def _with_smile(self, rows: DataFrame) -> DataFrame:
        """Priced front rows with the smile vol at their strike from the nearest earlier bucket with a smile."""
        smile = self.smile()
        smile_buckets = smile.select("file_id", "bucket").distinct().withColumn("_k", F.lit(1))
        row_buckets = rows.select("file_id", "bucket").distinct().withColumn("_k", F.lit(0))
        w = Window.partitionBy("file_id").orderBy("bucket", "_k").rowsBetween(Window.unboundedPreceding, 0)
        prev = (
            row_buckets.unionByName(smile_buckets)
            .withColumn("smile_bucket", F.last(F.when(F.col("_k") == 1, F.col("bucket")), ignorenulls=True).over(w))
            .filter(F.col("_k") == 0)
            .select("file_id", "bucket", "smile_bucket")
        )
        vols = smile.select(
            "file_id", F.col("bucket").alias("smile_bucket"), "strike", F.col("vol").alias("smile_vol")
        )
        return rows.join(prev, ["file_id", "bucket"], "left").join(vols, ["file_id", "smile_bucket", "strike"], "left")

    @cached_property
    def enriched(self) -> DataFrame:
        """``front`` with theoretical quotes, greeks, implied vol and implied futures prices."""
        return self._keep(self.enrich(self.front_priced))

    def enrich(self, rows: DataFrame) -> DataFrame:
        """The ``enriched`` rows of some of the rows of ``front_priced``."""
        r = self._with_smile(rows)
        fwd, k, yrs, s, call = F.col("forward"), F.col("strike"), F.col("years"), F.col("smile_vol"), F.col("is_call")
        usable = (yrs > 0) & (k > 0)
        r = black76.with_price(r, "_at_bid", "fut_bid", "strike", "years", "smile_vol", "is_call")
        r = black76.with_price(r, "_at_ask", "fut_ask", "strike", "years", "smile_vol", "is_call")
        r = black76.with_price(r, "_at_fwd", "forward", "strike", "years", "smile_vol", "is_call")
        r = black76.with_greeks(r, "forward", "strike", "years", "smile_vol", "is_call", "_delta", "_vega")
        theo_ok = usable & F.col("fut_bid").isNotNull() & F.col("fut_ask").isNotNull() & s.isNotNull()
        greeks_ok = usable & fwd.isNotNull() & s.isNotNull()
        r = r.withColumns(
            {
                "theo_bid": F.when(theo_ok, F.least("_at_bid", "_at_ask")),
                "theo_ask": F.when(theo_ok, F.greatest("_at_bid", "_at_ask")),
                "delta": F.when(greeks_ok, F.col("_delta")),
                "vega": F.when(greeks_ok, F.col("_vega")),
                "_theo": F.when(greeks_ok, F.col("_at_fwd")),
            }
        ).drop("_at_bid", "_at_ask", "_at_fwd", "_delta", "_vega")
        d = F.col("delta")
        live = d.isNotNull() & (F.abs(d) >= MIN_ABS_DELTA)

        def implied(price_col: str, size_col: str):
            ok = live & (F.col(price_col) > 0)
            return (
                F.when(ok, fwd + (F.col(price_col) - F.col("_theo")) / d),
                F.when(ok, F.col(size_col) * F.abs(d)),
            )

        bid_px, bid_sz = implied("bp0", "bz0")
        ask_px, ask_sz = implied("ap0", "az0")
        trade_ok = live & (F.col("lastsize") != 0) & F.col("last").isNotNull() & (F.col("last") > 0)
        return r.withColumns(
            {
                "imp_fut_bp": F.when(call, bid_px).otherwise(ask_px),
                "imp_fut_bz": F.when(call, bid_sz).otherwise(ask_sz),
                "imp_fut_ap": F.when(call, ask_px).otherwise(bid_px),
                "imp_fut_az": F.when(call, ask_sz).otherwise(bid_sz),
                "imp_fut_tp": F.when(trade_ok, fwd + (F.col("last") - F.col("_theo")) / d),
                "imp_fut_tz": F.when(trade_ok, F.col("lastsize") * F.abs(d)),
            }
        )

    def implieds_wide(self) -> DataFrame:
        """``implieds``: at every front row, maps from each front symbol of the file to its latest
        non-NULL implied futures bid (``bids``) and ask (``asks``) at or before that row."""
        quotes = self.enriched.select("file_id", "seq", "symbol", F.col("imp_fut_bp").alias("bid"), F.col("imp_fut_ap").alias("ask"))
        return latest_by_symbol(quotes, self.seq_bucket_width)

    def put_call_forward(self) -> DataFrame:
        """Forward implied by put-call parity (``strike + call mid - put mid``) per strike and bucket
        where both mids exist, next to the quoted forward and their gap."""
        snaps = self.price_snapshots
        pair = snaps.groupBy("file_id", "bucket", "bucket_start", "strike").agg(
            F.max(F.when(F.col("kind") == "C", F.col("mid"))).alias("call_mid"),
            F.max(F.when(F.col("kind") == "P", F.col("mid"))).alias("put_mid"),
        ).filter(F.col("call_mid").isNotNull() & F.col("put_mid").isNotNull())
        parity = F.col("strike") + F.col("call_mid") - F.col("put_mid")
        return (
            pair.join(self.bucket_forward, ["file_id", "bucket"], "left")
            .withColumn("parity_forward", parity)
            .select(
                "file_id", "bucket_start", "strike", "call_mid", "put_mid", "parity_forward", "forward",
                (F.col("parity_forward") - F.col("forward")).alias("gap"),
            )
        )

    def implied_futures_basis(self) -> DataFrame:
        """Per file and bucket: how far option-implied futures mids sit from the quoted futures mid."""
        e = self.enriched.filter(
            F.col("imp_fut_bp").isNotNull() & F.col("imp_fut_ap").isNotNull() & F.col("forward").isNotNull()
        ).withColumn("_basis", (F.col("imp_fut_bp") + F.col("imp_fut_ap")) / 2 - F.col("forward"))
        return e.groupBy("file_id", "bucket").agg(
            F.count(F.lit(1)).alias("n"), F.avg("_basis").alias("mean_basis"), F.avg(F.abs("_basis")).alias("mean_abs_basis")
        ).select("file_id", bucket_start().alias("bucket_start"), "n", "mean_basis", "mean_abs_basis")


def option_volume_by_strike(opts: DataFrame) -> DataFrame:
    """Per file, expiry, strike and kind: distinct option symbols and their traded lots and value
    (each symbol's greatest cumulative volume and turnover in the file)."""
    per_symbol = (
        opts.filter(F.col("kind").isin(*OPTION_KINDS))
        .groupBy("file_id", "symbol", "expiry", "strike", "kind")
        .agg(F.max("volume").alias("_lots"), F.max("turnover").alias("_value"))
    )
    return per_symbol.groupBy("file_id", "expiry", "strike", "kind").agg(
        F.countDistinct("symbol").alias("symbols"), F.sum("_lots").alias("lots"), F.sum("_value").alias("value")
    )


def ask_price_band(front: DataFrame, lo: float, hi: float) -> DataFrame:
    """Rows whose ask lies strictly inside ``(lo, hi)``."""
    return front.filter((F.col("ap0") > lo) & (F.col("ap0") < hi))
