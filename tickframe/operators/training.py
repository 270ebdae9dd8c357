"""Training sets from the session panel: normalised past moves, future moves and current level.

For each lead contract in a session, ``p0`` is its first non-NULL price of the session. Prices are
divided by ``p0``; a move over offset ``b`` is ``px_b / p0 - px_0s / p0``, so a market that rose over a
look-back window gives a negative past move. Rows are keyed ``(file_id, session, t, product)``, which
keeps the three tables aligned without relying on row positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import prices
from tickframe.operators.timeline import ROWS_PER_TASK, moment_keys, offset_name

PAST_MS = (-300_000, -60_000, -30_000, -10_000, -5_000, -1_000)
FUTURE_MS = (5_000, 10_000, 30_000, 60_000, 300_000)
MAX_SESSIONS = 3

PAST_COLUMNS = tuple(offset_name(b) for b in PAST_MS)
FUTURE_COLUMNS = tuple(offset_name(b) for b in FUTURE_MS)


def training_rows(leader_panel: DataFrame, max_session: int = MAX_SESSIONS) -> DataFrame:
    """Normalised moves for every lead contract row of sessions below ``max_session``.

    ``leader_panel`` is a session panel (any superset of the leaders' rows). ``p0`` is its ``first_px``; a panel
    without that column is sorted by file, session and contract to find it. A panel's ``block`` is kept.
    """
    lead = leader_panel.filter(F.col("is_leader") & (F.col("session") < max_session))
    whole = Window.partitionBy("file_id", "session", "symbol").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known = "first_px" in lead.columns
    lead = lead.withColumn("_p0", F.col("first_px") if known else F.first("px_0s", ignorenulls=True).over(whole))
    level = F.try_divide(F.col("px_0s"), F.col("_p0"))

    def move(b: int):
        return F.try_divide(F.col(f"px_{offset_name(b)}"), F.col("_p0")) - level

    cols = {offset_name(b): move(b) for b in PAST_MS + FUTURE_MS}
    cols["now"] = level
    return lead.select(
        "file_id",
        "source_date",
        "trade_date",
        "session",
        "t",
        prices.product_code().alias("product"),
        *[v.alias(k) for k, v in cols.items()],
        *[c for c in ("block",) if c in lead.columns],
    )


def training_past(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", "source_date", "session", "t", "product", *PAST_COLUMNS)


def training_future(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", "source_date", "session", "t", "product", *FUTURE_COLUMNS)


def training_now(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", "source_date", "session", "t", "product", "now", "trade_date")


def training_features_wide(rows: DataFrame) -> DataFrame:
    """One row per moment with a map of product-and-offset named features.

    Keys are the product followed by the offset in milliseconds (``ag-300000`` ... ``ag300000``) for
    the past and future moves, and the bare product (``ag``) for the current level.
    """
    entries = [F.struct(F.concat(F.col("product"), F.lit(str(b))).alias("k"), F.col(offset_name(b)).alias("v")) for b in PAST_MS + FUTURE_MS]
    entries.append(F.struct(F.col("product").alias("k"), F.col("now").alias("v")))
    values = rows.groupBy(*moment_keys(rows)).agg(F.map_from_entries(F.flatten(F.collect_list(F.array(*entries)))).alias("features"))
    return values.select("file_id", "session", "t", "features")


_FEATURES = PAST_COLUMNS
_TARGET = "p5s"
MIN_TRAINING_ROWS = 50


def _moments(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums that least squares needs, for each group of ``keys``: ``n``, ``xx`` (all products of an intercept and
    the past moves), ``xy`` (their products with the +5 s move) and ``yy``. Rows with a NULL are left out."""
    data = rows.dropna(subset=[*_FEATURES, _TARGET])
    x, y = [F.lit(1.0), *[F.col(c) for c in _FEATURES]], F.col(_TARGET)
    return data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(a * b) for a in x for b in x]).alias("xx"),
        F.array(*[F.sum(a * y) for a in x]).alias("xy"),
        F.sum(y * y).alias("yy"),
    )


def _least_squares():
    """A function that gives the coefficients for sums of ``_moments``, or None for too few rows or a design
    without full rank. It is made here so that it is shipped by value: executors need no copy of this package."""
    least = MIN_TRAINING_ROWS

    def solve(n: int, xx: np.ndarray, xy: np.ndarray) -> np.ndarray | None:
        if n < least:
            return None
        # Centred and scaled to correlations, so that columns of small numbers count like others.
        mean = xx[0] / n
        inside = (xx - np.outer(xx[0], xx[0]) / n)[1:, 1:]
        spread = np.diag(inside).copy()
        if (spread <= 1e-13 * np.diag(xx)[1:]).any():
            return None
        scale = np.sqrt(spread)
        alike = inside / np.outer(scale, scale)
        if np.linalg.matrix_rank(alike, hermitian=True) < len(alike):
            return None
        slopes = np.linalg.solve(alike, (xy - xx[0] * xy[0] / n)[1:] / scale) / scale
        return np.append(xy[0] / n - mean[1:] @ slopes, slopes)

    return solve


def future_move_linear_model(rows: DataFrame) -> DataFrame:
    """Per product, ordinary least squares of the +5 s move on the six past moves and an intercept.

    ``rows`` are training rows (``training_rows``) carrying both the past moves and ``p5s``; rows with
    any of them NULL are left out. The design matrix never leaves the executors: one aggregate sums up
    products (57 sums, combined map-side), and a grouped pandas function solves each product's small
    system. ``r2`` is one less the share of the squared errors in the sum of squares about the mean. Products
    with fewer than 50 rows or a singular design are left out.
    """
    names, solve = ["intercept", *[f"b_{c}" for c in _FEATURES]], _least_squares()

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in sums.itertuples():
            xy = np.array(row.xy)
            xx = np.array(row.xx).reshape(len(xy), -1)
            found = solve(row.n, xx, xy)
            if found is not None:
                errors, total = row.yy - 2 * found @ xy + found @ xx @ found, row.yy - xy[0] ** 2 / row.n
                out.append([row.product, row.n, *found, 1 - errors / total if total > 0 else None])
        return pd.DataFrame(out, columns=["product", "n", *names, "r2"])

    schema = "product string, n bigint, " + ", ".join(f"{c} double" for c in names) + ", r2 double"
    return _moments(rows, "product").groupBy("product").applyInPandas(fit, schema=schema)


def future_move_walk_forward(rows: DataFrame) -> DataFrame:
    """How well the model of ``future_move_linear_model`` predicts each date when it knows earlier dates only.

    The sums of all rows are kept by product and date. Running totals over a product's dates then give each
    date's model with one small solve, and its errors on the date follow from that date's sums, so the
    rows are read once however many dates there are. ``base_mse`` is the error of the earlier rows' mean.
    Dates with fewer than 50 earlier rows, or a singular design of them, are left out.
    """
    solve = _least_squares()

    def walk(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("source_date")
        xy = np.array(sums["xy"].tolist())
        xx = np.array(sums["xx"].tolist()).reshape(len(xy), xy.shape[1], -1)
        n, yy, out = sums["n"].to_numpy(), sums["yy"].to_numpy(), []
        earlier = [np.cumsum(np.concatenate([np.zeros_like(x[:1]), x[:-1]]), axis=0) for x in (n, xx, xy)]
        for k, day in enumerate(sums["source_date"]):
            known = earlier[0][k]
            found = solve(known, earlier[1][k], earlier[2][k])
            if found is not None:
                mean = earlier[2][k][0] / known
                mse = max(yy[k] - 2 * found @ xy[k] + found @ xx[k] @ found, 0) / n[k]
                base = max(yy[k] - 2 * mean * xy[k][0] + n[k] * mean**2, 0) / n[k]
                out.append([sums["product"].iloc[0], day, known, n[k], mse, base, 1 - mse / base if base else None])
        return pd.DataFrame(out, columns=["product", "source_date", "n_train", "n_test", "mse", "base_mse", "r2"])

    schema = "product string, source_date date, n_train bigint, n_test bigint, mse double, base_mse double, r2 double"
    return _moments(rows, "product", "source_date").groupBy("product").applyInPandas(walk, schema=schema)


def lead_lag_correlation(rows: DataFrame) -> DataFrame:
    """Correlation of each product's rise over the last five seconds with every product's move over the next five.

    The rows of a moment become one row with a column for each product. Matrix products over many moments
    give all pairs' sums at once, NULLs left out pair by pair, and only those sums are shuffled: there is no
    join of the rows with themselves. Moments are dealt once, to tasks of a fixed size. ``corr`` is NULL for fewer than two moments or where a side is constant.
    """
    counts = {row["product"]: row["count"] for row in rows.groupBy("product").count().collect()}  # a few dozen
    products, n_tasks = sorted(counts), max(2, sum(counts.values()) // ROWS_PER_TASK)
    schema = "lead int, follow int, " + ", ".join(f"{name} double" for name in _PAIR_SUMS)
    sides = [F.first(c).alias(c) for c in ("m5s", "p5s")]
    moments = rows.repartition(n_tasks, *moment_keys(rows)).groupBy(*moment_keys(rows)).pivot("product", products).agg(*sides)
    columns = [f"`{p}_{c}`" for c in ("m5s", "p5s") for p in products]
    names = list(_PAIR_SUMS)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            values = batch.to_numpy(dtype=float, na_value=np.nan)
            known = ~np.isnan(values)
            values = np.where(known, values, 0)
            k = values.shape[1] // 2
            x, y, has_x, has_y = -values[:, :k], values[:, k:], known[:, :k].astype(float), known[:, k:].astype(float)
            total = total + np.stack([a.T @ b for a, b in ((has_x, has_y), (x, has_y), (has_x, y), (x**2, has_y), (has_x, y**2), (x, y))])
        if np.ndim(total):
            lead, follow = np.indices(total.shape[1:]).reshape(2, -1)
            yield pd.DataFrame({"lead": lead, "follow": follow} | dict(zip(names, total.reshape(len(names), -1))))

    sums = moments.select(*columns).mapInPandas(add, schema).groupBy("lead", "follow").agg(*[F.sum(name).alias(name) for name in names]).filter("n > 0")
    # What is left of a constant side's variance is rounding.
    spread = [F.col(f"{c}{c}") - F.col(c) * F.col(c) / F.col("n") for c in "xy"]
    varied = (F.col("n") > 1) & (spread[0] > 1e-12 * F.col("xx")) & (spread[1] > 1e-12 * F.col("yy"))
    corr = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread[0] * spread[1])
    name = lambda column: F.get(F.array(*map(F.lit, products)).cast("array<string>"), F.col(column))
    return sums.select(name("lead").alias("lead_product"), name("follow").alias("follow_product"), F.col("n").cast("bigint").alias("n"), F.when(varied, corr).alias("corr"))


_PAIR_SUMS = ("n", "x", "y", "xx", "yy", "xy")
