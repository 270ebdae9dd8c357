"""Whitening of vectors: projections on the main axes of their covariance, scaled to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage

#: Vectors that a task adds up at least, so that few sums are shuffled.
_ADDED = 20_000


def whiten(vectors: DataFrame, most: int = 16, steps: float = 64.0, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``, a row for each vector and component.

    Each entry becomes a whole number: ``steps`` times as much, rounded down, plus ``offset``. The axes are
    fitted on the distinct vectors of such numbers, ``n`` of them. ``whitened`` is a vector's distance from
    their mean along an axis, over its standard deviation. Axes are numbered from 1 by falling variance,
    ``most`` of them at most, and ``explained`` is the share of all variance. ``deviation`` is the exact sum of
    squares of ``n`` times the distance from the mean (null beyond 63 bits). ``identity_error`` is how far the
    covariance of the distinct vectors' ``whitened`` is from the identity at worst.

    Sums and covariances are added up in the tasks; what reaches the driver has the size of one covariance
    matrix. Differences from the mean are taken in whole numbers, so a large offset costs no precision.

    Left out are vectors that are null, empty, hold null or non-finite entries, or whose length isn't the
    commonest, and axes without variance: vectors that are all equal give no rows. Repeated rows give
    repeated results, ids may be null, and other columns are ignored.
    """
    values = F.col(vector_col)
    whole = F.transform(values, lambda x: F.floor(x.cast("double") * steps).cast("long") + offset)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(finite & (F.size(values) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (length["size"] if length else 0))
    fit = cut_lineage(rows.select("x").distinct())
    fit = fit.coalesce(1 + fit.count() // _ADDED)
    totals = _added(fit, lambda x: np.append(x.sum(0), len(x)), "long")
    n, sums = int(totals[-1]) if len(totals) else 0, totals[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _added(fit, products, "double").reshape(len(sums), len(sums)) / max(n, 1)
    variances, axes = eigenvectors(covariance)
    real = variances[:most] > len(sums) * np.finfo(float).eps * variances[:1]
    variances, scaled = variances[:most][real], axes[:, :most][:, real] / np.sqrt(variances[:most][real])
    count, explained = len(variances), variances / max(np.trace(covariance), np.finfo(float).tiny)

    def spread(x: np.ndarray) -> np.ndarray:
        return (centred(x) @ scaled).T @ (centred(x) @ scaled)

    error = float(np.abs(_added(fit, spread, "double").reshape(count, count) / n - np.eye(count)).max()) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and count:
                x = _matrix(batch.column("x"))
                away = x * n - sums
                fits = (away.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**20
                each = pa.array(np.repeat(np.arange(len(x)), count))
                one = [batch.column("id"), pa.array((away**2).sum(1), mask=~fits)]
                columns = [*(column.take(each) for column in one), np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), (away / n @ scaled).ravel(), np.tile(explained, len(x))]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["id", "deviation", "component", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"id {kind}, deviation long, component int, whitened double, explained double")
    return found.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all of ``fit`` of what ``measure`` tells of some of its vectors; tasks add up first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(_matrix(batch.column("x"))).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "value"])

    found = fit.mapInArrow(add, f"k long, value {kind}").groupBy("k").agg(F.sum("value").alias("value")).toArrow().sort_by("k")
    return found["value"].to_numpy()


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, in double precision.

    Eigenvectors in single precision are corrected by matrix products in double precision; each round about
    squares the error. Where eigenvalues are too close to tell their vectors apart, the small problem within
    their common space is solved instead.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    a, unit = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    for _ in range(rounds):
        off = unit - x.T @ x
        inside = x.T @ a @ x
        values = np.diag(inside) / (1 - np.diag(off))
        close = 2 * (np.linalg.norm(inside - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(off))
        gap = values - values[:, None]
        apart = np.abs(gap) > close
        change = np.where(apart, (inside + values * off) / np.where(apart, gap, 1), off / 2)
        x = x + x @ change
        order = np.argsort(values)
        x, values = x[:, order], values[order]
        for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > close) + 1):
            if len(group) > 1:
                some, middle = x[:, group], values[group].mean()
                within = some.T @ (a @ some - middle * some)
                x[:, group] = some @ np.linalg.eigh((within + within.T) / 2)[1]
        if np.abs(change).max(initial=0) < 1e-14:
            break
    for _ in range(2):  # where eigenvalues are close, rounding errors grow with one over their distance
        x = x + x @ (unit - x.T @ x) / 2
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]
