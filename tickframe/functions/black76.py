"""Black-76 option pricing: Column expressions for prices and greeks, a vectorised implied-vol solver.

Black 1976, "The pricing of commodity contracts": a European option on a futures price ``F`` with
strike ``K``, volatility ``s`` and ``T`` years to expiry, at rate 0::

    call = F N(d1) - K N(d2),  put = K N(-d2) - F N(-d1),
    d1 = (ln(F/K) + s^2 T / 2) / (s sqrt T),  d2 = d1 - s sqrt T.

Neither Spark nor DuckDB ships an ``erf``. The normal distribution function uses the double-precision
rational approximation of Hart (1968) as published by West (2005), "Better approximations to
cumulative normal functions", which is accurate to about 1e-14.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hart (1968) / West (2005) coefficients, highest power first: numerator, then denominator.
_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_SQRT_2PI = 2.506628274631
_SPLIT = 7.07106781186547
_CUTOFF = 37.0

VOL_LOW = 0.0001
VOL_HIGH = 5.0
BISECTION_STEPS = 50


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function N(x)."""
    ax = F.abs(x)
    expo = F.exp(-ax * ax / 2)
    near = expo * _horner(ax, _NUMERATOR) / _horner(ax, _DENOMINATOR)
    cont = ax + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = ax + F.lit(k) / cont
    far = expo / cont / F.lit(_SQRT_2PI)
    tail = F.when(ax > _CUTOFF, F.lit(0.0)).when(ax < _SPLIT, near).otherwise(far)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def norm_pdf(x: Column) -> Column:
    """Standard normal density."""
    return F.exp(-x * x / 2) / F.lit(math.sqrt(2 * math.pi))


def d1(fwd: Column, strike: Column, years: Column, vol: Column) -> Column:
    """``(ln(F/K) + s^2 T / 2) / (s sqrt T)``; NULL instead of an error on a zero denominator."""
    return F.try_divide(F.log(F.try_divide(fwd, strike)) + vol * vol * years / 2, vol * F.sqrt(years))


def with_price(df: DataFrame, out: str, fwd: str, strike: str, years: str, vol: str, is_call: str) -> DataFrame:
    """Add ``out``: the Black-76 price (rate 0).

    With ``w = +1`` for a call and ``-1`` for a put, ``price = w (F N(w d1) - K N(w d2))``, so each
    price needs two evaluations of ``N``. ``d1``, ``d2`` and the two ``N`` values are staged as their own
    columns, which keeps every expression small enough for whole-stage code generation.
    """
    w, a, b, na, nb = (f"_{out}_{p}" for p in ("w", "a", "b", "na", "nb"))
    staged = df.withColumn(w, F.when(F.col(is_call), F.lit(1.0)).otherwise(F.lit(-1.0)))
    staged = staged.withColumn(a, d1(F.col(fwd), F.col(strike), F.col(years), F.col(vol)))
    staged = staged.withColumn(b, F.col(a) - F.col(vol) * F.sqrt(F.col(years)))
    staged = staged.withColumns({na: norm_cdf(F.col(w) * F.col(a)), nb: norm_cdf(F.col(w) * F.col(b))})
    priced = staged.withColumn(out, F.col(w) * (F.col(fwd) * F.col(na) - F.col(strike) * F.col(nb)))
    return priced.drop(w, a, b, na, nb)


def with_greeks(
    df: DataFrame, fwd: str, strike: str, years: str, vol: str, is_call: str, delta_out: str = "delta", vega_out: str = "vega"
) -> DataFrame:
    """Add delta (``N(d1)`` for a call, ``N(d1) - 1`` for a put) and vega (``F phi(d1) sqrt T``, per
    1.0 of volatility)."""
    a, n = f"_{delta_out}_d1", f"_{delta_out}_n"
    staged = df.withColumn(a, d1(F.col(fwd), F.col(strike), F.col(years), F.col(vol)))
    staged = staged.withColumn(n, norm_cdf(F.col(a)))
    return staged.withColumns(
        {
            delta_out: F.when(F.col(is_call), F.col(n)).otherwise(F.col(n) - F.lit(1.0)),
            vega_out: F.col(fwd) * norm_pdf(F.col(a)) * F.sqrt(F.col(years)),
        }
    ).drop(a, n)


def implied_vol_udf(low: float = VOL_LOW, high: float = VOL_HIGH, steps: int = BISECTION_STEPS):
    """A vectorised pandas UDF ``(target, fwd, strike, years, is_call) -> vol``.

    Bisection is a loop, which a Column expression can only state by repeating the whole Black-76
    formula per step; that plan grows too large to optimise. The solver therefore runs on Arrow
    batches with NumPy, bisecting every row of a batch at once (``steps`` array operations per batch),
    with the same normal approximation as ``norm_cdf``. The price rises with volatility, so ``steps``
    halvings leave ``(high - low) / 2**steps`` (about 4e-15 for 50). NULL when an input is NULL,
    ``years`` or a price is not positive, or ``target`` lies outside the prices at ``low`` and ``high``.

    Everything the UDF needs is defined inside it, so it is shipped by value to the executors.
    """
    numerator = _NUMERATOR
    denominator = _DENOMINATOR
    sqrt_2pi, split, cutoff = _SQRT_2PI, _SPLIT, _CUTOFF

    @F.pandas_udf("double")
    def implied_vol(target: pd.Series, fwd: pd.Series, strike: pd.Series, years: pd.Series, is_call: pd.Series) -> pd.Series:
        import numpy as np

        def cdf(x):
            ax = np.abs(x)
            expo = np.exp(-ax * ax / 2)
            num = np.full_like(ax, numerator[0])
            for c in numerator[1:]:
                num = num * ax + c
            den = np.full_like(ax, denominator[0])
            for c in denominator[1:]:
                den = den * ax + c
            near = expo * num / den
            cont = ax + 0.65
            for k in (4.0, 3.0, 2.0, 1.0):
                cont = ax + k / cont
            far = expo / cont / sqrt_2pi
            tail = np.where(ax > cutoff, 0.0, np.where(ax < split, near, far))
            return np.where(x > 0, 1.0 - tail, tail)

        p = target.to_numpy(dtype=float, na_value=np.nan)
        f = fwd.to_numpy(dtype=float, na_value=np.nan)
        k = strike.to_numpy(dtype=float, na_value=np.nan)
        t = years.to_numpy(dtype=float, na_value=np.nan)
        call = is_call.to_numpy(dtype=object)
        call = np.array([bool(c) if c is not None and c is not pd.NA else False for c in call])
        ok = np.isfinite(p) & np.isfinite(f) & np.isfinite(k) & np.isfinite(t) & (t > 0) & (f > 0) & (k > 0)
        f_, k_, t_ = np.where(ok, f, 1.0), np.where(ok, k, 1.0), np.where(ok, t, 1.0)

        def price(vol):
            sd = vol * np.sqrt(t_)
            a = (np.log(f_ / k_) + vol * vol * t_ / 2) / sd
            b = a - sd
            c = f_ * cdf(a) - k_ * cdf(b)
            q = k_ * cdf(-b) - f_ * cdf(-a)
            return np.where(call, c, q)

        lo = np.full(len(p), low)
        hi = np.full(len(p), high)
        ok &= (p >= price(lo)) & (p <= price(hi))
        for _ in range(steps):
            mid = (lo + hi) / 2
            below = price(mid) < p
            lo = np.where(below, mid, lo)
            hi = np.where(below, hi, mid)
        return pd.Series(np.where(ok, (lo + hi) / 2, np.nan))

    return implied_vol
