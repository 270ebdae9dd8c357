"""Order-dependent lookups that stay parallel when one group is huge.

Tick logic often needs "the previous row of this contract" or "the latest quote before this time".
A plain ``Window.partitionBy(group).orderBy(order)`` puts a whole group in one task, and one contract
or one dump file may hold a large share of all rows. These helpers split each group into buckets of
the order key (``bucket`` must not decrease along ``order``), solve the lookup inside each bucket with
a window, and carry the answer across bucket borders through a small per-bucket summary table
(one row per group and bucket). The result is exact and equal to the single-window answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_BUCKET, bucket)


def drop_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """Drop rows whose ``order`` tuple equals the previous row's in the same group and bucket.

    Exact copies of one dump line share their position, so this removes them in the same shuffle as a
    following ``prior_*`` call with the same keys and bucket.
    """
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    here = F.struct(*[F.col(c) for c in order])
    d = d.withColumn("_dup", F.coalesce(F.lag(here).over(w) == here, F.lit(False)))
    return d.filter(~F.col("_dup")).drop("_dup", _BUCKET)


def prior_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str],
    out: str | Sequence[str],
    bucket: Column,
    include_current: bool = False,
) -> DataFrame:
    """Add ``out``: the ``value`` of the latest row of the same ``keys`` group, in ``order``, whose
    value is not NULL, among rows strictly before this one (or up to and including it).

    ``value`` is usually a struct so several fields travel together; several value columns (each
    looked up on its own) may be passed as lists to share one shuffle. NULL when there is none.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    d = _with_bucket(df, bucket)
    upto = 0 if include_current else -1
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    d = d.withColumns({f"_within{i}": F.last(v, ignorenulls=True).over(w) for i, v in enumerate(values)})
    position = F.struct(*[F.col(c) for c in order])
    tails = d.groupBy(*keys, _BUCKET).agg(
        *[
            F.max_by(F.col(v), F.when(F.col(v).isNotNull(), position)).alias(f"_tail{i}")
            for i, v in enumerate(values)
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        *keys,
        _BUCKET,
        *[F.last(f"_tail{i}", ignorenulls=True).over(earlier).alias(f"_carry{i}") for i in range(len(values))],
    )
    joined = d.join(carry, [*keys, _BUCKET], "left")
    joined = joined.withColumns(
        {o: F.coalesce(F.col(f"_within{i}"), F.col(f"_carry{i}")) for i, o in enumerate(outs)}
    )
    return joined.drop(*[f"_within{i}" for i in range(len(values))], *[f"_carry{i}" for i in range(len(values))], _BUCKET)


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` over earlier rows (strictly before, in ``order``)
    of the same ``keys`` group; NULL when there is none."""
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(w))
    tails = d.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, _BUCKET, F.max("_tail").over(earlier).alias("_carry"))
    return (
        d.join(carry, [*keys, _BUCKET], "left")
        .withColumn(out, F.greatest(F.col("_within"), F.col("_carry")))
        .drop("_within", "_carry", _BUCKET)
    )


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its ``keys`` group, in ``order``.

    Rows are numbered inside each bucket; a running sum of the bucket sizes (a small table) gives each
    bucket's offset. This is a distributed ``zipWithIndex`` that never sorts a whole group in one task.
    """
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(w) - 1)
    sizes = d.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        d.join(offsets, [*keys, _BUCKET], "left")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset", _BUCKET)
    )


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` group up to and including
    this one, in ``order``. Sums inside each bucket plus the total of all earlier buckets."""
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(value).over(w))
    sizes = d.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _BUCKET, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (
        d.join(offsets, [*keys, _BUCKET], "left")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_local", "_offset", _BUCKET)
    )


def latest_at(
    probes: DataFrame, values: DataFrame, keys: Sequence[str], time: str, order: str, value: str, offsets: Sequence[int], width: int
) -> DataFrame:
    """``probes`` with ``_at``: for each offset, the latest ``value`` at or before ``time`` plus that offset.

    ``values`` holds rows of the same ``keys`` with ``time``, ``order`` (which decides between equal times) and
    ``value``, not NULL. Probes meet the values of their time bucket, ``width`` long, in one window that serves
    all offsets. A value also goes to a neighbouring bucket if an offset reaches it from there, and the latest
    value from before a bucket's reach comes from a small table with one row for each bucket.
    """
    early, late = max(0, -min(offsets)), max(0, max(offsets))
    at = F.col(time)
    found = values.select(*keys, at.alias("_x"), F.struct(at.alias("x"), F.col(order).alias("o"), F.col(value).alias("v")).alias("_v"))
    first, last = (F.floor((F.col("_x") + shift) / F.lit(width)).cast("bigint") for shift in (-late, early))
    near = found.select(*keys, "_x", "_v", F.explode(F.sequence(first, last)).alias(_BUCKET))
    asked = probes.withColumns({"_x": at, _BUCKET: F.floor(at / F.lit(width)).cast("bigint")})
    tails = found.groupBy(*keys, last.alias(_BUCKET)).agg(F.max("_v").alias("_tail"))
    wanted = asked.select(*keys, _BUCKET).distinct().withColumn("_wanted", F.lit(True))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    carry = tails.unionByName(wanted, allowMissingColumns=True).withColumn("_v", F.max("_tail").over(earlier))
    carry = carry.filter(F.col("_wanted") & F.col("_v").isNotNull()).select(*keys, F.col("_v.x").alias("_x"), "_v", _BUCKET)
    rows = asked.withColumn("_probe", F.lit(True)).unionByName(near.unionByName(carry), allowMissingColumns=True)
    upto = [Window.partitionBy(*keys, _BUCKET).orderBy("_x").rangeBetween(Window.unboundedPreceding, offset) for offset in offsets]
    looked = rows.withColumns({f"_at{i}": F.max("_v").over(window) for i, window in enumerate(upto)}).filter("_probe")
    return looked.select(*probes.columns, F.array(*[F.col(f"_at{i}.v") for i in range(len(offsets))]).alias("_at"))
