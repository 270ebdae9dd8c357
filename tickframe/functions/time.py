"""Clock decoding as Column expressions.

Tick dumps carry two integer clocks: the receive time in epoch nanoseconds and the exchange stamp in
epoch milliseconds. Spark timestamps hold microseconds, so all arithmetic stays on the integers and
conversion happens once, at the edge. Wall-clock text and local dates are built from a UTC
``TIMESTAMP_NTZ`` and ``convert_timezone`` so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHANGHAI = "Asia/Shanghai"
SEOUL = "Asia/Seoul"

NS_PER_MS = 1_000_000
MS_PER_DAY = 86_400_000

# First and last instants accepted for an exchange stamp: years 1970 to 2099, in epoch ms.
EXCHANGE_MS_MIN = 0
EXCHANGE_MS_END = 4_102_444_800_000


def _ref(name: str) -> str:
    return f"`{name}`"


def ns_to_micros(ns: str) -> Column:
    """Epoch nanoseconds truncated (floored) to epoch microseconds, in exact integer arithmetic."""
    return F.expr(f"({_ref(ns)} - pmod({_ref(ns)}, 1000L)) div 1000L")


def ns_to_instant(ns: str) -> Column:
    """Receive time (epoch ns) as a TIMESTAMP instant, truncated to microseconds."""
    return F.timestamp_micros(ns_to_micros(ns))


def ms_to_instant(ms: str) -> Column:
    """Exchange time (epoch ms) as a TIMESTAMP instant; NULL stays NULL."""
    return F.timestamp_millis(F.col(ms))


def _utc_wall(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock(micros: Column, tz: str) -> Column:
    """The local wall-clock time in ``tz`` of an epoch-microsecond instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall(micros))


def ns_local_date(ns: str, tz: str = SHANGHAI) -> Column:
    """Calendar date in ``tz`` of an epoch-nanosecond instant."""
    return F.to_date(wall_clock(ns_to_micros(ns), tz))


def ns_clock_text(ns: str, tz: str = SHANGHAI) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` wall-clock text of an epoch-ns instant in ``tz``."""
    return F.date_format(wall_clock(ns_to_micros(ns), tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def ms_clock_text(ms: str, tz: str = SHANGHAI) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` wall-clock text of an epoch-ms instant in ``tz``; NULL stays NULL."""
    return F.date_format(wall_clock(F.col(ms) * F.lit(1000), tz), "yyyy-MM-dd HH:mm:ss.SSS")


def ns_ceil_ms(ns: str) -> Column:
    """Smallest epoch millisecond ``m`` with ``m * 1e6 >= ns``; lets ``ms * 1e6 < ns`` be tested as
    ``ms < ns_ceil_ms`` without overflowing a bigint."""
    return F.expr(f"-((-{_ref(ns)} - pmod(-{_ref(ns)}, 1000000L)) div 1000000L)")
