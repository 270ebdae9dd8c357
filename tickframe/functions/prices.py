"""Per-row price expressions for futures ticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_code(symbol: str = "symbol") -> Column:
    """The product of a contract: the first two characters of its symbol, case kept."""
    return F.substring(F.col(symbol), 1, 2)


def two_sided(bid: str = "bp0", ask: str = "ap0") -> Column:
    """A quote with both sides present; a price of zero or below means no quote on that side."""
    return (F.col(bid) > 0) & (F.col(ask) > 0)


def vwap(turnover: str = "turnover", volume: str = "volume", multiplier: str = "multiplier") -> Column:
    """Average traded price: cumulative value / cumulative lots / contract multiplier.

    NULL when no lot has traded yet or the contract's multiplier is unknown.
    """
    return F.try_divide(F.try_divide(F.col(turnover), F.col(volume)), F.col(multiplier))


def weighted_mid(
    bid: str = "bp0", bid_size: str = "bz0", ask: str = "ap0", ask_size: str = "az0", tick: str = "tick_size"
) -> Column:
    """Size-weighted mid price of the best quotes.

    This formula is our own definition: when the spread is under 1.5 ticks the mid leans towards the
    side with less size, ``(bid * ask_size + ask * bid_size) / (bid_size + ask_size)`` (the weighted mid
    of Stoikov, "The micro-price", 2018); on wider spreads the plain mid ``(bid + ask) / 2`` is used.
    NULL unless both prices and the total size are positive and the tick size is known.
    """
    bp, bz, ap, az, ts = (F.col(c) for c in (bid, bid_size, ask, ask_size, tick))
    valid = (bp > 0) & (ap > 0) & ((bz + az) > 0) & ts.isNotNull()
    narrow = (ap - bp) < F.lit(1.5) * ts
    return F.when(valid, F.when(narrow, (bp * az + ap * bz) / (bz + az)).otherwise((bp + ap) / 2))


def spread_ticks(bid: str = "bp0", ask: str = "ap0", tick: str = "tick_size") -> Column:
    """Quoted spread in price steps."""
    return F.try_divide(F.col(ask) - F.col(bid), F.col(tick))
