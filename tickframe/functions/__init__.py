"""Column-level building blocks: clocks, prices and Black-76 option maths."""

from tickframe.functions import black76, prices, time

__all__ = ["black76", "prices", "time"]
