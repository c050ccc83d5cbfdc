"""Comparison of computed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_number(a: Column | str, b: Column | str, tolerance: float = 1e-9) -> Column:
    """Whether two numbers are equal but for rounding; NULL equals NULL only.

    Sums over shuffled rows can differ in their last digits from run to run, so
    computed values are compared with a relative ``tolerance``.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    close = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * tolerance
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
