"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_nan(col: Column | str) -> Column:
    """The value, with NaN turned into null so that aggregates skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def floored_max(col: Column | str, floor: float = 0.0) -> Column:
    """Aggregate: the largest value ignoring null and NaN, never below ``floor``.

    A group of only negative, NaN or null values gives ``floor``.
    """
    return F.greatest(F.max(non_nan(col)), F.lit(floor))
