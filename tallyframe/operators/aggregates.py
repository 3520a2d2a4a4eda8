"""Grouped aggregates. All of them plan as partial (map-side) plus final hash
aggregation, so a hot key is collapsed before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import floored_max


def sum_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "total") -> DataFrame:
    """64-bit sum per group; nulls skipped, an all-null group gives null, overflow fails."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(out))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def floored_max_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "max_value", floor: float = 0.0) -> DataFrame:
    """Largest value per group ignoring null and NaN, never below ``floor``."""
    return df.groupBy(*keys).agg(floored_max(F.col(col).cast("double"), floor).alias(out))


def subtotals(
    df: DataFrame,
    keys: Sequence[str],
    detail: str,
    col: str,
    out: str = "total",
    level_col: str | None = None,
) -> DataFrame:
    """Sums at two levels from one scan: per ``keys`` and per ``keys`` + ``detail``.

    No grand total. With ``level_col``, each row is marked 1 for a ``keys``
    subtotal and 0 for a detail row; this tells a detail row whose ``detail``
    is null apart from the subtotal row.
    """
    keys = list(keys)
    aggs = [F.sum(F.col(col).cast("bigint")).alias(out)]
    if level_col:
        aggs.append(F.grouping(detail).cast("int").alias(level_col))
    return df.groupingSets([keys, keys + [detail]], *keys, detail).agg(*aggs)


def count_and_total_by(df: DataFrame, keys: Sequence[str], col: str, n_out: str = "n", total_out: str = "total") -> DataFrame:
    """Count of non-null values and their sum, each value rounded to a 32-bit float
    and added in double precision."""
    c = F.col(col).cast("float")
    return df.groupBy(*keys).agg(F.count(c).alias(n_out), F.sum(c.cast("double")).alias(total_out))
