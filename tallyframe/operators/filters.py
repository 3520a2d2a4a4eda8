"""Row filters, positional projections and in-plan assertions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.keys import integer_key


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job when any row breaks ``condition``.

    The check sits in a filter, not a projection, so it cannot be pruned away
    when only a count of the result is asked for.
    """
    return df.where(F.assert_true(condition, F.lit(message)).isNull())


def drop_header_equal(df: DataFrame, col: str, token: str) -> DataFrame:
    """Drop rows whose field equals a header token exactly, wherever they occur."""
    return df.where(~F.col(col).eqNullSafe(token))


def drop_header_containing(df: DataFrame, col: str, token: str) -> DataFrame:
    """Drop rows whose field contains a header token (so a quoted header matches too)."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.contains(token))


def filter_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Keep rows whose value is strictly above ``threshold``; null values are dropped."""
    return df.where(F.col(col) > F.lit(threshold))


def keep_integer_keys(df: DataFrame, col: str, key_col: str | None = None) -> DataFrame:
    """Parse a code as a strict 32-bit integer key into ``key_col`` (default: in place)
    and drop the rows whose code does not parse."""
    key_col = key_col or col
    return df.withColumn(key_col, integer_key(col)).where(F.col(key_col).isNotNull())


def require_fields(df: DataFrame, fields_col: str, n: int) -> DataFrame:
    """Fail on a row with fewer than ``n`` fields (blank lines included)."""
    return assert_rows(df, F.size(fields_col) >= n, f"row has fewer than {n} fields")
