"""Deduplication: exact copies, first arrival per id, and the winning row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_dedup_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct full row with the number of times it occurs.

    Grouping compares null equal to null and NaN equal to NaN.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col)).select(*cols, copies_col)


def one_row_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id, for tables whose rows with equal ids are exact copies.

    Planned as a hash-based distinct over the selected columns (keep the id
    among them): equal to keeping any row per id when copies are exact, and
    cheaper than a sort-based first-row-per-id aggregate."""
    if id_col not in df.columns:
        raise ValueError(f"{id_col} must be among the selected columns")
    return df.distinct()


def greatest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by the ``order`` columns compared in
    turn, nulls lowest and NaN above every number. Remaining columns come from
    that row. Planned as a partial + final aggregate of one struct."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)
