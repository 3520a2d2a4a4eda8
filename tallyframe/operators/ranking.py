"""Top-k selections with a deterministic rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` with ranks 1..k.

    Plans as a per-partition top-k merged on one task (TakeOrderedAndProject),
    so only ``k`` rows per partition cross the network.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group by ``order`` with ranks 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial per-partition
    group limit before the shuffle, so a large group ships at most ``k`` rows
    from each partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
