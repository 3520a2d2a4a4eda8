"""Joins against lookup (dimension) tables.

Lookups are first collapsed to one row per key, so a join never multiplies
fact rows. A lookup is broadcast only after its row count and approximate
byte size have been checked against bounds; a larger one is joined by
shuffle, where adaptive execution splits skewed fact keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.filters import assert_rows

# Largest lookup shipped whole to every task: a row bound and a byte bound.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _row_bytes(dim: DataFrame):
    """Approximate in-memory bytes of a row: text lengths plus 8 per other field."""
    parts = [F.lit(16)]
    for field in dim.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT, required: str | None = None) -> tuple[DataFrame, bool]:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows and
    about ``max_bytes`` bytes.

    The probe is a distributed count and byte sum (partial aggregation in every
    task, one row back), so no single task ever holds the lookup. With
    ``required`` (a name for the message), an empty ``dim`` fails at once.
    Returns the (possibly hinted) frame and whether it was hinted.
    """
    probe = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(dim)).alias("b")).first()
    n, size = probe["n"], probe["b"] or 0
    if required and n == 0:
        raise ValueError(f"{required} has no usable row")
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(dim), True
    return dim, False


def require_nonempty(dim: DataFrame, what: str) -> DataFrame:
    """Fail at once when a lookup has no usable row."""
    if dim.isEmpty():
        raise ValueError(f"{what} has no usable row")
    return dim


def last_row_per_key(dim: DataFrame, key: str | Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: ``order`` and the values of the row with the greatest
    ``order``. Null values of the winning row are kept as null."""
    keys = [key] if isinstance(key, str) else list(key)
    win = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v).alias(v) for v in values]))
    return dim.groupBy(*keys).agg(win.alias("_w")).select(
        *keys, *[F.col(f"_w.{v}").alias(v) for v in values], F.col("_w._o").alias(order)
    )


def greatest_value_per_key(dim: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """One row per key with its greatest non-null value (null when all are null)."""
    keys = [key] if isinstance(key, str) else list(key)
    return dim.groupBy(*keys).agg(F.max(value).alias(value))


def lookup_join_strict(fact: DataFrame, dim: DataFrame, on: str, what: str = "lookup",
                       required: bool = False) -> DataFrame:
    """Attach lookup columns to every fact row; a fact key with no lookup row
    (null included) fails the job, even when only a count is asked. With
    ``required``, an empty lookup fails at once."""
    dim = dim.withColumn("_matched", F.lit(True))
    dim, _ = broadcast_if_small(dim, required=f"{what} lookup" if required else None)
    joined = fact.join(dim, on, "left")
    joined = assert_rows(joined, F.col("_matched").isNotNull(), f"a {on} value has no {what} row")
    return joined.drop("_matched")


def lookup_join_inner(fact: DataFrame, dim: DataFrame, on: str, required: str | None = None) -> DataFrame:
    """Attach lookup columns; fact rows with no lookup row are dropped. With
    ``required`` (the lookup's name), an empty lookup fails at once."""
    dim, _ = broadcast_if_small(dim, required=required)
    return fact.join(dim, on, "inner")


def left_join_default(fact: DataFrame, dim: DataFrame, on: str, defaults: dict[str, object]) -> DataFrame:
    """Left outer join; lookup columns of unmatched fact rows get ``defaults``."""
    dim, _ = broadcast_if_small(dim)
    joined = fact.join(dim, on, "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def full_join_summary(dim: DataFrame, summary: DataFrame, on: str, defaults: dict[str, object]) -> DataFrame:
    """Full outer join of a lookup with a per-key summary; missing sides get ``defaults``.

    The summary is aggregated before the join, so each side holds at most one
    row per key and the shuffle carries no hot key.
    """
    joined = dim.join(summary, on, "full")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined
