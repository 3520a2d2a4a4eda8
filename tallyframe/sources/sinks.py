"""Writers: tab-separated text lines, outputs split by route, and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.formats import tab_line


def write_lines(df: DataFrame, path: str, line: Column, order: Sequence[Column] = (), mode: str = "errorifexists") -> None:
    """Write one text line per row, with no header or quoting.

    With ``order``, files are globally ordered: rows are range-partitioned and
    sorted, so part files follow each other in order. By default the job fails
    when ``path`` already exists; ``mode="overwrite"`` replaces it.
    """
    out = df.orderBy(*order) if order else df
    out.select(line.alias("value")).write.mode(mode).text(path)


def write_routed(
    df: DataFrame,
    path: str,
    route: str,
    line: Column,
    order: Sequence[Column],
    mode: str = "errorifexists",
) -> None:
    """Write each route value to its own ``<route>=<n>/`` folder, ordered within it.

    Rows are range-partitioned by (route, order), so a large route is written
    by many tasks in order, and a route with no rows writes no folder.
    """
    r = F.col(route)
    ordered = df.repartitionByRange(r, *order).sortWithinPartitions(r, *order)
    ordered.select(r, line.alias("value")).write.mode(mode).partitionBy(route).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_key_values(df: DataFrame, path: str, cols: Sequence[str], order: Sequence[str] = ()) -> None:
    """Unquoted tab-separated lines of ``cols`` with no header; fails when
    ``path`` exists."""
    write_lines(df, path, tab_line(*cols), [F.col(c) for c in order])


def write_overwrite(df: DataFrame, path: str, cols: Sequence[str], order: Sequence[str] = ()) -> None:
    """Like :func:`write_key_values`, replacing any earlier output."""
    write_lines(df, path, tab_line(*cols), [F.col(c) for c in order], mode="overwrite")
