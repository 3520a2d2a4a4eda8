"""Daily price series: one bar per exchange, symbol and day, and per-series windows.

After deduplication a series holds at most one bar per calendar day, so a window
partitioned by series is bounded by the number of trading days, however large
the quote table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import greatest_row_per_key
from tallyframe.operators.filters import drop_header_equal

SERIES = ["exchange", "stock_symbol"]
BAR_KEY = ["exchange", "stock_symbol", "trade_date"]
# Where repeated rows for one day differ, the greatest by these columns, in
# turn, is the bar kept (nulls lowest, NaN above every number).
BAR_ORDER = ["close", "volume", "high", "open", "low", "adj_close"]
HEADER_SYMBOL = "stock_symbol"


def quotes_without_headers(quotes: DataFrame) -> DataFrame:
    """Quote rows without the header rows left in by concatenated files."""
    return drop_header_equal(quotes, "stock_symbol", HEADER_SYMBOL)


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (exchange, stock_symbol, trade_date); header rows and rows
    without a date are left out.

    Rows are dealt out by series, which serves this step and the windows over
    each series after it with one shuffle."""
    q = quotes_without_headers(quotes).where(F.col("trade_date").isNotNull()).repartition(*SERIES)
    return greatest_row_per_key(q, BAR_KEY, BAR_ORDER)


def series_window() -> Window:
    """Bars of one series in date order."""
    return Window.partitionBy(*SERIES).orderBy("trade_date")


def trailing(start: int, end: int) -> Window:
    """A row-based frame over the series, e.g. ``trailing(-19, 0)``."""
    return series_window().rowsBetween(start, end)


def first_of(value: str, order: str = "trade_date") -> Column:
    """Aggregate: ``value`` of the row with the least ``order`` (null kept)."""
    return F.min(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v")))["_v"]


def last_of(value: str, order: str = "trade_date") -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` (null kept)."""
    return F.max(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v")))["_v"]
