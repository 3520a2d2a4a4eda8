"""Daily stock quotes: volume totals, monthly highs and subtotals, monthly bars,
returns, moving windows, rankings and data-quality counts.

Input columns: exchange, stock_symbol, trade_date ('YYYY-MM-DD' text), open,
high, low, close, adj_close (double) and volume (bigint). Raw text input read
with :func:`tallyframe.sources.text.scan_delimited` has the same names as text
and is cast after header rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.formats import tab_line
from tallyframe.functions.keys import composite_key, year_month
from tallyframe.functions.numeric import floored_max, non_nan
from tallyframe.operators.aggregates import floored_max_by, subtotals, sum_by
from tallyframe.operators.filters import filter_above
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.operators.series import (
    BAR_KEY,
    SERIES,
    daily_bars,
    first_of,
    last_of,
    quotes_without_headers,
    series_window,
    trailing,
)
from tallyframe.sources.sinks import write_lines, write_routed
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import scan_delimited

# Days whose own volume is strictly above this count as heavy-volume days.
HEAVY_VOLUME = 300000


def _volume():
    return F.col("volume").cast("bigint")


def _high():
    return F.col("high").cast("double")


# ---------------------------------------------------------------- totals and highs


def volume_by_symbol(quotes: DataFrame) -> DataFrame:
    """Total traded volume per stock symbol (exact text). Repeated rows each
    count; null volumes are skipped; a 64-bit overflow fails the job."""
    q = quotes_without_headers(quotes).select(F.col("stock_symbol").alias("symbol"), _volume().alias("volume"))
    return sum_by(q, ["symbol"], "volume", "total_volume")


def monthly_high_above_volume(quotes: DataFrame, threshold: int = HEAVY_VOLUME) -> DataFrame:
    """Highest price per symbol and month over days whose volume is strictly
    above ``threshold``; floored at 0.0, NaN and null ignored."""
    q = filter_above(quotes_without_headers(quotes).withColumn("volume", _volume()), "volume", threshold)
    return floored_max_by(_symbol_month_high(q), ["symbol", "year_month"], "high", "max_high")


def monthly_high(quotes: DataFrame) -> DataFrame:
    """Highest price per symbol and month; volume is never read."""
    q = quotes_without_headers(quotes)
    return floored_max_by(_symbol_month_high(q), ["symbol", "year_month"], "high", "max_high")


def _symbol_month_high(q: DataFrame) -> DataFrame:
    return q.select(F.col("stock_symbol").alias("symbol"), year_month("trade_date").alias("year_month"), _high().alias("high"))


def _subtotals_with_route(quotes: DataFrame) -> DataFrame:
    q = quotes_without_headers(quotes).select(
        F.col("stock_symbol").alias("symbol"), year_month("trade_date").alias("year_month"), _volume().alias("volume")
    )
    return subtotals(q, ["symbol"], "year_month", "volume", "total_volume", level_col="route")


def volume_subtotals(quotes: DataFrame) -> DataFrame:
    """Volume per symbol (year_month null) and per symbol and month, from one
    scan, with no grand total. A null trade_date forms its own monthly row."""
    return _subtotals_with_route(quotes).select("symbol", "year_month", "total_volume")


def volume_subtotals_routed(quotes: DataFrame) -> DataFrame:
    """The subtotals with route 0 for monthly rows and 1 for symbol totals."""
    return _subtotals_with_route(quotes).select("route", "symbol", "year_month", "total_volume")


def symbol_monthly_report(quotes: DataFrame, threshold: int = HEAVY_VOLUME) -> DataFrame:
    """Total volume, highest price and highest heavy-volume-day price per symbol
    and month, from a single read. max_high_heavy is null when the month has no
    day with volume above ``threshold``."""
    q = quotes_without_headers(quotes).select(
        F.col("stock_symbol").alias("symbol"), year_month("trade_date").alias("year_month"),
        _volume().alias("volume"), _high().alias("high"),
    )
    heavy = F.col("volume") > threshold
    return q.groupBy("symbol", "year_month").agg(
        F.sum("volume").alias("total_volume"),
        floored_max("high").alias("max_high"),
        F.when(F.max(heavy), F.greatest(F.max(F.when(heavy, non_nan("high"))), F.lit(0.0))).alias("max_high_heavy"),
    )


def volume_rollup_with_total(quotes: DataFrame) -> DataFrame:
    """Volume by symbol, year and month at four levels, down to a grand total:
    level 0 (symbol, year, year_month), 1 (symbol, year), 2 (symbol), 3 (all)."""
    q = quotes_without_headers(quotes).where(F.col("trade_date").isNotNull()).select(
        F.col("stock_symbol").alias("symbol"),
        F.substring("trade_date", 1, 4).alias("year"),
        F.substring("trade_date", 1, 7).alias("year_month"),
        _volume().alias("volume"),
    )
    level = (F.grouping("symbol") + F.grouping("year") + F.grouping("year_month")).cast("int")
    return q.rollup("symbol", "year", "year_month").agg(
        level.alias("level"), F.sum("volume").alias("total_volume")
    ).select("level", "symbol", "year", "year_month", "total_volume")


def approx_volume_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile volume per symbol, from a
    mergeable quantile summary (rank error at most 1/``accuracy`` of n)."""
    q = quotes_without_headers(quotes).where(F.col("volume").isNotNull()).select(
        F.col("stock_symbol").alias("symbol"), _volume().alias("volume")
    )
    qs = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return q.groupBy("symbol").agg(F.count("volume").alias("n"), qs.alias("_q")).select(
        "symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ---------------------------------------------------------------- daily bars


def monthly_ohlc(quotes: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and bar count per series."""
    bars = daily_bars(quotes).withColumn("year_month", year_month("trade_date"))
    return bars.groupBy(*SERIES, "year_month").agg(
        first_of("open").alias("open"),
        F.max(non_nan("high")).alias("high"),
        F.min(non_nan("low")).alias("low"),
        last_of("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def _usable(c):
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def _returns(bars: DataFrame) -> DataFrame:
    w = series_window()
    prev_close = F.lag("close").over(w)
    ret = F.when(_usable(F.col("close")) & _usable(prev_close) & (prev_close != 0), F.col("close") / prev_close - 1)
    return bars.select(*SERIES, "trade_date", F.lag("trade_date").over(w).alias("prev_date"), "close", ret.alias("ret"))


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Close-to-close return of every bar against the previous bar of its series."""
    return _returns(daily_bars(quotes))


def moving_average_close_20d(quotes: DataFrame, bars_in_window: int = 20) -> DataFrame:
    """Trailing average close over a bar and up to 19 bars before it."""
    w = trailing(-(bars_in_window - 1), 0)
    return daily_bars(quotes).select(
        *SERIES, "trade_date",
        F.count(F.lit(1)).over(w).cast("int").alias("n_bars"),
        F.avg(non_nan("close")).over(w).alias("avg_close"),
    )


def monthly_return_volatility(quotes: DataFrame) -> DataFrame:
    """Sample standard deviation and mean of daily returns per series and month."""
    r = daily_returns(quotes).withColumn("year_month", F.substring("trade_date", 1, 7))
    return r.groupBy(*SERIES, "year_month").agg(
        F.count("ret").alias("n_returns"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("volatility")
    )


def volume_spikes(quotes: DataFrame, window_bars: int = 20, factor: float = 3.0, min_prev: int = 5) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous
    ``window_bars`` bars' volumes (at least ``min_prev`` of them non-null)."""
    w = trailing(-window_bars, -1)
    b = daily_bars(quotes).select(
        *SERIES, "trade_date", "volume",
        F.avg("volume").over(w).alias("avg_prev"), F.count("volume").over(w).alias("_n_prev"),
    )
    spikes = b.where(F.col("volume").isNotNull() & (F.col("_n_prev") >= min_prev) & (F.col("volume") > factor * F.col("avg_prev")))
    return spikes.select(*SERIES, "trade_date", "volume", "avg_prev", F.try_divide("volume", "avg_prev").alias("ratio"))


def top_symbols_by_monthly_volume(quotes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the largest volume in each month."""
    bars = daily_bars(quotes).withColumn("year_month", year_month("trade_date"))
    monthly = bars.groupBy("year_month", *SERIES).agg(F.sum("volume").alias("volume")).where(F.col("volume").isNotNull())
    ranked = top_k_per_group(monthly, ["year_month"], [F.col("volume").desc(), F.col("stock_symbol"), F.col("exchange")], k)
    return ranked.select("year_month", "rank", "exchange", "stock_symbol", "volume")


def exchange_monthly_volume(quotes: DataFrame) -> DataFrame:
    """Volume, traded symbols and bars per exchange and month."""
    bars = daily_bars(quotes).withColumn("year_month", year_month("trade_date"))
    return bars.groupBy("exchange", "year_month").agg(
        F.sum("volume").alias("volume"),
        F.count_distinct("stock_symbol").alias("n_symbols"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def symbol_trading_span(quotes: DataFrame) -> DataFrame:
    """First and last day, bar count and first and last close per series."""
    return daily_bars(quotes).groupBy(*SERIES).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        first_of("close").alias("first_close"),
        last_of("close").alias("last_close"),
    )


def symbol_trading_gaps(quotes: DataFrame, long_gap_days: int = 4) -> DataFrame:
    """Per series: bars, the longest run of calendar days between consecutive
    bars and the date of the bar that ends it (the earliest on ties), and how
    many gaps exceed ``long_gap_days`` days. Dates that do not parse are left out."""
    bars = daily_bars(quotes).withColumn("_day", F.try_to_date("trade_date", "yyyy-MM-dd")).where(F.col("_day").isNotNull())
    gap = F.date_diff("_day", F.lag("_day").over(series_window()))
    g = bars.select(*SERIES, "trade_date", gap.alias("gap"))
    # The least (-gap, date) is the longest gap, earliest first.
    longest = F.min(F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("ng"), F.col("trade_date").alias("d"))))
    out = g.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_bars"),
        longest.alias("_l"),
        F.count(F.when(F.col("gap") > long_gap_days, 1)).alias("n_long_gaps"),
    )
    return out.select(*SERIES, "n_bars", (-F.col("_l.ng")).cast("int").alias("max_gap_days"),
                      F.col("_l.d").alias("max_gap_end"), "n_long_gaps")


def exchange_symbol_overlap(quotes: DataFrame, regional: DataFrame) -> DataFrame:
    """For symbols traded on several exchanges: the days on which each of them
    traded it, and on how many of those another one did too.

    Rows are dealt out by symbol once, which serves every step."""
    listed = quotes_without_headers(quotes.select(*BAR_KEY).unionByName(regional.select(*BAR_KEY))).where(F.col("trade_date").isNotNull())
    days = listed.repartition("stock_symbol").distinct()
    days = days.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("stock_symbol", "trade_date")))
    traded = days.groupBy("stock_symbol", "exchange").agg(
        F.count(F.lit(1)).alias("n_days"), F.count(F.when(F.col("n") > 1, 1)).alias("n_shared_days"), F.sort_array(F.collect_list("trade_date")).alias("days"))
    traded = traded.withColumn("n_exchanges", F.count(F.lit(1)).over(Window.partitionBy("stock_symbol")))
    return traded.where("n_exchanges > 1").select("stock_symbol", "exchange", "n_exchanges", "n_days", "n_shared_days", "days")


# ---------------------------------------------------------------- data quality


def quote_exact_dedup(quotes: DataFrame) -> DataFrame:
    """One row per distinct full quote row (null equal to null, NaN to NaN),
    with the number of copies. Header rows are kept like any other row."""
    cols = quotes.columns
    return quotes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def quote_key_conflicts(quotes: DataFrame) -> DataFrame:
    """(exchange, stock_symbol, trade_date) keys carrying two or more distinct rows."""
    q = quotes_without_headers(quotes).where(F.col("trade_date").isNotNull())
    versions = quote_exact_dedup(q)
    per_key = versions.groupBy("exchange", "stock_symbol", "trade_date").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_versions") >= 2)


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Per-symbol counts of repeated rows, conflicting keys, missing or odd
    prices and volumes. Computed on distinct rows weighted by their copies, so
    the table is shuffled once by full row and then only per key."""
    q = quotes_without_headers(quotes)
    versions = quote_exact_dedup(q)
    w = F.col("copies")
    h, lo = F.col("high"), F.col("low")
    flags = {
        "n_null_date": F.col("trade_date").isNull(),
        "n_null_high": h.isNull(),
        "n_nan_high": F.isnan(h),
        "n_negative_high": h < 0,
        "n_null_volume": F.col("volume").isNull(),
        "n_high_below_low": _usable(h) & _usable(lo) & (h < lo),
    }
    per_key = versions.groupBy("stock_symbol", "exchange", "trade_date").agg(
        F.sum(w).alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[F.sum(F.when(cond, w).otherwise(0)).alias(name) for name, cond in flags.items()],
    )
    return per_key.groupBy("stock_symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_versions")).alias("n_repeats"),
        F.count(F.when(F.col("n_versions") >= 2, 1)).alias("n_conflict_keys"),
        *[F.sum(name).alias(name) for name in flags],
    )


# ---------------------------------------------------------------- queries over tables


def volume_by_symbol_query(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_symbol(read_table(spark, root, "quotes"))


def monthly_high_above_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_high_above_volume(read_table(spark, root, "quotes"))


def volume_subtotals_query(spark: SparkSession, root: str) -> DataFrame:
    return volume_subtotals(read_table(spark, root, "quotes"))


def volume_subtotals_routed_query(spark: SparkSession, root: str) -> DataFrame:
    return volume_subtotals_routed(read_table(spark, root, "quotes"))


def monthly_high_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_high(read_table(spark, root, "quotes"))


def symbol_monthly_report_query(spark: SparkSession, root: str) -> DataFrame:
    return symbol_monthly_report(read_table(spark, root, "quotes"))


def volume_rollup_with_total_query(spark: SparkSession, root: str) -> DataFrame:
    return volume_rollup_with_total(read_table(spark, root, "quotes"))


def approx_volume_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_volume_quantiles(read_table(spark, root, "quotes"))


def monthly_ohlc_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_ohlc(read_table(spark, root, "quotes"))


def daily_returns_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(read_table(spark, root, "quotes"))


def moving_average_close_20d_query(spark: SparkSession, root: str) -> DataFrame:
    return moving_average_close_20d(read_table(spark, root, "quotes"))


def monthly_return_volatility_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_return_volatility(read_table(spark, root, "quotes"))


def volume_spikes_query(spark: SparkSession, root: str) -> DataFrame:
    return volume_spikes(read_table(spark, root, "quotes"))


def top_symbols_by_monthly_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return top_symbols_by_monthly_volume(read_table(spark, root, "quotes"))


def exchange_monthly_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return exchange_monthly_volume(read_table(spark, root, "quotes"))


def symbol_trading_span_query(spark: SparkSession, root: str) -> DataFrame:
    return symbol_trading_span(read_table(spark, root, "quotes"))


def symbol_trading_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    return symbol_trading_gaps(read_table(spark, root, "quotes"))


def exchange_symbol_overlap_query(spark: SparkSession, root: str) -> DataFrame:
    return exchange_symbol_overlap(read_table(spark, root, "quotes"), read_table(spark, root, "regional_quotes"))


def quote_exact_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_exact_dedup(read_table(spark, root, "quotes"))


def quote_key_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_key_conflicts(read_table(spark, root, "quotes"))


def quote_quality_report_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_quality_report(read_table(spark, root, "quotes"))


# ---------------------------------------------------------------- jobs writing text


def read_quotes(spark: SparkSession, path: str, min_fields: int = 8) -> DataFrame:
    """Quotes from a Parquet table (``*.parquet``) or from raw comma-separated lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_delimited(spark, path, "quotes", min_fields=min_fields)


def write_volume_by_symbol(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``symbol<TAB>total`` ordered by symbol; fails if the output exists."""
    df = volume_by_symbol(read_quotes(spark, input_path))
    write_lines(df, output_path, tab_line("symbol", "total_volume"), [F.col("symbol")])


def write_monthly_high_above_volume(spark: SparkSession, input_path: str, output_path: str, threshold: int = HEAVY_VOLUME) -> None:
    """Lines ``symbol-YYYY-MM<TAB>high`` ordered by that key text."""
    df = monthly_high_above_volume(read_quotes(spark, input_path), threshold).withColumn("_k", composite_key("symbol", "year_month"))
    write_lines(df, output_path, tab_line("_k", "max_high"), [F.col("_k")])


def write_monthly_high(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``symbol-YYYY-MM<TAB>high`` ordered by that key text (five-field rows suffice)."""
    df = monthly_high(read_quotes(spark, input_path, min_fields=5)).withColumn("_k", composite_key("symbol", "year_month"))
    write_lines(df, output_path, tab_line("_k", "max_high"), [F.col("_k")])


def write_volume_subtotals(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``symbol<TAB>total`` and ``symbol-YYYY-MM<TAB>total`` ordered by key text."""
    df = volume_subtotals(read_quotes(spark, input_path)).withColumn("_k", composite_key("symbol", "year_month"))
    write_lines(df, output_path, tab_line("_k", "total_volume"), [F.col("_k")])


def write_volume_subtotals_routed(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Monthly rows to ``route=0/`` and symbol totals to ``route=1/``, each ordered by key text."""
    df = volume_subtotals_routed(read_quotes(spark, input_path)).withColumn("_k", composite_key("symbol", "year_month"))
    write_routed(df, output_path, "route", tab_line("_k", "total_volume"), [F.col("_k")])
