"""What investors would have earned or risked, from daily quotes: backtests, judged
only by days after those a rule was set from, and the mix of stocks that swung
least. A series is an exchange and symbol."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.series import SERIES, last_of, series_window, trailing
from tallyframe.plans.stocks import daily_returns, monthly_ohlc
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table

MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def momentum_backtest(quotes: DataFrame, look_back: int = 12, held_part: int = 10) -> DataFrame:
    """Each month, the tenth of all series that rose most over the ``look_back``
    months before it, against all series: mean returns of the month, and what one
    unit of money has grown to.

    Prices are month-end closes. A window over each series finds the price a year
    before and a month after, so quotes are shuffled once; the ranking of a month
    holds one row per series. A series without a price in the month returns 0.
    """
    prices = monthly_ohlc(quotes).where(F.col("year_month").rlike(MONTH) & (F.col("close") > 0) & (F.col("close") < float("inf")))
    month = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    prices = prices.select(*SERIES, month.alias("month"), "close")
    near = lambda months: F.max("close").over(Window.partitionBy(*SERIES).orderBy("month").rangeBetween(months, months))
    seen = prices.select(*SERIES, (F.col("month") + 1).alias("month"), (F.col("close") / near(-look_back)).alias("rise"),
                         F.coalesce(near(1) / F.col("close") - 1, F.lit(0.0)).alias("ret")).where("rise is not null")
    # Months in which nothing was traded are left out; there are as many rows as months.
    seen = seen.join(F.broadcast(prices.select("month").distinct()), "month", "left_semi")
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("rise"), "stock_symbol", "exchange"))
    ranked = seen.select("month", "ret", place.alias("place"), F.count(F.lit(1)).over(Window.partitionBy("month")).alias("n_ranked"))
    held = F.col("place") <= F.ceil(F.col("n_ranked") / held_part)
    months = ranked.groupBy("month", "n_ranked").agg(
        F.count(F.when(held, 1)).alias("n_held"), F.avg(F.when(held, F.col("ret"))).alias("ret_held"), F.avg("ret").alias("ret_all"))
    grown = lambda ret: F.product(1 + F.col(ret)).over(Window.orderBy("month"))
    year_month = F.format_string("%04d-%02d", F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1)
    return months.select(year_month.alias("year_month"), "n_ranked", "n_held", "ret_held", "ret_all",
                         grown("ret_held").alias("growth_held"), grown("ret_all").alias("growth_all"))


def value_at_risk_backtest(quotes: DataFrame, days: int = 250, least: int = 20, part: int = 20) -> DataFrame:
    """Daily loss limits per series, tested on the day after each was set.

    After every return from the ``least``-th on, the limit is the return that one
    ``part``-th of the latest ``days`` returns do not exceed. A later return below
    the limit before it is a breach. The last limit holds for the next day.
    """
    returns = daily_returns(quotes).where((F.col("ret") > float("-inf")) & (F.col("ret") < float("inf")))
    latest = F.collect_list("ret").over(trailing(1 - days, 0))
    returns = returns.select(*SERIES, "trade_date", "ret", F.sort_array(latest).alias("latest"))
    limit = F.when(F.size("latest") >= least, F.element_at("latest", F.ceil(F.size("latest") / part).cast("int")))
    returns = returns.select(*SERIES, "trade_date", "ret", limit.alias("limit"))
    returns = returns.withColumn("before", F.lag("limit").over(series_window()))
    breach = F.when(F.col("ret") < F.col("before"), F.col("ret"))
    found = returns.groupBy(*SERIES).agg(
        F.count("before").alias("n_tested"), F.count(breach).alias("n_breaches"), F.min(breach).alias("worst_breach"), last_of("limit").alias("next_limit"))
    return found.where("next_limit is not null").select(
        *SERIES, "n_tested", "n_breaches", F.try_divide("n_breaches", "n_tested").alias("breach_share"), "worst_breach", "next_limit")


def steadiest_weights(covariance: np.ndarray) -> np.ndarray:
    """Weights that add up to 1, none negative, for which the variance of the mix is least.

    Up to scale, they are the x >= 0 for which ``covariance @ x`` is 1 where x is
    positive and at least 1 elsewhere. Each step solves for the positive ones, goes
    as far towards that solution as none turns negative, and lets go of those at 0.
    """
    # Too little to matter, but enough to tell equal series apart.
    covariance = covariance + 1e-10 * np.eye(len(covariance))
    x = np.zeros(len(covariance))
    while True:
        wanted = covariance @ x < 0.999
        if not (wanted & (x == 0)).any():
            return x / x.sum()
        free = np.flatnonzero(wanted | (x > 0))
        while True:
            goal = np.linalg.solve(covariance[np.ix_(free, free)], np.ones(len(free)))
            falling = goal < 0
            if not falling.any():
                break
            reach = np.full(len(free), np.inf)
            reach[falling] = x[free][falling] / (x[free] - goal)[falling]
            x[free] += reach.min() * (goal - x[free])
            x[free[reach == reach.min()]] = 0
            free = free[reach > reach.min()]
        x[free] = goal


def lowest_risk_portfolio(quotes: DataFrame, batch: int = 500) -> DataFrame:
    """The mix of stocks, held in equal shares of the money every day, whose daily
    return would have varied least: a weight per series, and the covariance of its
    returns with those of the mix.

    Series with less than half as many returns as the longest are left out; a day
    without a return counts as 0. Money moved to a series lowers the risk only if
    its covariance with the mix is below the variance of the mix. So Spark measures
    all series against the mix, the ``batch`` lowest below it join the few that are
    held, and the mix is weighed anew, until no series is below by over half a
    percent. What leaves Spark is one batch at a time, each series being no longer
    than the calendar; a mix needs no more series than there are days.
    """
    finite = (F.col("ret") > float("-inf")) & (F.col("ret") < float("inf"))
    returns = daily_returns(quotes).where(finite).select(*SERIES, "trade_date", "ret", F.count("ret").over(Window.partitionBy(*SERIES)).alias("n_returns"))
    returns = materialize(returns, "returns")
    returns = returns.where(F.col("n_returns") * 2 >= returns.select(F.max("n_returns")).scalar())
    spark = quotes.sparkSession
    mix = returns.groupBy("trade_date").agg(F.sum("ret").alias("ret")).orderBy("trade_date").toPandas().set_index("trade_date")["ret"]

    def measured(mix: pd.Series) -> DataFrame:
        swings = (mix - mix.mean()) / len(mix)
        days = F.broadcast(spark.createDataFrame(list(zip(mix.index, swings.tolist())), "trade_date string, swing double"))
        return returns.join(days, "trade_date").groupBy(*SERIES).agg(F.max("n_returns").alias("n_returns"), F.sum(F.col("ret") * F.col("swing")).alias("covariance"))

    held, weights, limit = pd.DataFrame(columns=mix.index, index=pd.MultiIndex.from_arrays([[], []], names=SERIES), dtype=float), np.zeros(0), float("inf")
    while True:
        lower = measured(mix).where(F.col("covariance") < limit).orderBy("covariance", *SERIES).limit(batch)
        added = returns.join(F.broadcast(lower.select(SERIES)), SERIES).toPandas().pivot(index=SERIES, columns="trade_date", values="ret")
        added = added[~added.index.isin(held.index)].reindex(columns=mix.index).fillna(0.0)
        if added.empty:
            break
        held = pd.concat([held, added]) if len(held) else added
        weights = steadiest_weights(np.atleast_2d(np.cov(held.to_numpy(), bias=True)))
        held, weights = held[weights > 0], weights[weights > 0]
        mix = pd.Series(weights @ held.to_numpy(), mix.index)
        limit = 0.995 * float(mix.var(ddof=0)) - 5e-10
    shares = spark.createDataFrame([(*series, w) for series, w in zip(held.index, weights.tolist())], "exchange string, stock_symbol string, weight double")
    return measured(mix).join(F.broadcast(shares), SERIES, "left").select(*SERIES, "n_returns", F.coalesce("weight", F.lit(0.0)).alias("weight"), "covariance")


# ---------------------------------------------------------------- queries over tables


def momentum_backtest_query(spark: SparkSession, root: str) -> DataFrame:
    return momentum_backtest(read_table(spark, root, "quotes"))


def value_at_risk_backtest_query(spark: SparkSession, root: str) -> DataFrame:
    return value_at_risk_backtest(read_table(spark, root, "quotes"))


def lowest_risk_portfolio_query(spark: SparkSession, root: str) -> DataFrame:
    return lowest_risk_portfolio(read_table(spark, root, "quotes"))
