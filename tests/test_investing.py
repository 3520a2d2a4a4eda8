"""Backtests and exchange overlaps on made-up quotes with hand-worked results."""

import datetime as dt

import numpy as np
import pytest

from tallyframe.plans.investing import lowest_risk_portfolio, momentum_backtest, value_at_risk_backtest
from tallyframe.plans.stocks import exchange_symbol_overlap

QUOTES = "exchange string, stock_symbol string, trade_date string, open double, high double, low double, close double, volume bigint, adj_close double"


def table(spark, rows):
    """(exchange, symbol, date, close) rows as quotes."""
    return spark.createDataFrame([(*r[:3], *[r[3]] * 4, 1, r[3]) for r in rows], QUOTES)


def months(start, prices):
    return [(f"{2000 + (start + i) // 12}-{(start + i) % 12 + 1:02d}-15", p) for i, p in enumerate(prices) if p]


def momentum(spark, rows):
    return [tuple(r) for r in momentum_backtest(table(spark, rows)).orderBy("year_month").collect()]


def test_momentum_holds_the_tenth_that_rose_most(spark):
    # Eleven series: S00 falls, the others rise the more the higher their number; two are held.
    rows = [("X", f"S{i:02d}", d, p) for i in range(11) for d, p in months(0, [10.0] * 12 + [9.0 + i, (9.0 + i) * (2 if i == 10 else 1), (9.0 + i) * 3])]
    rows += [("X", "gap", d, p) for d, p in months(0, [1.0] * 12 + [50.0, None, 60.0])] + [("X", "odd", "2001-13-01", 5.0), ("X", "odd", "2001-02-03", float("nan"))]
    got = momentum(spark, rows)
    # February 2001: "gap" (without a price then, so 0) and S10 (doubled) are held.
    assert got[0] == ("2001-02", 12, 2, pytest.approx(0.5), pytest.approx(1 / 12), pytest.approx(1.5), pytest.approx(13 / 12))
    # In March "gap" isn't ranked, as it has no price in February; eleven are left.
    assert got[1][:3] == ("2001-03", 11, 2) and got[1][5] == pytest.approx(1.5 * (1 + got[1][3])) and len(got) == 2


def test_momentum_never_looks_ahead(spark):
    rows = [("X", f"S{i}", d, p) for i in range(5) for d, p in months(0, [10.0 + (i * k) % 7 for k in range(1, 18)])]
    before = momentum(spark, rows)
    changed = momentum(spark, [(*r[:3], 99.0 if r[2] > "2001-04" and r[1] == "S3" else r[3]) for r in rows])
    assert [r for r in before if r[0] < "2001-04"] == [r for r in changed if r[0] < "2001-04"] != []
    held = {r[0]: r[3] for r in before}["2001-04"]
    # What is held in April was settled before; only S3's own return may differ.
    assert {r[0]: r[3] for r in changed}["2001-04"] in (held, pytest.approx(99.0 / rows[3 * 17 + 14][3] - 1))


def days(returns, symbol, price=100.0):
    rows = [("X", symbol, "2001-01-01", price)]
    for i, r in enumerate(returns, 1):
        price *= 1 + r
        rows.append(("X", symbol, str(dt.date(2001, 1, 1) + dt.timedelta(days=i)), price))
    return rows


def test_loss_limits_are_tested_on_the_next_day(spark):
    calm = [0.01 * (i + 1) for i in range(20)]
    rows = days([*calm, 0.005, 0.5, -0.5], "AAA") + days(calm, "BBB") + days(calm[:19], "CCC") + days([0.0] * 25, "DDD")
    got = {r.stock_symbol: tuple(r)[2:] for r in value_at_risk_backtest(table(spark, rows)).collect()}
    # After 20 returns the limit is the least; after 21, 22 and 23 the second least.
    assert got["AAA"] == (3, 2, pytest.approx(2 / 3), pytest.approx(-0.5), pytest.approx(0.005))
    assert got["BBB"] == (0, 0, None, None, pytest.approx(0.01)) and got["DDD"] == (5, 0, 0.0, None, 0.0) and "CCC" not in got


def test_overlap_counts_shared_days_once(spark):
    home = [("N", "AAA", "2001-01-01", 1.0), ("N", "AAA", "2001-01-01", 2.0), ("N", "AAA", "2001-01-02", 1.0), ("N", "BBB", "2001-01-01", 1.0), ("N", "aaa", "2001-01-01", 1.0),
            ("N", "CCC", "2001-01-01", 1.0), ("exchange", "stock_symbol", "date", None), ("N", "BBB", None, 1.0)]
    regional = [("R", "AAA", "2001-01-02", None), ("N", "AAA", "2001-01-02", 1.0), ("S", "AAA", "2001-01-02", 1.0), ("R", "BBB", "2001-02-01", 1.0), ("R", "CCC", None, 1.0)]
    got = {(r.stock_symbol, r.exchange): tuple(r)[2:] for r in exchange_symbol_overlap(table(spark, home), table(spark, regional)).collect()}
    assert got == {("AAA", "N"): (3, 2, 1, ["2001-01-01", "2001-01-02"]), ("AAA", "R"): (3, 1, 1, ["2001-01-02"]), ("AAA", "S"): (3, 1, 1, ["2001-01-02"]),
                   ("BBB", "N"): (2, 1, 0, ["2001-01-01"]), ("BBB", "R"): (2, 1, 0, ["2001-02-01"])}


def quotes_of(returns):
    """Series of made-up daily returns, one per row."""
    return [r for i, row in enumerate(returns.tolist()) for r in days(row, f"S{i:02d}")]


def check_least_risk(spark, returns, **options):
    """Nothing moved between series could lower the risk, as worked out from the returns."""
    got = {r.stock_symbol: r for r in lowest_risk_portfolio(table(spark, quotes_of(returns)), **options).collect()}
    weights = np.array([got[f"S{i:02d}"].weight for i in range(len(returns))])
    mix = weights @ returns
    covariance = (returns - returns.mean(axis=1, keepdims=True)) @ (mix - mix.mean()) / returns.shape[1]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9) and covariance.min() >= 0.99 * mix.var() - 1e-9
    assert [got[f"S{i:02d}"].covariance for i in range(len(returns))] == pytest.approx(covariance.tolist(), abs=1e-12)
    return weights


def test_least_risk_of_two_series_worked_by_hand(spark):
    # Uncorrelated, with variances 1 and 4: the money is split 4 to 1.
    returns = np.array([[0.01, -0.01, 0.01, -0.01], [0.02, 0.02, -0.02, -0.02]])
    assert check_least_risk(spark, returns).tolist() == pytest.approx([0.8, 0.2], abs=1e-4)


@pytest.mark.parametrize("batch", [3, 500])
def test_least_risk_of_many_series(spark, batch):
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.01, 60)
    returns = np.array([rng.uniform(0.2, 2) * market + rng.normal(0, rng.uniform(0.002, 0.03), 60) for _ in range(25)])
    returns[7] = returns[3]
    assert 1 < (check_least_risk(spark, returns, batch=batch) > 0).sum() < 25


def test_short_series_are_no_candidates(spark):
    rows = days([0.01, -0.01] * 3, "AAA") + days([0.01, -0.02, 0.03], "BBB") + days([0.001, 0.0], "CCC") + days([], "DDD")
    got = {r.stock_symbol: r for r in lowest_risk_portfolio(table(spark, rows)).collect()}
    assert set(got) == {"AAA", "BBB"} and got["BBB"].n_returns == 3
    assert lowest_risk_portfolio(table(spark, [])).collect() == []
    assert [r.weight for r in lowest_risk_portfolio(table(spark, days([0.0] * 4, "AAA"))).collect()] == [1.0]
