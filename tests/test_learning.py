"""Learning jobs: k-means laws, held-out classifier accuracy, the forecast
against a plain least-squares fit, and return clusters' bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import learning


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_kmeans_segments_laws(spark, root):
    txns = spark.read.parquet(f"{root}/txns.parquet")
    seg = learning.customer_kmeans_segments(txns).toPandas()
    assert seg["cust_id"].is_unique
    assert sorted(seg["segment"].unique()) == [0, 1, 2, 3, 4]
    feats = seg[["f1", "f2", "f3"]].to_numpy()
    assert np.allclose(feats.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(feats.std(axis=0), 1, atol=1e-9)
    centres = seg.groupby("segment")[["f1", "f2", "f3"]].mean()
    d = np.linalg.norm(feats[:, None, :] - centres.to_numpy()[None, :, :], axis=2)
    own = d[np.arange(len(seg)), seg["segment"].to_numpy()]
    assert np.allclose(own, seg["dist"].to_numpy(), atol=1e-9)
    assert (d.min(axis=1) >= own - 1e-6).mean() >= 0.999


def test_classifier_holds_out_and_is_accurate(spark, root):
    patents = spark.read.parquet(f"{root}/patents.parquet")
    result = learning.train_patent_category_classifier(patents)
    assert result.test_accuracy >= 0.9
    pred = result.predictions
    assert pred.count() == patents.select("patent").distinct().count()
    assert pred.where(~F.col("predicted_cat").between(1, 6)).count() == 0


def test_classifier_ignores_test_labels(spark):
    # Made-up patents: the held-out ones (number divisible by 5) carry a label
    # that contradicts the training rows of their class; training must not see it.
    rows = [(n, "7", 3 if n % 5 else 6, "US", 2) for n in range(1, 101)]
    df = spark.createDataFrame(rows, "patent long, nclass string, cat int, country string, asscode int")
    result = learning.train_patent_category_classifier(df)
    assert {r.predicted_cat for r in result.predictions.collect()} == {3}
    assert result.test_accuracy == 0.0 and result.n_test == 20


def test_forecast_matches_least_squares(spark, root):
    txns = spark.read.parquet(f"{root}/txns.parquet")
    fc = {r.category: r for r in learning.monthly_spend_forecast(txns).collect()}
    monthly = learning.monthly_category_spend(txns).toPandas()
    for cat, g in monthly.groupby("category"):
        g = g.sort_values("month")
        x = np.array([(m.year - 2000) * 12 + (m.month - 1) for m in g["month"]], dtype=float)
        y = g["total"].to_numpy()
        expect = np.polyval(np.polyfit(x, y, 1), x.max() + 1) if len(x) > 1 else y[-1]
        assert math.isclose(fc[cat].forecast_total, expect, rel_tol=1e-6, abs_tol=1e-6)


def test_return_clusters(spark, root):
    quotes = spark.read.parquet(f"{root}/quotes.parquet")
    out = learning.symbol_return_clusters(quotes).toPandas()
    assert not out.duplicated(["exchange", "stock_symbol"]).any()
    assert out["corr_to_cluster"].between(-1 - 1e-9, 1 + 1e-9).all()
    assert (out.groupby("cluster").size() == out.groupby("cluster")["cluster_size"].first()).all()


def test_return_clusters_separate_independent_factors(spark):
    import datetime as dt

    rng = np.random.default_rng(3)
    days = [dt.date(2009, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    factors = rng.normal(0, 0.02, size=(2, len(days)))
    rows = []
    # Made-up price series: symbols A* follow factor 0, B* follow factor 1.
    for group, prefix in enumerate("AB"):
        for j in range(6):
            price = 100.0
            for d, f in zip(days, factors[group]):
                price = float(price * (1 + f + rng.normal(0, 0.002)))
                rows.append(("X", f"{prefix}{j}", d.isoformat(), price, price, price, price, 1000, price))
    quotes = spark.createDataFrame(rows, "exchange string, stock_symbol string, trade_date string, open double, "
                                         "high double, low double, close double, volume bigint, adj_close double")
    out = learning.symbol_return_clusters(quotes, k=2).toPandas()
    by_group = out.groupby(out["stock_symbol"].str[0])["cluster"].nunique()
    assert (by_group == 1).all()
    assert out.groupby("cluster")["stock_symbol"].apply(lambda s: s.str[0].nunique()).max() == 1
    assert (out["corr_to_cluster"] > 0.9).all()


def test_forecast_backtest_hides_the_last_month(spark, root):
    txns = spark.read.parquet(f"{root}/txns.parquet")
    bt = {r.category: r for r in learning.monthly_spend_forecast_backtest(txns).collect()}
    monthly = learning.monthly_category_spend(txns).toPandas()
    for cat, g in monthly.groupby("category"):
        g = g.sort_values("month")
        hist, last = g.iloc[:-1], g.iloc[-1]
        if len(hist) == 0:
            assert cat not in bt
            continue
        x = np.array([(m.year - 2000) * 12 + (m.month - 1) for m in hist["month"]], dtype=float)
        target = (last["month"].year - 2000) * 12 + (last["month"].month - 1)
        expect = np.polyval(np.polyfit(x, hist["total"].to_numpy(), 1), target) if len(x) > 1 else hist["total"].iloc[-1]
        r = bt[cat]
        assert r.forecast_month == last["month"]
        assert math.isclose(r.actual_total, last["total"], rel_tol=1e-12)
        assert math.isclose(r.forecast_total, expect, rel_tol=1e-6, abs_tol=1e-6)


def test_every_series_is_in_the_clusters(spark):
    # Made-up prices: one series that moves, one that doesn't, one with a single day.
    rows = [("X", "AAA", f"2009-01-0{d}", 10.0 + d % 3) for d in range(1, 8)]
    rows += [("X", "BBB", f"2009-01-0{d}", 5.0) for d in range(1, 8)] + [("X", "CCC", "2009-01-01", 1.0)]
    quotes = spark.createDataFrame([(*r, *[r[3]] * 3, 1, r[3]) for r in rows],
                                   "exchange string, stock_symbol string, trade_date string, open double, "
                                   "high double, low double, close double, volume bigint, adj_close double")
    got = {r.stock_symbol: r for r in learning.symbol_return_clusters(quotes, k=2).collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert got["AAA"].cluster is not None and got["BBB"].cluster is None and got["CCC"].corr_to_cluster is None
