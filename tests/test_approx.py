"""Approximate queries and the sample against exact brute-force answers."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tallyframe.plans import customers, stocks, text

from .compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rank_ok(values: np.ndarray, v, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    if hi < lo:
        return False
    # some tie position r in [lo, hi] must satisfy |r - q n| <= 0.01 n + 1
    target = q * n
    r = min(max(target, lo), hi)
    return abs(r - target) <= 0.01 * n + 1


def test_volume_quantiles(spark, root):
    got = stocks.approx_volume_quantiles_query(spark, root).toPandas()
    _, rows = duck(root, "SELECT stock_symbol, volume FROM quotes WHERE stock_symbol <> 'stock_symbol' AND volume IS NOT NULL")
    df = pd.DataFrame(rows, columns=["symbol", "volume"])
    by = {k: g["volume"].to_numpy() for k, g in df.groupby("symbol")}
    assert set(got["symbol"]) == set(by)
    for r in got.itertuples():
        vals = by[r.symbol]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.symbol, q, v)


def test_amount_quantiles(spark, root):
    got = customers.approx_amount_quantiles_by_category_query(spark, root).toPandas()
    _, rows = duck(root, "SELECT DISTINCT txn_id, category, amount FROM txns WHERE amount IS NOT NULL")
    df = pd.DataFrame(rows, columns=["txn_id", "category", "amount"])
    by = {k: g["amount"].to_numpy(dtype=np.float32) for k, g in df.groupby("category")}
    for r in got.itertuples():
        vals = by[r.category]
        assert r.n == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, np.float32(v), q)


def test_distinct_customers_within_five_percent(spark, root):
    got = customers.approx_distinct_customers_by_state_month_query(spark, root).toPandas()
    _, rows = duck(root, "SELECT state, strftime(txn_ts, '%Y-%m'), count(DISTINCT cust_id) FROM txns GROUP BY 1, 2")
    exact = {(s, m): n for s, m, n in rows}
    assert set(zip(got["state"], got["month"])) == set(exact)
    for r in got.itertuples():
        assert abs(r.approx_customers - exact[(r.state, r.month)]) <= 0.05 * exact[(r.state, r.month)]


def test_distinct_words_per_file(spark, root):
    got = text.approx_distinct_words_per_file_query(spark, root).toPandas()
    _, rows = duck(root, """
        WITH t AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS tok FROM text_lines),
        w AS (SELECT file_name, lower(regexp_replace(tok, '[^A-Za-z0-9]', '', 'g')) AS word FROM t)
        SELECT f.file_name, count(w.word) FILTER (WHERE w.word <> ''), count(DISTINCT w.word) FILTER (WHERE w.word <> '')
        FROM (SELECT DISTINCT file_name FROM text_lines) f LEFT JOIN w USING (file_name) GROUP BY 1""")
    exact = {f: (n, d) for f, n, d in rows}
    assert set(got["file_name"]) == set(exact)
    for r in got.itertuples():
        n, d = exact[r.file_name]
        assert r.n_words == n
        assert abs(r.approx_distinct - d) <= 0.05 * d


def test_approx_top_words_bounds(spark, root):
    got = text.approx_top_words_query(spark, root).toPandas()
    exact = text.word_counts_per_file_query(spark, root).groupBy("word").sum("n").toPandas()
    counts = dict(zip(exact["word"], exact["sum(n)"]))
    total = sum(counts.values())
    assert len(got) == min(100, len(counts))
    for r in got.itertuples():
        assert counts[r.word] <= r.est_n <= counts[r.word] + 0.001 * total
    c100 = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    must = {w for w, c in counts.items() if c > c100 + 0.001 * total}
    assert must <= set(got["word"])
    assert list(got["rank"]) == list(range(1, len(got) + 1))


def test_bernoulli_sample_laws(spark, root):
    sample = customers.txn_bernoulli_sample_query(spark, root)
    again = customers.txn_bernoulli_sample_query(spark, root)
    s = sample.toPandas()
    assert s["txn_id"].is_unique
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    txns = spark.read.parquet(f"{root}/txns.parquet")
    assert sample.exceptAll(txns).count() == 0
    m = txns.select("txn_id", "category").distinct().groupBy("category").count().toPandas()
    got = s.groupby("category").size()
    for r in m.itertuples():
        k = got.get(r.category, 0)
        assert abs(k - 0.01 * r.count) <= 4 * math.sqrt(0.01 * r.count) + 1


@pytest.mark.parametrize("times", [1, 20])
def test_top_words_of_evenly_spread_text(spark, times):
    # made-up words w0 to w4999, each as often as the others
    lines = spark.range(5000 * times).selectExpr("'f' as file_name", "int(id) as line_no", "concat('w', id % 5000) as line")
    got = text.approx_top_words(lines).collect()
    assert len(got) == 100
    assert all(times <= r.est_n <= times + 5000 * times / 1001 for r in got)
