"""Baskets, recommendations and purchase chances on made-up transactions."""

import datetime as dt

import numpy as np
import pytest

from tallyframe.plans import purchases
from tallyframe.plans.customers import spend_revisions, two_state_alerts
from tallyframe.plans.purchases import predict_purchases, product_basket_rules, product_recommendations, write_purchase_predictions

TXNS = "txn_id long, txn_ts timestamp_ntz, cust_id string, amount float, product string, state string, category string, loaded_at timestamp_ntz"


def table(spark, rows):
    """(time, customer, amount, product[, state[, loaded_at]]) rows as transactions."""
    full = [(i, r[0], *r[1:4], r[4] if len(r) > 4 else "PA", "all", r[5] if len(r) > 5 else r[0]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, TXNS).repartition(3)


def at(month, day, hour=0, minute=0):
    return dt.datetime(2011, month, day, hour, minute)


def test_basket_rules_count_days_not_rows(spark):
    nan = float("nan")
    rows = [(at(1, 1, 8), "a", 5.0, "x"), (at(1, 1, 9), "a", 5.0, "y"), (at(1, 1, 9), "a", 5.0, "y"), (at(1, 1, 10), "a", -5.0, "z"), (at(1, 1, 10), "a", nan, "z"),
            (at(1, 2), "a", 5.0, "x"), (at(1, 1), "0a", 1.0, "x"), (at(1, 1), "0a", 1.0, "y"), (at(1, 1), "0a", 1.0, "z"), (at(1, 3), "b", 0.0, "z"), (at(1, 4), "b", None, "z")]
    got = {(r.product, r.other): tuple(r)[2:] for r in product_basket_rules(table(spark, rows)).collect()}
    # Three baskets: xy, x and xyz.
    xy, xz, yz = (2, 2 / 3), (1, 1 / 3), (1, 1 / 3)
    want = {("x", "y"): (2, 3, 2, xy[1], 2 / 3, 1.0), ("x", "z"): (1, 3, 1, xz[1], 1 / 3, 1.0), ("y", "z"): (1, 2, 1, yz[1], 1 / 2, 1.5),
            ("y", "x"): (2, 2, 3, xy[1], 1.0, 1.0), ("z", "x"): (1, 1, 3, xz[1], 1.0, 1.0), ("z", "y"): (1, 1, 2, yz[1], 1.0, 1.5)}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("rows", [[], [(at(1, 1), "a", -1.0, "x")]])
def test_nothing_bought(spark, rows):
    txns = table(spark, rows)
    assert product_basket_rules(txns).count() == 0 and product_recommendations(txns).count() == 0
    assert predict_purchases(txns).chances.count() == len(rows)


def test_recommendations_beat_the_most_popular_products(spark):
    # Two groups of customers with tastes of their own; one product of each customer is hidden.
    rng = np.random.default_rng(5)
    rows, hidden, sold = [], {}, {}
    for c in range(240):
        taste = [f"{'ab'[c % 3 == 0]}{i}" for i in range(10)]
        own = [str(p) for p in rng.choice(taste, 6, replace=False)]
        hidden[str(c)] = own.pop()
        rows += [(at(1, 1), str(c), 1.0, p) for p in own]
        for p in own:
            sold[p] = sold.get(p, 0) + 1
    rows += [(at(1, 1), "refunds", -1.0, "a0")] + [(at(1, 1), "all", 1.0, p) for p in sold] + [(at(1, 1), "most", 1.0, p) for p in sorted(sold)[1:]]
    got = {}
    for r in product_recommendations(table(spark, rows), k=3).orderBy("cust_id", "rank").collect():
        got.setdefault(r.cust_id, []).append(r.product)
        assert r.rank == len(got[r.cust_id])
    owned = {c: {r[3] for r in rows if r[1] == c and r[2] > 0} for c in {r[1] for r in rows}}
    assert all(not owned[c] & set(p) for c, p in got.items()) and got.keys() == owned.keys() - {"all"}
    best_sold = sorted(sold, key=lambda p: (-sold[p], p))
    assert got["most"] == ["a0"] and len(got["refunds"]) == 3 and set(got["refunds"]) <= set(best_sold[:4])
    hits = sum(h in got[c] for c, h in hidden.items())
    popular = sum(h in [p for p in best_sold if p not in owned[c]][:3] for c, h in hidden.items())
    assert hits > 1.2 * popular


def test_only_the_neighbours_of_products_are_broadcast(spark, monkeypatch):
    plans, store = {}, purchases.materialize

    def stored(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(purchases, "materialize", stored)
    rows = [(at(1, 1), str(c), 1.0, f"p{(c * i) % 7}") for c in range(20) for i in range(4)]
    assert product_recommendations(table(spark, rows)).count() > 0
    assert plans["products-recommended"].count("BroadcastHashJoin") == 1


def test_purchase_chances_leave_out_the_month_they_predict(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(at(m, 3), f"{c}", -1.0 if c % 7 == 0 else 2.0, "x") for c in range(200) for m in range(1, 9) if rng.random() < (0.9 if c % 2 else 0.15)]
    rows += [(at(8, 5), "new", 1.0, "x")]
    result = predict_purchases(table(spark, rows))
    found = {r.cust_id: r for r in result.chances.collect()}
    active = {r[1] for r in rows if r[0].month == 8}
    assert result.month == "2011-08" and result.n_tested == len(found) - sum(r.chance_last is None for r in found.values())
    assert all(r.active_last == (c in active) and 0 <= r.chance_next <= 1 for c, r in found.items())
    assert found["new"].chance_last is None and result.error < 0.75 * result.error_of_share
    # Other buyers in the last month change what is said of the next one only.
    changed = predict_purchases(table(spark, [r for r in rows if r[0].month < 8] + [(at(8, 1), "0", 1.0, "x")]))
    other = {r.cust_id: r for r in changed.chances.collect()}
    assert all(found[c].chance_last == r.chance_last for c, r in other.items())
    assert any(found[c].chance_next != r.chance_next for c, r in other.items())
    table(spark, rows).write.parquet(str(tmp_path / "txns"))
    write_purchase_predictions(spark, str(tmp_path / "txns"), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/report")).first().error == pytest.approx(result.error)


def test_purchase_chances_on_the_sample_table(spark, sf001):
    result = predict_purchases(spark.read.parquet(f"{sf001}/txns.parquet"))
    assert result.n_tested > 1000 and result.error < 0.6 * result.error_of_share


def test_alerts_name_the_last_transaction_in_another_state(spark):
    rows = [(at(1, 1, 23, 30), "a", 1.0, "x", "PA"), (at(1, 1, 23, 40), "a", 1.0, "x", "NY"), (at(1, 1, 23, 50), "a", 1.0, "x", "NY"), (at(1, 2, 0, 40), "a", 1.0, "x", "NY"),
            (at(1, 2, 0, 50), "a", 1.0, "x", "PA"), (at(1, 2, 0, 50), "a", None, "x", "NY"), (at(1, 2, 0, 45), "0a", 1.0, "x", "TX"), (at(1, 2, 3), "a", 1.0, "x", "TX"), (at(1, 2, 4), "a", 1.0, "x", "WA")]
    txns = table(spark, rows)
    got = {r.txn_id: (r.other_txn_id, r.other_state) for r in two_state_alerts(txns.unionByName(txns)).collect()}
    # 3 is over an hour after 0; 8 exactly an hour after 7.
    assert got == {1: (0, "PA"), 2: (0, "PA"), 4: (3, "NY"), 5: (4, "PA"), 8: (7, "TX")}


def test_alerts_across_the_edges_of_spans_and_nulls(spark):
    rows = [(at(1, 1, 5), "a", 1.0, "x", "PA"), (at(1, 1, 6), "a", 1.0, "x", "NY"), (at(1, 1, 11, 59), "a", 1.0, "x", None), (at(1, 1, 12), "a", 1.0, "x", "PA"),
            (at(1, 1, 12, 30), "a", 1.0, "x", "TX"), (at(1, 1, 12, 59), "a", 1.0, "x", "TX"), (at(1, 1, 13), "a", 1.0, "x", "TX"), (at(1, 1, 13, 1), "a", 1.0, "x", "TX"),
            (None, "a", 1.0, "x", "PA"), (None, "a", 1.0, "x", "TX"), (at(1, 1, 17, 50), None, 1.0, "x", "PA"), (at(1, 1, 18, 10), None, 1.0, "x", "TX")]
    txns = table(spark, rows)
    got = sorted((r.txn_id, r.other_txn_id) for r in two_state_alerts(txns.unionByName(txns)).collect())
    # A null state is no other state; transactions without an id are looked at together.
    assert got == [(1, 0), (4, 3), (5, 3), (6, 3), (11, 10)]


def test_alerts_send_transactions_once(spark):
    plan = two_state_alerts(table(spark, [(at(1, 1), "a", 1.0, "x", "PA")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1


def test_spend_grows_as_late_transactions_arrive(spark):
    rows = [(at(1, 5), "a", 10.0, "x", "PA", at(1, 5)), (at(1, 6), "a", -4.0, "x", "PA", at(3, 1)), (at(1, 7), "a", 1.0, "x", "PA", at(3, 2)), (at(1, 7), "a", float("nan"), "x", "PA", at(4, 2)), (at(3, 1), "a", 2.0, "x", "PA", at(3, 1))]
    txns = table(spark, rows)
    got = sorted(tuple(r)[1:] for r in spend_revisions(txns.unionByName(txns)).collect())
    assert got == [("2011-01", "2011-01", 1, 10.0, 1, 10.0, pytest.approx(1 / 3)), ("2011-01", "2011-03", 2, -3.0, 3, 7.0, 1.0), ("2011-03", "2011-03", 1, 2.0, 1, 2.0, 1.0)]
