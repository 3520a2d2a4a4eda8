"""Relations that must hold between queries, and properties of their plans."""

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import customers, patents, staff, stocks, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_subtotals_add_up_to_symbol_totals(spark, root):
    routed = stocks.volume_subtotals_routed_query(spark, root)
    monthly = routed.where("route = 0").groupBy("symbol").agg(F.sum("total_volume").alias("t"))
    totals = routed.where("route = 1").select("symbol", F.col("total_volume").alias("t"))
    assert _set(monthly) == _set(totals)
    assert _set(totals) == _set(stocks.volume_by_symbol_query(spark, root))
    assert _set(routed.drop("route")) == _set(stocks.volume_subtotals_query(spark, root))


def test_heavy_day_high_never_exceeds_monthly_high(spark, root):
    heavy = stocks.monthly_high_above_volume_query(spark, root).alias("h")
    allm = stocks.monthly_high_query(spark, root).alias("a")
    j = heavy.join(allm, heavy["symbol"].eqNullSafe(allm["symbol"]) & heavy["year_month"].eqNullSafe(allm["year_month"]), "left")
    assert j.where(F.col("a.max_high").isNull() | (F.col("h.max_high") > F.col("a.max_high"))).count() == 0


def test_monthly_report_matches_its_parts(spark, root):
    rep = stocks.symbol_monthly_report_query(spark, root)
    assert _set(rep.select("symbol", "year_month", "max_high")) == _set(stocks.monthly_high_query(spark, root))
    heavy = rep.where(F.col("max_high_heavy").isNotNull()).select("symbol", "year_month", "max_high_heavy")
    assert _set(heavy) == _set(stocks.monthly_high_above_volume_query(spark, root))


def test_rollup_levels_add_up(spark, root):
    r = stocks.volume_rollup_with_total_query(spark, root)
    for lower, upper, keys in ((0, 1, ["symbol", "year"]), (1, 2, ["symbol"]), (2, 3, [])):
        a = r.where(F.col("level") == lower).groupBy(*keys).agg(F.sum("total_volume").alias("t"))
        b = r.where(F.col("level") == upper).select(*keys, F.col("total_volume").alias("t"))
        assert _set(a) == _set(b)


def test_token_counts_agree(spark, root):
    n11 = text.word_counts_query(spark, root).agg(F.sum("n")).first()[0]
    n12 = text.word_counts_by_length_band_query(spark, root).agg(F.sum("n")).first()[0]
    n13 = text.word_length_histogram_query(spark, root).agg(F.sum("n")).first()[0]
    totals = text.text_token_totals_query(spark, root).first()
    assert n11 == n12 == n13 == totals.n_tokens
    assert totals.n_distinct_words == text.word_counts_query(spark, root).count()
    assert totals.n_distinct_upper == text.word_counts_by_length_band_query(spark, root).count()


def test_customer_counts_add_up(spark, root):
    spend = customers.customer_spend_query(spark, root).agg(F.sum("n")).first()[0]
    txns = spark.read.parquet(f"{root}/txns.parquet").where(F.col("amount").isNotNull()).count()
    assert spend == txns


def test_patents_per_year_adds_up(spark, root):
    p = spark.read.parquet(f"{root}/patents.parquet")
    headers = p.where(F.col("grant_year").contains("GYEAR")).count()
    assert patents.patents_per_year_query(spark, root).agg(F.sum("n")).first()[0] == p.count() - headers


def test_ingest_rejects_and_headers_cover_every_line(spark, root):
    from tallyframe.plans import quote_ingest

    drops = spark.read.parquet(f"{root}/quote_drops.parquet")
    ok = quote_ingest.quote_drop_ingest(drops).count()
    bad = quote_ingest.quote_drop_rejects(drops).count()
    headers = quote_ingest.cut_lines(drops).where(F.get(F.col("_f"), 1) == "stock_symbol").count()
    assert ok + bad + headers == drops.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_joins_broadcast(spark, root):
    assert "BroadcastHashJoin" in _plan(patents.patent_class_titles_query(spark, root))
    assert "BroadcastHashJoin" in _plan(staff.employee_departments_query(spark, root))


def test_subtotals_scan_once(spark, root):
    plan = _plan(stocks.volume_subtotals_query(spark, root))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_no_python_in_sql_plans(spark, root):
    from tallyframe.plans.reference_sql import reference_sql_names

    from tallyframe.plans import companies, investing, learning, purchases, quote_ingest

    mods = [stocks, patents, staff, customers, text, quote_ingest, learning, companies, purchases, investing]
    for name in reference_sql_names():
        if name.startswith("streaming_"):
            continue
        fn = next(getattr(m, f"{name}_query") for m in mods if hasattr(m, f"{name}_query"))
        plan = _plan(fn(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan, name


def test_scans_read_only_needed_columns_and_push_filters(spark, root):
    plan = _plan(stocks.volume_by_symbol_query(spark, root))
    assert "ReadSchema: struct<stock_symbol:string,volume:bigint>" in plan
    plan = _plan(stocks.monthly_high_above_volume_query(spark, root))
    assert "GreaterThan(volume,300000)" in plan
    assert "ReadSchema: struct<stock_symbol:string,trade_date:string,high:double,volume:bigint>" in plan


def test_skewed_keys_are_pre_aggregated_before_the_shuffle(spark, root):
    import re

    for df in (customers.customer_spend_query(spark, root), text.word_counts_query(spark, root),
               patents.patents_per_assignee_year_query(spark, root)):
        plan = _plan(df)
        # a shuffle on the grouping key sits directly above a partial aggregate
        assert re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*HashAggregate\([^\n]*partial_", plan), plan


def test_top_k_limits_groups_before_the_shuffle(spark, root):
    plan = _plan(stocks.top_symbols_by_monthly_volume_query(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(text.top_words_query(spark, root))
    assert "TakeOrderedAndProject" in plan
