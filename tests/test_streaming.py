"""Streaming jobs fed file by file, stopped and restarted on the same
checkpoint, must end with exactly the batch result: no row lost or counted twice."""

import datetime as dt
import os

import pytest

from tallyframe.plans import customers, stocks, text
from tallyframe.streaming import jobs
from tallyframe.streaming.keyed_table import read_current

from .compare import assert_same_rows

T0 = dt.datetime(2011, 3, 1, 9, 0, 0)


def _txn_rows():
    # Made-up transactions: replays of one id, a null amount, a hot customer,
    # and rows loaded days after they happened.
    rows = []
    for i in range(60):
        ts = T0 + dt.timedelta(hours=i * 5)
        loaded = ts + (dt.timedelta(days=3) if i % 11 == 0 else dt.timedelta(hours=1))
        cust = "4000000" if i % 3 == 0 else f"{100 + i % 7}"
        amount = None if i == 17 else float(i % 13) - 2.5
        rows.append((i, ts, cust, amount, f"cat{i % 4}", "p", f"city{i % 2}", "ST" if i % 2 else "XY", "cash", loaded))
    rows.append(rows[5])
    rows.append(rows[40])
    return sorted(rows, key=lambda r: r[-1])


TXN_SCHEMA = ("txn_id bigint, txn_ts timestamp_ntz, cust_id string, amount float, category string, product string, "
              "city string, state string, spend_by string, loaded_at timestamp_ntz")


def _land(spark, rows, schema, folder, start, stop):
    spark.createDataFrame(rows[start:stop], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def txn_stream(spark, tmp_path):
    rows = _txn_rows()
    folder = str(tmp_path / "txns")
    return spark, rows, folder


def _run_in_two_parts(spark, rows, schema, folder, start_fn, tmp_path, **kw):
    ckpt, result = str(tmp_path / "ckpt"), str(tmp_path / "result")
    cut = len(rows) // 2
    _land(spark, rows, schema, folder, 0, cut // 2)
    _land(spark, rows, schema, folder, cut // 2, cut)
    jobs._await(start_fn(spark, folder, result, ckpt, max_files_per_trigger=1, **kw))
    _land(spark, rows, schema, folder, cut, len(rows))
    jobs._await(start_fn(spark, folder, result, ckpt, max_files_per_trigger=1, **kw))
    return result


def test_customer_spend_restart(txn_stream, tmp_path):
    spark, rows, folder = txn_stream
    result = _run_in_two_parts(spark, rows, TXN_SCHEMA, folder, jobs.start_customer_spend, tmp_path)
    got = read_current(spark, result, ["cust_id"]).select("cust_id", "n", "total", "last_loaded_at")
    t = customers.transactions(spark.read.parquet(folder))
    from pyspark.sql import functions as F

    expected = t.groupBy("cust_id").agg(F.count(F.lit(1)), F.sum(F.col("amount").cast("double")), F.max("loaded_at"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_daily_category_spend_restart(txn_stream, tmp_path):
    spark, rows, folder = txn_stream
    result = _run_in_two_parts(spark, rows, TXN_SCHEMA, folder, jobs.start_daily_category_spend, tmp_path)
    got = read_current(spark, result, ["day", "category"])
    from pyspark.sql import functions as F

    t = customers.transactions(spark.read.parquet(folder))
    expected = t.groupBy(F.to_date("txn_ts").alias("day"), "category").agg(
        F.count(F.lit(1)), F.sum(F.col("amount").cast("double")))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_txn_dedup_restart(txn_stream, tmp_path):
    spark, rows, folder = txn_stream
    out = str(tmp_path / "out")

    def start(spark, src, result, ckpt, **kw):
        return jobs.start_txn_dedup(spark, src, out, ckpt, **kw)

    _run_in_two_parts(spark, rows, TXN_SCHEMA, folder, start, tmp_path)
    got = spark.read.parquet(out)
    assert got.count() == 60
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in spark.read.parquet(folder).distinct().collect()])


def test_hourly_state_spend_sets_late_rows_aside(txn_stream, tmp_path):
    spark, rows, folder = txn_stream
    late, ckpt, result = str(tmp_path / "late"), str(tmp_path / "ckpt"), str(tmp_path / "result")
    _land(spark, rows, TXN_SCHEMA, folder, 0, 30)
    _land(spark, rows, TXN_SCHEMA, folder, 30, len(rows))
    jobs._await(jobs.start_hourly_state_spend(spark, folder, result, late, ckpt, max_files_per_trigger=1,
                                              closed_windows_only=False))
    from pyspark.sql import functions as F

    src = spark.read.parquet(folder)
    on_time = customers.transactions(src.where(~jobs.is_late()))
    expected = on_time.groupBy("state", F.date_trunc("hour", "txn_ts").alias("w")).agg(
        F.count(F.lit(1)), F.sum(F.col("amount").cast("double")))
    got = read_current(spark, result, ["state", "window_start"])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert spark.read.parquet(late).count() == src.where(jobs.is_late()).count() > 0


def test_volume_by_symbol_stream_equals_batch(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    quotes = spark.read.parquet(f"{root}/quotes.parquet")
    rows = [tuple(r) for r in quotes.collect()]
    folder = str(tmp_path / "quotes")
    result = _run_in_two_parts(spark, rows, quotes.schema, folder, jobs.start_volume_by_symbol, tmp_path)
    got = read_current(spark, result, ["symbol"])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in stocks.volume_by_symbol(quotes).collect()])


def test_word_counts_stream_equals_batch(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    rows = [tuple(r) for r in lines.collect()]
    folder = str(tmp_path / "lines")
    result = _run_in_two_parts(spark, rows, lines.schema, folder, jobs.start_word_counts, tmp_path)
    got = read_current(spark, result, ["word"])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in text.word_counts(lines).collect()])


def test_hourly_windows_do_not_depend_on_session_time_zone(txn_stream, tmp_path):
    spark, rows, folder = txn_stream
    _land(spark, rows, TXN_SCHEMA, folder, 0, len(rows))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        result = str(tmp_path / "result")
        jobs._await(jobs.start_hourly_state_spend(spark, folder, result, str(tmp_path / "late"), str(tmp_path / "ckpt"),
                                                  closed_windows_only=False))
        got = {r.window_start.minute for r in read_current(spark, result, ["state", "window_start"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {0}


def test_hours_skipped_by_daylight_saving_stay_apart(spark, tmp_path):
    # made-up purchases at 02:30 and 03:30 of a night on which New York has no 02:30
    rows = [(i, dt.datetime(2011, 3, 13, 2 + i, 30), "NY", 1.0, dt.datetime(2011, 3, 13, 5)) for i in range(2)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "txn_id long, txn_ts timestamp_ntz, state string, amount float, loaded_at timestamp_ntz")
        df.write.parquet(str(tmp_path / "txns"))
        jobs._await(jobs.start_hourly_state_spend(spark, str(tmp_path / "txns"), str(tmp_path / "result"), str(tmp_path / "late"),
                                                  str(tmp_path / "ckpt"), closed_windows_only=False))
        got = read_current(spark, str(tmp_path / "result"), ["state", "window_start"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r.window_start.hour, r.n) for r in got) == [(2, 1), (3, 1)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_registered_streaming_queries_equal_batch(spark, dataset):
    from pyspark.sql import functions as F

    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    txns = spark.read.parquet(f"{root}/txns.parquet")
    t = customers.transactions(txns)
    pairs = [
        (jobs.streaming_volume_by_symbol_query(spark, root), stocks.volume_by_symbol_query(spark, root)),
        (jobs.streaming_word_counts_query(spark, root), text.word_counts_query(spark, root)),
        (jobs.streaming_customer_spend_query(spark, root),
         t.groupBy("cust_id").agg(F.count(F.lit(1)), F.sum(F.col("amount").cast("double")), F.max("loaded_at"))),
        (jobs.streaming_daily_category_spend_query(spark, root),
         t.groupBy(F.to_date("txn_ts"), "category").agg(F.count(F.lit(1)), F.sum(F.col("amount").cast("double")))),
        (jobs.streaming_txn_dedup_query(spark, root), txns.distinct()),
        (jobs.streaming_hourly_state_spend_query(spark, root),
         customers.transactions(txns.where(~jobs.is_late())).groupBy(
             "state", F.to_timestamp_ntz(F.date_format("txn_ts", "yyyy-MM-dd HH:00:00"))).agg(
             F.count(F.lit(1)), F.sum(F.col("amount").cast("double")))),
    ]
    for got, expected in pairs:
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_change_table_keeps_newest_row_per_key(spark, tmp_path):
    from tallyframe.streaming.keyed_table import compact, write_changes

    path = str(tmp_path / "changes")
    write_changes(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), path, 0)
    write_changes(spark.createDataFrame([("a", 5)], "k string, n long"), path, 1)
    # a replayed batch replaces its own partition
    write_changes(spark.createDataFrame([("a", 7)], "k string, n long"), path, 1)
    assert sorted(map(tuple, read_current(spark, path, ["k"]).collect())) == [("a", 7), ("b", 2)]
    compact(spark, path, ["k"], str(tmp_path / "plain"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "plain")).collect())) == [("a", 7), ("b", 2)]


def test_closed_windows_are_written_once_with_final_values(txn_stream, tmp_path):
    from pyspark.sql import functions as F

    spark, rows, folder = txn_stream
    for start in range(0, len(rows), 10):
        _land(spark, rows, TXN_SCHEMA, folder, start, start + 10)
    result = str(tmp_path / "result")
    jobs._await(jobs.start_hourly_state_spend(spark, folder, result, str(tmp_path / "late"), str(tmp_path / "ckpt"),
                                              max_files_per_trigger=1, closed_windows_only=True))
    changes = spark.read.parquet(result)
    assert changes.count() > 0
    assert changes.groupBy("state", "window_start").count().where("count > 1").count() == 0
    src = spark.read.parquet(folder)
    final = customers.transactions(src.where(~jobs.is_late())).groupBy(
        "state", F.to_timestamp_ntz(F.date_format("txn_ts", "yyyy-MM-dd HH:00:00")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total"))
    written = changes.select("state", "window_start", "n", "total")
    assert written.exceptAll(final).count() == 0


def test_run_session_leaves_the_callers_settings_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    child = jobs.run_session(spark)
    assert child.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    assert child.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
