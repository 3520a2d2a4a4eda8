"""Raw quote lines: Spark parsing against a plain-Python parser, the
ingest/reject/header law, and idempotent file ingest and merges."""

import datetime
import os
import re

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import quote_ingest as qi


def python_check(line: str):
    """Reference parser: returns ('header'|reason|None, fields)."""
    body = line[:-1] if line.endswith("\r") else line
    body = re.sub(",+\\Z", "", body)
    f = [] if body == "" else body.split(",")
    if len(f) >= 2 and f[1] == "stock_symbol":
        return "header", f
    if not f:
        return "blank", f
    if len(f) < 8:
        return "short", f
    try:
        ok = re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", f[2]) is not None
        ok = ok and datetime.date.fromisoformat(f[2]) is not None
    except ValueError:
        ok = False
    if not ok:
        return "bad_date", f
    dec = re.compile("[+-]?[0-9]+(\\.[0-9]+)?")
    nums = f[3:7] + (f[8:9] if len(f) >= 9 else [])
    if not all(dec.fullmatch(x) for x in nums) or not re.fullmatch("[0-9]+", f[7]):
        return "bad_number", f
    return None, f


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_parsing_matches_python(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    rows = pq.read_table(f"{root}/quote_drops.parquet").to_pylist()
    expected_rejects, expected_rows, headers = {}, {}, 0
    for r in rows:
        reason, f = python_check(r["line"])
        key = (r["file_name"], r["line_no"])
        if reason == "header":
            headers += 1
        elif reason:
            expected_rejects[key] = reason
        else:
            expected_rows[key] = (f[0], f[1], datetime.date.fromisoformat(f[2]), float(f[3]), float(f[7 - 1]), int(f[7]),
                                  float(f[8]) if len(f) >= 9 else None)
    drops = spark.read.parquet(f"{root}/quote_drops.parquet")
    rejects = {(r.file_name, r.line_no): r.reason for r in qi.quote_drop_rejects(drops).collect()}
    got = {(r.file_name, r.line_no): (r.exchange, r.stock_symbol, r.trade_date, r.open, r.close, r.volume, r.adj_close)
           for r in qi.quote_drop_ingest(drops).collect()}
    assert rejects == expected_rejects
    assert got == expected_rows
    assert len(got) + len(rejects) + headers == len(rows)


LINES = [  # made-up raw quote file lines for the test
    ("a.csv", 1, "exchange,stock_symbol,date,open,high,low,close,volume,adj_close"),
    ("a.csv", 2, "X,AAA,2011-01-03,1.0,2.0,0.5,1.5,100,1.4\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "X,AAA,2011-02-30,1,2,0.5,1.5,100"),
    ("a.csv", 5, "X,BBB,2011-01-03,N/A,2,1,1,5"),
    ("a.csv", 6, "X,BBB,2011-01-03,1,2,1,1, 5"),
    ("a.csv", 7, "X,CCC,2011-01-03,1,2"),
    ("a.csv", 8, "X,CCC,2011-01-03,1,2,1,1.25,7,,"),
    ("b.csv", 1, "X,AAA,2011-01-03,1.0,2.0,0.5,9.5,100"),
    ("b.csv", 2, "X,AAA,01/04/2011,1,2,1,1,1"),
]


@pytest.fixture
def drops(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_reasons(drops):
    got = {(r.file_name, r.line_no): r.reason for r in qi.quote_drop_rejects(drops).collect()}
    assert got == {("a.csv", 3): "blank", ("a.csv", 4): "bad_date", ("a.csv", 5): "bad_number",
                   ("a.csv", 6): "bad_number", ("a.csv", 7): "short", ("b.csv", 2): "bad_date"}


def test_upsert_prefers_latest_drop_line(spark, drops):
    quotes = spark.createDataFrame(
        [("X", "AAA", "2011-01-03", 1.0, 2.0, 0.5, 1.0, 10, 1.0), ("X", "ZZZ", "2011-01-03", 1.0, 2.0, 0.5, 1.0, 10, 1.0),
         ("X", "ZZZ", "2011-01-03", 1.0, 2.0, 0.5, 3.0, 10, 1.0)],
        "exchange string, stock_symbol string, trade_date string, open double, high double, low double, close double, volume bigint, adj_close double",
    )
    got = {(r.stock_symbol, r.trade_date): (r.close, r.source) for r in qi.quote_upsert(quotes, drops).collect()}
    assert got == {("AAA", "2011-01-03"): (9.5, "drop"), ("ZZZ", "2011-01-03"): (3.0, "table"),
                   ("CCC", "2011-01-03"): (1.25, "drop")}


def test_ingest_twice_adds_nothing(spark, drops, tmp_path):
    table, quarantine = str(tmp_path / "quotes"), str(tmp_path / "quarantine")
    qi.ingest_quote_files(spark, drops, table, quarantine)
    qi.ingest_quote_files(spark, drops, table, quarantine)
    assert spark.read.parquet(table).count() == 3
    assert spark.read.parquet(quarantine).count() == 6
    assert any(name.startswith("year_month=") for name in os.listdir(table))


def test_merge_is_idempotent(spark, drops, tmp_path):
    quotes = spark.createDataFrame(
        [("X", "AAA", "2011-01-03", 1.0, 2.0, 0.5, 1.0, 10, 1.0)],
        "exchange string, stock_symbol string, trade_date string, open double, high double, low double, close double, volume bigint, adj_close double",
    )
    root = str(tmp_path / "merged")
    assert qi.upsert_quote_table(spark, quotes, drops, root) == 0
    first = sorted(map(tuple, qi.read_merged_quotes(spark, root).collect()))
    assert qi.upsert_quote_table(spark, quotes, drops, root) == 1
    assert sorted(map(tuple, qi.read_merged_quotes(spark, root).collect())) == first


def test_raw_files_read_with_positions(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    # made-up raw quote file with a CR line end, a blank line and no final line break
    (folder / "q1.csv").write_bytes(b"exchange,stock_symbol,date,open,high,low,close,volume\r\nX,AAA,2011-01-03,1,2,1,1,5\n\nX,BBB,2011-01-03,1,2,1,1,6")
    got = sorted(tuple(r) for r in qi.read_raw_quote_files(spark, str(folder)).collect())
    assert got == [("q1.csv", 1, "exchange,stock_symbol,date,open,high,low,close,volume\r"),
                   ("q1.csv", 2, "X,AAA,2011-01-03,1,2,1,1,5"), ("q1.csv", 3, ""),
                   ("q1.csv", 4, "X,BBB,2011-01-03,1,2,1,1,6")]


def test_stopped_merge_is_completed_by_the_next_call(spark, drops, tmp_path):
    quotes = spark.createDataFrame(
        [("X", "AAA", "2011-01-03", 1.0, 2.0, 0.5, 1.0, 10, 1.0), ("X", "QQQ", "2010-05-03", 1.0, 2.0, 0.5, 7.0, 10, 1.0)],
        "exchange string, stock_symbol string, trade_date string, open double, high double, low double, close double, volume bigint, adj_close double",
    )
    root = str(tmp_path / "merged")
    no_drops = drops.limit(0)
    assert qi.upsert_quote_table(spark, quotes, no_drops, root) == 0
    assert qi.read_merged_quotes(spark, root).count() == 2
    # the merge is staged and logged, then "stopped" before the table is rewritten
    assert qi.stage_merge(spark, quotes, drops, root) == 1
    assert qi.read_merged_quotes(spark, root).where("stock_symbol = 'CCC'").count() == 0
    qi.upsert_quote_table(spark, quotes, no_drops, root)
    got = sorted(map(tuple, qi.read_merged_quotes(spark, root).collect()))
    assert got == sorted(map(tuple, qi.quote_upsert(quotes, drops).collect()))


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # made-up raw lines: numbered text with CR line ends and blank lines in between
    body = "".join(f"X,S{i},2011-01-03,1,2,1,1,{i}\r\n" if i % 7 else "\n" for i in range(1, 3001))
    (folder / "big.csv").write_text(body)
    (folder / "small.csv").write_text("a\n\nb")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 5
        got = qi.read_raw_quote_files(spark, str(folder))
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("big.csv", i): (f"X,S{i},2011-01-03,1,2,1,1,{i}\r" if i % 7 else "") for i in range(1, 3001)}
    expected.update({("small.csv", 1): "a", ("small.csv", 2): "", ("small.csv", 3): "b"})
    assert rows == expected
