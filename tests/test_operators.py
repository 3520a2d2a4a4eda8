"""The reusable steps on small hand-made tables, odd rows included. All rows,
names and values below are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import floored_max, integer_key, utf16_length
from tallyframe.functions.keys import composite_key, year_month
from tallyframe.functions.text import clean_word, length_band, token_array, word_label
from tallyframe.operators import aggregates as A
from tallyframe.operators import dedup, filters, joins, ranking


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_integer_key(spark):
    vals = ["007", "+7", "-3", " 7", "7 ", "n/a", "", "D07", "2147483648", "7\n", None, "٧"]
    df = spark.createDataFrame([(v,) for v in vals], "c string").select("c", integer_key("c").alias("k"))
    got = {r.c: r.k for r in df.collect()}
    assert got == {"007": 7, "+7": 7, "-3": -3, " 7": None, "7 ": None, "n/a": None, "": None, "D07": None,
                   "2147483648": None, "7\n": None, None: None, "٧": None}


def test_floored_max_ignores_nan_and_null(spark):
    df = spark.createDataFrame([("a", -1.0), ("a", float("nan")), ("b", None), ("c", 2.0), ("c", float("nan"))],
                               "k string, v double")
    got = dict(rows(df.groupBy("k").agg(floored_max("v"))))
    assert got == {"a": 0.0, "b": 0.0, "c": 2.0}
    assert rows(A.floored_max_by(df, ["k"], "v")) == sorted(got.items(), key=repr)


def test_subtotals_mark_levels(spark):
    df = spark.createDataFrame([("s", "2009-01", 1), ("s", None, 2), ("s", "2009-01", 3)], "k string, d string, v long")
    got = rows(A.subtotals(df, ["k"], "d", "v", level_col="level"))
    assert got == sorted([("s", None, 6, 1), ("s", None, 2, 0), ("s", "2009-01", 4, 0)], key=repr)


def test_sum_by_overflow_fails(spark):
    df = spark.createDataFrame([("s", 2**62), ("s", 2**62), ("s", 2**62)], "k string, v long")
    with pytest.raises(Exception):
        A.sum_by(df, ["k"], "v").collect()


def test_count_and_total_rounds_to_float(spark):
    df = spark.createDataFrame([("1", "40.33"), ("1", "198.44"), ("1", None)], "k string, a string")
    r = A.count_and_total_by(df, ["k"], "a").first()
    assert r.n == 2 and f"{r.total:.6f}" == "238.770004"


def test_header_filters(spark):
    df = spark.createDataFrame([("stock_symbol",), ("AAA",), ('"GYEAR"',), (None,)], "c string")
    assert rows(filters.drop_header_equal(df, "c", "stock_symbol")) == rows(df.where("c is null or c <> 'stock_symbol'"))
    assert len(rows(filters.drop_header_containing(df, "c", "GYEAR"))) == 3


def test_require_fields_fails_under_count(spark):
    df = spark.createDataFrame([(["a", "b"],), ([""],)], "f array<string>")
    with pytest.raises(Exception):
        filters.require_fields(df, "f", 2).count()


def test_last_row_per_key_keeps_null_winner(spark):
    df = spark.createDataFrame([("2", "old", 1), ("2", None, 5), ("3", "x", 2)], "k string, v string, line_no int")
    assert rows(joins.last_row_per_key(df, "k", "line_no", ["v"])) == [("2", None, 5), ("3", "x", 2)]


def test_lookup_join_strict_fails_on_miss(spark):
    fact = spark.createDataFrame([("a", "1"), ("b", None)], "e string, d string")
    dim = spark.createDataFrame([("1", "Sales")], "d string, name string")
    with pytest.raises(Exception):
        joins.lookup_join_strict(fact, dim, "d").count()


def test_full_join_summary_defaults(spark):
    dim = spark.createDataFrame([("1", "Kim"), ("2", "Lee")], "id string, name string")
    summ = spark.createDataFrame([("1", 2, 3.0), ("01", 1, 1.0)], "id string, n long, total double")
    got = rows(joins.full_join_summary(dim, summ, "id", {"name": "", "n": 0, "total": 0.0}))
    assert got == sorted([("01", "", 1, 1.0), ("1", "Kim", 2, 3.0), ("2", "Lee", 0, 0.0)], key=repr)


def test_greatest_row_per_key_orders_nan_above_numbers(spark):
    df = spark.createDataFrame([("k", 1.0, 5), ("k", float("nan"), 1), ("k", None, 9), ("j", None, 1)],
                               "k string, close double, volume long")
    got = {r.k: (r.close, r.volume) for r in dedup.greatest_row_per_key(df, ["k"], ["close", "volume"]).collect()}
    assert math.isnan(got["k"][0]) and got["k"][1] == 1 and got["j"] == (None, 1)


def test_exact_dedup_counts_copies(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (1, None), (1, None), (2, 0.0)], "a int, b double")
    got = dedup.exact_dedup_with_copies(df)
    assert sorted(r.copies for r in got.collect()) == [1, 2, 2]


def test_top_k_per_group_ranks_and_ties(spark):
    df = spark.createDataFrame([("m", "b", 5), ("m", "a", 5), ("m", "c", 1), ("n", "z", 1)], "g string, s string, v long")
    got = rows(ranking.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("s")], 2).select("g", "rank", "s"))
    assert got == [("m", 1, "a"), ("m", 2, "b"), ("n", 1, "z")]


def test_word_columns(spark):
    df = spark.createDataFrame([("café a\U0001F600  x--y",)], "line string").select(F.explode(token_array("line")).alias("token"))
    t = df.select("token", utf16_length("token").alias("size"), F.upper(clean_word("token")).alias("word"))
    t = t.withColumn("word_length", utf16_length("word"))
    got = [tuple(r) for r in t.select("token", "size", "word", length_band("word_length"), word_label("word", "word_length")).collect()]
    assert got == [("café", 4, "CAF", 0, "<CAF - 3>"), ("a\U0001F600", 3, "A", 0, "<A - 1>"), ("x--y", 4, "XY", 0, "<XY - 2>")]


def test_length_band_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in range(13)], "word_length int").orderBy("word_length")
    assert [r[0] for r in df.select(length_band("word_length")).collect()] == [0] * 6 + [1] * 2 + [2] * 3 + [3] * 2


def test_year_month_and_keys(spark):
    df = spark.createDataFrame([("AAA", "2009-01-05"), ("BBB", None)], "symbol string, trade_date string")
    df = df.withColumn("year_month", year_month("trade_date")).orderBy("symbol")
    assert [r[0] for r in df.select(composite_key("symbol", "year_month", sep="-")).collect()] == ["AAA-2009-01", "BBB"]
    bad = spark.createDataFrame([("AAA", "2009")], "symbol string, trade_date string")
    with pytest.raises(Exception):
        bad.select(year_month("trade_date")).collect()


def test_utf16_length(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), ("é",)], "t string")
    assert [r.n for r in df.select(utf16_length("t").alias("n")).collect()] == [3, 0, 1]


def test_broadcast_check(spark):
    small = spark.range(10)
    _, hinted = joins.broadcast_if_small(small, max_rows=10)
    _, not_hinted = joins.broadcast_if_small(small, max_rows=9)
    assert hinted and not not_hinted


def test_frequent_items_bounds(spark):
    import random

    from tallyframe.operators.sketches import frequent_items

    rnd = random.Random(5)
    # a skewed stream: one value a third of all rows, then a long tail
    values = ["hot"] * 3000 + [f"w{int(rnd.paretovariate(1.2))}" for _ in range(6000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    got = {r.v: (r.est, r.max_error) for r in frequent_items(df, "v", k=20).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    bound = len(values) / 21
    for v, (est, err) in got.items():
        assert exact[v] <= est <= exact[v] + err and err <= bound
    assert all(v in got for v, c in exact.items() if c > bound)


def test_require_nonempty(spark):
    empty = spark.createDataFrame([], "k string")
    with pytest.raises(ValueError):
        joins.require_nonempty(empty, "lookup")
    with pytest.raises(ValueError):
        joins.broadcast_if_small(empty, required="lookup")
    assert joins.require_nonempty(spark.range(1), "lookup").count() == 1
