"""Raw daily quote files: parse and validate CSV lines, quarantine bad lines,
and merge valid rows into the daily quote table by (exchange, symbol, day).

A line loses a trailing CR, is split on every comma (quotes are ordinary
characters), and loses trailing empty fields. Lines whose second field is
'stock_symbol' are headers and are skipped. A line is valid when it has at
least 8 fields, field 3 is a real YYYY-MM-DD date, the prices (fields 4-7, and
9 when present) are plain decimals and the volume (field 8) is ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import greatest_row_per_key
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.series import BAR_KEY, quotes_without_headers
from tallyframe.sources.fs import exists, list_dirs
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import numbered_lines

# A plain decimal: optional sign, digits, optional fraction; nothing else.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_FIELDS = {3: "open", 4: "high", 5: "low", 6: "close"}
VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
QUOTE_COLUMNS = ["exchange", "stock_symbol", "trade_date", *VALUE_COLUMNS]
# Reject reasons, in the order they are tested.
REASONS = ("blank", "short", "bad_date", "bad_number")


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def cut_lines(drops: DataFrame) -> DataFrame:
    """Adds ``_f`` (the fields of each line) and ``_n`` (their number)."""
    body = F.regexp_replace("line", "\r\\z", "")
    body = F.regexp_replace(body, ",+\\z", "")
    fields = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))
    return drops.withColumn("_f", fields).withColumn("_n", F.size("_f"))


def _checked(drops: DataFrame) -> DataFrame:
    d = cut_lines(drops)
    is_header = F.coalesce(_field(1) == "stock_symbol", F.lit(False))
    date_text = _field(2)
    parsed_date = F.try_to_date(date_text, "yyyy-MM-dd")
    date_ok = (
        F.coalesce(date_text.rlike(DATE_PATTERN), F.lit(False))
        & parsed_date.isNotNull()
        & (F.date_format(parsed_date, "yyyy-MM-dd") == date_text)
    )
    prices_ok = F.lit(True)
    for i in PRICE_FIELDS:
        prices_ok = prices_ok & _is_decimal(_field(i))
    adj_ok = (F.col("_n") < 9) | _is_decimal(_field(8))
    volume_ok = F.coalesce(_field(7).rlike(DIGITS_PATTERN), F.lit(False)) & _field(7).try_cast("bigint").isNotNull()
    reason = (
        F.when(F.col("_n") == 0, "blank")
        .when(F.col("_n") < 8, "short")
        .when(~date_ok, "bad_date")
        .when(~(prices_ok & adj_ok & volume_ok), "bad_number")
    )
    return d.where(~is_header).withColumn("reason", reason).withColumn("_date", parsed_date)


def quote_drop_ingest(drops: DataFrame) -> DataFrame:
    """Typed quote rows of the valid lines, keyed by (file_name, line_no)."""
    ok = _checked(drops).where(F.col("reason").isNull())
    return ok.select(
        "file_name", "line_no",
        _field(0).alias("exchange"), _field(1).alias("stock_symbol"), F.col("_date").alias("trade_date"),
        *[_field(i).cast("double").alias(name) for i, name in PRICE_FIELDS.items()],
        _field(7).cast("bigint").alias("volume"),
        _field(8).cast("double").alias("adj_close"),
    )


def quote_drop_rejects(drops: DataFrame) -> DataFrame:
    """Invalid lines, as stored, with the first reason that applies."""
    return _checked(drops).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def _table_rows(quotes: DataFrame) -> DataFrame:
    q = quotes_without_headers(quotes).where(F.col("trade_date").isNotNull())
    return q.select(
        *QUOTE_COLUMNS, F.lit("table").alias("source"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
    )


def _drop_rows(drops: DataFrame) -> DataFrame:
    rows = quote_drop_ingest(drops).withColumn("trade_date", F.date_format("trade_date", "yyyy-MM-dd"))
    return rows.select(*QUOTE_COLUMNS, F.lit("drop").alias("source"), "file_name", "line_no")


# A drop line beats a table row; among drop lines the greatest (file_name,
# line_no) wins; among table rows the greatest values win.
MERGE_ORDER = ["_prio", "file_name", "line_no", "close", "volume", "high", "open", "low", "adj_close"]


def merge_quotes(current: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """Merge rows (with source, file_name, line_no) into a table of the same
    shape: one row per key, chosen by :data:`MERGE_ORDER`. Merging the same
    rows again changes nothing, and the result does not depend on the order
    in which batches of drop lines are merged."""
    both = current.unionByName(drop_rows).withColumn("_prio", (F.col("source") == "drop").cast("int"))
    return greatest_row_per_key(both, BAR_KEY, MERGE_ORDER).drop("_prio")


def quote_upsert(quotes: DataFrame, drops: DataFrame) -> DataFrame:
    """The daily quote table after merging all valid drop lines."""
    merged = merge_quotes(_table_rows(quotes), _drop_rows(drops))
    return merged.select(*QUOTE_COLUMNS, "source")


def quote_drop_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_drop_ingest(read_table(spark, root, "quote_drops"))


def quote_drop_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_drop_rejects(read_table(spark, root, "quote_drops"))


def quote_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    return quote_upsert(read_table(spark, root, "quotes"), read_table(spark, root, "quote_drops"))


# ---------------------------------------------------------------- jobs


def read_raw_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the raw files under
    ``path``, with exact 1-based positions (files are read in parallel splits)."""
    return numbered_lines(spark, path)


def ingest_quote_files(spark: SparkSession, drops: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append valid rows of files not yet ingested to a quote table
    partitioned by month, and their rejected lines to a quarantine table.

    The quarantine is written first, replacing each file's own partition, so
    a rerun after a stop rewrites it without duplicates; the quote table append
    is the commit point that marks a file as ingested. A file with no valid
    line leaves no mark, so later runs check it again and rewrite the same
    quarantine partition.
    """
    new = drops
    if exists(spark, table_path):
        done, _ = broadcast_if_small(spark.read.parquet(table_path).select("file_name").distinct())
        new = drops.join(done, "file_name", "left_anti")
    rejects = quote_drop_rejects(new)
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name").parquet(quarantine_path))
    rows = quote_drop_ingest(new).withColumn("year_month", F.date_format("trade_date", "yyyy-MM"))
    rows.write.mode("append").partitionBy("year_month").parquet(table_path)


# The merged quote table lives under ``<root>/data``, partitioned by month; each
# merge is logged under ``<root>/_merges/pending/merge=N`` (pointing at its
# staged rows) and marked complete under ``<root>/_merges/done/merge=N``.
MERGED_SCHEMA = (
    "exchange string, stock_symbol string, open double, high double, low double, close double, "
    "volume bigint, adj_close double, source string, file_name string, line_no int, trade_date string, "
    "year_month string"
)


MERGED_COLUMNS = [c.split()[0] for c in MERGED_SCHEMA.split(", ")]


def _data(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def _log(root: str, state: str) -> str:
    return f"{root.rstrip('/')}/_merges/{state}"


def _merge_numbers(spark: SparkSession, root: str, state: str) -> set[int]:
    return {int(name.split("=", 1)[1]) for name in list_dirs(spark, _log(root, state)) if name.startswith("merge=")
            and exists(spark, f"{_log(root, state)}/{name}/_SUCCESS")}


def read_merged_quotes(spark: SparkSession, table_root: str, with_lineage: bool = False) -> DataFrame:
    """The merged quote table (one row per exchange, symbol and day)."""
    df = spark.read.schema(MERGED_SCHEMA).parquet(_data(table_root))
    cols = [*QUOTE_COLUMNS, "source"] + (["file_name", "line_no"] if with_lineage else [])
    return df.select(*cols)


def _apply(spark: SparkSession, table_root: str, staged: str, full: bool) -> None:
    rows = spark.read.schema(MERGED_SCHEMA).parquet(staged)
    # A month of any size is written by as many tasks as it needs.
    writer = rows.hint("rebalance", "year_month").write.mode("overwrite").partitionBy("year_month")
    if not full:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(_data(table_root))


def _finish_pending(spark: SparkSession, table_root: str) -> None:
    """Redo the month overwrites of merges logged as pending but not done."""
    done = _merge_numbers(spark, table_root, "done")
    for n in sorted(_merge_numbers(spark, table_root, "pending") - done):
        entry = spark.read.parquet(f"{_log(table_root, 'pending')}/merge={n}").first()
        _apply(spark, table_root, f"{_log(table_root, 'staged')}/merge={n}", entry["full"])
        spark.createDataFrame([(n,)], "merge int").write.mode("overwrite").parquet(f"{_log(table_root, 'done')}/merge={n}")


def stage_merge(spark: SparkSession, base_quotes: DataFrame, drops: DataFrame, table_root: str) -> int:
    """Compute a merge and log it as pending, without touching the table.

    Only the months present in the drop lines are read (the table is
    partitioned by month); the first merge builds the table from
    ``base_quotes``. The merged months are staged beside the table, where
    any later session finds them. Returns the merge number.
    """
    logged = _merge_numbers(spark, table_root, "pending")
    n = max(logged) + 1 if logged else 0
    drop_rows = _drop_rows(drops)
    full = not exists(spark, f"{_data(table_root)}/_SUCCESS")
    if full:
        merged = merge_quotes(_table_rows(base_quotes), drop_rows)
    else:
        # Months are bounded by the calendar, so the broadcast list is small;
        # it prunes the table's partitions at run time.
        months = drop_rows.select(F.substring("trade_date", 1, 7).alias("year_month")).distinct()
        current = spark.read.schema(MERGED_SCHEMA).parquet(_data(table_root)).join(F.broadcast(months), "year_month", "left_semi")
        merged = merge_quotes(current.select(*drop_rows.columns), drop_rows)
    merged = merged.withColumn("year_month", F.substring("trade_date", 1, 7))
    merged.select(*MERGED_COLUMNS).write.mode("overwrite").parquet(f"{_log(table_root, 'staged')}/merge={n}")
    entry = spark.createDataFrame([(full,)], "full boolean")
    entry.write.mode("overwrite").parquet(f"{_log(table_root, 'pending')}/merge={n}")
    return n


def upsert_quote_table(spark: SparkSession, base_quotes: DataFrame, drops: DataFrame, table_root: str) -> int:
    """Merge valid drop lines into the quote table kept under ``table_root``,
    replacing rows by (exchange, stock_symbol, trade_date).

    A merge is staged and logged before the table is touched, then only its
    months are overwritten; a merge stopped at any point is completed by the
    next call, without duplicate keys, and merging the same lines again
    changes nothing. Returns the merge number.
    """
    _finish_pending(spark, table_root)
    n = stage_merge(spark, base_quotes, drops, table_root)
    _finish_pending(spark, table_root)
    return n
