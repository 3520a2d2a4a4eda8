"""Raw text inputs: plain lines, and delimited records read by field position.

Delimited records are split on every separator with no quoting or trimming
(``5,"ACME, INC."`` has company ``"ACME``), trailing empty fields removed, and
every field kept as text; queries cast what they need after dropping headers.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.keys import integer_key as parse_key
from tallyframe.operators.filters import assert_rows, require_fields

# Field positions (zero-based) of each raw delimited input, with its separator.
LAYOUTS: dict[str, tuple[str, dict[int, str]]] = {
    "quotes": (",", {0: "exchange", 1: "stock_symbol", 2: "trade_date", 3: "open", 4: "high",
                     5: "low", 6: "close", 7: "volume", 8: "adj_close"}),
    "patents": (",", {0: "patent", 1: "grant_year", 6: "assignee", 9: "nclass"}),
    "patent_classes": ("\t", {0: "nclass", 1: "title"}),
    "assignees": (",", {0: "assignee", 1: "company"}),
    "employees": (",", {0: "employee", 1: "dept_id"}),
    "departments": (",", {0: "dept_id", 1: "dept_name"}),
    "custs": (",", {0: "cust_id", 1: "first_name"}),
    "txns": (",", {2: "cust_id", 3: "amount"}),
}


def scan_lines(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Lines of a file or folder (LF, CR or CRLF line ends; blank lines kept).

    With ``with_position``, adds ``file_name`` and ``line_no``: a number that
    increases with the line's position in its file (for last-line-wins lookups).
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_position:
        df = df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("line_no"),
            "line",
        )
    return df


def raw_text(reader, path: str) -> DataFrame:
    """Text read by a batch or stream reader, split at LF only. Names of
    ``file_name=`` folders stay text, so 007 doesn't become the number 7."""
    reader = reader.format("text").option("lineSep", "\n")
    raw = reader.load(path)
    return reader.schema("value string, file_name string").load(path) if "file_name" in raw.columns else raw


def _file_name(raw: DataFrame):
    """A file's name: its ``file_name=`` folder when laid out that way, else the file's own name."""
    if "file_name" in raw.columns:
        return F.col("file_name")
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)


def split_lines(raw: DataFrame) -> DataFrame:
    """(file_name, _block, line) of a text read (batch or stream): the file's
    name and the start of the split each line was read from."""
    return raw.select(_file_name(raw).alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                      F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from :func:`split_lines` rows of a static
    read: lines are counted per split, the counts become per-file offsets, and
    each line is numbered on from its split's first, so no line is shuffled."""
    from tallyframe.operators.joins import broadcast_if_small

    lines = lines.withColumn("_seq", F.monotonically_increasing_id())
    per_block = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets, _ = broadcast_if_small(offsets)
    within = F.col("_seq") - F.col("_first") + 1
    return lines.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_off") + within).cast("int").alias("line_no"), "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under
    ``path``: lines end at LF (a CR before it stays in the line), positions are
    1-based within each file, and files are read in parallel splits."""
    return number_lines(split_lines(raw_text(spark.read, path)))


def split_fields(line: str, sep: str):
    """Fields of a line, split on every ``sep``, trailing empty fields removed."""
    stripped = F.regexp_replace(F.col(line), "(" + re.escape(sep) + ")+\\z", "")
    return F.split(stripped, re.escape(sep), -1)


def scan_delimited(
    spark: SparkSession,
    path: str,
    dataset: str,
    min_fields: int | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Read raw delimited text into the named fields of ``dataset``'s layout.

    Fails on a line with fewer than ``min_fields`` fields (default: enough for
    every named field); pass a smaller number when a query reads fewer fields.
    Fields a short row lacks are null.
    """
    sep, fields = LAYOUTS[dataset]
    need = min_fields if min_fields is not None else max(fields) + 1
    lines = scan_lines(spark, path, with_position)
    parsed = lines.withColumn("_f", split_fields("line", sep))
    parsed = require_fields(parsed, "_f", need)
    extra = ["file_name", "line_no"] if with_position else []
    return parsed.select(*extra, *[F.get(F.col("_f"), p).alias(n) for p, n in sorted(fields.items())])


def scan_lookup(spark: SparkSession, path: str, dataset: str, integer_key: bool = False) -> DataFrame:
    """A two-column side file whose line order matters (a later line wins).

    Adds ``line_no`` ordering the lines. With ``integer_key``, a line whose key
    is not a strict integer is skipped before its width is checked.
    """
    sep, fields = LAYOUTS[dataset]
    key, value = (fields[0], fields[1])
    raw = scan_delimited(spark, path, dataset, min_fields=0 if integer_key else 2, with_position=True)
    if not integer_key:
        return raw
    keyed = raw.where(parse_key(key).isNotNull())
    return assert_rows(keyed, F.col(value).isNotNull(), f"{dataset} line has no {value}")

