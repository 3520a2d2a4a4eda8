"""Result comparison helpers: multisets of rows with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["quotes", "quote_drops", "patents", "patent_classes", "assignees", "employees",
          "departments", "custs", "txns", "text_lines", "assignee_updates", "regional_quotes"]


# DuckDB result types and the Spark types they correspond to.
DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
                 "DATE": "date", "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>", "BOOLEAN": "boolean"}


def _connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck(root: str, sql: str) -> list[tuple]:
    rel = _connect(root).execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def duck_types(root: str, sql: str) -> list[str]:
    """Spark type names of the SQL's result columns."""
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in _connect(root).sql(sql).types]


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows, digits=9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits=9, label=""):
    a, e = canon(actual, digits), canon(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum((e - a).values())} rows missing, e.g. {missing}; "
                             f"{sum((a - e).values())} unexpected, e.g. {extra}")
