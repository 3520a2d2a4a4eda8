"""Text rendering of result rows for the tab-separated outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tab_line(*cols: Column | str) -> Column:
    """Fields joined by tabs. Nulls are rendered as empty fields, so columns never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def six_decimals(col: Column | str) -> Column:
    """A number printed with exactly six decimals, e.g. 238.770004."""
    return F.format_string("%.6f", F.col(col) if isinstance(col, str) else col)
