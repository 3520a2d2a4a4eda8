"""Key expressions: strict integer codes, year-month prefixes, composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer key is an optional sign followed by ASCII digits and nothing else:
# no spaces, no other digit scripts. ``\z`` (not ``$``) so that a trailing line
# break does not slip through; a plain cast would also trim spaces.
INTEGER_KEY_PATTERN = r"^[+-]?[0-9]+\z"


def integer_key(col: Column | str) -> Column:
    """The 32-bit integer value of a code, or null when it is not a strict
    integer key ('007' and '+7' give 7; ' 7', 'n/a', '' and out-of-range give null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_KEY_PATTERN), c.try_cast("int"))


def year_month(col: Column | str, width: int = 7) -> Column:
    """First ``width`` characters of a date string, unvalidated.

    A non-null value shorter than ``width`` fails the job; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        F.length(c) < width,
        F.raise_error(F.concat(F.lit("date too short for a month prefix: "), c)),
    ).otherwise(F.substring(c, 1, width))


def composite_key(*cols: Column | str, sep: str = "-") -> Column:
    """Key text such as ``symbol-YYYY-MM``; a null part is left out."""
    return F.concat_ws(sep, *cols)
