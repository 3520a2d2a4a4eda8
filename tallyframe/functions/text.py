"""Text expressions: tokenizing, cleaning, lengths and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Other white space
# (vertical tab, Unicode spaces) is part of a token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters that survive cleaning: ASCII letters and digits only.
NOT_WORD_CHAR = r"[^A-Za-z0-9]"

# Upper bounds of the word-length bands: 0-5, 6-7, 8-10, then 11 and more.
LENGTH_BAND_BOUNDS = (5, 7, 10)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def token_array(line: Column | str) -> Column:
    """The tokens of a line, in order, as an array (empty for a blank line)."""
    return F.regexp_extract_all(_c(line), F.lit(TOKEN_PATTERN), 0)


def clean_word(token: Column | str) -> Column:
    """The token with every character outside ASCII A-Z, a-z, 0-9 deleted.

    'café' gives 'caf' and '--' gives the empty word.
    """
    return F.regexp_replace(_c(token), NOT_WORD_CHAR, "")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return (F.octet_length(F.encode(_c(text), "UTF-16BE")) / 2).cast("int")


def length_band(length: Column | str, bounds: tuple[int, ...] = LENGTH_BAND_BOUNDS) -> Column:
    """Band number of a length: 0 up to ``bounds[0]``, 1 up to ``bounds[1]``, ..."""
    c = _c(length)
    expr = None
    for i, bound in enumerate(bounds):
        expr = F.when(c <= bound, i) if expr is None else expr.when(c <= bound, i)
    return expr.otherwise(len(bounds))


def word_label(word: Column | str, length: Column | str) -> Column:
    """Label text such as ``<WORD - 4>``."""
    return F.format_string("<%s - %d>", _c(word), _c(length))
