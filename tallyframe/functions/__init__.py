"""Column expressions shared by the plans. Every function returns a Column built
from built-in Spark expressions, so it stays inside whole-stage code generation."""

from tallyframe.functions.keys import composite_key, integer_key, year_month
from tallyframe.functions.numeric import floored_max, non_nan
from tallyframe.functions.text import (
    clean_word,
    length_band,
    token_array,
    utf16_length,
    word_label,
)
from tallyframe.functions.formats import six_decimals, tab_line

__all__ = [
    "clean_word",
    "composite_key",
    "floored_max",
    "integer_key",
    "length_band",
    "non_nan",
    "six_decimals",
    "tab_line",
    "token_array",
    "utf16_length",
    "word_label",
    "year_month",
]
