"""Words and folds shared by the text operators.

A word is a maximal run of characters other than space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def folded_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A-Z lower-cased and other letters kept.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and the six white
    space characters only.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def in_fold(key: Column, remainder: int, folds: int = 5) -> Column:
    """Whether a key falls in one of ``folds`` reproducible parts of a table."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % folds == remainder
