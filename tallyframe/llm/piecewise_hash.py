"""Fingerprints that stay alike when a part of a text changes: the text is cut
where a rolling hash says so, and each piece gives one letter."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
PIECES = 64
SMALLEST = 2


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``WINDOW`` bytes at every position."""
    padded = np.concatenate((np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32) + np.uint32(1)))
    rolled = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += padded[i : i + len(data)]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    return rolled


def _signature(rolled: np.ndarray, mixed: np.ndarray, block: int) -> str:
    ends = np.flatnonzero((rolled & np.uint32(block - 1)) == block - 1) + 1
    starts = np.concatenate(([0], ends[ends < len(rolled)]))
    sums = np.add.reduceat(mixed, starts, dtype=np.uint32)
    return LETTERS[sums >> np.uint32(26)].tobytes().decode()


def piecewise_fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block``.

    The block, the mean piece length in bytes, is the largest power of two that
    gives about half of ``PIECES`` pieces or more. Empty texts have block 2 and empty
    signatures.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return f"{SMALLEST}::"
    rolled = _rolling(data)
    mixed = rolled * np.uint32(0x9E3779B1)
    block = SMALLEST
    while block * PIECES < len(data):
        block *= 2
    signature = _signature(rolled, mixed, block)
    while block > SMALLEST and len(signature) < PIECES // 2:
        block //= 2
        signature = _signature(rolled, mixed, block)
    return f"{block}:{signature}:{_signature(rolled, mixed, 2 * block)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, a row of the table per integer."""
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        hit = row & places.get(letter, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths.

    Signatures without a common run of letters (seven, or all of a shorter one)
    are alike by chance only and get 0. Runs of one letter count up to three.
    """
    a, b = (re.sub(r"(.)\1{3,}", r"\1\1\1", x) for x in (a, b))
    if a == b:
        return 1.0
    size = min(WINDOW, len(a), len(b))
    if not size or {a[i : i + size] for i in range(len(a) - size + 1)}.isdisjoint(b[i : i + size] for i in range(len(b) - size + 1)):
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """Likeness from 0 to 1 of two fingerprints whose blocks are equal or differ
    by a factor of two; 0 for others and for null."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (block_a, *own), (block_b, *other) = a.split(":"), b.split(":")
    block_a, block_b = int(block_a), int(block_b)
    pairs = [(x, y) for i, x in enumerate(own) for j, y in enumerate(other) if block_a << i == block_b << j]
    return max((signature_likeness(x, y) for x, y in pairs), default=0.0)


@F.pandas_udf(StringType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([piecewise_fingerprint(text) for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprint_text(text: Column) -> Column:
    """The piecewise fingerprint of each whole text; null counts as empty."""
    return _fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return _likenesses(a, b)
