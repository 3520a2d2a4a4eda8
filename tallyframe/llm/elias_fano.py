"""Elias-Fano coded sequences: sorted numbers in little more than the fewest bits,
searched without decoding."""

from __future__ import annotations

import numpy as np

U = np.uint64
_ONE, _WORD = U(1), U(64)


def select_in_word(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of each word's set bit number ``rank`` (from 0)."""
    words, rank, place = words.copy(), rank.astype(np.int64), np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        low = words & U((1 << half) - 1)
        count = np.bitwise_count(low).astype(np.int64)
        above = rank >= count
        rank -= count * above
        place += half * above
        words = np.where(above, words >> U(half), low)
    return place


class EliasFano:
    """A sorted sequence of numbers below 2**63, equal ones allowed.

    The low bits of each number are stored as they are; the high bits as one set
    bit per number, each after as many clear bits as its high part. ``ranks`` holds the
    set bits before each 64-bit word.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.ranks = size, low_bits, low, high, ranks
        self._clear: np.ndarray | None = None  # clear bits before each word, made on the first search

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, U)
        size = len(values)
        top = int(values[-1]) + 1 if size else 1
        low_bits = max(0, (top // max(1, size)).bit_length() - 1)
        low = np.zeros(size * low_bits // 64 + 2, U)
        if low_bits:
            part, at = values & U((1 << low_bits) - 1), np.arange(size, dtype=U) * U(low_bits)
            word, shift = (at >> U(6)).astype(np.int64), at & U(63)
            np.bitwise_or.at(low, word, part << shift)
            over = shift + U(low_bits) > _WORD
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (_WORD - shift[over]))
        place = (values >> U(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(((int(place[-1]) if size else 0) // 64 + 2) * 64, np.uint8)
        bits[place] = 1
        high = np.packbits(bits, bitorder="little").view(U)
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64))).astype(np.uint32)
        return cls(size, low_bits, low, high, ranks)

    def arrays(self) -> list[np.ndarray]:
        return [np.array([self.size, self.low_bits], np.int64), self.low, self.high, self.ranks]

    @classmethod
    def of_arrays(cls, head: np.ndarray, low: np.ndarray, high: np.ndarray, ranks: np.ndarray) -> EliasFano:
        return cls(int(head[0]), int(head[1]), low, high, ranks)

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), U)
        at = index.astype(U) * U(self.low_bits)
        word, shift = (at >> U(6)).astype(np.int64), at & U(63)
        # Shifting by 64 is undefined, so the next word is shifted in two steps.
        both = (self.low[word] >> shift) | ((self.low[word + 1] << (U(63) - shift)) << _ONE)
        return both & U((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        place = np.flatnonzero(np.unpackbits(np.ascontiguousarray(self.high).view(np.uint8), bitorder="little"))
        every = np.arange(self.size)
        return (place - every).astype(U) << U(self.low_bits) | self._low_part(every)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        word = np.searchsorted(self.ranks, index, side="right") - 1
        place = word * 64 + select_in_word(self.high[word], index - self.ranks[word])
        return (place - index).astype(U) << U(self.low_bits) | self._low_part(index)

    def _clear_bit(self, rank: np.ndarray) -> np.ndarray:
        """The place of clear bit number ``rank``; the end for ranks beyond the last."""
        if self._clear is None:
            self._clear = np.arange(len(self.ranks)) * 64 - self.ranks
        word = np.minimum(np.searchsorted(self._clear, rank, side="right") - 1, len(self.high) - 1)
        return word * 64 + select_in_word(~self.high[word], np.minimum(rank - self._clear[word], 63))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number not below each value; the size if none."""
        values = np.asarray(values, U)
        head, part = (values >> U(self.low_bits)).astype(np.int64), values & U((1 << self.low_bits) - 1)
        beyond = head > len(self.high) * 64 - self.size - 1
        head = np.where(beyond, 0, head)
        end = self._clear_bit(head) - head
        start = np.where(head > 0, self._clear_bit(np.maximum(head - 1, 0)) + 1 - head, 0)
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) >> 1
            below = self._low_part(middle) < part[open_]
            start[open_] = np.where(below, middle + 1, start[open_])
            end[open_] = np.where(below, end[open_], middle)
        return np.where(beyond, self.size, start)
