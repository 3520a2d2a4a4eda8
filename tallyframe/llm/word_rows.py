"""A bounded store of what has been worked out for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np


def text_groups(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of whole texts of about so many characters together, so that their
    words are looked up at once; null becomes empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class WordRows:
    """Gives every word a row number, and works out new words' rows in batches.

    ``fill(words, first_row)`` is called with words not seen before; row numbers
    are consecutive from ``first_row``. With more than ``limit`` words the store
    starts anew (``fill`` then gets 0 again), so memory is bounded whatever the
    number of distinct words.
    """

    def __init__(self, fill: Callable[[list, int], None], limit: int = 500_000):
        self._fill, self._limit, self._rows = fill, limit, {}

    def rows(self, words: Sequence[Hashable]) -> np.ndarray:
        known = self._rows
        found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            new = list(dict.fromkeys([words[i] for i in missing]))
            if known and len(known) + len(new) > self._limit:
                known.clear()
                return self.rows(words)
            first = len(known)
            self._fill(new, first)
            known.update(zip(new, range(first, first + len(new))))
            found[missing] = [known[words[i]] for i in missing]
        return found


class Ragged:
    """Variable-length runs of numbers, one per row, gathered without a loop."""

    def __init__(self, kind: type = np.uint32):
        self.values, self.lengths, self._starts = np.empty(0, kind), np.empty(0, np.int64), np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.lengths)

    def cut(self, rows: int) -> None:
        """Forgets all but the first ``rows`` runs."""
        self.lengths = self.lengths[:rows]
        self._starts = self._starts[:rows]
        self.values = self.values[: int(self.lengths.sum())]

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Adds runs that lie one after the other in ``values``."""
        self.values = np.concatenate((self.values, values.astype(self.values.dtype, copy=False)))
        self.lengths = np.concatenate((self.lengths, lengths))
        self._starts = np.cumsum(self.lengths) - self.lengths

    def extend(self, runs: list, first: int) -> None:
        """Sets the runs of rows ``first`` and up, forgetting later ones."""
        self.cut(first)
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        self.append(np.fromiter((x for run in runs for x in run), self.values.dtype, int(lengths.sum())), lengths)

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The runs of ``rows``, one after the other."""
        sizes = self.lengths[rows]
        shift = self._starts[rows] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def reordered(self, rows: np.ndarray) -> Ragged:
        """The runs of ``rows`` as rows of their own."""
        out = Ragged(self.values.dtype.type)
        out.append(self.take(rows), self.lengths[rows])
        return out

    def lists(self) -> Iterator[list[int]]:
        """Each row's run as a list."""
        flat, ends = self.values.tolist(), np.cumsum(self.lengths).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.lengths[rows]
