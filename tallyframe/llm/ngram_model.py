"""Language-model scores from a two-level n-gram trie that is learned and searched
in parts, each a compact memory-mapped file."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.elias_fano import EliasFano
from tallyframe.llm.shared_files import map_arrays, pack_arrays, qualified, unpack_arrays, write_arrays
from tallyframe.llm.word_rows import WordRows, text_groups
from tallyframe.llm.words import folded_words
from tallyframe.session import scratch_path

END = b"\n"  # no word has a line end
UNKNOWN = -1
HASH_BITS = 62
STRENGTHS = 4.0 ** np.arange(-1, 12)
# Log10 probabilities from 0 to -16 in steps of 1/4096.
_STEPS = 4096.0
_HELD = 3_000_000


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> (64 - HASH_BITS)


@dataclass(frozen=True)
class NgramModel:
    """Where the trie's files are, and its totals.

    Words are numbered by the order of their hashes. ``word_starts`` and
    ``pair_starts`` hold the first word number of each file of the first and of
    the second level, and their end.
    """

    folder: str
    word_starts: tuple[int, ...]
    pair_starts: tuple[int, ...]
    tokens: int
    strength: float

    @property
    def words(self) -> int:
        return self.word_starts[-1]

    def log_unigram(self, counts: np.ndarray) -> np.ndarray:
        """log10 of a token's smoothed share of all tokens, by its count."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


def _merged(blobs: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys, counts = [], []
    for blob in blobs:
        *coded, own = unpack_arrays(np.frombuffer(blob, np.uint8))
        keys.append(EliasFano.of_arrays(*coded).values())
        counts.append(own)
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _small(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


class _Tally:
    """Counts keys by part, and gives compact blocks of them."""

    def __init__(self):
        self._held: list[np.ndarray] = []
        self._size = 0

    def add(self, keys: np.ndarray, split) -> Iterator[tuple[int, bytes]]:
        self._held.append(keys)
        self._size += len(keys)
        if self._size > _HELD:
            yield from self.blocks(split)

    def blocks(self, split) -> Iterator[tuple[int, bytes]]:
        """``split(keys)`` gives the parts of the sorted keys and where they start."""
        if self._size:
            keys = np.concatenate(self._held)
            keys, counts = _summed(keys, np.ones(len(keys), np.uint8))
            for part, a, b, base in split(keys):
                yield part, pack_arrays([*EliasFano.encode(keys[a:b] - np.uint64(base)).arrays(), _small(counts[a:b])])
            self._held, self._size = [], 0


class Vocabulary:
    """The first level: words found by the successor of their hash."""

    def __init__(self, folder: str, starts: tuple[int, ...]):
        self._parts = [map_arrays(f"{folder}/words-{i}") for i in range(len(starts) - 1)]
        self._starts = np.array(starts)
        self._found = np.zeros((0, 2), np.int64)
        self._rows = WordRows(self._look_up)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of the words with these hashes; unknown ones have count 0."""
        numbers, counts = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes), np.int64)
        if not self._parts:
            return numbers, counts
        parts = _word_part(hashes, len(self._parts))
        for part in np.unique(parts):
            *coded, own = self._parts[part]
            sequence, here = EliasFano.of_arrays(*coded), np.flatnonzero(parts == part)
            place = np.minimum(sequence.successor(hashes[here]), sequence.size - 1)
            if sequence.size:
                hit = sequence[place] == hashes[here]
                numbers[here[hit]], counts[here[hit]] = self._starts[part] + place[hit], own[place[hit]]
        return numbers, counts

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often known words occur."""
        out, parts = np.zeros(len(numbers), np.int64), np.searchsorted(self._starts, numbers, side="right") - 1
        for part in np.unique(parts):
            here = parts == part
            out[here] = self._parts[part][-1][numbers[here] - self._starts[part]]
        return out

    def _look_up(self, words: list[bytes], first: int) -> None:
        hashes = np.fromiter(map(word_hash, words), np.uint64, len(words))
        self._found = np.concatenate((self._found[:first], np.stack(self.find(hashes), axis=1)))

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and count of every token of the texts, and each text's tokens."""
        words = [[*folded_words(text), END] for text in texts]
        found = self._found[rows] if len(rows := self._rows.rows(list(chain.from_iterable(words)))) else self._found[:0]
        return found[:, 0], found[:, 1], np.fromiter(map(len, words), np.int64, len(words))


def _word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(HASH_BITS - 30)) * np.uint64(parts) >> np.uint64(30)).astype(np.int64)


@lru_cache(maxsize=1)
def vocabulary(folder: str, starts: tuple[int, ...]) -> Vocabulary:
    """One vocabulary for all tasks that a Python worker runs."""
    return Vocabulary(folder, starts)


def _before(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each; a text's first follows its end, which stands for its start."""
    before, ends = np.roll(numbers, 1), np.cumsum(sizes)
    before[ends - sizes] = numbers[ends - 1]
    return before


def _build_words(folder: str, part: int, blobs: Iterator[bytes]) -> tuple[int, int, int, list[float]]:
    hashes, counts = _merged(blobs)
    write_arrays(f"{folder}/words-{part}", [*EliasFano.encode(hashes).arrays(), _small(counts)])
    return part, len(hashes), int(counts.sum()), []


def _build_pairs(model: NgramModel, part: int, blobs: Iterator[bytes]) -> tuple[int, int, int, list[float]]:
    """Writes the successors of a range of words, and returns for each smoothing
    strength the log-likelihood of every pair when one of its kind is left out."""
    keys, counts = _merged(blobs)
    first, words = model.pair_starts[part], np.uint64(model.words)
    own, after = (keys // words).astype(np.int64), (keys % words).astype(np.int64)
    pointers = np.searchsorted(own, np.arange(model.pair_starts[part + 1] - first + 1))
    # Each word's successors are counted on from the last one of the word before.
    sizes = np.diff(pointers)
    last = after[pointers[1:][sizes > 0] - 1]
    bases = np.repeat(np.concatenate(([0], np.cumsum(last)[:-1])) if len(last) else last, sizes[sizes > 0])
    known = vocabulary(model.folder, model.word_starts)
    totals, shares = known.counts(own + first), 10 ** model.log_unigram(known.counts(after))
    write_arrays(f"{model.folder}/pairs-{part}", [*EliasFano.encode(pointers).arrays(), *EliasFano.encode(bases + after).arrays()])
    write_arrays(f"{model.folder}/counts-{part}", [_small(counts), _small(totals), shares.astype(np.float32)])
    fits = [float(counts @ np.log((counts - 1 + s * shares) / (totals - 1 + s))) for s in STRENGTHS]
    return part, len(keys), int(counts.sum()), fits


def _write_weights(model: NgramModel, part: int) -> None:
    counts, totals, shares = (x.astype(float) for x in map_arrays(f"{model.folder}/counts-{part}"))
    weights = -np.log10((counts + model.strength * shares) / (totals + model.strength))
    write_arrays(f"{model.folder}/weights-{part}", [np.clip(np.rint(weights * _STEPS), 0, 65535).astype(np.uint16)])


def _reduced(blocks: DataFrame, build) -> list[tuple[int, int, int, list[float]]]:
    """One file for each part of the counted blocks, and what ``build`` says of it."""

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([build(int(key[0]), rows["block"])], columns=["part", "size", "total", "fits"])

    done = blocks.groupBy("part").applyInPandas(one, "part int, size bigint, total bigint, fits array<double>")
    return sorted(tuple(r) for r in done.collect())


def fit_ngram_model(docs: DataFrame, text: str = "text", part_tokens: int = 8_000_000) -> NgramModel:
    """Learns from every whole text: words in lower-case A-Z and an end for each.

    Counts are gathered in tasks, sent on as compact blocks and merged in parts of
    about ``part_tokens`` tokens, which become the files of the trie in the
    shared checkpoint folder. The driver gets a few numbers for each part. A pair's
    probability mixes its own share with the second word's; how strongly is chosen
    by the likelihood of all pairs, each left out of its own count. Null texts
    count as empty. Without any document, all words are unknown.
    """
    folder = qualified(docs.sparkSession, scratch_path(docs.sparkSession, "ngram-model"))
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.length("text") / 6 + 1)).first()[0] or 0
    parts = int(size // part_tokens) + 1

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: list[np.ndarray] = [np.empty(0, np.uint64)]

        def fill(words: list[bytes], first: int) -> None:
            known[0] = np.concatenate((known[0][:first], np.fromiter(map(word_hash, words), np.uint64, len(words))))

        def split(keys: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
            cuts = np.searchsorted(_word_part(keys, parts), np.arange(parts + 1)).tolist()
            return ((i, a, b, 0) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)

        rows, tally = WordRows(fill), _Tally()
        for group in (g for batch in batches for g in text_groups(batch["text"])):
            found = rows.rows([w for text in group for w in (*folded_words(text), END)])
            yield from _frames(tally.add(known[0][found], split))
        yield from _frames(tally.blocks(split))

    made = {p: (n, total) for p, n, total, _ in _reduced(texts.mapInPandas(count_words, "part int, block binary"), lambda part, blobs: _build_words(folder, part, blobs))}
    if not made:
        return NgramModel(folder, (0,), (0,), 0, 1.0)
    for part in set(range(parts)) - made.keys():
        write_arrays(f"{folder}/words-{part}", [*EliasFano.encode(np.empty(0)).arrays(), np.empty(0, np.uint8)])
    starts = tuple(np.cumsum([0, *(made.get(p, (0, 0))[0] for p in range(parts))]).tolist())
    tokens = sum(total for _, total in made.values())
    # Hashes spread the words, so equal ranges of them have about equally many successors.
    pair_starts = tuple(starts[-1] * i // parts for i in range(parts + 1))
    model = NgramModel(folder, starts, pair_starts, tokens, 1.0)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, tally, words = vocabulary(folder, starts), _Tally(), np.uint64(starts[-1])

        def split(keys: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
            bounds = np.array(pair_starts, np.uint64) * words
            cuts = np.searchsorted(keys, bounds).tolist()
            return ((i, a, b, int(bounds[i])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)

        for group in (g for batch in batches for g in text_groups(batch["text"])):
            numbers, _, sizes = known.tokens(group)
            yield from _frames(tally.add(_before(numbers, sizes).astype(np.uint64) * words + numbers.astype(np.uint64), split))
        yield from _frames(tally.blocks(split))

    linked = _reduced(texts.mapInPandas(count_pairs, "part int, block binary"), lambda part, blobs: _build_pairs(model, part, blobs))
    for part in set(range(parts)) - {p for p, *_ in linked}:
        _build_pairs(model, part, iter([pack_arrays([*EliasFano.encode(np.empty(0)).arrays(), np.empty(0, np.uint8)])]))
    strength = float(STRENGTHS[np.argmax(np.sum([fits for *_, fits in linked], axis=0))])
    model = NgramModel(folder, starts, pair_starts, tokens, strength)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch["id"]:
                _write_weights(model, part)
            yield batch

    docs.sparkSession.range(0, parts, 1, parts).mapInPandas(weigh, "id bigint").count()
    return model


def _frames(blocks: Iterator[tuple[int, bytes]]) -> Iterator[pd.DataFrame]:
    return (pd.DataFrame([block], columns=["part", "block"]) for block in blocks)


class Successors:
    """The second level: each word's successors and their weights."""

    def __init__(self, model: NgramModel):
        parts = range(len(model.pair_starts) - 1)
        self._model, self._starts = model, np.array(model.pair_starts)
        files = [map_arrays(f"{model.folder}/pairs-{i}") for i in parts]
        self._links = [(EliasFano.of_arrays(*arrays[:4]), EliasFano.of_arrays(*arrays[4:])) for arrays in files]
        self._weights = [map_arrays(f"{model.folder}/weights-{i}")[0] for i in parts]

    def log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """log10 of the pairs' probabilities; not a number where a pair is not known."""
        out = np.full(len(before), np.nan)
        parts = np.where((before < 0) | (after < 0), -1, np.searchsorted(self._starts, before, side="right") - 1)
        for part in np.unique(parts[parts >= 0]):
            here = np.flatnonzero(parts == part)
            pointers, words = self._links[part]
            own = before[here] - self._starts[part]
            start, end = pointers[own].astype(np.int64), pointers[own + 1].astype(np.int64)
            base = np.where(start > 0, words[np.maximum(start - 1, 0)], 0).astype(np.uint64)
            wanted = base + after[here].astype(np.uint64)
            place = np.maximum(words.successor(wanted), start)
            inside = np.flatnonzero(place < end)
            hit = inside[words[place[inside]] == wanted[inside]]
            out[here[hit]] = self._weights[part][place[hit]] / -_STEPS
        return out


@lru_cache(maxsize=1)
def successors(model: NgramModel) -> Successors:
    return Successors(model)


SCORES = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def score_text(text: Column, model: NgramModel) -> Column:
    """``struct(n_tokens, n_known, base_score, score)`` of each whole text: log10
    probabilities by single tokens and by the trie. A null or empty text has one
    token, its end."""

    def score(known: Vocabulary, links: Successors, group: list[str]) -> np.ndarray:
        numbers, counts, sizes = known.tokens(group)
        before = _before(numbers, sizes)
        # Each distinct pair is searched once for the whole group.
        pairs, each = np.unique((before + 1) * (model.words + 1) + numbers + 1, return_inverse=True)
        linked = links.log_probabilities(pairs // (model.words + 1) - 1, pairs % (model.words + 1) - 1)[each]
        single, totals = model.log_unigram(counts), _before(counts, sizes)
        alone = single + np.log10(model.strength / (totals + model.strength))
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, starts)
        return np.stack((sizes, add(counts > 0), add(single), add(np.where(np.isnan(linked), alone, linked))), axis=1)

    @F.pandas_udf(SCORES)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, links = vocabulary(model.folder, model.word_starts), successors(model)
        for texts in batches:
            found = np.concatenate([np.empty((0, 4)), *(score(known, links, group) for group in text_groups(texts))])
            yield pd.DataFrame(found, columns=["n_tokens", "n_known", "base_score", "score"]).astype({"n_tokens": int, "n_known": int})

    return scores(text)
