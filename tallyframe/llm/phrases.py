"""Collocations: phrases whose words occur together far more often than by chance.

Phrases are counted in suffix trees cut off at the longest phrase. The suffixes of
all texts are first divided by their first words into groups that fit in memory,
and each group's tree is then built on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.word_rows import text_groups
from tallyframe.session import materialize

UNDETERMINED = "und"
# A word's hash is a polynomial of its bytes modulo 2**64; dividing by the power at
# its start makes it the same anywhere.
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
# One more than each byte, with capitals folded, and 0 for blanks and the marks that end a piece.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_VALUE = np.arange(1, 257).astype(np.uint8)
_VALUE[ord("A") : ord("Z") + 1] += 32
_VALUE[[*b" \t", *_ENDS]] = 0
_PIECE_END = np.isin(np.arange(256), [*_ENDS])
_PREFIX_BITS, _FILTER_BITS = 15, 24
BUCKETS = 1 << _PREFIX_BITS
# Counts that a task adds up before it sends them.
HELD_BYTES = 8 << 20


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of all texts, and for each word its start, end, hash (never 0)
    and the number of its piece."""
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), np.uint8)
    values = _VALUE[raw]
    edges = np.flatnonzero(np.diff((values > 0).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return b"", starts, ends, starts.astype(np.uint64), starts
    power, inverse = _powers(len(values))
    hashes = _mixed(np.add.reduceat(values * power[: len(values)], starts) * inverse[starts]) | np.uint64(1)
    return (values - np.uint8(1)).tobytes(), starts, ends, hashes, np.cumsum(_PIECE_END[raw])[starts]


def suffixes(hashes: np.ndarray, pieces: np.ndarray, longest: int) -> np.ndarray:
    """The next ``longest`` words from each word on, 0 where the piece has ended."""
    out = np.zeros((len(hashes), longest), np.uint64)
    for k in range(min(longest, len(hashes))):
        size = len(hashes) - k
        out[:size, k] = np.where(pieces[k:] == pieces[:size], hashes[k:], 0)
    return out


def prefix_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of the first word of every suffix, of its first two, and so on."""
    state = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        state = _mixed(state * np.uint64(_BASE) + words[:, k])
        yield state


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)


class PrefixGroups:
    """Divides suffixes by their first words into groups of up to ``budget``.

    ``held`` says how many suffixes each bucket of prefixes holds, by prefix length.
    Neighbouring buckets share a group. A bucket over the budget is divided by one
    word more; where whole suffixes still are too many, by the rest of their hash.
    """

    def __init__(self, held: np.ndarray, budget: int):
        self.held, self.budget, self.hot = held, budget, held > budget
        self.hot[-1] = False
        taken = np.where(self.hot, 0, held)
        self.before = np.cumsum(taken, axis=1) - taken
        self.first = np.cumsum([0, *(taken.sum(axis=1) // budget + 1)])

    def deal(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(part, whole)`` of each suffix: its group, and how many words its prefix has."""
        part, whole = np.full(len(words), -1), np.zeros(len(words), np.int64)
        for k, state in enumerate(prefix_hashes(words)):
            at = bucket_of(state)
            own = np.flatnonzero((part < 0) & ~self.hot[k][at])
            place = self.before[k][at[own]]
            if k == len(self.held) - 1:
                place = place + (self.held[k][at[own]] * ((state[own] & np.uint64(0xFFFFF)) / (1 << 20))).astype(np.int64)
            part[own], whole[own] = self.first[k] + place // self.budget, k + 1
        return part, whole


def _named(lang: str | None, words: list, **numbers: np.ndarray) -> pd.DataFrame:
    """Rows of one language; texts stay plain Python objects."""
    size = len(next(iter(numbers.values())))
    return pd.DataFrame({"lang": np.full(size, lang, object), "word": pd.Series(words or None, range(size), object), **numbers})


def _by_language(batches: Iterator[pd.DataFrame], characters: int = 1_000_000) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        for lang, own in batch.groupby("lang")["text"]:
            for group in text_groups(own, characters):
                yield lang, group


def _count_words(longest: int):
    """Rows ``(lang, word, hash, n)``, and at the end, under a null language, how
    many suffixes start in each prefix bucket (the hash is length and bucket)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((longest, BUCKETS), np.int64)
        for lang, texts in _by_language(batches, 2_000_000):
            data, starts, ends, hashes, pieces = hashed_words(texts)
            for k, state in enumerate(prefix_hashes(suffixes(hashes, pieces, longest))):
                held[k] += np.bincount(bucket_of(state), minlength=held.shape[1])
            own, first, n = np.unique(hashes, return_index=True, return_counts=True)
            words = [data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield _named(lang, words, hash=own.view(np.int64), n=n)
        used = np.flatnonzero(held.ravel())
        yield _named(None, [], hash=used, n=held.ravel()[used])

    return count


class HashFilter:
    """A bit for every hash prefix that frequent words or pairs have. Its size is
    fixed; the more of them there are, the more others pass too."""

    def __init__(self, frequent: DataFrame):
        """``frequent`` has one column, ``hash``."""
        place = f"shiftrightunsigned(hash, {64 - _FILTER_BITS})"
        bits = frequent.groupBy(F.expr(f"{place} DIV 8").alias("byte")).agg(F.expr(f"bit_or(shiftright(128, CAST({place} % 8 AS INT)))").alias("bits")).toPandas()
        self.bits = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
        self.bits[bits["byte"]] = bits["bits"]

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
        return (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of every word and the one after it."""
    return _mixed(hashes[:-1] * np.uint64(_BASE) + hashes[1:])


def _packed(keys: dict[str, np.ndarray], rows: np.ndarray) -> pd.DataFrame:
    """One row for each run of equal ``keys``, with the run's ``rows`` column by column."""
    first, *_ = keys.values()
    cuts = np.flatnonzero(np.diff(first, prepend=-1))
    return pd.DataFrame({k: v[cuts] for k, v in keys.items()} | {"packed": [rows[a:b].T.tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(rows)))]})


def _unpacked(packed: pd.Series, columns: int, kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind).reshape(columns, -1).T for x in packed])


def summed(rows: np.ndarray) -> np.ndarray:
    """The rows in order, equal ones once: their numbers, in the last column, are added."""
    rows = rows[np.lexsort(rows.T[-2::-1])]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(rows)), bool), (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))))
    return np.column_stack((rows[new, :-1], np.add.reduceat(rows[:, -1], new)))


def summed_by_language(counted: Iterable[tuple[str, np.ndarray]], held_bytes: int = HELD_BYTES) -> Iterator[tuple[str, np.ndarray]]:
    """Adds up the counts of many texts, so that what recurs from text to text is sent
    once. They are handed on whenever ``held_bytes`` are reached."""
    held, size = defaultdict(list), 0
    for lang, rows in counted:
        held[lang].append(rows)
        size += rows.nbytes
        if size >= held_bytes:
            while held:
                lang, parts = held.popitem()
                yield lang, summed(np.concatenate(parts))
            size = 0
    for lang, parts in held.items():
        yield lang, summed(np.concatenate(parts))


def _count_pairs(frequent: HashFilter, slices: int):
    """Rows ``(slice, packed)``: pairs of frequent words with their number, dealt by hash."""

    def known_pairs(texts: list[str]) -> np.ndarray:
        _, _, _, hashes, pieces = hashed_words(texts)
        known = frequent.passes(hashes)
        # Half of each hash is enough here: a few pairs too many may pass.
        pairs, n = np.unique(pair_hashes(hashes)[known[:-1] & known[1:] & (pieces[:-1] == pieces[1:])] >> np.uint64(32), return_counts=True)
        return np.column_stack((pairs, n.astype(np.uint64)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in summed_by_language(("", known_pairs(texts)) for _, texts in _by_language(batches)):
            part = (rows[:, 0] * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            # Numbers that don't fit 32 bits are frequent anyway.
            yield _packed({"slice": part}, np.minimum(rows, 0xFFFFFFFF).astype(np.uint32))

    return count


def frequent_pairs(texts: DataFrame, frequent: HashFilter, least: int, slices: int) -> HashFilter:
    """Lets those pairs of words through that occur at least ``least`` times."""

    def often(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, n = summed(_unpacked(rows["packed"], 2, np.uint32).astype(np.uint64)).T
        return pd.DataFrame({"hash": (pairs[n >= least] << np.uint64(32)).view(np.int64)})

    counted = texts.mapInPandas(_count_pairs(frequent, slices), "slice long, packed binary")
    return HashFilter(counted.groupBy("slice").applyInPandas(often, "hash long"))


def _deal_suffixes(longest: int, pairs: HashFilter, groups: PrefixGroups):
    """Rows ``(lang, part, whole, packed)``: the suffixes of one group with their
    number; phrases of ``whole`` words or more lie in this group alone."""

    def known_suffixes(texts: list[str]) -> np.ndarray:
        _, _, _, hashes, pieces = hashed_words(texts)
        # No phrase goes over a rare pair of words: the pieces end there.
        cut = np.concatenate(([False], (pieces[1:] != pieces[:-1]) | ~pairs.passes(pair_hashes(hashes))))
        words = suffixes(hashes, np.cumsum(cut), longest)
        words = words[words[:, 1] > 0]
        return summed(np.column_stack((words, np.ones(len(words), np.uint64))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, rows in summed_by_language((lang, known_suffixes(texts)) for lang, texts in _by_language(batches)):
            part, whole = groups.deal(rows[:, :-1])
            order = np.argsort(part, kind="stable")
            found = _packed({"part": part[order], "whole": whole[order]}, rows[order])
            found.insert(0, "lang", np.full(len(found), lang, object))
            yield found

    return deal


def tree_counts(rows: np.ndarray, whole: int, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Phrases of two words or more and how often they occur, from suffixes with
    their number in the last column.

    In sorted order, each inner node of the tree is a run of suffixes with the same
    first words, and its count the sum over its leaves. Nodes of ``whole`` words or
    more are left out below ``least``; shorter ones may go on in other groups.
    """
    depth = rows.shape[1] - 1
    rows = rows[np.lexsort(rows.T[-2::-1])]
    words, n = rows[:, :depth], rows[:, depth].astype(np.int64)
    differs = words[1:] != words[:-1]
    new = np.zeros(len(rows), bool)
    new[:1] = True
    phrases, counts = [], []
    for k in range(depth):
        new[1:] |= differs[:, k]
        starts = np.flatnonzero(new)
        total = np.add.reduceat(n, starts)
        keep = (words[starts, k] > 0) & ((total >= least) | (k + 1 < whole))
        if k:
            phrases += list(words[starts[keep], : k + 1].view(np.int64))
            counts.append(total[keep])
    return phrases, np.concatenate(counts)


def phrase_counts(texts: DataFrame, longest: int, least: int, budget: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases and words of each language: ``(lang, phrase, n)`` with phrases
    as lists of word hashes, and ``(lang, word, hash, n, total)`` with all words'
    number. ``texts`` has columns ``text`` and ``lang``."""
    counted = texts.mapInPandas(_count_words(longest), "lang string, word string, hash long, n long")
    counted = materialize(counted.groupBy("lang", "word", F.col("hash")).agg(F.sum("n").alias("n")), "phrase-words")
    # As many rows as there are prefix buckets, whatever the number of texts.
    held = np.zeros(longest * BUCKETS, np.int64)
    buckets = counted.where("lang is null").select("hash", "n").toPandas()
    held[buckets["hash"]] = buckets["n"]
    groups = PrefixGroups(held.reshape(longest, -1), budget)

    words = counted.where("lang is not null")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = materialize(words.where(F.col("n") >= least).join(totals, "lang"), "phrase-frequent-words")
    slices = int(held[:BUCKETS].sum()) // (4 * budget) + 1
    pairs = frequent_pairs(texts, HashFilter(words.select("hash")), least, slices)

    def count(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        phrases, n = tree_counts(_unpacked(rows["packed"], longest + 1), int(rows["whole"].min()), least)
        return pd.DataFrame({"lang": np.full(len(n), group[0], object), "phrase": pd.Series(phrases, dtype=object), "n": n})

    dealt = texts.mapInPandas(_deal_suffixes(longest, pairs, groups), "lang string, part long, whole long, packed binary")
    found = dealt.groupBy("lang", "part").applyInPandas(count, "lang string, phrase array<long>, n long")
    found = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return materialize(found, "phrases"), words


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, covered_percent: int = 100, budget: int = 1_000_000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is 2 to ``longest`` words within a piece of text (between punctuation
    marks and line ends) that occur together at least ``least`` times. It is cut in
    two where its parts explain it best: ``a`` counts the phrase, ``l`` and ``r`` the
    parts, ``n`` all words of the language, and the score is ``1000 a n / (l r)``.
    Phrases are left out where a longer one covers ``covered_percent`` of their
    occurrences. A-Z are lower-cased; null texts are empty, a null language is
    ``und``, repeated rows each count, and no text gives no rows.

    Words are compared by 64-bit hashes while phrases are counted. A group holds at
    most about ``budget`` suffixes.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"))
    phrases, words = phrase_counts(texts, longest, least, budget)
    parts = phrases.unionByName(words.select("lang", F.array("hash").alias("phrase"), "n"))

    size = F.size("phrase")
    runs = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("phrase", i, k))))
    inner = phrases.where(size > 2).select("lang", "n", F.explode(F.array_distinct(runs)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("n")))

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, size)})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(words.groupBy("lang").agg(F.first("total").alias("n")), "lang")
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * n) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a")]
    best = scored.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score").withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
    best = best.where(F.col("place") <= top).drop("place")

    spelled = best.select("*", F.posexplode("phrase").alias("at", "hash")).join(words.select("lang", "hash", "word"), ["lang", "hash"])
    spelled = spelled.groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    spelled = spelled.withColumn("phrase", F.array_join(F.transform("w", lambda w: w["word"]), " "))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
