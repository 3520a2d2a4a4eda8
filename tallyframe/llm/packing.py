"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.word_rows import Ragged, WordRows, text_groups

WORD_END = "</w>"
# A full stop or comma at the end of a word, after a letter: there it is a token of its own.
_LAST_MARK = re.compile(rb"[.,](?=[ \n])(?<=[a-z][.,])")
PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray, dict[str, int | None]]:
    """A tokenizer, which of its ids end a word, and the ids of end marks. It is read
    once for all tasks of a Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    word_end[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
    return tokenizer, word_end, {m: vocabulary.get(f"{m}{WORD_END}") for m in ".,"}


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once.

    For tokenizers that ignore case and split at white space before anything
    else: there a text's ids are its words' ids, one after the other.
    """

    def __init__(self, path: str):
        self._tokenizer, self._word_end, self._marks = worker_tokenizer(path)
        self._ids, self._words = Ragged(), WordRows(self._tokenize)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str], together: int = 256) -> list[list[int]]:
        """Words of letters only, many to a call: each ends at a token that marks a
        word's end. Where those don't add up, word by word."""
        found = []
        for at in range(0, len(words), together):
            own = words[at : at + together]
            ids = self._encode([" ".join(own)])[0]
            ends = (np.flatnonzero(self._word_end[ids]) + 1).tolist()
            found += [ids[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(own) else self._encode(own)
        return found

    def _tokenize(self, words: list[bytes], first: int) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        # A full stop or comma after a letter is a token of its own; after "İ", which
        # ends in a combining dot in lower case, it isn't.
        stems = [t[:-1] if self._marks.get(t[-1]) is not None and t[-2:-1].lower()[-1:].isalpha() else t for t in texts]
        letters = list(dict.fromkeys(s for s in stems if s.isalpha()))
        ids = dict(zip(letters, self._encode_letters(letters)))
        others = [s for s in stems if s not in ids]
        ids |= zip(others, self._encode(others))
        self._ids.extend([ids[s] if s is t else [*ids[s], self._marks[t[-1]]] for s, t in zip(stems, texts)], first)

    def encode_group(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = []
        for text in texts:
            raw = text.encode("utf-8", "replace")
            # Special tokens are recognised in their exact case only.
            words.append((raw if b"<|" in raw else _LAST_MARK.sub(rb" \g<0>", raw.lower())).split())
        rows = self._words.rows(list(chain.from_iterable(words)))
        ends = np.concatenate(([0], np.cumsum(self._ids.sizes(rows))))
        ids = self._ids.take(rows)
        ends = ends[np.cumsum([0, *map(len, words)])].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


def token_pieces(text: Column, tokenizer_path: str, end_id: int, capacity: int) -> Column:
    """Each whole text's ids and the end id, cut into pieces of ``capacity`` ids
    and a rest: start, length and CRC-32 of the ids as little-endian 32-bit."""

    def cut(ids: np.ndarray) -> list[tuple[int, int, int, int]]:
        ids = np.append(ids, end_id).astype("<u4")
        parts = [(at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
        return [(at, len(part), zlib.crc32(part.tobytes()), len(ids)) for at, part in parts]

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = WordTokenizer(tokenizer_path)
        for texts in batches:
            yield pd.Series([cut(ids) for group in text_groups(texts) for ids in tokenizer.encode_group(group)])

    return pieces(text)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of every item: largest first, each into the first bin
    with room.

    A tournament tree holds the most room below each node, so the first bin with
    room is found by one walk from the root.
    """
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, group_size: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document with its place in a training sequence:
    ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Documents are dealt at random (by a hash) into groups of about
    ``group_size``, and each group is packed on its own, so no task sees more
    than a group and nearly all sequences are full. A null or empty text is its
    end id alone. Repeated rows are packed as often as they occur. An empty table
    gives no rows.
    """
    groups = docs.count() // group_size + 1
    pieces = docs.select(F.col(key).alias(key), F.explode(token_pieces(F.col(text), tokenizer_path, end_id, capacity)).alias("p")).select(key, "p.*")
    kind = docs.schema[key].dataType.simpleString()

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", key, "start"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(
        pack, f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
