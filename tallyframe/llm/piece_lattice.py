"""Encoding with SentencePiece vocabularies: the several best segmentations of a
text, not only the first."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.word_rows import Ragged, WordRows, text_groups

SPACE = "▁"


class Segmentation(NamedTuple):
    """Piece ids and their summed log10 weight."""

    score: float
    ids: tuple[int, ...]


class PieceLattice:
    """Segments text into the pieces of a SentencePiece model and back.

    A piece weighs its log-probability where the model holds one. Merge-based
    models hold only ranks, so there a piece weighs the log-probability that
    Zipf's law gives to its rank. Characters outside the vocabulary become their
    UTF-8 bytes. Text is cut before each space, as no piece has a space after
    another character, and around line ends where no piece joins one to another
    character; every cut part is a lattice of its own.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in normal}
        ranked = len(scores) > 2 and all(float(s).is_integer() for s in scores.values())
        if ranked:
            total = math.log10(sum(1 / (r + 1) for r in range(len(normal))))
            order = sorted(normal, key=lambda i: (-scores[i], i))
            scores = {i: -math.log10(r + 1) - total for r, i in enumerate(order)}
        else:
            scores = {i: s / math.log(10) for i, s in scores.items()}
        self._text = {i: model.id_to_piece(i) for i in normal}
        self._pieces = {self._text[i]: (scores[i], i) for i in normal}
        self._bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        self._byte_of = {i: b for b, i in self._bytes.items()}
        self._unknown = model.unk_id()
        self._rare = min(scores.values(), default=0.0) - 1
        # Every beginning of a piece, so that a search stops where none goes on.
        self._starts = {piece[:i]: () for piece in self._pieces for i in range(1, len(piece))}
        self._starts |= {piece: (weight, (i,)) for piece, (weight, i) in self._pieces.items()}
        self._prefixed = model.encode("a") and model.id_to_piece(model.encode("a")[0]).startswith(SPACE)
        line_end = "" if any("\n" in piece and len(piece) > 1 for piece in self._pieces) else "\n"
        self._cut = re.compile(f"{SPACE}*[^{SPACE}{line_end}]+|{SPACE}+|\n").findall
        self._trie = PieceTrie(self._starts)

    def _edges(self, part: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each place, the pieces that end there: start, weight and ids."""
        edges, known, size = [[] for _ in range(len(part) + 1)], self._starts, len(part)
        for start in range(size):
            end = start + 1
            while end <= size and (own := known.get(part[start:end])) is not None:
                if own:
                    edges[end].append((start, *own))
                end += 1
            if part[start] not in self._pieces:
                raw = part[start].encode("utf-8", "replace")
                ids = tuple(self._bytes.get(b, self._unknown) for b in raw) if self._bytes else (self._unknown,)
                edges[start + 1].append((start, self._rare * len(ids), ids))
        return edges

    def part_best(self, part: str, count: int) -> list[Segmentation]:
        """The ``count`` best segmentations of a part, best first.

        A forward pass finds the best score up to each place. Going back from the
        end, that score is exactly what is still to come, so the search takes up
        whole segmentations in order and none in vain. Among equals it follows the
        one nearest its end, so that long runs of one letter take no longer.
        """
        edges, ahead = self._edges(part), [0.0]
        for own in edges[1:]:
            ahead.append(max([ahead[start] + weight for start, weight, _ in own]))
        found, made, queue = [], 0, [(-ahead[-1], len(part), 0, 0.0, None)]
        while queue and len(found) < count:
            _, place, _, behind, taken = heappop(queue)
            if place == 0:
                ids = []
                while taken:
                    own, taken = taken
                    ids += own
                found.append(Segmentation(behind, tuple(ids)))
                continue
            for start, weight, ids in edges[place]:
                made += 1
                total = behind + weight
                heappush(queue, (round(-total - ahead[start], 7), start, made, total, (ids, taken)))
        return found

    def parts(self, text: str) -> list[str]:
        """The text with visible spaces, cut into independent parts."""
        return self._cut((SPACE if self._prefixed else "") + text.replace(" ", SPACE)) if text else []

    def parts_best(self, parts: list[str], longest: int = 64) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """For each part the score of its best segmentation, what the second best
        loses against it (infinite if there is none), and the best one's ids.

        Gives what the first two results of ``part_best`` would, for thousands of
        parts at a time. Very long parts and those with characters outside the
        vocabulary are searched one by one.
        """
        scores, losses, runs = np.empty(len(parts)), np.empty(len(parts)), Ragged()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        plain = (sizes <= longest) & self._trie.spells(parts, sizes)
        single, many = np.flatnonzero(~plain), np.flatnonzero(plain)
        for i in single.tolist():
            best = self.part_best(parts[i], 2)
            scores[i], losses[i] = best[0].score, best[0].score - best[1].score if len(best) > 1 else math.inf
            runs.extend([best[0].ids], len(runs))
        many = many[np.argsort(sizes[many], kind="stable")]
        for at in range(0, len(many), 8192):
            own = many[at : at + 8192]
            scores[own], losses[own], ids, counts = self._trie.best([parts[i] for i in own.tolist()])
            runs.append(ids, counts)
        return scores, losses, runs.reordered(np.argsort(np.concatenate((single, many))))

    def decode_raw(self, ids: list[int] | tuple[int, ...]) -> str:
        """The text of piece ids with visible spaces."""
        if self._byte_of.keys().isdisjoint(ids):
            return "".join([self._text.get(i, "�") for i in ids])
        out, held = [], bytearray()
        for i in ids:
            if i in self._byte_of:
                held.append(self._byte_of[i])
                continue
            out.append(held.decode("utf-8", "replace"))
            held.clear()
            out.append(self._text.get(i, "�"))
        return "".join(out) + held.decode("utf-8", "replace")

    def decode(self, ids: list[int] | tuple[int, ...]) -> str:
        """The text of piece ids; byte pieces are joined to characters again."""
        text = self.decode_raw(ids)
        return (text.removeprefix(SPACE) if self._prefixed else text).replace(SPACE, " ")


class PieceTrie:
    """The pieces as a trie in arrays, which many parts walk at the same time."""

    def __init__(self, starts: dict[str, tuple]):
        """``starts`` holds every beginning of a piece, with the weight and ids of
        those that are pieces."""
        state = {"": 0} | {start: i for i, start in enumerate(sorted(starts, key=len), 1)}
        letters = sorted({start[-1] for start in starts})
        self._letter = np.zeros(0x110000, np.int64)
        self._letter[list(map(ord, letters))] = np.arange(1, len(letters) + 1)
        self._width = len(letters) + 1
        keys = np.array([state[s[:-1]] * self._width + self._letter[ord(s[-1])] for s in starts], np.int64)
        order = np.argsort(keys)
        self._keys, self._next = keys[order], np.array([state[s] for s in starts], np.int64)[order]
        self._weight, self._id = np.full(len(state), -np.inf), np.zeros(len(state), np.int64)
        for start, own in starts.items():
            if own:
                self._weight[state[start]], self._id[state[start]] = own[0], own[1][0]

        self._alone = np.zeros(0x110000, bool)
        self._alone[[ord(start) for start, own in starts.items() if own and len(start) == 1]] = True

    def spells(self, parts: list[str], sizes: np.ndarray) -> np.ndarray:
        """Whether each character of a part is a piece by itself."""
        alone = self._alone[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        return np.logical_and.reduceat(alone, np.cumsum(sizes) - sizes)

    def _matches(self, letters: np.ndarray, n: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each piece length, the weight and id of the piece that starts at each
        place. Places of all parts alternate, so the next one is ``n`` further on."""
        weights, ids = [], []
        at = np.flatnonzero(letters)
        state = np.zeros_like(at)
        while True:
            inside = at + len(weights) * n < len(letters)
            at = at[inside]
            key = state[inside] * self._width + letters[at + len(weights) * n]
            row = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found = self._keys[row] == key
            at, state = at[found], self._next[row[found]]
            if not len(at):
                return weights, ids
            weights.append(np.full(len(letters), -np.inf))
            ids.append(np.zeros(len(letters), np.int64))
            weights[-1][at], ids[-1][at] = self._weight[state], self._id[state]

    def best(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The best scores, the losses of the second best, the best ids of all parts
        one after the other, and how many each part has.

        The forward pass keeps, for every place, the best score up to it, the piece
        that reaches it and the least loss by another piece. With these exact scores
        ahead, a search from the end only ever takes the best piece; the second best
        segmentation leaves that path once, where it loses least.
        """
        n, sizes = len(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        most, each = int(sizes.max()), np.arange(n)
        letters = np.zeros((n, most), np.int64)
        letters[np.arange(most) < sizes[:, None]] = self._letter[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        weights, ids = self._matches(letters.T.ravel(), n)
        ahead, taken, spare = np.zeros((most + 1, n)), np.zeros((most + 1, n), np.int64), np.full((most + 1, n), np.inf)
        for place in range(1, most + 1):
            lengths = range(1, min(len(weights), place) + 1)
            reached = np.stack([ahead[place - k] + weights[k - 1][(place - k) * n : (place - k + 1) * n] for k in lengths])
            ahead[place] = reached.max(0)
            with np.errstate(invalid="ignore"):
                lost = np.nan_to_num(ahead[place] - reached, nan=np.inf, posinf=np.inf)
            # The longest piece among equals.
            taken[place] = len(lost) - np.argmax(lost[::-1] < 5e-8, 0)
            lost[taken[place] - 1, each] = np.inf
            spare[place] = lost.min(0)
        place, losses, path = sizes.copy(), np.full(n, np.inf), np.full((n, most), -1, np.int64)
        pieces, going = np.stack(ids), each
        while len(going):
            end = place[going]
            losses[going] = np.minimum(losses[going], spare[end, going])
            length = taken[end, going]
            place[going] = start = end - length
            path[going, start] = pieces[length - 1, start * n + going]
            going = going[start > 0]
        return ahead[sizes, each], losses, path[path >= 0], (path >= 0).sum(1)


class TextSegmenter:
    """The best segmentations of whole texts, each distinct part searched once.

    Only the parts that can vary in a text are searched for more than the best.
    """

    def __init__(self, lattice: PieceLattice, count: int):
        self._lattice, self._count = lattice, count
        self._figures, self._ids = np.empty((0, 3)), Ragged()
        self._more: dict[str, tuple[list[Segmentation], bool]] = {}
        self._rows = WordRows(self._search)

    def _search(self, parts: list[str], first: int) -> None:
        scores, losses, runs = self._lattice.parts_best(parts)
        exact = [self._lattice.decode_raw(ids) == part for ids, part in zip(runs.lists(), parts)]
        self._figures = np.concatenate((self._figures[:first], np.column_stack((scores, losses, exact))))
        self._ids.cut(first)
        self._ids.append(runs.values, runs.lengths)
        if not first:
            self._more.clear()

    def _part_best(self, part: str) -> tuple[list[Segmentation], bool]:
        """A part's best segmentations, and whether all decode to it."""
        if part not in self._more:
            best = self._lattice.part_best(part, self._count)
            self._more[part] = best, all(self._lattice.decode_raw(s.ids) == part for s in best)
        return self._more[part]

    def group_best(self, texts: list[str]) -> Iterator[tuple[list[float], list[dict[int, Segmentation]], np.ndarray, bool]]:
        """For each text: the scores of its best segmentations, the parts that each
        of these segments otherwise than best, the parts' rows, and whether all
        decode to the text.

        Parts are independent. A segmentation that changes a part with a large loss
        is beaten by all those that change one part with a smaller loss, so only the
        parts with the smallest losses can vary.
        """
        parts = [self._lattice.parts(text) for text in texts]
        every, at = self._rows.rows(list(chain.from_iterable(parts))), 0
        for text, own in zip(texts, parts):
            rows = every[at : at + len(own)]
            at += len(own)
            scores, losses, exact = self._figures[rows].T
            few = min(self._count - 1, len(rows))
            varied = np.argpartition(losses, few - 1)[:few].tolist() if few else []
            # A visible space in the text itself decodes to a plain one.
            choices, whole = [(0.0, ())], SPACE not in text and bool(exact.all())
            for i in sorted(varied):
                best, decodes = self._part_best(own[i])
                more = [(lost + best[0].score - s.score, (*chosen, (i, s)) if k else chosen) for lost, chosen in choices for k, s in enumerate(best)]
                choices, whole = nsmallest(self._count, more, key=lambda choice: choice[0]), whole and decodes
            base = float(scores.sum())
            yield [base - lost for lost, _ in choices], [dict(chosen) for _, chosen in choices], rows, whole

    def ids(self, rows: np.ndarray, chosen: dict[int, Segmentation]) -> np.ndarray:
        """The ids of the parts in these rows, each segmented best unless chosen otherwise."""
        best = self._ids.take(rows)
        if not chosen:
            return best
        ends, at, runs = np.concatenate(([0], np.cumsum(self._ids.sizes(rows)))), 0, []
        for i in sorted(chosen):
            runs += [best[at : ends[i]], np.array(chosen[i].ids, best.dtype)]
            at = ends[i + 1]
        return np.concatenate([*runs, best[at:]])

    def best(self, text: str) -> list[Segmentation]:
        """The text's best segmentations, best first."""
        (scores, choices, rows, _), = self.group_best([text])
        return [Segmentation(score, tuple(self.ids(rows, chosen).tolist())) for score, chosen in zip(scores, choices)]


SEGMENTED = "array<struct<score: double, ids: array<int>>>"


def segment_text(text: Column, model_path: str, count: int) -> Column:
    """The ``count`` best segmentations of each whole text, best first, as
    ``array<struct<score, ids>>``. Null and empty texts have one, without ids."""

    @F.pandas_udf(SEGMENTED)
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        segmenter = TextSegmenter(PieceLattice(model_path), count)
        for texts in batches:
            yield pd.Series([[(s.score, list(s.ids)) for s in segmenter.best(text or "")] for text in texts])

    return segment(text)


def segmentation_digest(text: Column, model_path: str, count: int) -> Column:
    """What ``segment_text`` finds, without the ids: for each whole text the number
    of pieces and the CRC-32 of the best ids (little-endian 32-bit), the scores best
    first, whether every segmentation decodes to the text, and the CRC-32 of the
    ids of each segmentation, best first."""

    @F.pandas_udf("struct<n_pieces: bigint, ids_crc32: bigint, scores: array<double>, round_trip: boolean, all_crc32: array<bigint>>")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segmenter = TextSegmenter(PieceLattice(model_path), count)
        for texts in batches:
            rows = []
            for group in text_groups(texts):
                for scores, choices, parts, exact in segmenter.group_best(group):
                    found = [segmenter.ids(parts, chosen).astype("<u4") for chosen in choices]
                    digests = [zlib.crc32(ids.tobytes()) for ids in found]
                    rows.append((len(found[0]), digests[0], scores, exact, digests))
            yield pd.DataFrame(rows, columns=["n_pieces", "ids_crc32", "scores", "round_trip", "all_crc32"])

    return digest(text)
