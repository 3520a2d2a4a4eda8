"""Personal data in whole texts: fixed patterns, and a learned character tagger
for forms that the patterns don't cover."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.char_tagger import PAD, CharTagger, encode_characters
from tallyframe.llm.pii_patterns import KINDS, Span, passes_luhn, pattern_spans

LENGTH, STEP, MARGIN = 64, 32, 24
# Every kind has a digit or an @ sign, so text further than MARGIN from one holds no personal data.
_SIGN = re.compile(r"[0-9@]+")
_SPACE = re.compile(r"\s")
# Tag 0 is outside; a kind's first character and the rest of it have tags of their own.
_BEGIN = {kind: 1 + 2 * i for i, kind in enumerate(KINDS)}
TAGS = 1 + 2 * len(KINDS)


def _digits(draw: np.random.Generator, form: str) -> str:
    """``form`` with a random digit for every 0."""
    return "".join(str(draw.integers(10)) if c == "0" else c for c in form)


def _card(draw: np.random.Generator, mark: str) -> str:
    digits = str(draw.integers(3, 7)) + _digits(draw, "0" * 14)
    digits += next(str(d) for d in range(10) if passes_luhn(digits + str(d)))
    return mark.join(digits[i : i + 4] for i in range(0, 16, 4))


def _pick(draw: np.random.Generator, items: list[str]) -> str:
    return items[int(draw.integers(len(items)))]


def _insert(draw: np.random.Generator, words: list[str]) -> tuple[str, str | None]:
    """A made-up piece of personal data and its kind, or a number that is none."""
    name, host = (re.sub(r"\W|\d|_", "", _pick(draw, words))[:10] or "a" for _ in range(2))
    ending = _pick(draw, ["com", "org", "net", "example.com", "example.org", "fr", "de"])
    match int(draw.integers(9)):
        case 0 | 1:
            return f"{name}{_pick(draw, ['', '.', '_'])}{_digits(draw, _pick(draw, ['', '0', '00']))}{_pick(draw, ['@', '@', ' @ '])}{host}{_digits(draw, _pick(draw, ['', '0']))}.{ending}", "email"
        case 2:
            return ".".join(str(draw.integers(256)) for _ in range(4)), "ip"
        case 3:
            return _card(draw, _pick(draw, ["", "", " ", "-", "."])), "card"
        case 4 | 5:
            forms = ["+1 (000) 000-0000", "+1 (000) 000-0000", "(000) 000-0000", "000-000-0000", "+00 00 0000 0000", "0000 000 0000", "+000000000000"]
            return _digits(draw, _pick(draw, forms)), "phone"
        case 6:
            return f'{_pick(draw, ["token", "key", "id", "hash"])} = "{draw.bytes(20).hex()}"', None
        case 7:
            return _digits(draw, _pick(draw, ["0", "00", "000", "0.0", "00.00", "0000", "0000-00-00", "00:00", "$00", "00%", "0,000", "CC BY-NC 0.0", "version 0.", "0.0.0", "00/00/0000", "00000", "0000000"])), None
        case _:
            return _pick(draw, ["@", f"@{name}", f"{name}{_digits(draw, '00')}", f"{_digits(draw, '0')}{name}"]), None


def labelled_windows(texts: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of windows: words of the given texts with made-up personal
    data, and numbers that aren't any, set in among them."""
    draw = np.random.default_rng(seed)
    words = [w for t in texts for w in t.split() if not _SIGN.search(w)] or ["a", "text", "of", "plain", "words"]
    codes, tags = np.full((count, LENGTH), PAD, np.int64), np.zeros((count, LENGTH), np.int64)
    for row in range(count):
        text, at = " ".join(_pick(draw, words) for _ in range(int(draw.integers(1, 8)))), []
        while len(text) < LENGTH:
            own, kind = _insert(draw, words)
            text += _pick(draw, [" ", " ", " ", "\n", ": ", " ("])
            at.append((kind, len(text), len(text) + len(own)))
            text += own + _pick(draw, [" ", " ", " ", ". ", ", ", "\n", ") "]) + " ".join(_pick(draw, words) for _ in range(int(draw.integers(1, 7))))
        shift = int(draw.integers(0, max(1, len(text) - LENGTH)))
        codes[row] = encode_characters(text[shift : shift + LENGTH])
        for kind, start, end in at:
            if kind:
                a, b = max(0, start - shift), min(LENGTH, end - shift)
                if a < b:
                    tags[row, a:b] = _BEGIN[kind] + 1
                    if start >= shift:
                        tags[row, a] = _BEGIN[kind]
    return codes, tags


def fit_tagger(docs: DataFrame, text: str = "text", sample: int = 200, windows: int = 6000, steps: int = 200, hidden: int = 24) -> CharTagger:
    """A tagger trained on ``windows`` labelled windows, whose plain words come from
    about ``sample`` different texts: 300 in a row from a place in each. Texts and
    places are chosen by a hash. Without any text, a few words of its own serve."""
    own = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where("text is not null")
    different = own.agg(F.approx_count_distinct("hash")).first()[0]
    words = F.split("text", r"\s+")
    place = F.pmod(F.xxhash64("hash"), F.greatest(F.lit(1), F.size(words) - 299)).cast("int") + 1
    chosen = own.where(F.pmod("hash", F.lit(1_000_000)) < sample / max(1, different) * 1_000_000).select("hash", F.slice(words, place, 300).alias("words"))
    chosen = chosen.distinct().orderBy("hash").limit(4 * sample)
    tagger = CharTagger.new(TAGS, hidden)
    tagger.learn(*labelled_windows([" ".join(r["words"]) for r in chosen.collect()], windows), steps, batch=96)
    return tagger


def regions(text: str) -> list[tuple[int, int]]:
    """The stretches of a text within ``MARGIN`` of a digit or @ sign, and on to the
    ends of the words they would cut."""
    found: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        last = found[-1][1] if found else 0
        if m.end() + MARGIN <= last:
            continue
        start, end = max(last, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        while start > last and not text[start - 1].isspace():
            start -= 1
        end = space.start() if (space := _SPACE.search(text, end)) else len(text)
        if found and start <= last:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


# How much a window says about each of its characters: most in the middle.
_SAY = np.minimum(np.arange(1, LENGTH + 1), np.arange(LENGTH, 0, -1)).astype(np.float32)


def tagged_spans(tagger: CharTagger, texts: list[str], rows_at_once: int = 512) -> list[list[Span]]:
    """The tagger's spans in each text.

    A region is read in windows of ``LENGTH`` characters that overlap by half. At
    every character the windows' scores are averaged, the window whose middle is
    nearer counting more, and one pass over the whole region then decides, so a
    span across windows comes out in one piece.
    """
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in regions(text)]
    windows = [(k, at) for k, (_, a, b) in enumerate(places) for at in range(a, max(a + 1, b - (LENGTH - STEP)), STEP)]
    scores = [np.zeros((b - a, TAGS), np.float32) for _, a, b in places]
    say = [np.zeros((b - a, 1), np.float32) for _, a, b in places]
    for first in range(0, len(windows), rows_at_once):
        part = windows[first : first + rows_at_once]
        codes = np.full((len(part), LENGTH), PAD, np.int64)
        for row, (k, at) in enumerate(part):
            own = encode_characters(texts[places[k][0]][at : min(at + LENGTH, places[k][2])])
            codes[row, : len(own)] = own
        for (k, at), own in zip(part, tagger.emissions(codes)):
            _, a, b = places[k]
            size = min(LENGTH, b - at)
            scores[k][at - a : at - a + size] += own[:size] * _SAY[:size, None]
            say[k][at - a : at - a + size, 0] += _SAY[:size]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, a, _), own, weight in zip(places, scores, say):
        tags = tagger.best_tags(own / weight)
        for start in np.flatnonzero(tags % 2 == 1).tolist():
            end = start + 1
            while end < len(tags) and tags[end] == tags[start] + 1:
                end += 1
            found[i].append((KINDS[tags[start] // 2], a + start, a + end))
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span could be of its kind at all; a card number needs a right
    check digit."""
    number = "".join(c for c in text if "0" <= c <= "9")
    digits = len(number)
    if kind == "email":
        return "@" in text.strip("@ ") and "." in text.split("@")[-1].strip(".")
    if kind == "ip":
        return text.count(".") == 3 and 4 <= digits <= 12
    return 14 <= digits <= 19 and passes_luhn(number) if kind == "card" else 9 <= digits <= 15


def whole_words(text: str, span: Span) -> Span:
    """A span with all of the words or numbers that it begins or ends in."""
    kind, start, end = span
    while start and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return kind, start, end


def all_spans(text: str, tagged: list[Span]) -> list[Span]:
    """The pattern matches, and the tagger's plausible spans that touch none."""
    base = pattern_spans(text)
    tagged = dict.fromkeys(whole_words(text, s) for s in tagged)
    more = [s for s in tagged if plausible(s[0], text[s[1] : s[2]]) and all(s[2] <= a or b <= s[1] for _, a, b in base)]
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) if more else base


SPANS = "array<struct<kind: string, start: int, end: int>>"


def _found(tagger: CharTagger, texts: pd.Series) -> list[tuple[list[Span], list[Span]]]:
    """The pattern matches and all spans of each text."""
    # Most texts have no digit or @ sign and need no further look.
    signed = {i: t for i, t in enumerate(texts) if t and _SIGN.search(t)}
    out: list[tuple[list[Span], list[Span]]] = [([], [])] * len(texts)
    for (i, t), tagged in zip(signed.items(), tagged_spans(tagger, list(signed.values()))):
        out[i] = (pattern_spans(t), all_spans(t, tagged))
    return out


def find_personal_data(text: Column, tagger: CharTagger) -> Column:
    """``struct(base, spans)`` of each whole text: the pattern matches, and these
    with what the tagger adds; ends are exclusive. Null and empty texts have none."""

    @F.pandas_udf(f"struct<base: {SPANS}, spans: {SPANS}>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(_found(tagger, texts), columns=["base", "spans"])

    return find(text)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by ``<kind>``; overlapping spans become one
    mask, named after the first."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(text: Column, tagger: CharTagger) -> Column:
    """Each whole text with its personal data replaced by ``<kind>``; null stays null."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(t, spans) if spans else t for t, (_, spans) in zip(texts, _found(tagger, texts))], dtype=object)

    return mask(text)
