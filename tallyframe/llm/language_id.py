"""Language identification: known words by their frequency in each language,
unknown words by shorter and shorter character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.word_rows import WordRows, text_groups
from tallyframe.session import materialize

LONGEST = 5
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_EDGE = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„’¡¿…—–"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: a row for every known word and n-gram. Texts in
    which it knows nothing are put down to the ``usual`` language."""

    languages: list[str]
    usual: int
    words: dict[str, int]
    grams: dict[str, int]
    word_table: np.ndarray
    gram_table: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency by language; zeros for a word without letters or without
        any known n-gram."""
        word = word.lower().strip(_EDGE)
        if not _LETTER.search(word):
            return np.zeros(len(self.languages))
        if (known := self.words.get(word)) is not None:
            return self.word_table[known]
        marked = f" {word} "
        for size in range(min(LONGEST, len(marked)), 0, -1):
            found = [g for i in range(len(marked) - size + 1) if (g := self.grams.get(marked[i : i + size])) is not None]
            if found:
                return self.gram_table[found].mean(axis=0)
        return np.zeros(len(self.languages))


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts)))


def _gram_frequencies(words: list[str], counts: np.ndarray) -> tuple[dict[str, int], np.ndarray]:
    """The n-grams of words between spaces, and their log frequencies among those of
    their length."""
    rows: dict[str, int] = {}
    pairs = [(rows.setdefault(gram, len(rows)), at)
             for at, word in enumerate(words) for size in range(1, LONGEST + 1) for i in range(len(word) + 3 - size)
             if (gram := f" {word} "[i : i + size]) != " "]
    table = np.zeros((len(rows), counts.shape[1]))
    if pairs:
        gram, word = np.array(pairs).T
        np.add.at(table, gram, np.log1p(counts)[word])
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    for size in np.unique(sizes):
        table[sizes == size] = _log_frequencies(table[sizes == size])
    return rows, table


def fit_language_model(docs: DataFrame, sample_docs: int = 1000, vocabulary: int = 50_000, gram_words: int = 20_000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from about ``sample_docs`` different texts of each language, chosen by a
    hash. It keeps each language's ``vocabulary`` most frequent words, and the n-grams
    of its first ``gram_words``.

    These bounds keep the model small enough to send to every task, and hold for each
    language by itself, however many texts others have. Copies of a text count as one.
    Rows with a null text or language teach nothing; without any, every text is
    undetermined.
    """
    usable = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: (r["texts"], r["n"]) for r in usable.groupBy("lang", F.xxhash64("text").alias("h")).count().groupBy("lang").agg(F.count("*").alias("texts"), F.sum("count").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], 0, {}, {}, np.zeros((0, 0)), np.zeros((0, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k][0]))]), F.col("lang"))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    raw = chosen.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counted = raw.withColumn("word", F.btrim("word", F.lit(_EDGE))).where("word != ''").groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counted = materialize(counted.withColumn("place", place), "language-words")
    kept = F.broadcast(counted.where(F.col("place") <= vocabulary).select("word").distinct())  # at most `vocabulary` for each language
    table = counted.join(kept, "word").groupBy("word").agg(F.min("place").alias("place"), *[F.sum(F.when(F.col("lang") == k, F.col("count")).otherwise(0)).alias(f"n{i}") for i, k in enumerate(languages)])
    most = table.orderBy("place", "word").toPandas()
    words, counts = most["word"].tolist(), most[[f"n{i}" for i in range(len(languages))]].to_numpy(float)
    first = int((most["place"] <= gram_words).sum())
    grams, gram_table = _gram_frequencies(words[:first], counts[:first])
    usual = max(range(len(languages)), key=lambda i: sizes[languages[i]][1])
    return LanguageModel(languages, usual, {w: i for i, w in enumerate(words)}, grams, _log_frequencies(counts), gram_table)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of each whole text: the likeliest language and its
    share of the likelihood. Null texts and texts without a letter are ``und``, and
    texts with no word or character that the model knows, such as those in another
    script, the most usual language; both have score 0."""

    @F.pandas_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = np.zeros((0, len(model.languages)))

        def fill(words: list[str], first: int) -> None:
            nonlocal scores
            scores = np.concatenate((scores[:first], [model.word_scores(w) for w in words]))

        def best(total: np.ndarray, words: list[str]) -> tuple[str, float]:
            if not words:
                return UNDETERMINED, 0.0
            if not total.any():
                return model.languages[model.usual], 0.0
            likely = np.exp(total - total.max())
            return model.languages[int(np.argmax(total))], float(likely.max() / likely.sum())

        store = WordRows(fill)
        for texts in batches:
            found = []
            for group in text_groups(texts):
                words = [t.split() if model.languages and _LETTER.search(t) else [] for t in group]
                rows = store.rows(list(chain.from_iterable(words)))
                sizes = np.array([len(w) for w in words])
                total = np.zeros((len(group), max(1, len(model.languages))))
                if len(rows):
                    # reduceat can't sum an empty run, so only texts with words take part.
                    total[sizes > 0] = np.add.reduceat(scores[rows], (np.cumsum(sizes) - sizes)[sizes > 0], axis=0)
                found += map(best, total, words)
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)
