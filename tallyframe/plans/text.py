"""Word statistics over lines of plain-text files.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed. A token's word deletes everything but ASCII letters and digits ('café'
gives 'caf', '--' gives the empty word). The case-sensitive and upper-cased
counts keep the empty word; the lower-cased statistics drop it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.formats import tab_line
from tallyframe.functions.text import clean_word, length_band, token_array, utf16_length, word_label
from tallyframe.operators.aggregates import count_by
from tallyframe.operators.ranking import top_k, top_k_per_group
from tallyframe.operators.sketches import frequent_items
from tallyframe.session import materialize
from tallyframe.sources.sinks import write_lines, write_routed, write_table
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import scan_lines


def tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(token_array("line")).alias("token"))


def lower_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per non-empty lower-cased cleaned word."""
    w = tokens(lines, *keep).select(*keep, F.lower(clean_word("token")).alias("word"))
    return w.where(F.col("word") != "")


def word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive count of each cleaned word, the empty word included."""
    return count_by(tokens(lines).select(clean_word("token").alias("word")), ["word"], "n")


def word_counts_by_length_band(lines: DataFrame) -> DataFrame:
    """Upper-cased word counts with word length and length band (route 0: 0-5,
    1: 6-7, 2: 8-10, 3: 11 and more). Upper-casing happens before grouping."""
    w = tokens(lines).select(F.upper(clean_word("token")).alias("word"))
    counts = w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("word").cast("int")
    return counts.select(length_band(length).cast("int").alias("route"), "word", length.alias("word_length"), "n")


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Token occurrences per uncleaned token length in UTF-16 code units."""
    return count_by(tokens(lines).select(utf16_length("token").alias("word_length")), ["word_length"], "n")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased words, ties to the smaller word."""
    counts = lower_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("word")], k).select("rank", "word", "n")


def approx_top_words(lines: DataFrame, k: int = 100, counters: int = 1000) -> DataFrame:
    """The ``k`` most frequent lower-cased words with estimated counts, from
    per-partition summaries of at most ``counters`` counters each (see
    :mod:`tallyframe.operators.sketches`): an estimate is never below the true
    count and at most total words / (counters + 1) above it."""
    cand = frequent_items(lower_words(lines), "word", counters).select("word", F.col("est").alias("est_n"))
    return top_k(cand, [F.col("est_n").desc(), F.col("word")], k).select("rank", "word", "est_n")


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """Count of each lower-cased word within each file."""
    return lower_words(lines, "file_name").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


def word_file_index(lines: DataFrame) -> DataFrame:
    """For each word: the sorted distinct files containing it, their number,
    and its total occurrences. Built from per-file counts, so each file
    contributes one entry per word."""
    per_file = word_counts_per_file(lines)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").alias("n"),
        F.sort_array(F.collect_list("file_name")).alias("files"),
    )


def word_bigram_counts(lines: DataFrame) -> DataFrame:
    """Count of each pair of consecutive lower-cased words within a line."""
    words = F.filter(F.transform(token_array("line"), lambda t: F.lower(clean_word(t))), lambda w: w != "")
    per_line = lines.select(words.alias("w"))
    pairs = per_line.select(
        F.explode(F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))))).alias("p")
    )
    return pairs.select(F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second")).groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("n")
    )


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """Lines, blank lines, tokens and the largest token count of a line, per file."""
    per_line = lines.select("file_name", F.size(token_array("line")).alias("k"))
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("k") == 0, 1)).alias("n_blank"),
        F.sum("k").cast("bigint").alias("n_tokens"),
        F.max("k").cast("bigint").alias("max_tokens"),
    )


def text_token_totals(lines: DataFrame) -> DataFrame:
    """One row of totals that tie the text statistics together: files, lines,
    tokens, tokens with no ASCII letter or digit, distinct case-sensitive
    words and distinct upper-cased words."""
    t = lines.select("file_name", F.posexplode_outer(token_array("line")).alias("pos", "token"))
    t = t.withColumn("word", clean_word("token"))
    return t.agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_lines"),
        F.count("token").alias("n_tokens"),
        F.count(F.when(F.col("word") == "", 1)).alias("n_empty_words"),
        F.count_distinct("word").alias("n_distinct_words"),
        F.count_distinct(F.upper("word")).alias("n_distinct_upper"),
    )


def approx_distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact word count and HyperLogLog++ distinct-word estimate per file;
    files with no words give 0 and 0."""
    w = lines.select("file_name", F.explode_outer(token_array("line")).alias("token"))
    w = w.select("file_name", F.lower(clean_word("token")).alias("word"))
    w = w.withColumn("word", F.when(F.col("word") != "", F.col("word")))
    return w.groupBy("file_name").agg(
        F.count("word").alias("n_words"), F.approx_count_distinct("word", rsd).alias("approx_distinct")
    )


def word_tfidf(lines: DataFrame, number: str | None = None) -> DataFrame:
    """tf, idf = ln(N / df) and tf * idf of each word in each file, where a
    document is a file and N counts every file, with words or not. A column
    ``number``, if wanted, gives each word a number of its own.

    Text is tokenized once: the counts per file and word are stored, aggregated
    per file and per word, and joined with both, so a word that is in every file
    can be split over tasks. The totals per file are stored too: Spark then knows
    their size, and doesn't shuffle all counts to meet a few files."""
    per_file = materialize(word_counts_per_file(lines), "words_per_file")
    n_docs = lines.select(F.count_distinct("file_name")).scalar()
    totals = materialize(per_file.groupBy("file_name").agg(F.sum("n").alias("_total")), "words_in_files")
    files = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    if number:
        # Stored, so that a lost executor changes no numbers.
        files = materialize(files.withColumn(number, F.monotonically_increasing_id()), "words-numbered")
    out = per_file.join(totals, "file_name").join(files, "word").select(
        "file_name", "word", *([number] if number else []), (F.col("n") / F.col("_total")).alias("tf"), F.log(n_docs.cast("double") / F.col("_df")).alias("idf"))
    return out.withColumn("tfidf", F.col("tf") * F.col("idf"))


# Words compared at once, and the most that the files of one task hold on average.
WORDS_AT_ONCE, TASK_WORDS, BLOCK_FILES = 4096, 1_000_000, 1000


def _closest_files(k: int):
    """For the files on a line of the grid: the ``k`` files most like each of them.
    Files of one block share many lines; they are compared on that with slope 0."""

    def closest(line: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        files, first, file = np.unique(rows["file"].to_numpy(), return_index=True, return_inverse=True)
        block = rows["block"].to_numpy()[first]
        word = pd.factorize(rows["word"])[0]
        by_word = np.argsort(word, kind="stable")
        file, word, weight = file[by_word], word[by_word], rows["weight"].to_numpy()[by_word]
        alike = np.zeros((len(files), len(files)))
        for start in range(0, int(word[-1]) + 1, WORDS_AT_ONCE):
            part = slice(*np.searchsorted(word, [start, start + WORDS_AT_ONCE]))
            weights = np.zeros((len(files), WORDS_AT_ONCE))
            weights[file[part], word[part] - start] = weight[part]
            alike += weights @ weights.T
        alike = alike.round(6)
        if line[0] == 0:
            np.fill_diagonal(alike, 0)
        else:
            alike[block[:, None] == block] = 0
        # Files are in order, so a stable sort puts the smaller name first among equals.
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"file": files.repeat(best.shape[1]), "other": files[best.ravel()], "similarity": np.take_along_axis(alike, best, axis=1).ravel()})
        return found[found["similarity"] > 0]

    return closest


def grid_side(least: float) -> int:
    """The smallest prime from ``least`` on, or 1."""
    side = max(1, math.ceil(least))
    while any(side % d == 0 for d in range(2, math.isqrt(side) + 1)):
        side += 1
    return side


def by_grid_line(rows: DataFrame, key: str, side: int) -> GroupedData:
    """Deals keys to the blocks of a square grid, and groups the rows by the lines
    through their block, that is by ``slope`` and ``start``.

    Lines go on at the opposite edge. As ``side`` is prime, any two blocks lie on
    exactly one line together, and a line has only ``side`` blocks.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(side * side)))
    x, y = F.col("block") % side, F.floor(F.col("block") / side)
    # The last slope stands for upright lines.
    slopes = F.sequence(F.lit(0), F.lit(side if side > 1 else 0))
    met = dealt.withColumn("slope", F.explode(slopes))
    return met.groupBy("slope", F.when(F.col("slope") == side, x).otherwise(F.pmod(y - F.col("slope") * x, F.lit(side))).alias("start"))


def related_files(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` files closest in subject to each file: the cosine of the angle
    between their words' tf-idf values, to six decimals, ties to the smaller name.

    Files are dealt to the blocks of a grid, and each line of the grid is one task of
    bounded size, which returns only the ``k`` best per file. Any two blocks share one
    line, so all files meet, no pairs of files are shuffled, and a word that most
    files have makes no task larger. Files and words
    are numbered first, files in the order of their names: a block of numbers takes
    a small part of the memory that its names and words would. Words that every
    file has weigh nothing and are left out.
    """
    profile = materialize(word_tfidf(lines, "number").where("tfidf > 0").select("file_name", "number", "tfidf"), "file-words")
    files = profile.groupBy("file_name").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    files = materialize(files.orderBy("file_name").withColumn("file", F.monotonically_increasing_id()), "files-numbered")
    n_words, n_files = profile.count(), files.count()
    profile = profile.join(files, "file_name").select("file", F.col("number").alias("word"), (F.col("tfidf") / F.col("length")).alias("weight"))
    met = by_grid_line(profile, "file", grid_side(max(n_words / TASK_WORDS, n_files / BLOCK_FILES)))
    # Stored, so that a lost executor costs no comparisons done before.
    best = materialize(met.applyInPandas(_closest_files(k), "file long, other long, similarity double"), "files-compared")
    best = top_k_per_group(best, ["file"], [F.desc("similarity"), F.col("other")], k)
    others = files.select(F.col("file").alias("other"), F.col("file_name").alias("other_file"))
    return best.join(files, "file").join(others, "other").select("file_name", "rank", "other_file", "similarity")


def _t(spark, root):
    return read_table(spark, root, "text_lines")


def word_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(_t(spark, root))


def word_counts_by_length_band_query(spark: SparkSession, root: str) -> DataFrame:
    return word_counts_by_length_band(_t(spark, root))


def word_length_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return word_length_histogram(_t(spark, root))


def top_words_query(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_t(spark, root))


def approx_top_words_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_words(_t(spark, root))


def word_counts_per_file_query(spark: SparkSession, root: str) -> DataFrame:
    return word_counts_per_file(_t(spark, root))


def word_file_index_query(spark: SparkSession, root: str) -> DataFrame:
    return word_file_index(_t(spark, root))


def word_bigram_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return word_bigram_counts(_t(spark, root))


def line_stats_per_file_query(spark: SparkSession, root: str) -> DataFrame:
    return line_stats_per_file(_t(spark, root))


def text_token_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return text_token_totals(_t(spark, root))


def approx_distinct_words_per_file_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words_per_file(_t(spark, root))


def word_tfidf_query(spark: SparkSession, root: str) -> DataFrame:
    return word_tfidf(_t(spark, root))


def related_files_query(spark: SparkSession, root: str) -> DataFrame:
    return related_files(_t(spark, root))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines from a Parquet table with a ``line`` column, or from plain-text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_lines(spark, path, with_position=True)


def write_word_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``word<TAB>n`` ordered by word bytes; fails if the output exists."""
    write_lines(word_counts(read_lines(spark, input_path)), output_path, tab_line("word", "n"), [F.col("word")])


def write_word_counts_by_length_band(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Each length band to ``route=<n>/``, lines ``<WORD - length><TAB>n`` ordered by word."""
    df = word_counts_by_length_band(read_lines(spark, input_path))
    write_routed(df, output_path, "route", tab_line(word_label("word", "word_length"), "n"), [F.col("word")])


def write_word_length_histogram(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``length<TAB>n`` ordered numerically."""
    df = word_length_histogram(read_lines(spark, input_path))
    write_lines(df, output_path, tab_line("word_length", "n"), [F.col("word_length")])


def write_word_file_index(spark: SparkSession, root: str, output_path: str) -> None:
    """The inverted index as a Parquet table keyed (and sorted) by word."""
    write_table(word_file_index(_t(spark, root)).orderBy("word"), output_path)


