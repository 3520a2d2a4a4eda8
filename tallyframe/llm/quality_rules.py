"""Rules that reject broken documents, in built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import WHITE_SPACE, words_of
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, marks: str) -> Column:
    return F.length(F.translate(text, marks, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the array holds more
    than once, overlapping runs and first occurrences included."""

    def covered(runs: Column) -> Column:
        # Sorting brings equal runs together; their starts then cover up to `window` words each.
        order = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def starts(rows: Column) -> Column:
            last = F.size(rows) - 1
            twin = lambda row, i: ((i > 0) & (row.run == F.get(rows, i - 1).run)) | ((i < last) & (row.run == F.get(rows, i + 1).run))
            return F.sort_array(F.transform(F.filter(rows, twin), lambda row: row.at))

        step = lambda state, at: F.struct((state.total + F.least(F.lit(window), at - state.at)).alias("total"), at.alias("at"))
        zero = F.struct(F.lit(0).alias("total"), F.lit(-window).alias("at"))
        return F.aggregate(_bound(order, starts), zero, step, lambda state: state.total)

    def count(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(own) - window), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(window)]))
        return F.when(F.size(own) > window, _bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))).otherwise(0)

    # Hashed once each, since a run is hashed for every word in it.
    return _bound(F.transform(words, lambda word: F.xxhash64(word)), count).cast("long")


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Word, symbol, repeated-line and repeated-word counts of whole texts."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": _without(text, WHITE_SPACE).cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def distinct_sums(rows: DataFrame, by: list[str], value: Column) -> DataFrame:
    """``(*by, n)``: sums in which all copies of a text count as one. Column
    ``copies`` says how many rows have a row's text; those add equal values."""
    each = rows.groupBy(*by, "copies").agg(F.sum(value).alias("n"))
    return each.groupBy(*by).agg(F.sum(F.col("n") / F.col("copies")).alias("n"))


def common_words(rows: DataFrame, share: float, buckets: int = 4096) -> DataFrame:
    """``(lang, common, all_uses)``: the words that make up at least ``share`` of
    all words of a language, so at most ``1 / share`` of them, and how often they
    and then all others occur.

    Words are first counted by hash bucket. A common word's bucket holds at least its
    share, so only words of such buckets, again few, are then counted one by one.
    """
    totals = distinct_sums(rows, ["lang"], F.col("n_words")).withColumnRenamed("n", "total")
    totals, _ = broadcast_if_small(materialize(totals, "language-totals"))
    words = rows.select("lang", "copies", F.explode(words_of(F.col("folded"))).alias("word"))
    words = words.withColumn("bucket", F.xxhash64("word").bitwiseAND(buckets - 1).cast("int"))
    full = distinct_sums(words, ["lang", "bucket"], F.lit(1)).join(totals, "lang").where(F.col("n") >= share * F.col("total"))
    full, _ = broadcast_if_small(materialize(full.select("lang", "bucket"), "common-buckets"))
    counts = distinct_sums(words.join(full, ["lang", "bucket"]), ["lang", "word"], F.lit(1))
    often = counts.join(totals, "lang").where(F.col("n") >= share * F.col("total"))
    found = often.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("c"), F.first("total").alias("total"))
    others = F.col("total") - F.aggregate("c.n", F.lit(0.0), lambda a, b: a + b)
    return found.select("lang", F.col("c.word").alias("common"), F.concat("c.n", F.array(others)).alias("all_uses"))


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """The distance, 0 to 1, of two histograms with the same bins."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def distance(pair: Column) -> Column:
        shares = F.zip_with(pair.a, pair.b, lambda a, b: F.struct((a / pair.sum_a).alias("p"), (b / pair.sum_b).alias("q")))
        terms = F.transform(shares, lambda s: part(s.p, (s.p + s.q) / 2) + part(s.q, (s.p + s.q) / 2))
        return F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))

    pair = F.struct(counts.alias("a"), reference.alias("b"), total(counts).alias("sum_a"), total(reference).alias("sum_b"))
    return _bound(pair, lambda p: F.when((p.sum_a > 0) & (p.sum_b > 0), distance(p)).otherwise(0.0))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", min_words: int = 20, repeated_percent: int = 30,
                  guard_words: int = 40, kind_limit: float = 0.26, word_limit: float = 0.31, common_share: float = 0.005) -> DataFrame:
    """``key``, the counts of ``text_measures``, ``base_failed``, the distances
    ``kind_distance`` and ``word_distance``, and ``kept`` for every row.

    A document fails the base rule with fewer than ``min_words`` words or more
    than ``repeated_percent`` of them in repeated runs. Else it is compared with
    its language: by the share of capitals, small letters, digits, symbols, other
    marks and white space, and by how often it uses the language's common words.
    Where a Jensen-Shannon distance is above its limit it is rejected. A language
    is what its documents that pass the base rule hold, each distinct text counted
    once, so that neither broken nor often copied texts set the measure. Texts
    under ``guard_words`` words are too short for a distribution and pass. Null
    texts count as empty, a null language as one of its own. Repeated rows are
    each judged.
    """
    texts = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("")).alias("lang"))
    texts = texts.withColumn("words", words_of(F.col("text")))
    size = F.length("text")
    kinds = [F.length(F.regexp_replace("text", pattern, "")) for pattern in (r"\P{Lu}+", r"\P{Ll}+", r"\P{N}+")]
    measures = text_measures(F.col("text"), F.col("words"))
    rows = texts.select(key, "lang", *[c.alias(n) for n, c in measures.items()], F.array(*kinds).alias("kinds"), size.alias("size"),
                        F.lower("text").alias("folded"), F.xxhash64("text").alias("digest"))
    marks = F.col("size") - F.aggregate("kinds", F.lit(0), lambda a, b: a + b) - F.col("n_symbols") - (F.col("size") - F.col("word_chars"))
    kinds = F.concat("kinds", F.array(F.col("n_symbols"), F.greatest(F.lit(0), marks), F.col("size") - F.col("word_chars")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    rows = materialize(rows.withColumns({"kinds": kinds.cast("array<double>"), "base_failed": failed}).drop("size"), "quality-measures")

    sound = rows.where("not base_failed")
    copies = materialize(sound.groupBy("lang", "digest").agg(F.count("*").alias("copies")).where("copies > 1"), "text-copies")
    copies, _ = broadcast_if_small(copies)
    sound = sound.join(copies, ["lang", "digest"], "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    all_kinds = distinct_sums(sound.select("lang", "copies", F.posexplode("kinds")), ["lang", "pos"], F.col("col")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "n"))), lambda x: x.n).alias("all_kinds"))
    references, _ = broadcast_if_small(materialize(all_kinds.join(common_words(sound, common_share), "lang", "left"), "language-references"))

    judged = rows.join(references, "lang", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    hits = F.filter(words_of(F.col("folded")), lambda w: F.array_contains("common", w))
    uses = _bound(hits, lambda h: F.concat(F.transform("common", lambda c: F.size(h) - F.size(F.array_remove(h, c))), F.array(F.col("n_words") - F.size(h))))
    judged = materialize(judged.select(key, *measures, "base_failed", *[
        F.coalesce(jensen_shannon(own, F.col(whole)), F.lit(0.0)).alias(name)
        for name, own, whole in (("kind_distance", F.col("kinds"), "all_kinds"), ("word_distance", uses.cast("array<double>"), "all_uses"))
    ]), "quality-distances")
    near = (F.col("kind_distance") <= kind_limit) & (F.col("word_distance") <= word_limit)
    return judged.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < guard_words) | near))
