"""Draws the documents that look most like a target collection, by importance
weights over hashed word runs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.span_crc import span_crc32
from tallyframe.llm.word_rows import text_groups
from tallyframe.session import materialize

# Letters and digits, capitals folded, and all characters beyond ASCII; 0 elsewhere.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def feature_buckets(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, bucket, words)``: for every run of 1 to ``longest`` words the number
    of its text and its bucket, and how many words each text has."""
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), np.uint8)
    text_ends = np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts])
    data = _FOLD[raw]
    edges = np.flatnonzero(np.diff((data > 0).view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    of_text = np.searchsorted(text_ends, starts, "right")
    words = np.bincount(of_text, minlength=len(texts))
    if longest > 1:
        # Words one space apart, so that a run of them is a span too.
        keep = data > 0
        keep[ends] = True
        data[ends] = 0x20
        data = data[keep]
        sizes = ends - starts
        starts = np.cumsum(sizes + 1) - sizes - 1
        ends = starts + sizes
    found = []
    for run in range(1, longest + 1):
        same = np.flatnonzero(of_text[: len(of_text) - run + 1] == of_text[run - 1 :])
        found.append((of_text[same], span_crc32(data, starts[same], ends[same + run - 1]) % np.uint32(buckets)))
    return np.concatenate([t for t, _ in found]), np.concatenate([b for _, b in found]), words


@dataclass(frozen=True)
class BucketGains:
    """What a feature in each bucket says for the target, in thousandths (natural log)."""

    gains: np.ndarray
    longest: int


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket. Every task sends at most
    one row for a bucket, and the driver gets one for each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in text_groups(batch["text"]):
                total += np.bincount(feature_buckets(group, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        found[r["bucket"]] = r["n"]
    return found


def fit_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, text: str = "text") -> BucketGains:
    """Compares the feature shares of the target's texts with those of all documents,
    each bucket counted once more than it occurs."""
    own, wanted = (bucket_counts(table, longest, buckets, text).tolist() for table in (docs, target))
    all_own, all_wanted = sum(own) + buckets, sum(wanted) + buckets
    return BucketGains(np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted)], np.int64), longest)


def importance_weight(text: Column, model: BucketGains) -> Column:
    """``struct(n_words, n_features, weight)`` of each whole text; null texts have none."""

    @F.pandas_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for group in text_groups(texts):
                of_text, bucket, words = feature_buckets(group, model.longest, len(model.gains))
                gain = np.bincount(of_text, model.gains[bucket], len(group)).astype(np.int64)
                found.append(np.stack((words, np.bincount(of_text, minlength=len(group)), gain), axis=1))
            yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), np.int64), columns=["n_words", "n_features", "weight"])

    return weigh(text)


def draw_like_target(docs: DataFrame, model: BucketGains, percent: int = 10, min_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_features, weight, score, rank`` of every row: the ``percent`` highest
    scores of those with at least ``min_words`` words are drawn, ranked from 1; the
    others have a null rank.

    The score is the weight with Gumbel noise made of the seed and the key, so that
    the draw follows the weights without replacement and comes out the same again.
    Ties go to the smaller key, nulls last. Repeated rows each take part.
    """
    weighed = docs.select(F.col(key).alias(key), importance_weight(F.col(text), model).alias("w")).select(key, "w.*")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100

    # Rows are dealt out and sorted by rank; a row's number then holds its part and its place there.
    order = [F.desc(fit), F.desc("score"), F.asc_nulls_last(key)]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, "importance-order")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for r in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per part
        offsets.append((r["part"], before))
        before += r["count"]
    offsets = docs.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + row + 1
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        key, "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
