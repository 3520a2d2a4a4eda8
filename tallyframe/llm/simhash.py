"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked when few
bits differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.llm.words import folded_words
from tallyframe.session import materialize

HASH_SEED = 42
BITS = 64
_CHUNK = 1 << 16
# A fingerprint with at least one in so many rows is common; there are no more common ones than that.
COMMON_PART = 10_000


def fingerprint_words(words: list[bytes], shingle: int) -> int:
    """The SimHash of a word list: a bit is set where more than half of the
    shingles' hashes have it. Shorter lists are one shingle; none gives 0."""
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        # Byte-wide sums of up to 255 rows don't overflow, and add many columns at once.
        total += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of each whole text as a signed long (its 64 bits)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [fingerprint_words(folded_words(t), shingle) for t in texts]
            yield pd.Series(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def segments(max_distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of the segments a fingerprint is cut into: as few
    as make sure that, with ``max_distance`` differing bits, some segment holds
    at most one of them (and at least two, so that each fits a positive long)."""
    count = max(2, max_distance // 2 + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Every pair ``(a, b)`` of distinct values of column ``fingerprint`` that
    differ in at most ``max_distance`` bits, once.

    A fingerprint is filed under each of its segments with one bit left out.
    Two segments that differ in at most one bit agree on the variant that leaves
    it out, so an equality join finds all pairs; the join keeps a pair only under
    the first variant that both share. Spark judges the filed rows by the table they
    come from, which is many times smaller, so the join is told not to broadcast them.
    """
    parts = segments(max_distance)
    variants = [
        F.struct(F.lit(low + bit).alias("wildcard"), _segment(F.col("fingerprint"), low, width).bitwiseAND(F.lit(~(1 << bit))).alias("rest"))
        for low, width in parts
        for bit in range(width)
    ]
    filed = fingerprints.select("fingerprint", F.explode(F.array(*variants)).alias("v")).select("fingerprint", "v.*")
    left, right = filed.withColumnRenamed("fingerprint", "a"), filed.withColumnRenamed("fingerprint", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.lit(None).cast("int")
    for low, width in reversed(parts):
        inside = _segment(differ, low, width)
        # Below a lone differing bit lie as many bits as its position; equal segments share all variants.
        bit = F.when(inside == 0, F.lit(low)).otherwise(F.bit_count(inside - 1) + low)
        first = F.when(F.bit_count(inside) <= 1, bit).otherwise(first)
    close = F.bit_count(differ) <= max_distance
    return left.join(right.hint("merge"), ["wildcard", "rest"]).where((F.col("a") < F.col("b")) & close & (F.col("wildcard") == first)).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int, max_distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row: documents linked by at
    most ``max_distance`` differing fingerprint bits, directly or over others,
    share the smallest key among them.

    Equal fingerprints are collapsed before the search, so exact copies cost one
    fingerprint however many there are. Texts without words (null, empty, blank)
    have fingerprint 0 and are linked like any other. Repeated rows are all kept.
    Rows with a null key keep their group's id, or null if no row there has a key.
    The few common fingerprints are sent to every task, so their rows stay spread.
    Others are never broadcast: keys with long repeated parts, such as file names,
    take little room in a stored table but much in memory.
    """
    marked = materialize(docs.select(F.col(key).alias(key), simhash(F.col(text), shingle).alias("fingerprint")), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("component_id"), F.count("*").alias("copies")), "simhash-distinct")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    linked = groups.join(distinct.hint("merge"), groups.node == distinct.fingerprint).groupBy("component").agg(F.min("component_id").alias("lowest"))
    linked = groups.join(linked.hint("merge"), "component").select(F.col("node").alias("fingerprint"), "lowest")
    common = F.col("copies") * COMMON_PART >= marked.count()
    named = distinct.join(linked.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "component_id").alias("component_id"), common.alias("common"))
    named = materialize(named, "simhash-named")
    often, seldom = F.broadcast(named.where("common")), named.where("not common").hint("merge")
    rest = marked.join(often, "fingerprint", "left_anti").join(seldom, "fingerprint")
    return marked.join(often, "fingerprint").unionByName(rest).select(key, "fingerprint", "component_id")


def fingerprint_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
