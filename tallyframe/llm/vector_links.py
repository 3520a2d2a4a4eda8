"""Near copies among embedding vectors: every pair with a cosine above a threshold,
found by products of 8-bit vectors whose errors are bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.session import materialize

STRIP = 512
# Sums of products of 8-bit numbers are exact in 32-bit floats up to so many components.
EXACT = (1 << 24) // (127 * 127)
# More than 32-bit scaling can lose.
SLACK = 1e-5


class Quantised:
    """Unit vectors, their 8-bit form with a scale each, and how far that is off."""

    def __init__(self, vectors: np.ndarray):
        whole = vectors.astype(np.float64)
        whole /= np.abs(whole).max(axis=1, keepdims=True)
        self.unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        codes = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - codes * self.scale[:, None], axis=1)
        self.codes = codes.astype(np.int8)

    def __len__(self) -> int:
        return len(self.unit)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = 0
    for at in range(0, a.shape[1], EXACT):
        total = total + a[:, at : at + EXACT].astype(np.float32) @ b[:, at : at + EXACT].astype(np.float32).T
    return total


def tile_links(a: Quantised, b: Quantised, threshold: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have a cosine of at least ``threshold``.

    The 8-bit product differs from the cosine by no more than the two vectors'
    errors and their product. Only where it comes within that of the threshold is
    the cosine worked out in double precision.
    """
    linked = np.zeros((len(a), len(b)), bool)
    for at in range(0, len(a), STRIP):
        own = slice(at, at + STRIP)
        about = _products(a.codes[own], b.codes) * (a.scale[own, None] * b.scale).astype(np.float32)
        reach = (a.error[own, None] * (1 + b.error) + b.error + SLACK).astype(np.float32)
        maybe = about + reach >= threshold
        rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if 8 * np.count_nonzero(maybe) < len(rows) * len(columns):
            i, j = np.nonzero(maybe)
            near = np.einsum("ij,ij->i", a.unit[own][i], b.unit[j]) >= threshold
            linked[at + i[near], j[near]] = True
        elif len(rows):
            linked[np.ix_(at + rows, columns)] = a.unit[own][rows] @ b.unit[columns].T >= threshold
    return linked


def smallest_reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(node, smallest)`` of all nodes with a link: the smallest node that each
    reaches over links between the nodes ``a`` (rows) and ``b`` (columns)."""
    top_a, top_b = np.full(len(a), -1), np.full(len(b), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if top_a[start] >= 0:
            continue
        rows, columns, new = np.zeros(len(a), bool), np.zeros(len(b), bool), np.array([start])
        while len(new):
            rows[new] = True
            found = np.flatnonzero(linked[new].any(axis=0) & ~columns)
            columns[found] = True
            new = np.flatnonzero(linked[:, found].any(axis=1) & ~rows)
        top_a[rows] = top_b[columns] = min(a[rows].min(), b[columns].min())
    return np.concatenate((a[top_a >= 0], b[top_b >= 0])), np.concatenate((top_a[top_a >= 0], top_b[top_b >= 0]))


def _compare(threshold: float):
    def compare(tile: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        blocks = [own for _, own in rows.groupby("block")]
        if tile[-2] != tile[-1] and len(blocks) < 2:
            return pd.DataFrame({"node": [], "links": [], "smallest": []})
        a, b = blocks[0], blocks[-1]
        left = Quantised(np.stack(a["vector"].to_numpy()))
        right = left if a is b else Quantised(np.stack(b["vector"].to_numpy()))
        linked = tile_links(left, right, threshold)
        nodes, smallest = smallest_reached(linked, a["node"].to_numpy(), b["node"].to_numpy())
        links = pd.Series(0, index=pd.Index(np.unique(nodes)), dtype=np.int64)
        for own, other, part in ((a, b, linked), *([] if a is b else [(b, a, linked.T)])):
            some = np.flatnonzero(part.any(axis=1))
            links[own["node"].to_numpy()[some]] = (part[some].astype(np.float64) @ other["copies"].to_numpy(np.float64)).astype(np.int64)
        tops = pd.Series(smallest, index=nodes).groupby(level=0).min()
        return pd.DataFrame({"node": links.index, "links": links.to_numpy(), "smallest": tops.loc[links.index].to_numpy()})

    return compare


def usable_vector(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, threshold: float = 0.98, block_rows: int = 4096, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` of every row: how many others of its label
    have a cosine of at least ``threshold`` with it, the smallest key reachable over
    such links, and whether that is its own.

    Equal vectors are compared as one. Each label's vectors are dealt at random into
    blocks of about ``block_rows``; two blocks at a time are compared, so no task
    holds more, and what it returns is one row per linked vector, not per pair.
    Rows with a null label, or a vector that is null, empty or zero or has null or
    non-finite components, link with nothing, as do vectors of different length.
    Repeated rows are vectors of their own. Rows with a null key count as links, and
    name a component only where no row there has a key (then null).
    """
    own = F.col(vector)
    usable = F.col(label).isNotNull() & usable_vector(own)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), own.alias("vector"),
                          F.when(usable, F.md5(F.concat_ws(",", own.cast("array<string>")))).alias("digest"))
    distinct = rows.where("digest is not null").groupBy("label", "digest").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    sizes = distinct.groupBy("label", F.size("vector").alias("length")).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    sizes = materialize(sizes, "vector-labels")
    tiles = sizes.agg(F.sum(F.col("blocks") * (F.col("blocks") + 1) / 2)).first()[0] or 1
    sizes, _ = broadcast_if_small(sizes)
    blocks = distinct.withColumn("length", F.size("vector")).join(sizes, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = blocks.select("label", "length", "block", "node", "copies", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("label", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector")
    tile = ["label", "length", "low", "high"]
    # Few rows make much work here, so the tiles are spread by number, not by size.
    found = dealt.repartition(int(min(4 * tiles, 20_000)), *tile).groupBy(*tile).applyInPandas(_compare(threshold), "node long, links long, smallest long")
    found = materialize(found, "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "smallest", "node").select("node", "component")
    nodes = distinct.select("label", "digest", "node", "least").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "component").select("label", "digest", "links", "component_id")
    # A vector is also linked to itself, which doesn't count.
    named = rows.select("key", "label", "digest").join(nodes, ["label", "digest"], "left")
    component = F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return named.select(F.col("key").alias(key), F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))
