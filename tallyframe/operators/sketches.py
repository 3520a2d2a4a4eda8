"""Frequent items from bounded-memory summaries.

Each partition keeps a Misra-Gries summary of at most ``k`` counters, updated
one Arrow batch at a time: batch counts are added, and when more than ``k``
counters exist the (k+1)-th largest value is subtracted from the ``k`` largest,
which stay (at 0 if need be), and the others are dropped. Every subtraction removes at least (k+1)
times its amount from the partition's token mass, so the partition's total
subtraction ``d`` is at most its token count / (k + 1), and every word's true
partition count lies in [counter, counter + d].

Summaries are merged by a Spark aggregate: the estimate of a word is the sum
of its counters plus the sum of all partitions' ``d``. It never undercounts,
overcounts by at most T / (k + 1) for T tokens, and a word missing from every
summary occurs at most T / (k + 1) times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import materialize


def _summaries(k: int, col: str):
    def run(batches):
        import pandas as pd

        counters = pd.Series(dtype="int64")
        dropped = 0
        for batch in batches:
            counts = batch[col].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                largest = counters.nlargest(k + 1)
                cut = int(largest.iloc[-1])
                counters = largest.iloc[:-1] - cut
                dropped += cut
        out = pd.DataFrame({"item": counters.index.astype(str), "count": counters.to_numpy(dtype="int64"),
                            "dropped": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "dropped": [dropped]})], ignore_index=True)

    return run


def frequent_items(df: DataFrame, col: str, k: int = 1000) -> DataFrame:
    """Candidate frequent values of ``col`` with over-estimated counts
    (``est``, error at most n / (k + 1) for n non-null values), and the bound
    ``max_error`` itself. Null values are ignored."""
    items = df.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull())
    summaries = materialize(items.mapInPandas(_summaries(k, col), "item string, count long, dropped long"), "frequent_items")
    error = summaries.agg(F.sum("dropped").alias("e")).select(F.coalesce("e", F.lit(0)).alias("e"))
    per_item = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("_c"))
    bound = error.scalar()
    return per_item.select(F.col("item").alias(col), (F.col("_c") + bound).alias("est"), bound.alias("max_error"))
