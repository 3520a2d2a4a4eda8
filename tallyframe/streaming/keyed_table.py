"""A keyed result table updated by micro-batches (see the package docstring)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import greatest_row_per_key

BATCH_COL = "batch_id"


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows a micro-batch changed. Rerunning the same batch id
    replaces its partition, so a replayed batch is written exactly once."""
    (changes.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL).parquet(path))


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, its row from the newest batch."""
    changes = spark.read.parquet(path)
    latest = greatest_row_per_key(changes, list(keys), [BATCH_COL])
    return latest.drop(BATCH_COL)


def compact(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> None:
    """Write the current table to ``target`` as one plain table."""
    read_current(spark, path, keys).write.mode("errorifexists").parquet(target)
