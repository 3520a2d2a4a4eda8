"""Streaming jobs.

Every ``start_*`` function starts the job and returns its streaming
query(ies). With ``available_now=True`` the job processes what has arrived
and stops (useful for scheduled runs); otherwise it keeps running. Progress
and operator state live under ``checkpoint``; a restart with the same
checkpoint resumes where the last committed micro-batch ended.

The ``*_query(spark, root)`` functions run a job over the tables under
``root`` to its end, in a new folder under the session's checkpoint folder,
and return the final result table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.quote_ingest import quote_drop_rejects, read_merged_quotes, upsert_quote_table
from tallyframe.plans.stocks import volume_by_symbol
from tallyframe.plans.text import word_counts
from tallyframe.session import JOB_CONF, child_session, scratch_path
from tallyframe.sources.tables import table_path
from tallyframe.sources.text import number_lines
from tallyframe.streaming.keyed_table import read_current, write_changes
from tallyframe.streaming.sources import table_stream, text_file_stream

# Rows arriving more than this long after their event time are late.
LATE_AFTER = "24 hours"
STATE_CONF = [key for key in JOB_CONF if ".stateStore." in key]


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str, sink: Callable | None = None,
           path: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").option("path", path).start()


def _changes_sink(result: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, result, batch_id)
    return sink


def _running(df: DataFrame, result: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _start(df, checkpoint, available_now, "update", _changes_sink(result))


# ---------------------------------------------------------------- running aggregates


def start_volume_by_symbol(spark: SparkSession, quotes: str, result: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running total volume per symbol, the batch plan applied to the stream."""
    agg = volume_by_symbol(table_stream(spark, quotes, max_files_per_trigger))
    return _running(agg, result, checkpoint, available_now)


def start_word_counts(spark: SparkSession, lines: str, result: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running case-sensitive word counts, the batch plan applied to the stream."""
    agg = word_counts(table_stream(spark, lines, max_files_per_trigger))
    return _running(agg, result, checkpoint, available_now)


def first_arrivals(txns: DataFrame) -> DataFrame:
    """Transactions whose txn_id has not been seen before (state kept per id,
    since a replay may come at any time)."""
    return txns.dropDuplicates(["txn_id"])


def start_customer_spend(spark: SparkSession, txns: str, result: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count, spend and last arrival per customer, replays ignored."""
    t = first_arrivals(table_stream(spark, txns, max_files_per_trigger)).where(F.col("amount").isNotNull())
    agg = t.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return _running(agg, result, checkpoint, available_now)


def start_daily_category_spend(spark: SparkSession, txns: str, result: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Spend per event day and category; late rows update their own day."""
    t = first_arrivals(table_stream(spark, txns, max_files_per_trigger)).where(F.col("amount").isNotNull())
    agg = t.groupBy(F.to_date("txn_ts").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total")
    )
    return _running(agg, result, checkpoint, available_now)


def is_late(max_delay: str = LATE_AFTER):
    return F.col("loaded_at") > F.col("txn_ts") + F.expr(f"INTERVAL {max_delay}")


def start_hourly_state_spend(spark: SparkSession, txns: str, result: str, late: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             closed_windows_only: bool = True) -> list[StreamingQuery]:
    """Event-time hourly spend per state, with rows arriving more than a day
    after their event set aside in ``late``.

    The watermark trails event time by a day, so replay state and window state
    are dropped once no on-time row can reach them. With
    ``closed_windows_only`` each window is written once, when it can no longer
    change; otherwise open windows are written as they change.
    """
    src = table_stream(spark, txns, max_files_per_trigger)
    # Event time as an instant, reading the stored wall clock as UTC whatever
    # the session time zone, since watermarks need instants.
    ts = F.col("txn_ts")
    event = F.make_timestamp_ltz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC"))
    on_time = src.where(~is_late()).withColumn("_event", event).withWatermark("_event", LATE_AFTER)
    t = on_time.dropDuplicates(["txn_id", "_event"]).where(F.col("amount").isNotNull())
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    agg = t.groupBy("state", F.window("_event", "1 hour").alias("w")).agg(
        F.min(hour).alias("window_start"), F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total")
    ).select("state", "window_start", "n", "total")
    mode = "append" if closed_windows_only else "update"
    windows = _start(agg, f"{checkpoint}/windows", available_now, mode, _changes_sink(result))
    late_rows = _start(src.where(is_late()), f"{checkpoint}/late", available_now, "append", path=late)
    return [windows, late_rows]


def start_txn_dedup(spark: SparkSession, txns: str, output: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each new txn_id once, as first arrived, to a Parquet table."""
    return _start(first_arrivals(table_stream(spark, txns, max_files_per_trigger)), checkpoint, available_now,
                  "append", path=output)


def start_quote_file_ingest(spark: SparkSession, landing: str, base_quotes: str, table_root: str, quarantine: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest raw quote files as they land: each file is processed within one
    micro-batch (by default a batch takes every file that has arrived, since
    the merge does not depend on the order of files) and its lines are
    numbered in parallel splits; its rejects go to ``quarantine`` (the file's own partition,
    replaced on replay) and its valid lines are merged into the versioned quote
    table under ``table_root`` (idempotent, so a replayed batch changes nothing)."""
    base = spark.read.parquet(base_quotes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = number_lines(batch).persist()
        (quote_drop_rejects(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name").parquet(quarantine))
        upsert_quote_table(spark, base, batch, table_root)
        batch.unpersist()

    files = text_file_stream(spark, landing, max_files_per_trigger)
    return _start(files, checkpoint, available_now, "append", sink)


# ---------------------------------------------------------------- run to the end over tables


def run_session(spark: SparkSession) -> SparkSession:
    """A child session for a run-to-end job: the caller's SQL settings, with
    shuffle and state partitions set to the cluster's default parallelism and
    state kept in RocksDB instead of on the JVM heap.
    The caller's own session is left unchanged."""
    child = child_session(spark)
    for key in STATE_CONF:
        child.conf.set(key, JOB_CONF[key])
    child.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return child


def _await(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    for q in [queries] if isinstance(queries, StreamingQuery) else queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def streaming_volume_by_symbol_query(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "streaming_volume_by_symbol")
    _await(start_volume_by_symbol(run_session(spark), table_path(root, "quotes"), f"{run}/result", f"{run}/checkpoint"))
    return read_current(spark, f"{run}/result", ["symbol"])


def streaming_word_counts_query(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "streaming_word_counts")
    _await(start_word_counts(run_session(spark), table_path(root, "text_lines"), f"{run}/result", f"{run}/checkpoint"))
    return read_current(spark, f"{run}/result", ["word"])


def streaming_customer_spend_query(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "streaming_customer_spend")
    _await(start_customer_spend(run_session(spark), table_path(root, "txns"), f"{run}/result", f"{run}/checkpoint"))
    return read_current(spark, f"{run}/result", ["cust_id"])


def streaming_daily_category_spend_query(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "streaming_daily_category_spend")
    _await(start_daily_category_spend(run_session(spark), table_path(root, "txns"), f"{run}/result", f"{run}/checkpoint"))
    return read_current(spark, f"{run}/result", ["day", "category"])


def streaming_hourly_state_spend_query(spark: SparkSession, root: str) -> DataFrame:
    """Runs to the end of the table; windows still open at that point are
    included, so the result is the final table."""
    run = scratch_path(spark, "streaming_hourly_state_spend")
    _await(start_hourly_state_spend(run_session(spark), table_path(root, "txns"), f"{run}/result", f"{run}/late",
                                    f"{run}/checkpoint", closed_windows_only=False))
    return read_current(spark, f"{run}/result", ["state", "window_start"])


def streaming_txn_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "streaming_txn_dedup")
    _await(start_txn_dedup(run_session(spark), table_path(root, "txns"), f"{run}/output", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/output")


def streaming_quote_drop_ingest_from_landing(spark: SparkSession, landing: str, base_quotes: str) -> DataFrame:
    """Ingest every file in ``landing`` and return the merged quote table."""
    run = scratch_path(spark, "streaming_quote_drop_ingest")
    _await(start_quote_file_ingest(run_session(spark), landing, base_quotes, f"{run}/quotes", f"{run}/quarantine", f"{run}/checkpoint"))
    return read_merged_quotes(spark, f"{run}/quotes")

