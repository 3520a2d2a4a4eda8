"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint location read from the session."""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.fs import delete

# Settings every job relies on: ANSI casts (bad numbers fail instead of turning
# into null), adaptive execution for partition coalescing and skewed joins, and
# UTC so that timestamp-derived months and hours do not depend on the host.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (replay detection per transaction id, running totals)
    # lives in RocksDB on local disk rather than on the JVM heap, and is
    # checkpointed as incremental changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyframe",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the job settings, for tests and command-line runs.
    ``checkpoint_dir`` is needed where Spark's defaults name no checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TALLYFRAME_DRIVER_MEMORY", "8g"))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Sizing for large inputs on a cluster: scan splits of 256 MB, and shuffles
# that start with many partitions which adaptive execution merges up to about
# 128 MB each, so neither a 100 TB scan nor a small lookup gets the wrong task
# count. Values set by spark-submit take precedence.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "2000",
}


def job_session(app: str = "tallyframe") -> SparkSession:
    """A session for jobs launched by spark-submit: the master and resources
    come from the submit configuration; the job settings are added, and the
    cluster sizing where the submit configuration leaves it unset."""
    builder = SparkSession.builder.appName(app)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_CONF.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def child_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's SQL settings. What is set in it leaves the
    caller's own session unchanged."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql."):
            try:
                child.conf.set(key, value)
            except Exception:
                continue
    return child


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df`` in a child session whose Python functions get at most ``rows`` rows at
    a time. Spark's 10,000 suit numbers; of whole texts, executors and Python workers
    would each hold so many several times over, and keep that memory for later."""
    child, view = child_session(df.sparkSession), f"batches_{uuid.uuid4().hex}"
    if not 0 < int(child.conf.get(BATCH_ROWS)) <= rows:
        child.conf.set(BATCH_ROWS, rows)
    df.createGlobalTempView(view)  # only these are seen by other sessions
    try:
        return child.table(f"global_temp.{view}")
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, taken from
    ``spark.checkpoint.dir`` (or the context's checkpoint folder). It must be set
    before the session starts, to a folder that all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before starting the session")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Where the tables that this process stored lie.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared
    checkpoint folder and return it read back: later steps (model iterations,
    scoring) read the stored rows instead of recomputing the plan, and the
    lineage is cut, so a lost executor does not replay it. It is read back in the
    session of ``df``, or in ``reader``."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    stored = (reader or df.sparkSession).read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Deletes a table that ``materialize`` returned, once nothing reads it any more.
    Any other DataFrame is left alone."""
    if path := _STORED.pop(stored, None):
        delete(stored.sparkSession, path)
