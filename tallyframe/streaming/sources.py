"""Streaming sources: an append-only Parquet table, and a folder that receives
raw text files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyframe.sources.fs import is_file
from tallyframe.sources.text import raw_text, split_lines


# What a micro-batch reads at most, whole files at a time, unless files are counted.
BATCH_BYTES = 64 << 30


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a Parquet table as a stream, file by file in arrival order.

    ``path`` is a folder that receives new Parquet files, or a single file.
    """
    schema = spark.read.parquet(path).schema
    reader = _limited(spark.readStream.schema(schema), max_files_per_trigger)
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw text files arriving in ``folder``, as (file_name, _block,
    line) split at LF; a file is always read within a single micro-batch, so
    it is processed exactly once. Number the lines of each micro-batch with
    :func:`tallyframe.sources.text.number_lines`."""
    return split_lines(raw_text(_limited(spark.readStream, max_files_per_trigger), folder))
