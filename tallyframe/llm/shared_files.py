"""Files of arrays in a folder that all executors share."""

from __future__ import annotations

import io
import json
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """A path with the scheme of the file system that Spark finds it in."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(own).toString()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def pack_arrays(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after the other, each at a multiple of 8 bytes, behind a list of
    their types and lengths."""
    head = json.dumps([(a.dtype.str, len(a)) for a in arrays]).encode()
    out = io.BytesIO()
    out.write(np.int64(len(head)).tobytes() + head)
    for a in arrays:
        out.write(bytes(-out.tell() % 8) + a.tobytes())
    return out.getvalue()


def unpack_arrays(data: np.ndarray) -> list[np.ndarray]:
    """The arrays of ``pack_arrays``, as views of the same memory."""
    at, out = 8 + int(data[:8].view(np.int64)[0]), []
    for kind, length in json.loads(data[8:at].tobytes()):
        at += -at % 8
        out.append(data[at : (at := at + length * np.dtype(kind).itemsize)].view(kind))
    return out


def write_arrays(uri: str, arrays: list[np.ndarray]) -> None:
    """Writes a file whole or not at all; a task that runs again replaces it."""
    system, path = _open(uri)
    part = f"{path}.{uuid.uuid4().hex}"
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(part) as out:
        out.write(pack_arrays(arrays))
    system.move(part, path)


def map_arrays(uri: str) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory. A file of a remote store is first
    copied to an unnamed local one."""
    system, path = _open(uri)
    if isinstance(system, fs.LocalFileSystem):
        return unpack_arrays(np.memmap(path, np.uint8, "r"))
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return unpack_arrays(np.memmap(copy, np.uint8, "r"))
