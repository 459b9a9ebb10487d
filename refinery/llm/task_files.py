"""File I/O for tasks that write directly to shared storage, in formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as its output. Spark keeps the output of only one
attempt, so the resulting table lists only complete files, even after task retries or speculative execution.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Qualify `folder` using Spark's Hadoop configuration, so that executors resolve the same location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def unique_file_name(stem: str, extension: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}.{extension}"


def create(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    return filesystem.open_output_stream(path)


def open_memory_mapped(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading. Files on a locally mounted file system are memory-mapped for zero-copy reads."""
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
