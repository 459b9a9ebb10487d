"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_temp_folders: ContextVar[list | None] = ContextVar(
    "temporary folders", default=None
)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under `parent`, deleted when the enclosing `temporary_scope` or application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    temp_folders = _scoped_temp_folders.get()
    if temp_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        temp_folders.append((fs, hadoop_path))
    return path


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete the block's temporary folders on exit so they do not accumulate in long-running jobs."""
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for fs, hadoop_path in temp_folders:
            fs.delete(hadoop_path, True)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is, or recursively contains, a file that Spark would read."""
    fs, hadoop_path = _resolve_path(spark, path)

    def contains_data_file(folder) -> bool:
        return any(
            entry.isFile() or contains_data_file(entry.getPath())
            for entry in fs.listStatus(folder)
            if not entry.getPath().getName().startswith(("_", "."))
        )

    return fs.exists(hadoop_path) and contains_data_file(hadoop_path)


def to_glob_pattern(path: str) -> str:
    """Convert `path` to a glob so a stream can watch it even if it is a single file or does not exist yet."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, folder)
    names = (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically largest name in `folder` matching a glob pattern, or None if none match."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
