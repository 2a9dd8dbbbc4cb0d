"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified, percent-encoded URI for use by other libraries."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    _, temp_path = _resolve(
        spark, f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def commit_directory(spark: SparkSession, staging_dir: str, location: str) -> None:
    """Atomically rename a staging directory to ``location``, failing if that already exists."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_resolve(spark, staging_dir)[1], path):
        raise FileExistsError(location)


class ScratchDirectory:
    """A uniquely named temporary directory, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._path = _resolve(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
