"""Hadoop FileSystem helpers for metadata files and scratch directories."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(".pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise OSError(f"Could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically using :func:`write_bytes`."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


class ScratchFolder:
    """A temporary directory created by the current run and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
