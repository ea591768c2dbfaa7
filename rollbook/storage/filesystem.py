"""File and folder utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

DONE_MARKER = "_DONE"


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def parent_of(path: str) -> str:
    return posixpath.dirname(str(path).rstrip("/")) or "."


def utc_timestamp(ago: timedelta = timedelta(0)) -> str:
    return f"{datetime.now(UTC) - ago:%Y%m%dT%H%M%S%f}"


def unique_name() -> str:
    """Return a unique, timestamp-prefixed name that sorts chronologically."""
    return f"{utc_timestamp()}-{uuid.uuid4().hex[:8]}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that it resolves identically on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if needed and return its path. Raise ``NotADirectoryError`` if the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        raise NotADirectoryError(f"{path} is not a folder")
    fs.mkdirs(hadoop_path)
    return str(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write the completion marker that makes a folder visible to ``list_completed_folders``."""
    fs, marker_path = _resolve_hadoop_path(spark, join(folder, DONE_MARKER))
    fs.create(marker_path).close()


def is_done(spark: SparkSession, folder: str) -> bool:
    return is_file(spark, join(folder, DONE_MARKER))


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the subfolders of ``parent`` sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        join(parent, entry.getPath().getName())
        for entry in entries
        if entry.isDirectory()
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return subfolders with a completion marker, sorted by name. Partial output of interrupted jobs is skipped."""
    return [
        folder for folder in list_subfolders(spark, parent) if is_done(spark, folder)
    ]


class ManagedFolder:
    """A new, uniquely named temporary folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = ensure_folder(spark, join(parent, f"{label}-{unique_name()}"))
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()
