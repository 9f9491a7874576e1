"""File utilities for any Hadoop-compatible file system available to Spark.

These helpers only delete paths created by the current application.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_made_by_this_application: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on remote storage."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(child.getPath().getName() for child in children)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
    _made_by_this_application.add(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a new folder at {path}")
    _made_by_this_application.add(path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a path if this application created it or its parent. Return True if deleted."""
    if _made_by_this_application.isdisjoint([path, path.rpartition("/")[0]]):
        return False
    _made_by_this_application.discard(path)
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.delete(hadoop_path, True)
