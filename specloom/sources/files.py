"""Utilities for Hadoop-compatible file systems. None of them delete files."""

import re

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing input: {path}")
    return path


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file, such as a commit marker."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str) -> None:
    """Write the commit marker to a numbered directory."""
    write_note(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_ids(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Return the sorted ids of the committed ``<kind>=<n>`` directories under ``path``."""
    markers = glob_paths(spark, f"{path}/{kind}=*/{_COMMIT_MARKER}")
    return sorted(
        int(re.search(rf"=(\d+)/{_COMMIT_MARKER}$", marker)[1]) for marker in markers
    )
