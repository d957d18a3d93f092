"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path, which may be a URL."""
    return "/".join([base_path.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str, stop_above: int) -> int:
    """Return the size of a file or directory, stopping early once it exceeds ``stop_above``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    size, pending_paths = 0, [hadoop_path]
    while pending_paths and size <= stop_above:
        statuses = file_system.listStatusIterator(pending_paths.pop())
        while size <= stop_above and statuses.hasNext():
            status = statuses.next()
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                size += status.getLen()
    return size


def list_committed_folders(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join(escape_glob(directory), "*", "_SUCCESS")
    )
    markers = file_system.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
