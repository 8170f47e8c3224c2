"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.isFile(fs_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, fs_path = hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(fs_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, directory)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as one line of JSON."""
    write_text(spark, path, json.dumps(value) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value stored by `write_json`."""
    return json.loads(read_text(spark, path))
