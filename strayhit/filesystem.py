"""File utilities built on the Hadoop FileSystem API, so any URI scheme Spark can read works."""

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory `path` has the `_SUCCESS` marker of a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to publish it atomically. `target` must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


class DirectoryTracker:
    """Tracks the directories it creates and only allows those to be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def create(self, path: str) -> str:
        """Create an empty directory. `path` must not already exist."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(path)
        self._made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by `create`."""
        self._made.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
