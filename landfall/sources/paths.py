"""Hadoop FileSystem helpers for paths and small metadata files. They never handle table data."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str, matching: str = "*") -> list[str]:
    """Return the sorted child names that match a glob, or an empty list for a missing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(matching)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths under a folder that match a single- or multi-level glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the URIs that Spark's readers skip because of a leading `_` or `.`."""
    hidden_uris, parent_glob = [], escape_glob(folder)
    while True:
        fs, children_glob = _resolve_hadoop_path(spark, f"{parent_glob}/*")
        if not fs.globStatus(children_glob):
            return hidden_uris
        statuses = fs.globStatus(_resolve_hadoop_path(spark, f"{parent_glob}/[_.]*")[1])
        hidden_uris += (status.getPath().toUri().toString() for status in statuses)
        parent_glob += "/[^_.]*"


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint_files(spark: SparkSession, pattern: str) -> str:
    """Return the path, total size and modification time of each match, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return "\n".join(
        f"{status.getPath()} {fs.getContentSummary(status.getPath()).getLength()} "
        f"{status.getModificationTime()}"
        for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def create_session_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class Notes:
    """Reads and creates small text metadata files in a single folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = _resolve_hadoop_path(spark, folder)

    def read(self, name: str) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        path = self._folder.suffix(f"/{name}")
        if not self._file_system.exists(path):
            return None
        with closing(self._file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically; return False if it already exists."""
        path = self._folder.suffix(f"/{name}")
        if self._file_system.exists(path):
            return False
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return self._file_system.rename(temp_path, path)
