"""Direct file I/O from tasks, and eager cleanup of scratch directories and shuffle files."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from landfall.sources import paths
from landfall.sources.scratch import create_scratch_dir


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark scheme-qualified path to an Arrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed task never leaves a partial file at `path`."""
    file_system, resolved_path = _resolve_filesystem(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, unique scratch directory shared by all executors, and delete it on success."""
    scratch_dir = paths.qualify_path(spark, create_scratch_dir(spark))
    yield scratch_dir
    file_system, resolved_path = _resolve_filesystem(scratch_dir)
    file_system.delete_dir(resolved_path)


@contextmanager
def releasing_shuffles(rows: DataFrame) -> Iterator[DataFrame]:
    """Delete the shuffle files for `rows` after it has been collected or checkpointed.

    Spark otherwise keeps them until the next garbage collection, so a multi-step job would need
    enough disk space for all of its steps at once.
    """
    yield rows
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
