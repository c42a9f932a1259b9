"""Binary file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from shiftgauge.errors import DataError
from shiftgauge.sources import files

_BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def prepare_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output directory, raising ``DataError`` if it is not empty."""
    if files.children(spark, str(path)):
        raise DataError(f"{path} is not empty; choose a new destination")
    return files.qualify_path(spark, str(path))


def part_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to ``path`` on success.

    A failed task attempt leaves no partial output visible to readers and can be retried safely.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    directory, name = posixpath.split(resolved_path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)
