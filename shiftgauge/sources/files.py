"""Small-file I/O and directory listing through Spark's Hadoop file systems."""

from __future__ import annotations

import datetime
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from shiftgauge.errors import DataError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark would resolve it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the sorted names in a directory. A missing path gives ``[]``; a file, its own name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent_dir.rstrip('/')}/shiftgauge-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def write_document(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON file atomically, failing if the path already exists."""
    text = json.dumps(
        document,
        indent=2,
        sort_keys=True,
        allow_nan=False,
        default=datetime.date.isoformat,
    )
    write_bytes(spark, path, f"{text}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, failing if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{path} already exists and was left as it is")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object from a small file."""
    try:
        document = json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        document = None
    if not isinstance(document, dict):
        raise DataError(f"{path} does not hold a JSON object")
    return document
