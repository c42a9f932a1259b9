"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, enables column pruning in
downstream steps, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For tables that are mostly raw text, which the default codec compresses far less effectively.
TEXT_COMPRESSION = "zstd"

_app_scratch_dirs: dict[str, str] = {}
_lock = threading.Lock()
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to the temp directory in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to every executor.

    The path is deleted when the enclosing ``temporary_tables`` block exits or, if there is none,
    when the application ends.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _app_scratch_dirs:
            _app_scratch_dirs[checkpoint_dir] = files.make_temporary_folder(
                spark, checkpoint_dir
            )
    path = f"{_app_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _temporary_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated inside the block on exit, even if it raises."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def releases_scratch[**Options, Result](
    job: Callable[Concatenate[SparkSession, Options], Result],
) -> Callable[Concatenate[SparkSession, Options], Result]:
    """Decorate a job so that its scratch tables are deleted when it ends.

    The job must publish everything it returns, so that no result depends on a scratch table.
    """

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Options.args, **kwargs: Options.kwargs
    ) -> Result:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _write_and_reload(df: DataFrame, path: str, compression: str | None) -> DataFrame:
    # Only Spark reads these files, so use Parquet v2 encodings, which store IDs far more compactly.
    df.write.option("parquet.writer.version", "v2").parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Evaluate ``df`` once into a scratch table and return a DataFrame that reads from it."""
    return _write_and_reload(df, scratch_path(df.sparkSession, prefix), compression)


def materialize_result(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    prefix: str,
    compression: str | None = None,
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = scratch_path(spark, prefix)
    with temporary_tables(spark):
        return _write_and_reload(build_df(), path, compression)
