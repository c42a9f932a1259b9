"""Helpers for running Python functions over Arrow batches on executors."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftgauge.llm.arrays import lengths_to_offsets
from shiftgauge.sources import files
from shiftgauge.sources.scratch import get_checkpoint_dir

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Bit width of the id range reserved for each task.
_TASK_ID_BITS = 40

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_shipped_to: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        temp_dir = files.make_temporary_folder(spark, get_checkpoint_dir(spark))
        path = f"{temp_dir}/{package.name}-tasks.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(sc.applicationId)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Workers are reused across tasks, and both the Arrow and libc allocators retain freed memory.
    Without this, each step's usage would add to the peak allocations of all earlier steps.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order.

    Several copies of each batch are held off-heap, so this sets a small Arrow batch size on the
    session unless one is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    ship_library(spark)
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from (
            pa.record_batch(list(cols), schema=output_schema) for cols in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def task_id_offset() -> int:
    """Return the start of this task's id range, which is unique within the stage."""
    return TaskContext.get().partitionId() << _TASK_ID_BITS


def rebatch(
    batches: Batches,
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each with the row that reaches ``target_size`` in total."""
    pending, remaining = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(get_row_sizes(batch))
        start = 0
        while (stop := int(offsets.searchsorted(offsets[start] + remaining))) <= len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining, start = [], target_size, stop
        if start < len(batch):
            pending.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def text_chunks(
    batches: Batches, target_bytes: int = 2**20
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield ``(batch, texts)`` pairs, each with about ``target_bytes`` bytes of ``text``."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 16

    for chunk in rebatch(batches, get_row_sizes, target_bytes):
        yield chunk, chunk["text"].to_pylist()
