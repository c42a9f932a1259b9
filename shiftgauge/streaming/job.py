"""Base class for streaming jobs, providing checkpointing and an exactly-once sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.errors import DataError
from shiftgauge.sources import files
from shiftgauge.sources.incremental import IncrementalTables
from shiftgauge.sources.journal import Entry


class StreamJob(ABC):
    """A streaming job that incrementally maintains ``table`` under ``root``.

    All tables changed by a micro-batch are committed atomically with its batch ID. On restart,
    Spark replays the last batch from its checkpoint, and the ID determines whether it has already
    been applied.

    ``keys`` is the table's primary key; if empty, the table is append-only. Jobs with additional
    tables declare their keys in ``upserts`` for upserted tables and ``sums`` for additive ones.
    """

    table: ClassVar[str]
    keys: ClassVar[Sequence[str]] = ()
    upserts: ClassVar[Mapping[str, Sequence[str]]] = {}
    sums: ClassVar[Mapping[str, Sequence[str]]] = {}
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        table_keys = {self.table: self.keys} if self.keys else {}
        self.journal = IncrementalTables(
            spark, root, {**table_keys, **self.upserts}, self.sums
        )
        self._checkpoint = f"{self.journal.root}/_checkpoint"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Write the changes for one micro-batch. By default, its rows are written as upserts."""
        entry.write_table(self.table, batch_df)

    def stored(self) -> DataFrame | None:
        """Return the current rows of the job's table, or ``None`` before the first batch."""
        return (
            self.journal.current(self.table)
            if self.keys
            else self.journal.appended(self.table)
        )

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        df = self.stored()
        if df is None:
            raise DataError(f"no batch has been written to {self.journal.root}")
        return df

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently. Used as the ``foreachBatch`` sink."""
        # Batch IDs restart at 0 with a new checkpoint, so new batches would look like replays.
        query_id = files.read_json_document(
            self.journal.spark, f"{self._checkpoint}/metadata"
        )["id"]
        if self.journal.notes.get("query_id", query_id) != query_id:
            raise DataError(
                f"{self.journal.root} has lost its checkpoint; use a new folder"
            )
        if self.journal.notes.get("batch_id", -1) >= batch_id:
            # Force evaluation: stateful operators only save state for batches that are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.journal.append() as entry:
            entry.notes.update(query_id=query_id, batch_id=batch_id)
            self.write(batch_df, entry)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        Triggers every ``interval`` (e.g. "5 minutes") if given, otherwise uses ``availableNow``.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
