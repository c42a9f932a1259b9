"""Atomic writes to output directories, backed by a commit log.

A job writes Parquet tables and JSON documents to a new subdirectory and then writes a small commit
file that points to it::

    <root>/000002-5f1c9a7e/risk_scores/part-*.parquet
    <root>/000002-5f1c9a7e/scoring_manifest.json
    <root>/_commits/000002.json

Readers resolve outputs through the commit log, so an interrupted job exposes no partial output and
a rerun supersedes the previous output without deleting it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftgauge.errors import DataError
from shiftgauge.session import map_concurrently
from shiftgauge.sources import files

logger = logging.getLogger(__name__)


@dataclass
class Entry:
    """The tables and documents in a single commit, with free-form metadata in ``notes``.

    ``follows`` is the number of the parent entry, or 0 if there is no parent.
    """

    spark: SparkSession
    root: str
    number: int
    folder: str
    follows: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str = "") -> str:
        """Return the path of the named output, or the entry's directory by default."""
        return f"{self.root}/{self.folder}/{name}".rstrip("/")

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def document(self, name: str) -> dict[str, Any]:
        """Read a JSON document."""
        return files.read_json_document(self.spark, self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        self.schemas[name] = df.schema.jsonValue()
        return self.table(name)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the reloaded DataFrames."""
        return map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        """Write a JSON document."""
        files.write_document(self.spark, self.path(name), document)


def read_table_parts(entries: Iterable[Entry], name: str) -> DataFrame | None:
    """Read a table across entries in a single scan, or return ``None`` if no entry contains it."""
    table_entries = [entry for entry in entries if name in entry.schemas]
    if not table_entries:
        return None
    reader = table_entries[-1].spark.read.schema(table_entries[-1].schema(name))
    return reader.parquet(*(entry.path(name) for entry in table_entries))


class Journal:
    """A snapshot of the active entries under ``root``, plus those this instance commits later."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.entries: list[Entry] = []
        commits = files.children(spark, f"{self.root}/_commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in commits
            if name.endswith(".json")
        ]
        version = max(versions, default=0)
        while version:
            entry = Entry(
                spark,
                self.root,
                **files.read_json_document(spark, self._commit_file(version)),
            )
            self.entries.insert(0, entry)
            version = entry.follows

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:06d}.json"

    @property
    def latest(self) -> Entry:
        """The latest committed entry."""
        if not self.entries:
            raise DataError(f"nothing has been published in {self.root}")
        return self.entries[-1]

    @property
    def notes(self) -> dict[str, Any]:
        """The latest entry's metadata, or an empty dict if there are no entries."""
        return self.latest.notes if self.entries else {}

    @property
    def tables(self) -> list[str]:
        """The latest entry's table names if it is a full snapshot, otherwise an empty list."""
        return list(self.latest.schemas) if len(self.entries) == 1 else []

    @contextmanager
    def publish(self, *, keeping: Sequence[Entry] = ()) -> Iterator[Entry]:
        """Open a new entry and commit it if the block exits without an error.

        The entry inherits the previous notes and supersedes all entries after those in ``keeping``.
        The commit fails if a concurrent writer has committed first, because this entry would be
        based on stale state.
        """
        version = self.latest.number + 1 if self.entries else 1
        entry_fields = {
            "number": version,
            "folder": f"{version:06d}-{uuid.uuid4().hex[:8]}",
            "follows": keeping[-1].number if keeping else 0,
        }
        entry = Entry(self.spark, self.root, **entry_fields, notes=dict(self.notes))
        yield entry
        commit_record = entry_fields | {"schemas": entry.schemas, "notes": entry.notes}
        files.write_document(self.spark, self._commit_file(version), commit_record)
        self.entries = [*keeping, entry]
        logger.info("published %s", entry.path())

    @contextmanager
    def append(self) -> Iterator[Entry]:
        """Publish a new entry, retaining all active entries."""
        with self.publish(keeping=self.entries) as entry:
            yield entry

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish ``tables``, superseding all prior entries, and return the reloaded DataFrames."""
        with self.publish() as entry:
            return entry.write_tables(tables)

    def holds(self, name: str) -> bool:
        """Return whether the latest entry contains the named output."""
        return bool(self.entries) and files.exists(self.spark, self.latest.path(name))

    def absent(self, *names: str) -> list[str]:
        """Return an error message for each named output missing from the latest entry."""
        return [
            f"{name} is absent from {self.root}"
            for name in names
            if not self.holds(name)
        ]

    def appended(self, name: str, *pending: Entry) -> DataFrame | None:
        """Read a table across active and ``pending`` entries, or return ``None`` if not found."""
        return read_table_parts([*self.entries, *pending], name)

    def superseded(self) -> list[str]:
        """List the directories that readers no longer need. Cleanup is left to their owner."""
        active_folders = {entry.folder for entry in self.entries}
        latest_version = self.latest.number if self.entries else 0
        return [
            f"{self.root}/{name}"
            for name in files.children(self.spark, self.root)
            if (version := name.partition("-")[0]).isdigit()
            and int(version) <= latest_version
            and name not in active_folders
        ]
