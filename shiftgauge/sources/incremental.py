"""Incremental tables that are updated by writing only the changes from each batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import sum_by_key, union_all
from shiftgauge.sources.journal import Entry, Journal, read_table_parts

# Tombstone flag that marks a key as deleted in an upsert table.
DELETED = "_deleted"

# Number of entries at the same compaction level that are merged into one.
COMPACTION_ENTRIES = 16


def _read_upserts(entries: Sequence[Entry], name: str) -> list[DataFrame]:
    def read_with_entry_number(entry: Entry) -> DataFrame:
        tombstone_exprs = (
            [] if DELETED in entry.schema(name).names else [f"false AS {DELETED}"]
        )
        return entry.table(name).selectExpr(
            "*", *tombstone_exprs, f"{entry.number} AS _entry"
        )

    return [read_with_entry_number(entry) for entry in entries if name in entry.schemas]


def _get_latest_records(
    upsert_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    return first_per_key(union_all(upsert_dfs), keys, [F.desc("_entry")]).drop("_entry")


class IncrementalTables(Journal):
    """A journal with one entry per batch.

    ``upserted`` maps upsert tables to their key columns, and ``summed`` does the same for tables
    whose rows are summed by key. All other tables are append-only.

    Compaction is tiered: 16 batches are merged into one entry, 16 of those into an entry at the
    next level, and so on. Readers open at most a few dozen directories, and after a million
    batches no row has been rewritten more than four times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        upserted: Mapping[str, Sequence[str]],
        summed: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._upserted = upserted
        self._summed = summed or {}

    @contextmanager
    def append(self) -> Iterator[Entry]:
        """Commit one batch's changes atomically, then compact entries if needed."""
        with super().append() as entry:
            entry.notes["folds"] = 0
            yield entry
        while self._is_due():
            self._fold()

    def current(self, name: str) -> DataFrame | None:
        """Return the latest row per key of an upsert table, or ``None`` before the first write.

        The oldest entry holds most of the rows, so it is only anti-joined against the keys that
        changed in later entries.
        """
        upsert_dfs = _read_upserts(self.entries, name)
        if not upsert_dfs:
            return None
        df = upsert_dfs[0].drop("_entry")
        keys = list(self._upserted[name])
        if len(upsert_dfs) > 1:
            changes_df = _get_latest_records(upsert_dfs[1:], keys)
            df = (
                df.join(changes_df, keys, "left_anti")
                .select(*df.columns)
                .unionByName(changes_df)
            )
        return df.filter(f"NOT {DELETED}").drop(DELETED)

    def _is_due(self) -> bool:
        compaction_levels = [
            entry.notes.get("folds") for entry in self.entries[-COMPACTION_ENTRIES:]
        ]
        return compaction_levels.count(compaction_levels[-1]) == COMPACTION_ENTRIES

    def _fold(self) -> None:
        older_entries = self.entries[:-COMPACTION_ENTRIES]
        recent_entries = self.entries[-COMPACTION_ENTRIES:]

        def compact_table(name: str) -> DataFrame:
            if name in self._upserted:
                latest_df = _get_latest_records(
                    _read_upserts(recent_entries, name), self._upserted[name]
                )
                return (
                    latest_df if older_entries else latest_df.filter(f"NOT {DELETED}")
                )
            df = read_table_parts(recent_entries, name)
            return sum_by_key(df, self._summed[name]) if name in self._summed else df

        table_names = sorted(
            {name for entry in recent_entries for name in entry.schemas}
        )
        with self.publish(keeping=older_entries) as entry:
            entry.notes["folds"] += 1
            entry.write_tables({name: compact_table(name) for name in table_names})
