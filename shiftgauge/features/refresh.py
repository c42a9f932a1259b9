"""Incremental refresh of the feature table for late-arriving calls and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.errors import DataError, validate_integer
from shiftgauge.features.agent_days import (
    AGENT_DAY,
    DEFAULT_WINDOW,
    FEATURE_TABLE,
    rolling_features,
)
from shiftgauge.features.ledger import LEDGER_AGGREGATE_KEYS, CallLedger
from shiftgauge.features.roster import Roster
from shiftgauge.operators.upserts import differences
from shiftgauge.sources.incremental import IncrementalTables


class FeatureTable:
    """An incremental feature table under ``root`` that always matches a full rebuild."""

    def __init__(
        self, spark: SparkSession, root: str, window: int = DEFAULT_WINDOW
    ) -> None:
        validate_integer("window", window, minimum=1)
        self._journal = IncrementalTables(
            spark, root, {FEATURE_TABLE: AGENT_DAY}, LEDGER_AGGREGATE_KEYS
        )
        self._ledger = CallLedger(self._journal, settings={"window": window})
        self._window = window

    def refresh(
        self, roster: Roster, calls: DataFrame, transcripts: DataFrame
    ) -> DataFrame:
        """Ingest new raw rows, upsert the agent-days they change, and return those upserts.

        The refresh is atomic and idempotent, so it is safe to retry after an interruption, and
        repeating it has no effect.
        """
        with self._journal.append() as entry:
            affected = self._ledger.absorb(entry, roster, calls, transcripts)
            existing_df = affected.among(self._journal.current(FEATURE_TABLE))
            updated_df = rolling_features(affected.days, self._window)
            return entry.write_table(
                FEATURE_TABLE, differences(existing_df, updated_df, AGENT_DAY)
            )

    def features(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later refreshes."""
        features_df = self._journal.current(FEATURE_TABLE)
        if features_df is None:
            raise DataError(f"no features have been written to {self._journal.root}")
        return features_df
