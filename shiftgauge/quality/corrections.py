"""A persisted table of cleaned calls that supports incremental upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError
from shiftgauge.functions.cells import is_valid
from shiftgauge.functions.sql import all_of
from shiftgauge.operators.checks import require_columns
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.lookup import Lookup
from shiftgauge.schema import CALLS
from shiftgauge.sources.incremental import IncrementalTables

_REPLACED_COLUMNS = ["agent_id", "call_date", *(rule.name for rule in CALLS.fillable)]
_CORRECTION_COLUMNS = [
    "correction_id",
    "issued_at",
    "change_type",
    "call_id",
    *_REPLACED_COLUMNS,
]


def validate_corrections(corrections: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``rejection_reason``, which is null for valid corrections."""
    require_columns(corrections, _CORRECTION_COLUMNS, "call_corrections")
    agent_lookup = Lookup(agents.selectExpr("agent_id", "true AS _known"), "agent_id")
    valid_measures = all_of(is_valid(rule.name, rule) for rule in CALLS.fillable)
    reason_expr = f"""CASE
        WHEN call_id IS NULL OR call_id < 1 THEN 'invalid_call_id'
        WHEN change_type = 'delete' THEN NULL
        WHEN NOT change_type <=> 'upsert' THEN 'unknown_change_type'
        WHEN call_date IS NULL THEN 'missing_call_date'
        WHEN _known IS NULL THEN 'unknown_agent'
        WHEN NOT {valid_measures} THEN 'invalid_measure'
    END"""
    joined_df = agent_lookup.attach(corrections, "left")
    return joined_df.selectExpr(
        *_CORRECTION_COLUMNS, f"{reason_expr} AS rejection_reason"
    )


class CallTable:
    """The calls table stored under ``root``. A merge writes only changed calls, in one commit.

    Each stored row records the correction that produced it, and deleted calls are kept as
    tombstones. The result is therefore the same however the corrections are ordered, replayed or
    split across merges.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._journal = IncrementalTables(spark, root, upserted={"calls": ["call_id"]})

    def load(self, cleaned_calls: DataFrame) -> None:
        """Write the cleaned calls as the table's new base snapshot."""
        snapshot_df = cleaned_calls.selectExpr(
            *CALLS.columns,
            "'unchanged' AS origin",
            "false AS is_deleted",
            "CAST(NULL AS STRUCT<issued_at: TIMESTAMP, correction_id: BIGINT>) AS revision",
        )
        with self._journal.publish() as entry:
            entry.notes.clear()
            entry.write_table("calls", snapshot_df)

    def _stored(self) -> DataFrame:
        df = self._journal.current("calls")
        if df is None:
            raise DataError(f"no calls have been loaded into {self._journal.root}")
        return df

    def merge(self, corrections: DataFrame, agents: DataFrame) -> None:
        """Apply each call's latest valid correction, and quarantine the invalid ones."""
        validated_df = validate_corrections(corrections, agents)
        accepted_df = validated_df.filter("rejection_reason IS NULL").selectExpr(
            "*", "struct(timestamp(issued_at) AS issued_at, correction_id) AS revision"
        )
        latest_df = first_per_key(accepted_df, ["call_id"], [F.desc("revision")])
        existing_df = self._stored().selectExpr(
            "call_id",
            "transcript_id",
            "origin AS old_origin",
            "revision AS old_revision",
        )
        matched_df = existing_df.join(latest_df, "call_id", "left_semi")
        changes_df = (
            latest_df.join(matched_df, "call_id", "left")
            .filter("old_revision IS NULL OR revision > old_revision")
            .selectExpr(
                *CALLS.columns,
                "if(old_origin IN ('unchanged', 'updated'), 'updated', 'inserted') AS origin",
                "change_type = 'delete' AS is_deleted",
                "revision",
            )
        )
        rejected_df = validated_df.filter("rejection_reason IS NOT NULL")
        with self._journal.append() as entry:
            entry.write_tables(
                {"calls": changes_df, "rejected_corrections": rejected_df}
            )

    def calls(self) -> DataFrame:
        """Return the current calls, each with its ``origin``: unchanged, updated or inserted."""
        return self._stored().filter("NOT is_deleted").select(*CALLS.columns, "origin")

    def rejected(self) -> DataFrame | None:
        """Return the quarantined corrections with reasons, or ``None`` before the first merge."""
        df = self._journal.appended("rejected_corrections")
        return None if df is None else df.distinct()
