"""Streaming jobs over deduplicated calls, keeping the record with the lowest ``row_no`` per call.

That record can arrive arbitrarily late, so no watermark can bound the state. Accepted calls are
stored in a Parquet table instead of executor state, and each batch looks up only its own call IDs.
When a late duplicate supersedes a call, the old record is retracted from all affected aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.daily import CALL_MEASURES
from shiftgauge.features.pressure import OVERLOAD_RATIO
from shiftgauge.functions.numeric import meets_threshold
from shiftgauge.functions.sql import all_not_null, names_where
from shiftgauge.operators.changes import SIGN, as_inserts, first_per_key_changes
from shiftgauge.operators.frames import sum_by_key, aggregate, with_columns
from shiftgauge.operators.upserts import apply_increments
from shiftgauge.quality.reading import filter_complete_rows, read_values
from shiftgauge.quality.rejects import MISSING_REQUIRED
from shiftgauge.schema import CALLS, ROW_NO
from shiftgauge.session import run_concurrently
from shiftgauge.sources.incremental import DELETED
from shiftgauge.sources.journal import Entry
from shiftgauge.streaming.job import StreamJob

WEEK_DAYS = 7

_CHANGES_TABLE = "call_changes"


def _select_valid_calls(raw_calls: DataFrame) -> DataFrame:
    return filter_complete_rows(raw_calls, CALLS).select(
        "call_id", ROW_NO, *CALLS.columns[1:]
    )


class CallIngestion(StreamJob):
    """Deduplicates calls by call ID and quarantines rows with missing required values."""

    table = "calls"
    keys = ("call_id",)

    def transform(self, calls: DataFrame) -> DataFrame:
        """Return the stream unchanged, because the quarantine table needs the raw values."""
        return calls

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Upsert calls that are new or have a lower ``row_no``, and quarantine rejected rows."""
        parsed_df = read_values(batch_df.selectExpr("*", "struct(*) AS raw"), CALLS)
        missing_columns = names_where(
            {name: f"{name} IS NULL" for name in CALLS.required}
        )
        rejected_df = parsed_df.filter(
            f"NOT {all_not_null(CALLS.required)}"
        ).selectExpr(
            "raw.*",
            f"'{MISSING_REQUIRED}' AS rejection_reason",
            f"{missing_columns} AS lacking_columns",
        )

        def upsert() -> None:
            existing_df = self.journal.appended(self.table)
            history = (
                None if existing_df is None else as_inserts(existing_df.drop(DELETED))
            )
            changes = first_per_key_changes(
                history, as_inserts(_select_valid_calls(batch_df)), "call_id", ROW_NO
            )
            entry.write_table(self.table, changes.filter(f"{SIGN} > 0").drop(SIGN))

        run_concurrently(
            self.journal.spark,
            upsert,
            lambda: entry.write_table("quarantine", rejected_df),
        )

    def quarantine(self) -> DataFrame | None:
        """Return the rejected raw rows with their reasons, or ``None`` before the first batch."""
        return self.journal.appended("quarantine")


class _CallTotals(StreamJob):
    """Base class for jobs that maintain aggregates over accepted calls."""

    def transform(self, calls: DataFrame) -> DataFrame:
        """Parse calls and drop rows with missing required values."""
        return _select_valid_calls(calls)

    def record_changes(self, batch_df: DataFrame, entry: Entry) -> DataFrame:
        """Write and return the batch's changelog of inserted and retracted calls."""
        history = self.journal.appended(_CHANGES_TABLE)
        changes = first_per_key_changes(
            history, as_inserts(batch_df), "call_id", ROW_NO
        )
        return entry.write_table(_CHANGES_TABLE, changes)


class DailyWorkload(_CallTotals):
    """Maintains each agent's daily call count and mean handling times."""

    table = "daily_workload"
    keys = ("agent_id", "call_date")

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Upsert changed agent-days. Decimal sums avoid floating-point error on retraction."""
        sum_exprs = {"call_count": f"sum({SIGN})"}
        for name in CALL_MEASURES:
            sum_exprs[f"sum_{name}"] = f"sum(CAST({SIGN} * {name} AS DECIMAL(28, 12)))"
            sum_exprs[f"count_{name}"] = f"sum(if({name} IS NULL, 0, {SIGN}))"
        increments = aggregate(
            self.record_changes(batch_df, entry), self.keys, **sum_exprs
        )
        totals = apply_increments(self.stored(), increments, self.keys)
        entry.write_table(
            self.table, with_columns(totals, **{DELETED: "call_count = 0"})
        )

    def result(self) -> DataFrame:
        """Return the call count and the mean of each measure's valid values per agent and day."""
        mean_exprs = [
            f"try_divide(double(sum_{name}), count_{name}) AS avg_{name}"
            for name in CALL_MEASURES
        ]
        return super().result().selectExpr(*self.keys, "call_count", *mean_exprs)


class WorkloadAlerts(_CallTotals):
    """Maintains alerts for sliding seven-day windows where an agent reaches the overload ratio."""

    table = "workload_alerts"
    keys = ("agent_id", "window_end")
    upserts = {"week_totals": keys}

    def __init__(self, spark: SparkSession, root: str, agents: DataFrame) -> None:
        super().__init__(spark, root)
        self._baselines = agents.select("agent_id", "baseline_calls_per_day")

    def transform(self, calls: DataFrame) -> DataFrame:
        """Select the ID, row number, agent and date of each valid call."""
        return (
            super().transform(calls).select("call_id", ROW_NO, "agent_id", "call_date")
        )

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Update the seven windows containing each affected day, then upsert or retract alerts."""
        daily_increments = aggregate(
            self.record_changes(batch_df, entry),
            ["agent_id", "call_date"],
            week_calls=f"sum({SIGN})",
        )
        window_offsets = f"explode(sequence(0, {WEEK_DAYS - 1})) AS days_later"
        increments = daily_increments.selectExpr("*", window_offsets).selectExpr(
            "agent_id", "date_add(call_date, days_later) AS window_end", "week_calls"
        )
        previous_totals = self.journal.current("week_totals")
        totals = apply_increments(
            previous_totals, sum_by_key(increments, self.keys), self.keys
        )
        updated_windows = entry.write_table("week_totals", totals).join(
            self._baselines, "agent_id"
        )
        ratio = f"week_calls / {WEEK_DAYS} / baseline_calls_per_day"
        evaluated_windows = updated_windows.selectExpr(
            *self.keys,
            "week_calls",
            f"{ratio} AS load_ratio",
            f"NOT {meets_threshold(ratio, OVERLOAD_RATIO)} AS {DELETED}",
        )
        upserts = evaluated_windows.filter(f"NOT {DELETED}")
        if (active_alerts := self.stored()) is not None:
            tombstones = evaluated_windows.filter(DELETED).join(
                active_alerts, list(self.keys), "left_semi"
            )
            upserts = upserts.unionByName(tombstones)
        entry.write_table(self.table, upserts)
