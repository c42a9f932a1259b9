"""Incrementally maintained daily call metrics that exactly match a full rebuild.

A late-arriving row can do more than add a call. It can supersede an existing duplicate (which may
release a transcript ID for another row), complete a call-transcript pair, or shift a median. The
output of each cleaning step is therefore stored as a signed changelog, and each batch reprocesses
only the rows that share an ID with it. Nulls are counted rather than imputed up front, so new
fill values can be applied to the agent-day totals without rereading the calls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiftgauge.features.agent_days import AGENT_DAY, agent_days
from shiftgauge.features.daily import CALL_MEASURES, DAILY_METRICS, SENTIMENT_MEASURES
from shiftgauge.features.roster import Roster
from shiftgauge.functions.numeric import (
    fixed_point_parts,
    from_fixed_point,
    snap_to_zero,
)
from shiftgauge.functions.sql import double, string_array
from shiftgauge.operators.changes import (
    SIGN,
    as_inserts,
    first_per_key_changes,
    join_changes,
)
from shiftgauge.operators.frames import (
    sum_by_key,
    aggregate,
    explode_variants,
    union_all,
)
from shiftgauge.operators.quantiles import compute_series_quantiles
from shiftgauge.quality.imputation import UNKNOWN_TEXT
from shiftgauge.quality.reading import filter_complete_rows
from shiftgauge.schema import (
    CALL_PAIR,
    CALLS,
    ROW_NO,
    SENTIMENT_LABELS,
    TRANSCRIPTS,
    Feed,
)
from shiftgauge.session import run_concurrently
from shiftgauge.sources.journal import Entry, Journal

# Grouping keys for each of the ledger's additive tables.
LEDGER_AGGREGATE_KEYS = {"day_totals": AGENT_DAY, "value_counts": ["series", "value"]}

_MEASURES = {CALLS: CALL_MEASURES, TRANSCRIPTS: SENTIMENT_MEASURES}
_SERIES = (*CALL_MEASURES, *SENTIMENT_MEASURES)
_INTEGER_MEASURES = (*CALL_MEASURES, "negative_keyword_count")
_LABELS = sorted(SENTIMENT_LABELS)


def ledger_columns(feed: Feed) -> list[str]:
    """Return the call or transcript columns stored in the ledger, which exclude free text."""
    return [ROW_NO, *feed.required, *_MEASURES[feed]]


def _aggregate_daily_totals(joined_changes: DataFrame) -> DataFrame:
    coarse, fine = fixed_point_parts("sentiment_score")
    terms = {
        "calls": "1",
        **{f"sum_{name}": f"bigint(rint({name}))" for name in _INTEGER_MEASURES},
        "sentiment_coarse": coarse,
        "sentiment_fine": fine,
        "negatives": "int(sentiment_label = 'Negative')",
        **{f"gaps_{name}": f"int({name} IS NULL)" for name in _SERIES},
    }
    return aggregate(
        joined_changes,
        ["agent_id", "call_date AS metric_date"],
        **{name: f"coalesce(sum({SIGN} * {term}), 0)" for name, term in terms.items()},
    )


def _compute_imputed_metrics(
    totals: DataFrame, fill_values: dict[str, float | str]
) -> DataFrame:
    coarse, fine = fixed_point_parts(double(fill_values["sentiment_score"]))
    sentiment_sum = from_fixed_point(
        f"sentiment_coarse + gaps_sentiment_score * {coarse}",
        f"sentiment_fine + gaps_sentiment_score * {fine}",
    )
    fill_is_negative = int(fill_values["sentiment_label"] == "Negative")
    metrics = {
        "call_count": "calls",
        "avg_sentiment_score": snap_to_zero(f"{sentiment_sum} / calls"),
        "negative_call_rate": f"(negatives + gaps_sentiment_label * {fill_is_negative}) / calls",
    }
    for name in _INTEGER_MEASURES:
        metrics[f"avg_{name}"] = (
            f"(sum_{name} + gaps_{name} * {fill_values[name]}L) / calls"
        )
    columns = [f"{metrics[name]} AS {name}" for name in DAILY_METRICS]
    return totals.filter("calls > 0").selectExpr(*AGENT_DAY, *columns)


def _value_counts(changes: DataFrame, feed: Feed) -> DataFrame:
    def to_numeric(name: str) -> str:
        is_label = name == "sentiment_label"
        return (
            f"double(array_position({string_array(_LABELS)}, {name}) - 1)"
            if is_label
            else name
        )

    variants = [
        {"series": str(_SERIES.index(name)), "value": to_numeric(name)}
        for name in _MEASURES[feed]
    ]
    values = explode_variants(changes, [f"{SIGN} AS weight"], variants).filter(
        "value IS NOT NULL"
    )
    return sum_by_key(values, ["series", "value"])


def _compute_fill_values(counts: DataFrame) -> dict[str, float | str]:
    is_label = f"series = {_SERIES.index('sentiment_label')}"
    medians, label_counts = run_concurrently(
        counts.sparkSession,
        lambda: compute_series_quantiles(counts.filter(f"NOT {is_label}"), [0.5]),
        counts.filter(is_label).selectExpr("-weight", "int(value)").collect,
    )
    fill_values = {
        name: medians.get(series, [0.0])[0] for series, name in enumerate(_SERIES)
    }
    label_mode = _LABELS[min(label_counts)[1]] if label_counts else UNKNOWN_TEXT
    integer_fill_values = {name: round(fill_values[name]) for name in _INTEGER_MEASURES}
    return fill_values | integer_fill_values | {"sentiment_label": label_mode}


@dataclass(frozen=True)
class AffectedScope:
    """The ``agents`` a batch may have affected (None means all agents) and all their ``days``."""

    agents: DataFrame | None
    days: DataFrame

    def among(self, stored_df: DataFrame | None) -> DataFrame | None:
        """Filter stored rows to the affected agents, for comparison with the recomputed rows."""
        if stored_df is None or self.agents is None:
            return stored_df
        return stored_df.join(self.agents, "agent_id", "left_semi")


class CallLedger:
    """Cleaning state for all ingested calls and transcripts, persisted in journal entries.

    ``settings`` holds any other parameters that the derived table depends on.
    """

    def __init__(self, journal: Journal, settings: dict[str, float]) -> None:
        self._journal = journal
        self._settings = settings

    def absorb(
        self, entry: Entry, roster: Roster, calls: DataFrame, transcripts: DataFrame
    ) -> AffectedScope:
        """Ingest a batch of raw rows into an open journal entry. Re-ingesting rows is a no-op.

        Only agents whose calls changed are affected. If the fill values, roster or settings
        changed, all agents are affected.
        """
        call_changes, transcript_changes, roster_fingerprint = run_concurrently(
            self._journal.spark,
            lambda: self._deduplicate(entry, CALLS, calls),
            lambda: self._deduplicate(entry, TRANSCRIPTS, transcripts),
            lambda: roster.fingerprint,
        )
        joined_changes = join_changes(
            self._journal.appended(self._steps(CALLS)[-1]),
            call_changes,
            self._journal.appended(self._steps(TRANSCRIPTS)[-1]),
            transcript_changes,
            CALL_PAIR,
        )

        def update_fill_values() -> dict[str, float | str]:
            deltas = _value_counts(call_changes, CALLS), _value_counts(
                transcript_changes, TRANSCRIPTS
            )
            entry.write_table("value_counts", union_all(deltas))
            counts = sum_by_key(
                self._journal.appended("value_counts", entry), ["series", "value"]
            )
            return _compute_fill_values(counts.filter("weight > 0"))

        changed_days, fill_values = run_concurrently(
            self._journal.spark,
            lambda: entry.write_table(
                "day_totals", _aggregate_daily_totals(joined_changes)
            ),
            update_fill_values,
        )
        dependencies = {
            "fills": fill_values,
            "roster": roster_fingerprint,
            "settings": self._settings,
        }
        agents = None
        totals = self._journal.appended("day_totals", entry)
        if entry.notes.get("basis") == dependencies:
            agents = changed_days.select("agent_id").distinct()
            roster, totals = roster.only(agents), totals.join(
                agents, "agent_id", "left_semi"
            )
        entry.notes["basis"] = dependencies
        daily_metrics = _compute_imputed_metrics(
            sum_by_key(totals, AGENT_DAY), fill_values
        )
        return AffectedScope(agents, agent_days(roster, daily_metrics))

    @staticmethod
    def _steps(feed: Feed) -> list[str]:
        return [f"{feed.name}_first_by_{key}" for (key,) in feed.keys]

    def _deduplicate(self, entry: Entry, feed: Feed, raw_df: DataFrame) -> DataFrame:
        first_step_history = self._journal.appended(self._steps(feed)[0])
        changes = as_inserts(
            filter_complete_rows(raw_df.select(*ledger_columns(feed)), feed)
        )
        for table_name, (key,) in zip(self._steps(feed), feed.keys):
            changes = first_per_key_changes(first_step_history, changes, key, ROW_NO)
            changes = entry.write_table(table_name, changes)
        return changes
