"""Data contracts for the five feeds: column types, valid values, required columns and unique keys.

Parsing, cleaning, validation and the streaming schemas are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

# Ingestion metadata. Row numbers follow export order, and deduplication keeps the lowest.
ROW_NO = "row_no"
RECEIVED_AT = "received_at"

# Null markers used in spreadsheet and DataFrame exports. Matched exactly, without trimming.
MISSING_MARKERS = (
    "?",
    "-",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SENTIMENT_LABELS = ("Positive", "Neutral", "Negative")

# Bands for a pressure score from 0 to 1, and the inclusive lower bounds of Elevated and High.
PRESSURE_BANDS = ("Low", "Elevated", "High")
PRESSURE_THRESHOLDS = (0.40, 0.65)


class ColumnType(Enum):
    """Logical type used to parse a column. ``WHOLE`` values stay fractional until cleaning ends."""

    ID = "id"
    WHOLE = "whole"
    NUMBER = "number"
    DATE = "date"
    TEXT = "text"
    FLAG = "flag"


@dataclass(frozen=True)
class ColumnRule:
    """Type and constraints of a declared column.

    Bounds are inclusive. ``screened`` columns are included in the outlier report, and ``long_text``
    columns are replaced by a hash in shuffles where possible.
    """

    name: str
    kind: ColumnType
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str | int, ...] = ()
    screened: bool = False
    long_text: bool = False

    @property
    def is_restricted(self) -> bool:
        """Whether the column has a range or allowed-values constraint."""
        return (
            self.minimum is not None or self.maximum is not None or bool(self.allowed)
        )


@dataclass(frozen=True)
class Feed:
    """Input table schema. ``required`` columns are non-null; unique ``keys`` apply in order."""

    name: str
    rules: tuple[ColumnRule, ...]
    required: tuple[str, ...]
    keys: tuple[tuple[str, ...], ...]

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return [rule.name for rule in self.rules]

    @property
    def fillable(self) -> list[ColumnRule]:
        """The rules for optional columns, where nulls are imputed instead of dropping the row."""
        return [rule for rule in self.rules if rule.name not in self.required]

    @property
    def screened(self) -> list[str]:
        """The names of the columns that are screened for outliers."""
        return [rule.name for rule in self.rules if rule.screened]

    def extra_columns(self, input_columns: list[str]) -> list[str]:
        """Return the input columns that are neither declared nor ingestion metadata."""
        known_columns = {ROW_NO, RECEIVED_AT, *self.columns}
        return [name for name in input_columns if name not in known_columns]


def _id_rule(name: str) -> ColumnRule:
    return ColumnRule(name, ColumnType.ID, minimum=1)


def _measure_rule(name: str, minimum: int) -> ColumnRule:
    return ColumnRule(name, ColumnType.WHOLE, minimum=minimum, screened=True)


AGENTS = Feed(
    "agents",
    (
        _id_rule("agent_id"),
        ColumnRule("name", ColumnType.TEXT),
        ColumnRule("team", ColumnType.TEXT),
        ColumnRule("role", ColumnType.TEXT),
        ColumnRule("start_date", ColumnType.DATE),
        _measure_rule("baseline_calls_per_day", 1),
        _measure_rule("baseline_avg_acw", 0),
        _measure_rule("baseline_avg_call_duration", 1),
    ),
    required=("agent_id",),
    keys=(("agent_id",),),
)

TIMEOFF = Feed(
    "timeoff",
    (
        _id_rule("timeoff_id"),
        _id_rule("agent_id"),
        _measure_rule("pto_balance_hours", 0),
        _measure_rule("vacation_days_available", 0),
        _measure_rule("pto_used_hours_30d", 0),
        ColumnRule("last_pto_date", ColumnType.DATE),
    ),
    required=("timeoff_id", "agent_id"),
    keys=(("timeoff_id",), ("agent_id",)),
)

CALLS = Feed(
    "calls",
    (
        _id_rule("call_id"),
        _id_rule("agent_id"),
        ColumnRule("call_date", ColumnType.DATE),
        _measure_rule("duration_seconds", 120),
        _measure_rule("acw_seconds", 30),
        _measure_rule("hold_seconds", 0),
        ColumnRule("transfer_count", ColumnType.WHOLE, allowed=(0, 1, 2, 3)),
        _id_rule("transcript_id"),
    ),
    required=("call_id", "agent_id", "call_date", "transcript_id"),
    keys=(("call_id",), ("transcript_id",)),
)

TRANSCRIPTS = Feed(
    "transcripts",
    (
        _id_rule("transcript_id"),
        _id_rule("call_id"),
        ColumnRule("transcript_text", ColumnType.TEXT, long_text=True),
        ColumnRule("sentiment_label", ColumnType.TEXT, allowed=SENTIMENT_LABELS),
        ColumnRule(
            "sentiment_score", ColumnType.NUMBER, minimum=-1, maximum=1, screened=True
        ),
        _measure_rule("negative_keyword_count", 0),
    ),
    required=("transcript_id", "call_id"),
    keys=(("transcript_id",), ("call_id",)),
)

DAILY_LABELS = Feed(
    "daily_labels",
    (
        _id_rule("agent_id"),
        ColumnRule("label_date", ColumnType.DATE),
        ColumnRule(
            "latent_pressure_score",
            ColumnType.NUMBER,
            minimum=0,
            maximum=1,
            screened=True,
        ),
        ColumnRule("pressure_band", ColumnType.TEXT, allowed=PRESSURE_BANDS),
        ColumnRule("simulated_pressure_event", ColumnType.FLAG),
        ColumnRule("synthetic_stress_label", ColumnType.WHOLE, allowed=(0, 1)),
    ),
    required=("agent_id", "label_date", "synthetic_stress_label"),
    keys=(("agent_id", "label_date"),),
)

FEEDS = {
    feed.name: feed for feed in (AGENTS, TIMEOFF, CALLS, TRANSCRIPTS, DAILY_LABELS)
}

# Composite join key: a call and its transcript must match on both ids.
CALL_PAIR = ("call_id", "transcript_id")
