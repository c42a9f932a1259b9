"""The agent roster: scoring eligibility, labelled days and per-agent baselines."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from shiftgauge.errors import DataError, raise_if_any
from shiftgauge.functions.hashing import table_digest
from shiftgauge.functions.sql import any_of
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.sources.scratch import materialize

IDENTITY_COLUMNS = ("name", "team", "role")
BASELINE_COLUMNS = (
    "baseline_calls_per_day",
    "baseline_avg_acw",
    "baseline_avg_call_duration",
)
TIMEOFF_COLUMNS = (
    "pto_balance_hours",
    "vacation_days_available",
    "pto_used_hours_30d",
    "last_pto_date",
)
CONTEXT_COLUMNS = (*IDENTITY_COLUMNS, *BASELINE_COLUMNS, *TIMEOFF_COLUMNS)

_MISSING_DATA_FLAGS = {
    "no_timeoff": "timeoff_rows IS NULL",
    "no_pto_date": "timeoff_rows IS NOT NULL AND last_pto_date IS NULL",
    "zero_baseline": "baseline_avg_acw = 0",
}
_HAS_MISSING_DATA = any_of(_MISSING_DATA_FLAGS)


@dataclass(frozen=True)
class Roster:
    """Slowly changing agent data used by the features. Create it with ``build_roster``.

    ``context`` has one row per agent, and ``usable_count`` is the number eligible for scoring. Time
    off is evaluated as of ``snapshot_date``, the latest labelled day of any eligible agent.
    """

    context: DataFrame
    labels: DataFrame
    usable_count: int
    snapshot_date: datetime.date | None

    @property
    def usable(self) -> DataFrame:
        """The context rows of agents eligible for scoring."""
        return self.context.filter(f"NOT {_HAS_MISSING_DATA}").select(
            "agent_id", *CONTEXT_COLUMNS
        )

    def set_aside(self, *, strict: bool = False) -> DataFrame:
        """Return the agents excluded for unusable context, with their agent-day counts.

        They get no features or score, and the run continues for the others. With ``strict``,
        raise ``DataError`` if any agent-day would be dropped.
        """
        excluded_df = self.context.filter(_HAS_MISSING_DATA).select(
            "agent_id", *_MISSING_DATA_FLAGS, "agent_days"
        )
        if strict and (count := excluded_df.filter("agent_days > 0").count()):
            raise DataError(
                f"{count} agents with agent-days lack time off or a usable baseline"
            )
        return excluded_df

    def only(self, agents: DataFrame) -> Roster:
        """Return a copy of the roster with its labels filtered to the given agents."""
        return replace(self, labels=self.labels.join(agents, "agent_id", "left_semi"))

    @cached_property
    def fingerprint(self) -> str:
        """A hash for detecting changes to any roster data that the features depend on."""
        context_hash_df = self.context.selectExpr(table_digest(self.context.columns))
        days_hash_df = self.labels.selectExpr(table_digest(["agent_id", "label_date"]))
        return "".join(
            sorted(
                digest for (digest,) in context_hash_df.union(days_hash_df).collect()
            )
        )


def _build_agent_context(
    agents: DataFrame, timeoff: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build one row per agent with baselines, time off, day counts and missing-data flags.

    Each table is aggregated to one row per agent first. This counts duplicates in the shuffle that
    the join needs anyway, and prevents join fan-out.
    """

    def deduplicate_by_agent(
        df: DataFrame, columns: Sequence[str], count_column: str
    ) -> DataFrame:
        aggregations = {name: f"first({name})" for name in columns}
        return aggregate(df, ["agent_id"], **aggregations, **{count_column: "count(*)"})

    agents_df = deduplicate_by_agent(
        agents, IDENTITY_COLUMNS + BASELINE_COLUMNS, "agent_rows"
    )
    timeoff_df = deduplicate_by_agent(timeoff, TIMEOFF_COLUMNS, "timeoff_rows")
    day_stats_df = aggregate(
        labels,
        ["agent_id"],
        agent_days="count(*)",
        distinct_days="size(collect_set(label_date))",
        last_day="max(label_date)",
    )
    joined_df = agents_df.join(timeoff_df, "agent_id", "left").join(
        day_stats_df, "agent_id", "left"
    )
    return with_columns(
        joined_df, agent_days="coalesce(agent_days, 0)", **_MISSING_DATA_FLAGS
    )


def build_roster(agents: DataFrame, timeoff: DataFrame, labels: DataFrame) -> Roster:
    """Join the three cleaned tables; raise on duplicate agents, time-off records or agent-days."""
    context = materialize(
        _build_agent_context(agents, timeoff, labels), "agent-context"
    )
    duplicate_exprs = {
        "agents": "sum(agent_rows - 1)",
        "time-off records": "sum(timeoff_rows - 1)",
        "agent-days": "sum(agent_days - distinct_days)",
    }
    usable_count, snapshot_date, *duplicate_counts = context.selectExpr(
        f"count_if(NOT {_HAS_MISSING_DATA})",
        f"max(if({_HAS_MISSING_DATA}, NULL, last_day))",
        *duplicate_exprs.values(),
    ).collect()[0]
    raise_if_any(
        f"{count} {entity} repeat after cleaning"
        for entity, count in zip(duplicate_exprs, duplicate_counts)
        if count
    )
    return Roster(context, labels, usable_count, snapshot_date)
