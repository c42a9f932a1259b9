"""Report on referential integrity, label coverage and arrival lag across the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import utc_date
from shiftgauge.functions.sql import call, constant
from shiftgauge.operators.frames import aggregate, explode_variants
from shiftgauge.quality.cleaning import (
    ORPHAN_AGENT,
    UNMATCHED_PAIR,
    CleanFeeds,
    paired_name,
)
from shiftgauge.schema import CALLS, RECEIVED_AT, TRANSCRIPTS

# Cleaning cannot fix missing records, so these checks are reported as warnings.
WARNING_CHECKS = ("missing_agent_day_labels", "agents_without_timeoff")

_REMOVAL_CHECKS = {
    "timeoff_orphan_agents_removed": ("timeoff", ORPHAN_AGENT),
    "calls_orphan_agents_removed": ("calls", ORPHAN_AGENT),
    "daily_labels_orphan_agents_removed": ("daily_labels", ORPHAN_AGENT),
    "unmatched_calls_removed": ("calls", UNMATCHED_PAIR),
    "unmatched_transcripts_removed": ("transcripts", UNMATCHED_PAIR),
}


def _build_check_rows(df: DataFrame, count_exprs: dict[str, str]) -> DataFrame:
    variants = [
        {"check_name": constant(name), "amount": f"coalesce({count_expr}, 0)"}
        for name, count_expr in count_exprs.items()
    ]
    return explode_variants(df, [], variants)


def check_relationships(cleaned: CleanFeeds) -> DataFrame:
    """Return ``check_name`` and ``amount`` for five removal checks and two warning checks."""
    removal_exprs = {
        name: f"sum(survivors) FILTER (WHERE table_name = '{table}' AND fate = '{reason}')"
        for name, (table, reason) in _REMOVAL_CHECKS.items()
    }
    row_counts = cleaned.row_counts
    labels_check, timeoff_check = WARNING_CHECKS
    # Subtracting counts is safe: cleaned time-off records and labels have no orphans or duplicates.
    timeoff_exprs = {timeoff_check: f"{row_counts['agents'] - row_counts['timeoff']}L"}
    label_exprs = {
        labels_check: f"count(*) * {row_counts['agents']} - {row_counts['daily_labels']}"
    }
    label_dates = cleaned.table("daily_labels").select("label_date").distinct()
    return _build_check_rows(cleaned.tallies, removal_exprs | timeoff_exprs).union(
        _build_check_rows(label_dates, label_exprs)
    )


def find_missing_label_days(agents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``agent_id`` and ``label_date`` for which only other agents have a label.

    Uses a per-agent set difference to avoid cross joining agents and dates. Both arrays hold at
    most one element per calendar day.
    """
    all_dates = labels.agg(F.collect_set("label_date")).scalar()
    dates_per_agent = aggregate(labels, ["agent_id"], days="collect_set(label_date)")
    missing_dates = F.array_except(all_dates, F.expr("coalesce(days, array())"))
    agents_with_dates = agents.select("agent_id").join(
        dates_per_agent, "agent_id", "left"
    )
    return agents_with_dates.select(
        "agent_id", F.explode(missing_dates).alias("label_date")
    )


def count_unlabelled_calls(
    agents: DataFrame, labels: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count the calls excluded from the features for each unlabelled agent-day."""
    daily_counts = aggregate(
        calls, ["agent_id", "call_date AS label_date"], lost_calls="count(*)"
    )
    unlabelled_days = find_missing_label_days(agents, labels)
    return unlabelled_days.join(
        daily_counts, ["agent_id", "label_date"], "left"
    ).fillna({"lost_calls": 0})


def compute_arrival_lags(paired_calls: DataFrame) -> DataFrame:
    """Summarize, per call date, the lag in days until both a call and its transcript arrived."""
    arrival_columns = [paired_name(feed, RECEIVED_AT) for feed in (CALLS, TRANSCRIPTS)]
    last_arrival_expr = call("greatest", arrival_columns)
    lag_expr = f"datediff({utc_date(last_arrival_expr)}, call_date) AS lag_days"
    lag_counts = aggregate(paired_calls, ["call_date", lag_expr], calls="count(*)")
    cumulative_window = Window.partitionBy("call_date").orderBy("lag_days")
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_counts = lag_counts.withColumns(
        {
            "arrived": F.sum("calls").over(cumulative_window),
            "expected": F.sum("calls").over(day_window),
        }
    )
    return aggregate(
        lag_counts,
        ["call_date"],
        call_count="sum(calls)",
        early_calls="sum(if(lag_days < 0, calls, 0))",
        on_time_calls="sum(if(lag_days BETWEEN 0 AND 1, calls, 0))",
        late_calls="sum(if(lag_days > 1, calls, 0))",
        max_lag_days="max(lag_days)",
        p99_lag_days="min(lag_days) FILTER (WHERE arrived * 100 >= expected * 99)",
    )
