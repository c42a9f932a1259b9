"""Predefined feature queries over a directory of raw or preprocessed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.errors import DataError
from shiftgauge.features.agent_days import (
    AGENT_DAY,
    BASELINE_RATIOS,
    RECOVERY_COLUMNS,
    ROLLING_COLUMNS,
)
from shiftgauge.features.daily import (
    CALL_MEASURES,
    DAILY_METRICS,
    SENTIMENT_MEASURES,
    daily_metrics,
)
from shiftgauge.features.inputs import (
    ROSTER_FEEDS,
    load_agent_days,
    load_features,
    prepare_roster,
)
from shiftgauge.features.pressure import compute_smoothed_pressure, find_overload_spells
from shiftgauge.quality.cleaning import CALL_FEEDS, clean_folder
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import load_feeds


def daily_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned calls into call count, mean handling times and sentiment per agent-day.

    Every feature builds on this daily aggregation. It fails unless calls and transcripts match
    one-to-one, since a mismatch would silently distort the means.
    """
    cleaned = clean_folder(
        spark, data_dir, CALL_FEEDS, [*CALL_MEASURES, *SENTIMENT_MEASURES]
    )
    if cleaned.row_counts["calls"] != cleaned.row_counts["transcripts"]:
        raise DataError("calls and transcripts do not match one to one")
    return daily_metrics(cleaned.paired_calls)


def agent_day_features(
    spark: SparkSession, data_dir: str, window: int | None = None
) -> DataFrame:
    """Return metrics, rolling means, baseline ratios and days since time off per agent-day.

    Days without calls are zero-filled. Means cover the agent's last ``window`` rows, and ratios
    compare them with the agent's own baseline rather than with peers. Labels and pressure values
    are excluded to prevent target leakage. The window defaults to that of the published features,
    if any, and otherwise to seven rows.
    """
    return load_features(spark, data_dir, window).select(
        *AGENT_DAY,
        "team",
        *DAILY_METRICS,
        *ROLLING_COLUMNS,
        *BASELINE_RATIOS,
        *RECOVERY_COLUMNS,
    )


def context_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return the agents missing the time-off data or baseline required for scoring.

    These agents are excluded so that the run can continue for the others. With ``strict``, raise
    ``DataError`` if any excluded agent has labelled days.
    """
    excluded_df = prepare_roster(load_feeds(spark, data_dir, ROSTER_FEEDS)).set_aside(
        strict=strict
    )
    with Journal(
        spark, output_dir or scratch_path(spark, "context-gaps")
    ).publish() as entry:
        return entry.write_table("set_aside_agents", excluded_df)


def carried_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's exponentially smoothed excess workload and its band.

    Daily pressure is 55 percent of the previous value plus 45 percent of that day's load above the
    baseline, bounded by 0 and 1. A single spike decays quickly, while sustained load accumulates.
    """
    return compute_smoothed_pressure(load_agent_days(spark, data_dir))


def overload_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find continuous periods in which an agent's rolling call volume stays elevated.

    A spell requires at least ``min_days`` consecutive calendar days at 1.15 times the baseline or
    more. The score reflects only the latest day, so this adds the duration of the overload.
    """
    return find_overload_spells(load_features(spark, data_dir), min_days)
