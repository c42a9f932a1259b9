"""Load agent-days and features from a data directory, skipping stages that have already run.

Raw feeds are cleaned first, limited to the columns that features need. Preprocessed data is only
validated and aggregated. Scoring and refresh outputs already contain the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.agent_days import (
    AGENT_DAY,
    DEFAULT_WINDOW,
    FEATURE_TABLE,
    TARGET,
    agent_days,
    rolling_features,
)
from shiftgauge.features.daily import (
    CALL_MEASURES,
    SENTIMENT_MEASURES,
    daily_metrics,
    join_calls_with_transcripts,
)
from shiftgauge.features.roster import CONTEXT_COLUMNS, Roster, build_roster
from shiftgauge.quality.cleaning import PAIRED_FEEDS, CleanFeeds
from shiftgauge.quality.report import QUALITY_REPORT
from shiftgauge.schema import DAILY_LABELS
from shiftgauge.session import run_concurrently
from shiftgauge.sources.incremental import IncrementalTables
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds, load_feeds

ROSTER_FEEDS = ("agents", "timeoff", "daily_labels")


def clean_roster(raw_feeds: Feeds) -> tuple[CleanFeeds, Roster]:
    """Clean the raw agent, time-off and label feeds and return them with the resulting roster."""
    feeds = {name: raw_feeds[name] for name in ROSTER_FEEDS}
    cleaned = CleanFeeds(
        feeds, [*CONTEXT_COLUMNS, TARGET, *DAILY_LABELS.screened], keep_orphans=True
    )
    return cleaned, build_roster(*map(cleaned.table, ROSTER_FEEDS))


def prepare_roster(raw_feeds: Feeds) -> Roster:
    """Build the roster from the raw agent, time-off and label feeds."""
    return clean_roster(raw_feeds)[1]


class PreparedInputs(NamedTuple):
    """A roster and its agent-days, with the cleaned roster and call feeds used to build them."""

    roster: Roster
    days: DataFrame
    roster_feeds: CleanFeeds
    call_feeds: CleanFeeds


def prepare_inputs(raw_feeds: Feeds) -> PreparedInputs:
    """Build the roster and agent-days from the five raw feeds, cleaning only the needed columns."""
    feeds = {name: raw_feeds[name] for name in PAIRED_FEEDS}
    calls, (roster_feeds, roster) = run_concurrently(
        raw_feeds["calls"].sparkSession,
        lambda: CleanFeeds(
            feeds, [*CALL_MEASURES, *SENTIMENT_MEASURES], keep_orphans=True
        ),
        lambda: clean_roster(raw_feeds),
    )
    return PreparedInputs(
        roster,
        agent_days(roster, daily_metrics(calls.paired_calls)),
        roster_feeds,
        calls,
    )


def prepare_agent_days(raw_feeds: Feeds) -> tuple[Roster, DataFrame]:
    """Return the roster and agent-days built from the five raw feeds."""
    prepared = prepare_inputs(raw_feeds)
    return prepared.roster, prepared.days


def build_agent_days_from_cleaned(cleaned: Feeds) -> tuple[Roster, DataFrame]:
    """Build the roster and agent-days from the five cleaned tables.

    Fails if keys are not unique or if calls and transcripts do not match one-to-one.
    """
    roster = build_roster(*(cleaned[name] for name in ROSTER_FEEDS))
    metrics = daily_metrics(
        join_calls_with_transcripts(cleaned["calls"], cleaned["transcripts"])
    )
    return roster, agent_days(roster, metrics)


def load_roster_and_agent_days(
    spark: SparkSession, data_dir: str
) -> tuple[Roster, DataFrame]:
    """Load the roster and agent-days from a directory of raw or preprocessed feeds."""
    feeds = load_feeds(spark, data_dir)
    is_cleaned = Journal(spark, data_dir).holds(QUALITY_REPORT)
    return (
        build_agent_days_from_cleaned(feeds)
        if is_cleaned
        else prepare_agent_days(feeds)
    )


def read_published_features(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the feature table published by scoring or an incremental refresh, if it exists."""
    return IncrementalTables(spark, data_dir, {FEATURE_TABLE: AGENT_DAY}).current(
        FEATURE_TABLE
    )


def load_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load agent-days from published features, falling back to raw or preprocessed feeds."""
    published = read_published_features(spark, data_dir)
    return (
        load_roster_and_agent_days(spark, data_dir)[1]
        if published is None
        else published
    )


def load_features(
    spark: SparkSession, data_dir: str, window: int | None = None
) -> DataFrame:
    """Load the full feature table, reusing published features unless ``window`` differs."""
    daily_df = load_agent_days(spark, data_dir)
    if "window_rows" not in daily_df.columns:
        return rolling_features(daily_df, DEFAULT_WINDOW if window is None else window)
    window_matches = window is None or daily_df.select("window_rows").first() == (
        window,
    )
    return daily_df if window_matches else rolling_features(daily_df, window)


def load_materialized_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the given feature columns and materialize them for reuse, unless already published."""
    features = load_features(spark, data_dir).select(*columns)
    is_published = read_published_features(spark, data_dir) is not None
    return features if is_published else materialize(features, "features")
