"""Built-in analytical queries over a directory of raw or preprocessed feeds.

Queries that do not need call-level data also accept scoring output and use its values as published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.analytics import calls, exploration, summaries
from shiftgauge.analytics.calls import NEGATIVE_KEYWORDS
from shiftgauge.analytics.exploration import NO_FILTER, Selection
from shiftgauge.features.agent_days import AGENT_DAY
from shiftgauge.features.inputs import (
    load_agent_days,
    load_features,
    load_materialized_features,
)
from shiftgauge.features.roster import IDENTITY_COLUMNS
from shiftgauge.quality.cleaning import CALL_FEEDS, CleanFeeds, clean_folder
from shiftgauge.schema import CALLS
from shiftgauge.scoring.explanations import explain_scores
from shiftgauge.scoring.inputs import load_scores, load_published_scores
from shiftgauge.scoring.outputs import OBSERVED_FEATURES
from shiftgauge.scoring.scores import SCORE_INPUTS, compute_current_scores
from shiftgauge.session import run_concurrently
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import load_feeds


def _load_features_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    features = load_materialized_features(
        spark, data_dir, [*AGENT_DAY, "name", "team", *SCORE_INPUTS]
    )
    published = load_published_scores(spark, data_dir)
    return features, (
        compute_current_scores(features) if published is None else published
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of agents at each risk level.

    All three levels are listed in ascending order, even when empty, so runs are comparable.
    """
    return summaries.level_distribution(load_scores(spark, data_dir))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling workload, baseline ratios and tone per day.

    Time off is only known as of the end of the period, so historical scores cannot be computed.
    The means of the observable inputs show the trend instead.
    """
    return summaries.trends_by_day(load_features(spark, data_dir))


def baseline_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily deviation from baseline for call volume, after-call work and duration.

    The output has one row per day and ratio, suitable for a line chart. An excess of 0.1 means ten
    percent above the agents' own baselines.
    """
    return summaries.ratio_trends(daily_trends(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the non-constant observable features.

    Highly correlated features cause a score to double-count the same signal. Raises ``DataError``
    if fewer than two features remain after excluding constant ones.
    """
    return summaries.correlation_matrix(
        load_materialized_features(spark, data_dir, OBSERVED_FEATURES)
    )


def team_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-number summary of each team's current scores.

    Unlike a mean, this shows whether a whole team is under strain or only a few of its members.
    The quartiles are exact.
    """
    scores = load_scores(spark, data_dir).select("team", "risk_score")
    return summaries.summarize_team_scores(materialize(scores, "scores"))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage statistics for the feature table, overall and per team.

    Counts of rows, agents, dates and zero-call days show whether a team has enough data for its
    metrics to be meaningful.
    """
    return summaries.coverage(load_agent_days(spark, data_dir))


def weekend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday workload and tone per team.

    Load is measured relative to the sum of the agents' baselines, which shows whether weekend
    shifts are understaffed.
    """
    return summaries.weekend_comparison(load_agent_days(spark, data_dir))


def score_search(spark: SparkSession, data_dir: str, search: str = "") -> DataFrame:
    """Search scores for the review table and agent picker; a blank search matches all agents.

    ``search`` is a case-insensitive regular expression on the name or id. Each match has a row
    number by descending score and by name, so a front end can paginate in either order.
    """
    scores = load_scores(spark, data_dir).select(
        "agent_id", *IDENTITY_COLUMNS, "risk_score", "risk_level"
    )
    return exploration.review_table(scores, Selection(search=search))


def agent_ratio_history(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return baseline ratios for the selected agents and dates, with the overall daily mean.

    This shows whether a load increase is specific to an agent or affects all agents. Each
    agent-day produces three rows, one per ratio.
    """
    return exploration.ratio_history(
        *_load_features_and_scores(spark, data_dir), selection
    )


def agent_component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per agent and score component, with its contribution and explanation.

    The largest component is flagged. The long format is suitable for a bar chart or a review
    discussion.
    """
    return exploration.component_profile(explain_scores(load_scores(spark, data_dir)))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, levels and dates available as dashboard filters.

    Each option includes its agent count and history date range, so the dashboard can avoid
    offering filters that return no rows.
    """
    return exploration.get_filter_options(*_load_features_and_scores(spark, data_dir))


def keyword_hits(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = NEGATIVE_KEYWORDS
) -> DataFrame:
    """Return the distinct negative keywords found in each raw transcript row.

    Keywords are matched as case-insensitive substrings and counted once per row. This gives a
    signal of difficult calls that is independent of the source system's own count.
    """
    raw_feeds = load_feeds(spark, data_dir, ["transcripts"])
    return calls.keywords_per_transcript(raw_feeds["transcripts"], keywords)


def keyword_trends(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = NEGATIVE_KEYWORDS
) -> DataFrame:
    """Return weekly negative keyword frequency and the associated after-call work per team.

    The share is relative to all of the team's calls that week. A keyword trending upward points to
    an actionable cause of strain. The output contains no transcript text.
    """
    raw_feeds = load_feeds(spark, data_dir, CALL_FEEDS)
    call_keywords, agents = run_concurrently(
        spark,
        lambda: calls.keywords_per_call(
            raw_feeds["calls"], raw_feeds["transcripts"], keywords
        ),
        lambda: CleanFeeds({"agents": raw_feeds["agents"]}, ["team"]).table("agents"),
    )
    return calls.weekly_keywords(call_keywords, agents)


def approx_team_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail handling times per team, over all cleaned calls.

    Means hide the rare, very long calls that contribute to fatigue. The rank error of each
    estimate is at most 0.05 percent of the team's call count.
    """
    cleaned = clean_folder(
        spark, data_dir, CALL_FEEDS, ["team", *CALLS.screened], keep_orphans=True
    )
    return calls.approx_handling_time_quantiles(
        cleaned.paired_calls, cleaned.table("agents")
    )
