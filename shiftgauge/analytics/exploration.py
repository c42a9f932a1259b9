"""Filtered tables for the review dashboard."""

from __future__ import annotations

import datetime
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.features.agent_days import AGENT_DAY, BASELINE_RATIOS
from shiftgauge.features.roster import IDENTITY_COLUMNS
from shiftgauge.functions.numeric import TOLERANCE
from shiftgauge.functions.sql import constant, double
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    create_small_df,
    explode_variants,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_row_number, add_running_totals
from shiftgauge.scoring.rules import COMPONENTS, UNDER_REVIEW

REVIEW_COLUMNS = (
    "agent_id",
    *IDENTITY_COLUMNS,
    "risk_score",
    "risk_level",
    "explanation",
)


@dataclass(frozen=True)
class Selection:
    """Dashboard filter criteria. ``None`` matches all rows and an empty list matches none.

    ``search`` matches anywhere in the agent name or id, case-insensitively. It is a regular
    expression unless ``literal`` is set. The date range is inclusive and applies only to history.
    """

    teams: Sequence[str] | None = None
    levels: Sequence[str] | None = None
    search: str = ""
    start_date: datetime.date | None = None
    end_date: datetime.date | None = None
    literal: bool = False

    def takes_agent(self) -> Column:
        """Build the team, level and search predicate for score rows."""
        condition = F.lit(True)
        for column, allowed_values in (
            ("team", self.teams),
            ("risk_level", self.levels),
        ):
            if allowed_values is not None:
                condition &= F.col(column).isin(list(allowed_values))
        if text := self.search.strip():
            pattern = f"(?iu){re.escape(text) if self.literal else text}"
            condition &= F.col("name").rlike(pattern) | F.expr(
                "string(agent_id)"
            ).rlike(pattern)
        return condition

    def takes_day(self) -> Column:
        """Build the date range predicate for history rows."""
        condition = F.lit(True)
        if self.start_date:
            condition &= F.col("metric_date") >= self.start_date
        if self.end_date:
            condition &= F.col("metric_date") <= self.end_date
        return condition

    def history(self, features: DataFrame, scores: DataFrame) -> DataFrame:
        """Return the feature rows for matching agents within the date range."""
        agents = scores.filter(self.takes_agent())
        return features.filter(self.takes_day()).join(agents, "agent_id", "left_semi")


NO_FILTER = Selection()
DEFAULT_PRESETS = {"all": NO_FILTER}


def _filter_scores_by_preset(
    features: DataFrame, scores: DataFrame, presets: Mapping[str, Selection]
) -> DataFrame:
    """Return one row per score and matching ``preset``, with its in-range ``history_rows``."""
    day_counts = [F.count_if(selection.takes_day()) for selection in presets.values()]
    history = features.groupBy("agent_id").agg(F.array(*day_counts).alias("days"))
    preset_structs = [
        F.struct(
            F.lit(name).alias("preset"),
            selection.takes_agent().alias("taken"),
            F.expr(f"days[{index}] AS history_rows"),
        )
        for index, (name, selection) in enumerate(presets.items())
    ]
    exploded_df = scores.join(history, "agent_id", "left").select(
        "*", F.inline(F.array(*preset_structs))
    )
    return exploded_df.filter("taken")


def overview(
    features: DataFrame, scores: DataFrame, presets: Mapping[str, Selection]
) -> DataFrame:
    """Compute summary metrics for every filter preset in a single pass over each table."""
    metrics_df = aggregate(
        _filter_scores_by_preset(features, scores, presets),
        ["preset"],
        agent_count="count(*)",
        team_count="count(DISTINCT team)",
        review_count=f"count_if({UNDER_REVIEW})",
        mean_score="avg(risk_score)",
        history_rows="sum(history_rows)",
    )
    presets_df = create_small_df(
        scores.sparkSession, [(name,) for name in presets], "preset string"
    )
    count_cols = ["agent_count", "team_count", "review_count", "history_rows"]
    return presets_df.join(metrics_df, "preset", "left").fillna(0, count_cols)


def review_lists(
    features: DataFrame, scores: DataFrame, presets: Mapping[str, Selection]
) -> DataFrame:
    """Return the agents matching each filter preset, ranked within it by descending score."""
    filtered_df = _filter_scores_by_preset(features, scores, presets).selectExpr(
        "preset",
        *REVIEW_COLUMNS,
        "coalesce(history_rows, 0) AS history_rows",
        "1L AS agents",
    )
    ranked_df = add_running_totals(
        filtered_df, ["preset"], [F.desc("risk_score"), "agent_id"], ["agents"]
    )
    return with_columns(ranked_df, risk_position="running_agents").select(
        "preset", "agent_id", "risk_position", *REVIEW_COLUMNS[1:], "history_rows"
    )


def review_table(scores: DataFrame, selection: Selection) -> DataFrame:
    """Filter scores and add row numbers by descending score and by name, plus a picker label."""
    df = scores.filter(selection.takes_agent())
    df = add_row_number(df, [F.desc("risk_score"), "agent_id"], "risk_position")
    df = add_row_number(df, ["name", "agent_id"], "name_position")
    return df.withColumn(
        "picker_label", F.format_string("%s — ID %d", "name", "agent_id")
    )


def ratio_history(
    features: DataFrame, scores: DataFrame, selection: Selection
) -> DataFrame:
    """Return the selected agents' three daily baseline ratios with the mean across all agents."""
    daily_means = aggregate(
        features.filter(selection.takes_day()),
        ["metric_date"],
        **{f"mean_{name}": f"avg({name})" for name in BASELINE_RATIOS},
    )
    history = selection.history(features, scores)
    joined_df = Lookup(daily_means, "metric_date").attach(history)
    series_exprs = [
        {
            "series": constant(name),
            "ratio": name,
            "everyone_mean": f"mean_{name}",
            "above_baseline": f"{name} > {double(1 + TOLERANCE)}",
        }
        for name in BASELINE_RATIOS
    ]
    return explode_variants(joined_df, AGENT_DAY, series_exprs)


def component_profile(explained_scores: DataFrame) -> DataFrame:
    """Unpivot each agent's four components into rows of score, contribution and explanation."""
    explanation_prefixes = ("workload", "efficiency", "tone", "recovery")
    component_exprs = [
        {
            "component": constant(component.label),
            "component_score": component.score,
            "contribution": component.contribution,
            "is_largest": f"top_component = {constant(component.label)}",
            "evidence": f"{prefix}_explanation",
        }
        for component, prefix in zip(COMPONENTS, explanation_prefixes, strict=True)
    ]
    return explode_variants(explained_scores, ["agent_id"], component_exprs)


def get_filter_options(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the available team and level options, each with its agent count and date range."""
    date_ranges = aggregate(
        features, ["agent_id"], first="min(metric_date)", last="max(metric_date)"
    )
    option_exprs = [
        {"filter_name": "'team'", "choice": "team"},
        {"filter_name": "'level'", "choice": "risk_level"},
    ]
    return aggregate(
        explode_variants(
            scores.join(date_ranges, "agent_id"), ["first", "last"], option_exprs
        ),
        ["filter_name", "choice"],
        agent_count="count(*)",
        start_date="min(first)",
        end_date="max(last)",
    )
