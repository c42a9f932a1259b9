"""Load current scores from a data directory without building the full feature history.

Published scores and settings take precedence when the directory contains them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.agent_days import latest_features
from shiftgauge.features.inputs import load_agent_days
from shiftgauge.scoring.outputs import SCORE_TABLE, SCORING_MANIFEST
from shiftgauge.scoring.rules import DEFAULT_WEIGHTS, Weights
from shiftgauge.scoring.scores import (
    add_components,
    add_risk_score,
    get_latest_per_agent,
)
from shiftgauge.sources.journal import Journal


def load_weights(spark: SparkSession, data_dir: str) -> Weights:
    """Load the weights from the scoring manifest, falling back to the defaults."""
    journal = Journal(spark, data_dir)
    if not journal.holds(SCORING_MANIFEST):
        return DEFAULT_WEIGHTS
    return Weights(**journal.latest.document(SCORING_MANIFEST)["weights"])


def load_components(
    spark: SparkSession, data_dir: str, windows: Sequence[int]
) -> DataFrame:
    """Recompute each agent's latest features and component scores for each window size."""
    return add_components(latest_features(load_agent_days(spark, data_dir), windows))


def load_published_scores(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the published score table, or return ``None`` if there is none."""
    journal = Journal(spark, data_dir)
    return (
        journal.latest.table(SCORE_TABLE) if journal.holds(SCORING_MANIFEST) else None
    )


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each agent's latest features, component scores, risk score and risk level.

    Anything not already published in the directory is computed with the default settings.
    """
    if (published_df := load_published_scores(spark, data_dir)) is not None:
        return published_df
    agent_days_df = load_agent_days(spark, data_dir)
    latest_df = (
        get_latest_per_agent(agent_days_df)
        if "window_rows" in agent_days_df.columns
        else latest_features(agent_days_df)
    )
    return add_risk_score(add_components(latest_df))
