"""Predefined scoring queries over raw feeds, or over the output of preprocessing or scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.agent_days import AGENT_DAY
from shiftgauge.scoring.explanations import EXPLANATION_COLUMNS, explain_scores
from shiftgauge.scoring.inputs import load_components, load_scores, load_weights
from shiftgauge.scoring.rules import COMPONENT_SCORES, Weights
from shiftgauge.scoring.scores import add_risk_score, compute_factor_points, rescore

WEIGHT_SCENARIOS = {
    "equal": Weights(0.25, 0.25, 0.25, 0.25),
    "workload_only": Weights(1, 0, 0, 0),
    "no_recovery": Weights(0.45, 0.25, 0.30, 0),
}


def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's workload, efficiency friction, tone and recovery scores (0 to 100).

    The scores are unweighted and based on the agent's latest day. They show which type of strain
    drives the risk score.
    """
    return load_scores(spark, data_dir).select(*AGENT_DAY, *COMPONENT_SCORES)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four component explanations per score and a summary naming the top component.

    Explanations state the measured values in plain language so agents can verify and contest a
    score. Each row also includes the usage disclaimer.
    """
    return explain_scores(load_scores(spark, data_dir)).select(
        "agent_id", *EXPLANATION_COLUMNS
    )


def score_factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each agent's score into the points contributed by its twelve factors.

    The points sum to the score, apart from rounding. The largest contributions show which change
    in working conditions would help most.
    """
    return compute_factor_points(
        load_scores(spark, data_dir), load_weights(spark, data_dir)
    )


def weight_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Rescore all agents with alternative weights to test the sensitivity of their risk levels.

    The weights are a policy choice, so a risk level that is stable across all scenarios is a more
    robust result than one that changes.
    """
    return rescore(
        load_scores(spark, data_dir), scenarios, load_weights(spark, data_dir)
    )


def window_scenarios(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (1, 3, 7, 14)
) -> DataFrame:
    """Rescore all agents over several rolling windows to separate spikes from sustained load.

    A score that is high in a 1-row window but not in a 14-row window is a spike, not a trend.
    """
    components_df = load_components(spark, data_dir, windows)
    return add_risk_score(components_df, load_weights(spark, data_dir)).select(
        "window_rows", "agent_id", "calls_vs_baseline", "risk_score", "risk_level"
    )
