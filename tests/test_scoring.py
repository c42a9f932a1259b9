"""Tests for score components, weights, risk levels and explanations on handcrafted feature rows."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from shiftgauge.errors import DataError
from shiftgauge.operators.frames import create_small_df
from shiftgauge.scoring.rules import COMPONENT_SCORES, CONTRIBUTIONS, Weights
from shiftgauge.scoring.scores import score_agents
from tests.building import day
from tests.comparing import assert_rows

# Extreme (low-risk, high-risk) values for each scoring input.
EXTREMES = {
    "calls_vs_baseline": (0.1, 5),
    "acw_vs_baseline": (0.5, 5),
    "duration_vs_baseline": (0.5, 5),
    "rolling_avg_hold_seconds": (0, 900),
    "rolling_avg_transfer_count": (0, 3),
    "rolling_negative_call_rate": (0, 1),
    "rolling_avg_sentiment_score": (1, -1),
    "rolling_avg_negative_keyword_count": (0, 9),
    "pto_balance_hours": (200, 0),
    "vacation_days_available": (30, 0),
    "pto_used_hours_30d": (80, 0),
    "days_since_pto_at_snapshot": (0, 400),
}
LOW_RISK_INPUTS = {name: low_risk for name, (low_risk, _) in EXTREMES.items()}
HIGH_RISK_INPUTS = {name: high_risk for name, (_, high_risk) in EXTREMES.items()}


def features(spark, *overrides):
    """Build consecutive daily rows for one agent, applying each override to low-risk defaults."""
    rows = [
        (1, day(n), *(LOW_RISK_INPUTS | override).values())
        for n, override in enumerate(overrides)
    ]
    input_schema = ", ".join(f"{name} double" for name in LOW_RISK_INPUTS)
    return create_small_df(
        spark, rows, f"agent_id long, metric_date date, {input_schema}"
    )


def test_scores_are_bounded(spark):
    scores = score_agents(
        features(spark, LOW_RISK_INPUTS, HIGH_RISK_INPUTS), latest_only=False
    )
    assert_rows(
        scores.select(*COMPONENT_SCORES, *CONTRIBUTIONS, "risk_score", "risk_level"),
        [(0.0,) * 9 + ("Low",), (100.0,) * 4 + (40.0, 20.0, 25.0, 15.0, 100.0, "High")],
    )


def test_only_latest_row_is_scored(spark):
    scores = score_agents(features(spark, HIGH_RISK_INPUTS, LOW_RISK_INPUTS))
    assert_rows(scores.select("metric_date", "top_component"), [(day(1), "workload")])


def test_risk_level_boundaries(spark):
    expected = [(34.99, "Low"), (35.0, "Moderate"), (64.99, "Moderate"), (65.0, "High")]
    df = features(
        spark, *({"calls_vs_baseline": 0.75 + score * 0.004} for score, _ in expected)
    )
    scores = score_agents(df, Weights(1, 0, 0, 0), latest_only=False)
    assert_rows(scores.select("risk_score", "risk_level"), expected)


def test_contributions_are_rounded_before_summing(spark):
    row = {"calls_vs_baseline": 0.7502, "rolling_avg_hold_seconds": 40.16}
    score = score_agents(features(spark, row), Weights(0.5, 0.5, 0, 0)).first()
    assert (score.workload_score, score.efficiency_friction_score) == (0.05, 0.05)
    assert (score.workload_contribution, score.risk_score) == (0.02, 0.04)


def test_explanations_round_half_to_even_without_negative_zero(spark):
    row = {
        "calls_vs_baseline": 0.125,
        "rolling_negative_call_rate": 0.125,
        "rolling_avg_sentiment_score": -0.001,
        "rolling_avg_negative_keyword_count": 0.375,
    }
    score = score_agents(features(spark, row)).first()
    assert "0.12×" in score.workload_explanation
    assert score.tone_explanation == (
        "Negative calls are 12%, average sentiment is 0.00, "
        "and negative keywords average 0.38 per call."
    )
    assert score.explanation == (
        "Low review level (13.2/100). The largest component is customer tone at 52.8/100."
    )
    assert "not a diagnosis" in score.notice


@pytest.mark.parametrize("value", [None, math.nan, math.inf])
def test_rejects_null_and_non_finite_inputs(spark, value):
    with pytest.raises(PySparkException, match="not finite"):
        score_agents(features(spark, {"acw_vs_baseline": value})).select(
            "agent_id"
        ).collect()


def test_error_lists_missing_input_columns(spark):
    with pytest.raises(DataError, match="acw_vs_baseline, pto_balance_hours"):
        score_agents(
            features(spark, LOW_RISK_INPUTS).drop(
                "pto_balance_hours", "acw_vs_baseline"
            )
        )


@pytest.mark.parametrize(
    "weights",
    [(0.5, 0.5, 0.5, 0), (1.5, -0.5, 0, 0), (math.nan, 1, 0, 0), (True, 0, 0, 0)],
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        Weights(*weights)
