"""Tests for summaries, dashboard filters and validation of their inputs."""

from __future__ import annotations

import pytest

from shiftgauge.analytics import summaries
from shiftgauge.analytics.calls import keywords_per_call, keywords_per_transcript
from shiftgauge.analytics.exploration import Selection, overview
from shiftgauge.errors import DataError
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.scoring.outputs import OBSERVED_FEATURES, validate_scored
from shiftgauge.scoring.rules import COMPONENT_SCORES
from tests.building import day, feed
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def scores(spark):
    # Synthetic agent records.
    rows = [
        (1, "LÉON Test", "Billing", 20.0, "Low"),
        (2, "Leon Test", "Billing", 50.0, "Moderate"),
        (17, "Kim Test", "billing", 60.0, "Moderate"),
    ]
    schema = (
        "agent_id long, name string, team string, risk_score double, risk_level string"
    )
    component_exprs = dict.fromkeys(COMPONENT_SCORES, "risk_score")
    return with_columns(create_small_df(spark, rows, schema), **component_exprs)


@pytest.fixture(scope="module")
def features(scores):
    agent_days_df = scores.selectExpr(
        "agent_id", "team", "explode(array(0, 1, 2)) AS n"
    )
    feature_exprs = dict.fromkeys(OBSERVED_FEATURES, "0.1D")
    feature_exprs |= {
        "rolling_call_count": "double(n)",
        "calls_vs_baseline": "3D - 2 * n",
    }
    return with_columns(
        agent_days_df, metric_date=f"DATE '{day(0)}' + n", **feature_exprs
    )


def test_team_summary(scores):
    summary_df = summaries.team_summary(scores)
    assert_rows(
        summary_df.select(
            "team", "agent_count", "median_risk_score", "high_count", "review_rate"
        ),
        [("Billing", 2, 35.0, 0, 0.5), ("billing", 1, 60.0, 0, 1.0)],
    )


def test_level_distribution_includes_empty_levels(scores):
    assert_rows(
        summaries.level_distribution(scores),
        [("Low", 1, 1, 33.33), ("Moderate", 2, 2, 66.67), ("High", 3, 0, 0.0)],
    )


def test_correlation_matrix_excludes_constant_features(features):
    a, b = "calls_vs_baseline", "rolling_call_count"
    expected = [(a, a, 1.0), (a, b, -1.0), (b, a, -1.0), (b, b, 1.0)]
    assert_rows(summaries.correlation_matrix(features), expected)
    with pytest.raises(DataError, match="two features"):
        summaries.correlation_matrix(features.filter("n = 1"))


def test_overview_applies_combined_filters(features, scores):
    presets = {
        "blank": Selection(search="  "),
        "accent": Selection(search="lé"),
        "id": Selection(search="7$", end_date=day(0)),
        "both": Selection(["Billing"], ["Moderate"], start_date=day(1)),
        "none": Selection(levels=[]),
        "plain": Selection(search="on t", literal=True),
        "no pattern": Selection(search="7$", literal=True),
    }
    assert_rows(
        overview(features, scores, presets),
        [
            ("blank", 3, 2, 2, 130 / 3, 9),
            ("accent", 1, 1, 0, 20.0, 3),
            ("id", 1, 1, 1, 60.0, 1),
            ("both", 1, 1, 1, 50.0, 2),
            ("none", 0, 0, 0, None, 0),
            ("plain", 2, 1, 1, 35.0, 6),
            ("no pattern", 0, 0, 0, None, 0),
        ],
    )


def test_validation_reports_all_errors(features, scores):
    validate_scored(features, scores)
    invalid_features_df = with_columns(
        features, acw_vs_baseline="double('nan')", metric_date="'soon'"
    )
    invalid_scores_df = with_columns(
        scores.union(scores), tone_score="101D", risk_level="'low'"
    )
    with pytest.raises(DataError) as exc_info:
        validate_scored(invalid_features_df.filter("agent_id > 1"), invalid_scores_df)
    for expected_error in (
        "finite",
        "invalid date",
        "0..100",
        "unknown level",
        "repeats",
        "no feature",
    ):
        assert expected_error in str(exc_info.value)
    with pytest.raises(DataError, match="no rows"):
        validate_scored(features, scores.limit(0))
    with pytest.raises(DataError, match="columns team; .* columns tone_score"):
        validate_scored(features.drop("team"), scores.drop("tone_score"))


def test_keywords_match_literally_at_end_of_long_text(spark):
    texts = [None, "x" * 200_000 + " REFUND refund a.b", "axb"]
    transcripts_df = feed(
        spark, "transcripts", [{"transcript_text": text} for text in texts]
    )
    assert_rows(
        keywords_per_transcript(transcripts_df, ["a.b", "Refund", "refund"]),
        [(1, [], 0), (2, ["a.b", "refund"], 2), (3, [], 0)],
    )


def test_missing_text_uses_keywords_of_most_frequent_text_after_deduplication(spark):
    transcript_rows = [
        {"transcript_text": text} for text in ("So upset", " So upset ", "N/A", "Angry")
    ]
    duplicate_rows = [
        {"call_id": 4, "transcript_id": 4, "transcript_text": "Angry"}
    ] * 3
    result_df = keywords_per_call(
        feed(spark, "calls", [{}] * 4),
        feed(spark, "transcripts", transcript_rows + duplicate_rows),
    )
    assert_rows(result_df.select("keywords"), [(["upset"],)] * 3 + [(["angry"],)])
