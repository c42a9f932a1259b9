"""Data quality checks that feature and score tables must pass before downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.errors import raise_if_any
from shiftgauge.features.agent_days import BASELINE_RATIOS, FEATURE_TABLE
from shiftgauge.functions.numeric import all_finite, is_finite
from shiftgauge.functions.sql import any_of, is_one_of
from shiftgauge.operators.checks import (
    check_missing_columns,
    check_duplicate_keys,
    check_row_violations,
)
from shiftgauge.scoring.rules import COMPONENT_SCORES, RISK_LEVELS, SCORE_COLUMNS
from shiftgauge.session import run_concurrently

# The observable features that analyses compare with each other.
OBSERVED_FEATURES = (
    "rolling_call_count",
    *BASELINE_RATIOS,
    "rolling_avg_hold_seconds",
    "rolling_avg_transfer_count",
    "rolling_avg_sentiment_score",
    "rolling_negative_call_rate",
    "rolling_avg_negative_keyword_count",
)

SCORE_TABLE = "risk_scores"
SCORING_MANIFEST = "scoring_manifest.json"
REQUIRED_COLUMNS = {
    FEATURE_TABLE: ("agent_id", "metric_date", "team", *OBSERVED_FEATURES),
    SCORE_TABLE: ("agent_id", "team", "risk_level", *SCORE_COLUMNS),
}

# Allowlist of score columns that may be retained. Excludes name, team, role and free text.
REDUCED_COLUMNS = (
    "agent_id",
    "metric_date",
    "risk_score",
    "risk_level",
    *COMPONENT_SCORES,
)

# SQL predicates that flag invalid score rows. They never evaluate to null.
SCORE_VIOLATION_CONDITIONS = {
    "not_finite_rows": f"NOT {all_finite(['agent_id', *SCORE_COLUMNS])}",
    "out_of_range_rows": any_of(
        f"{is_finite(name)} AND NOT try_cast({name} AS DOUBLE) BETWEEN 0 AND 100"
        for name in SCORE_COLUMNS
    ),
    "unknown_level_rows": f"{is_one_of('risk_level', RISK_LEVELS)} IS NOT TRUE",
    "undated_rows": "metric_date IS NULL",
}


def validate_scored(features_df: DataFrame, scores_df: DataFrame) -> None:
    """Validate columns, values, keys and referential integrity, raising with all errors found."""
    raise_if_any(
        check_missing_columns(
            features_df, REQUIRED_COLUMNS[FEATURE_TABLE], FEATURE_TABLE
        )
        + check_missing_columns(scores_df, REQUIRED_COLUMNS[SCORE_TABLE], SCORE_TABLE)
    )
    feature_checks = {
        "a number that is not finite": f"NOT {all_finite(['agent_id', *OBSERVED_FEATURES])}",
        "an invalid date": "try_cast(metric_date AS DATE) IS NULL",
    }
    score_checks = {
        "a number that is not finite": SCORE_VIOLATION_CONDITIONS["not_finite_rows"],
        "a score outside 0..100": SCORE_VIOLATION_CONDITIONS["out_of_range_rows"],
        "an unknown level": SCORE_VIOLATION_CONDITIONS["unknown_level_rows"],
    }

    def check_orphaned_scores() -> list[str]:
        count = scores_df.join(
            features_df.select("agent_id").distinct(), "agent_id", "left_anti"
        ).count()
        return [f"{count} scored agents have no feature history"] if count else []

    check_results = run_concurrently(
        scores_df.sparkSession,
        lambda: check_row_violations(features_df, feature_checks, FEATURE_TABLE),
        lambda: check_row_violations(scores_df, score_checks, SCORE_TABLE),
        lambda: check_duplicate_keys(scores_df, ["agent_id"], SCORE_TABLE),
        check_orphaned_scores,
    )
    raise_if_any(error for errors in check_results for error in errors)
