"""Tests for classifier metrics, using a handwritten prediction log."""

from __future__ import annotations

import json
import math

import pytest

from shiftgauge.errors import DataError
from shiftgauge.evaluation.groups import errors_by_team
from shiftgauge.evaluation.metrics import HEADLINE_METRICS, calibration, evaluate_models
from shiftgauge.evaluation.predictions import (
    summarize_violations,
    get_invalid_predictions,
    usable,
)
from shiftgauge.evaluation.queries import model_leaderboard
from shiftgauge.operators.frames import create_small_df
from shiftgauge.plain_sql import load_statement
from tests.building import day
from tests.comparing import assert_matches_sql, assert_rows

# (actual, predicted, probability) rows, keyed by model name.
PREDICTION_LOG = {
    "mixed": [(0, 0, 0.4), (0, 1, 0.6), (1, 0, 0.4), (1, 1, 1.0)],
    "constant": [(0, 0, 0.0), (1, 0, 0.0)],
    "one_class": [(0, 0, 0.2), (1, 1, math.nan), (None, 2, 0.5)],
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (model, 1, day(0), "Billing", *row)
        for model, rows in PREDICTION_LOG.items()
        for row in rows
    ]
    schema = (
        "model string, agent_id long, metric_date date, team string, "
        "actual int, predicted int, probability double"
    )
    return create_small_df(spark, rows, schema)


def test_metrics_handle_ties_zero_division_and_extreme_probabilities(log):
    metrics_df = evaluate_models(usable(log))
    assert_rows(
        metrics_df.select(
            "model", "precision", "roc_auc", "brier_score", "log_loss", "place"
        ),
        [
            ("constant", 0.0, 0.5, 0.5, 18.021827, 1),
            ("mixed", 0.5, 0.625, 0.22, 0.585852, 2),
        ],
    )


def test_calibration_bin_edges(log):
    mixed_df = usable(log).filter("model = 'mixed'")
    assert_rows(calibration(mixed_df).select("bin", "row_count"), [(3, 3), (5, 1)])
    assert_rows(
        calibration(mixed_df, 2).select("upper_bound", "row_count"),
        [(0.5, 2), (1.0, 2)],
    )
    with pytest.raises(ValueError, match="at least 2"):
        calibration(mixed_df, 1)


def test_recall_is_null_without_positives(log):
    assert (
        errors_by_team(usable(log)).filter("model = 'one_class'").first().recall is None
    )


def test_invalid_predictions_are_reported_with_violations(log):
    expected_violations = [(["bad_probability"],), (["bad_actual", "bad_predicted"],)]
    assert_rows(get_invalid_predictions(log).select("faults"), expected_violations)
    with pytest.raises(DataError, match="probability"):
        summarize_violations(log.drop("probability"))


def test_leaderboard_ranking_and_metrics_json(spark, small):
    leaderboard = model_leaderboard(spark, small)
    assert_matches_sql(
        leaderboard.drop("metrics_json"), small, load_statement("model_ranking")
    )
    for row in leaderboard.collect():
        assert " " not in row.metrics_json
        parsed_metrics = list(json.loads(row.metrics_json).items())
        assert parsed_metrics == [
            (name, row[name]) for name in sorted(HEADLINE_METRICS)
        ]
