"""Predefined evaluation queries over the ``past_predictions`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.evaluation import comparison, groups, metrics, ranking
from shiftgauge.evaluation.predictions import (
    summarize_violations,
    get_invalid_predictions,
    usable,
)
from shiftgauge.monitoring.score_files import latest_scores
from shiftgauge.privacy.publishing import MIN_GROUP_SIZE
from shiftgauge.quality.cleaning import clean_folder
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_table


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_table(spark, data_dir, "past_predictions"))


def prediction_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations in each model's predictions and quarantine the invalid rows.

    A model is valid if all its rows pass validation and both classes are present. The metrics
    exclude invalid rows; use this query to see how many were excluded.
    """
    predictions = read_table(spark, data_dir, "past_predictions")
    quarantine = Journal(spark, output_dir or scratch_path(spark, "quarantine"))
    quarantine.replace({"rejected_predictions": get_invalid_predictions(predictions)})
    return summarize_violations(predictions)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, balanced accuracy, precision, recall and F1 per model.

    Uses the logged predicted labels rather than thresholding the probability. Models with only
    one class present are excluded.
    """
    return metrics.confusion(_load_valid_predictions(spark, data_dir))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, Brier score and log loss per model.

    AUC measures ranking quality, while the two losses measure the quality of the predicted
    probabilities. All three are threshold-independent.
    """
    return metrics.compute_probability_metrics(_load_valid_predictions(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate per model and bin.

    In a well-calibrated model the two agree in every bin, so its probabilities can be interpreted
    as expected positive rates.
    """
    return metrics.calibration(_load_valid_predictions(spark, data_dir), bins)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models and return their headline metrics as columns and in the stored JSON format.

    Models are ranked by balanced accuracy, then by name. Plain accuracy would reward a model that
    always predicts the negative class.
    """
    ranked = metrics.evaluate_models(_load_valid_predictions(spark, data_dir))
    return ranked.select(
        "model", *metrics.HEADLINE_METRICS, "place", "is_best", "metrics_json"
    )


def team_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by team.

    Good overall metrics can mask false positives or false negatives concentrated in one team.
    Recall is null for teams with no positive rows.
    """
    return groups.errors_by_team(_load_valid_predictions(spark, data_dir))


def subgroup_errors(
    spark: SparkSession, data_dir: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute false positive and false negative rates by role and by site as a fairness check.

    Groups with fewer than ``min_group_size`` distinct agents are suppressed to prevent
    re-identification.
    """
    agents = clean_folder(spark, data_dir, ["agents"], ["role", "site"]).table("agents")
    return groups.errors_by_subgroup(
        _load_valid_predictions(spark, data_dir), agents, min_group_size
    )


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest probability per agent with the latest rule-based risk score.

    Reports the mean absolute difference, the correlation and the fraction of agents flagged by
    both methods or by neither. Agreement between the two methods does not validate either one.
    """
    scores = latest_scores(read_table(spark, data_dir, "past_scores"))
    return comparison.compare_with_scores(
        _load_valid_predictions(spark, data_dir), scores
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve and average precision for threshold selection.

    Every distinct probability is used as a threshold, in descending order, so the curve shows the
    number of false positives at any target recall.
    """
    return ranking.precision_recall(_load_valid_predictions(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weekly ROC AUC to detect degradation in very large prediction logs.

    The estimate takes a single pass without sorting the predictions and is within 0.005 of the
    exact value. It is null for weeks with only one class.
    """
    return ranking.weekly_auc_estimates(_load_valid_predictions(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair of models on the agent-days that both predicted.

    Overall metrics are not comparable between models that ran on different days. A decision to
    switch models should be based on the agent-days where only one of the two was correct.
    """
    return comparison.compare_model_pairs(_load_valid_predictions(spark, data_dir))


def accuracy_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy, clustered by agent.

    Rows from the same agent are correlated, so resampling individual rows would produce an
    interval that is far too narrow.
    """
    return comparison.bootstrap_accuracy(
        _load_valid_predictions(spark, data_dir), resamples, seed
    )
