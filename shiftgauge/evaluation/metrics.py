"""Per-model evaluation metrics. Expects predictions filtered by ``usable``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.errors import validate_integer
from shiftgauge.evaluation.ranking import probability_scores
from shiftgauge.functions.sql import call, double, sum_of
from shiftgauge.operators.frames import aggregate, with_columns, round_doubles

DECIMAL_PLACES = 6

CONFUSION_CELLS = {
    "true_negative": "count_if(actual = 0 AND predicted = 0)",
    "false_positive": "count_if(actual = 0 AND predicted = 1)",
    "false_negative": "count_if(actual = 1 AND predicted = 0)",
    "true_positive": "count_if(actual = 1 AND predicted = 1)",
}

# Metrics used to compare models and stored with each run.
HEADLINE_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "brier_score",
    "expected_calibration_error",
)


def confusion(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and derived metrics for models with both classes present."""
    counts = aggregate(predictions, ["model"], row_count="count(*)", **CONFUSION_CELLS)
    positives = "(true_positive + false_negative)"
    negatives = "(true_negative + false_positive)"
    rates = with_columns(
        counts.filter(f"{positives} > 0 AND {negatives} > 0"),
        accuracy="(true_positive + true_negative) / row_count",
        balanced_accuracy=f"(true_positive / {positives} + true_negative / {negatives}) / 2",
        precision="coalesce(try_divide(true_positive, true_positive + false_positive), 0D)",
        recall=f"true_positive / {positives}",
        f1="2 * true_positive / (2 * true_positive + false_positive + false_negative)",
    )
    return round_doubles(rates, DECIMAL_PLACES)


def compute_probability_metrics(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, Brier score and log loss for models with both classes present."""
    return round_doubles(probability_scores(predictions), DECIMAL_PLACES)


def calibration(predictions: DataFrame, bins: int = 5) -> DataFrame:
    """Compute the mean probability and observed positive rate per non-empty, equal-width bin.

    Lower edges are inclusive. Edges are floating-point multiples of the bin width, so with five
    bins the third edge is slightly above 0.6.
    """
    validate_integer("bins", bins, minimum=2)
    edges = [double(i * (1 / bins)) for i in range(1, bins)]
    bin_number = sum_of(["1", *(f"int(probability >= {edge})" for edge in edges)])
    bin_stats = aggregate(
        with_columns(predictions, bin=bin_number),
        ["model", "bin"],
        lower_bound=f"(bin - 1) / {bins}",
        upper_bound=f"bin / {bins}",
        row_count="count(*)",
        mean_probability="avg(probability)",
        positive_rate="avg(actual)",
    )
    return round_doubles(bin_stats, DECIMAL_PLACES)


def calibration_error(calibration_table: DataFrame) -> DataFrame:
    """Compute each model's expected calibration error (ECE) from the published bins."""
    ece_expr = "sum(abs(mean_probability - positive_rate) * row_count) / sum(row_count)"
    errors = aggregate(
        calibration_table, ["model"], expected_calibration_error=ece_expr
    )
    return round_doubles(errors, DECIMAL_PLACES)


def evaluate_models(predictions: DataFrame) -> DataFrame:
    """Compute all metrics per model and rank the models by balanced accuracy, then by name.

    The unpartitioned ranking window is safe because there is only one row per model.
    """
    metrics = (
        confusion(predictions)
        .join(compute_probability_metrics(predictions).drop("row_count"), "model")
        .join(calibration_error(calibration(predictions)), "model")
    )
    return with_columns(
        with_columns(
            metrics, place="row_number() OVER (ORDER BY balanced_accuracy DESC, model)"
        ),
        is_best="place = 1",
        metrics_json=f"to_json({call('struct', sorted(HEADLINE_METRICS))})",
    )
