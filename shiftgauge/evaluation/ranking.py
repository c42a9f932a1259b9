"""Ranking metrics over predicted probabilities. Expects predictions filtered by ``usable``."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import week_start
from shiftgauge.functions.numeric import clip
from shiftgauge.functions.sql import array_of, double
from shiftgauge.operators.frames import aggregate
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_running_totals
from shiftgauge.sources.scratch import materialize

# Number of evenly spaced quantiles per class, and the percentile_approx accuracy used for them.
_QUANTILE_POINTS = 400
_SKETCH_ACCURACY = 2000


def _cumulative_counts_by_threshold(predictions: DataFrame) -> DataFrame:
    """Compute each model's cumulative class counts by distinct probability, in descending order.

    Ties are pre-aggregated before the shuffle and the running totals are range-partitioned. This
    avoids skew when a model predicts a constant or accounts for most of the rows.
    """
    class_counts = aggregate(
        predictions,
        ["model", "probability"],
        positives="count_if(actual = 1)",
        negatives="count_if(actual = 0)",
        steps="1L",
    )
    cumulative_counts = add_running_totals(
        class_counts,
        ["model"],
        [F.desc("probability")],
        ["positives", "negatives", "steps"],
    )
    return cumulative_counts.filter("total_positives > 0 AND total_negatives > 0")


def probability_scores(predictions: DataFrame) -> DataFrame:
    """Compute unrounded ROC AUC (ties count as 0.5), Brier score and log loss per model."""

    def mean_loss(positive_loss: str, negative_loss: str) -> str:
        total = f"sum(positives * {positive_loss} + negatives * {negative_loss})"
        return f"{total} / sum(positives + negatives)"

    def negative_log(probability: str) -> str:
        return f"-ln({clip(probability, sys.float_info.epsilon, 1 - sys.float_info.epsilon)})"

    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    return aggregate(
        _cumulative_counts_by_threshold(predictions),
        ["model"],
        row_count="sum(positives + negatives)",
        roc_auc=f"{concordant_pairs} / sum(positives) / sum(negatives)",
        brier_score=mean_loss(
            "(1 - probability) * (1 - probability)", "probability * probability"
        ),
        log_loss=mean_loss(
            negative_log("probability"), negative_log("1 - probability")
        ),
    )


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall at each distinct threshold, and average precision per model."""
    curve_points = _cumulative_counts_by_threshold(predictions).selectExpr(
        "model",
        "running_steps AS step_no",
        "probability AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "running_positives / (running_positives + running_negatives) AS precision",
        "running_positives / total_positives AS recall",
        "positives / total_positives AS recall_gain",
    )
    curve = materialize(curve_points, "precision-recall")
    avg_precision = aggregate(
        curve, ["model"], average_precision="sum(precision * recall_gain)"
    )
    return Lookup(avg_precision, "model").attach(curve.drop("recall_gain"))


def weekly_auc_estimates(predictions: DataFrame) -> DataFrame:
    """Estimate each model's weekly ROC AUC in one pass, using mergeable sketches to avoid a sort.

    AUC is computed from evenly spaced quantiles of the two classes. Quantiles adapt to the
    distribution, so the error stays below 1/400 + 2/2000 even for tightly clustered probabilities.
    """
    percentiles = array_of(
        double((i + 0.5) / _QUANTILE_POINTS) for i in range(_QUANTILE_POINTS)
    )
    group_keys = ["model", "week_start"]
    sketches = aggregate(
        predictions,
        ["model", f"{week_start('metric_date')} AS week_start", "actual"],
        class_rows="count(*)",
        quantiles=f"percentile_approx(probability, {percentiles}, {_SKETCH_ACCURACY})",
    )
    samples = sketches.selectExpr("*", "explode(quantiles) AS probability")
    running_window = Window.partitionBy(*group_keys).orderBy("probability")
    tie_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_negative = F.expr("1 - actual")
    negatives_below = (
        F.sum(is_negative).over(running_window)
        - F.sum(is_negative).over(tie_window) / 2
    )
    return aggregate(
        samples.withColumn("beaten", negatives_below),
        group_keys,
        positive_rows="max(if(actual = 1, class_rows, 0))",
        negative_rows="max(if(actual = 0, class_rows, 0))",
        approx_auc="try_divide(sum(actual * beaten), sum(actual) * sum(1 - actual))",
    )
