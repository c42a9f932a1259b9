"""Validation of prediction log rows before evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.functions.sql import any_of, names_where
from shiftgauge.operators.checks import require_columns
from shiftgauge.operators.frames import aggregate, with_columns

PREDICTION_COLUMNS = (
    "model",
    "agent_id",
    "metric_date",
    "team",
    "actual",
    "predicted",
    "probability",
)

# NaN sorts above every number in Spark, so the range check also rejects it.
_VIOLATION_CONDITIONS = {
    "bad_actual": "(actual IN (0, 1)) IS NOT TRUE",
    "bad_predicted": "(predicted IN (0, 1)) IS NOT TRUE",
    "bad_probability": "(probability BETWEEN 0 AND 1) IS NOT TRUE",
}
IS_VALID = f"(NOT {any_of(_VIOLATION_CONDITIONS.values())})"
SQUARED_ERROR = "(probability - actual) * (probability - actual)"


def usable(predictions: DataFrame) -> DataFrame:
    """Return rows with binary labels and a probability in [0, 1]. Duplicates are retained."""
    require_columns(predictions, PREDICTION_COLUMNS, "the prediction log")
    return predictions.filter(IS_VALID)


def get_invalid_predictions(predictions: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their violations listed in the ``faults`` column."""
    require_columns(predictions, PREDICTION_COLUMNS, "the prediction log")
    return with_columns(
        predictions.filter(f"NOT {IS_VALID}"), faults=names_where(_VIOLATION_CONDITIONS)
    )


def summarize_violations(predictions: DataFrame) -> DataFrame:
    """Count violations per model and flag whether its predictions can be evaluated as is."""
    require_columns(predictions, PREDICTION_COLUMNS, "the prediction log")
    count_exprs = {
        "row_count": "count(*)",
        **{
            f"{name}_rows": f"count_if({cond})"
            for name, cond in _VIOLATION_CONDITIONS.items()
        },
        "usable_rows": f"count_if({IS_VALID})",
    }
    agent_day_counts = aggregate(
        predictions,
        ["model", "agent_id", "metric_date"],
        **count_exprs,
        positives=f"count_if({IS_VALID} AND actual = 1)",
    )
    model_summary = aggregate(
        agent_day_counts,
        ["model"],
        **{name: f"sum({name})" for name in count_exprs},
        repeated_agent_days="count_if(row_count > 1)",
        both_classes="sum(positives) NOT IN (0, sum(usable_rows))",
    )
    return with_columns(model_summary, valid="usable_rows = row_count AND both_classes")
