"""Error metrics by group for detecting disparities. Expects predictions filtered by ``usable``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.errors import validate_integer
from shiftgauge.evaluation.metrics import CONFUSION_CELLS, DECIMAL_PLACES
from shiftgauge.functions.sql import constant, sum_of
from shiftgauge.functions.text import trim_whitespace
from shiftgauge.operators.frames import aggregate, round_doubles, explode_variants
from shiftgauge.privacy.publishing import MIN_GROUP_SIZE
from shiftgauge.quality.imputation import UNKNOWN_TEXT


def errors_by_team(predictions: DataFrame) -> DataFrame:
    """Compute false positives, false negatives, accuracy and recall per model and team."""
    errors = aggregate(
        predictions.filter("team IS NOT NULL"),
        ["model", "team"],
        row_count="count(*)",
        positive_rows="count_if(actual = 1)",
        false_positives=CONFUSION_CELLS["false_positive"],
        false_negatives=CONFUSION_CELLS["false_negative"],
        accuracy="count_if(actual = predicted) / count(*)",
        recall="avg(if(actual = 1, predicted, NULL))",
    )
    return round_doubles(errors, DECIMAL_PLACES)


def errors_by_subgroup(
    predictions: DataFrame, agents: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute false positive and false negative rates by role and by site.

    Groups with fewer than ``min_group_size`` agents are suppressed to prevent re-identification.
    """
    validate_integer("min_group_size", min_group_size, minimum=1)
    site = trim_whitespace("site") if "site" in agents.columns else "''"
    dimensions = [
        {"dimension": "'role'", "subgroup": "role"},
        {
            "dimension": "'site'",
            "subgroup": f"nvl(nullif({site}, ''), {constant(UNKNOWN_TEXT)})",
        },
    ]
    agent_confusion = aggregate(predictions, ["model", "agent_id"], **CONFUSION_CELLS)
    rates = aggregate(
        agent_confusion.join(
            explode_variants(agents, ["agent_id"], dimensions), "agent_id"
        ),
        ["model", "dimension", "subgroup"],
        agent_count="count(*)",
        row_count=f"sum({sum_of(CONFUSION_CELLS)})",
        false_positive_rate="try_divide(sum(false_positive), sum(false_positive + true_negative))",
        false_negative_rate="try_divide(sum(false_negative), sum(false_negative + true_positive))",
    )
    return rates.filter(f"agent_count >= {min_group_size}")
