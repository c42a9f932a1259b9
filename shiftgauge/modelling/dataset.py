"""Build the training set of allowed features and the target for each agent-day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiftgauge.errors import raise_if_any
from shiftgauge.features.agent_days import (
    AGENT_DAY,
    BASELINE_RATIOS,
    RECOVERY_COLUMNS,
    ROLLING_COLUMNS,
    TARGET,
    TARGET_COLUMNS,
)
from shiftgauge.features.roster import IDENTITY_COLUMNS, TIMEOFF_COLUMNS, Roster
from shiftgauge.functions.hashing import table_digest
from shiftgauge.functions.numeric import TOLERANCE, all_finite, round_half_even
from shiftgauge.operators.checks import check_missing_columns
from shiftgauge.operators.frames import sum_by_key, aggregate
from shiftgauge.scoring.rules import CONTRIBUTIONS, SCORE_COLUMNS
from shiftgauge.sources.scratch import materialize

logger = logging.getLogger(__name__)

MODEL_FEATURES = (*ROLLING_COLUMNS, *BASELINE_RATIOS)

# Identity columns let a model memorize agents, time off is only known at the end of the period,
# scores are the benchmark for the models, and the remaining columns leak the target.
FORBIDDEN_FEATURES = (
    *AGENT_DAY,
    *IDENTITY_COLUMNS,
    *TIMEOFF_COLUMNS,
    *RECOVERY_COLUMNS,
    *SCORE_COLUMNS,
    *CONTRIBUTIONS,
    "risk_level",
    *TARGET_COLUMNS,
    "actual",
)


@dataclass(frozen=True)
class TrainingSet:
    """Validated, materialized ``rows`` and the number of gaps in their agent-by-date grid."""

    rows: DataFrame
    grid_gaps: int


def require_allowed_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise if any model feature is forbidden or missing from ``df``."""
    forbidden = [name for name in features if name in FORBIDDEN_FEATURES]
    raise_if_any(
        [f"{name} may not be a model feature" for name in forbidden]
        + check_missing_columns(df, features, "the feature table")
    )


def assemble_training_set(
    features_df: DataFrame,
    roster: Roster,
    *,
    strict: bool = False,
    also: Sequence[str] = (),
) -> TrainingSet:
    """Join the target to the model features, and raise if the result is invalid for training.

    The roster is already validated to have one target per agent-day. Missing agent-days log a
    warning, or raise if ``strict`` is set. Extra columns in ``also`` are materialized too, so the
    same table can be reused for scoring.
    """
    require_allowed_features(features_df, MODEL_FEATURES)
    target_expr = f"if({TARGET} IN (0, 1), int({TARGET}), NULL) AS actual"
    target_df = roster.labels.selectExpr(
        "agent_id", "label_date AS metric_date", target_expr
    )
    columns = dict.fromkeys([*AGENT_DAY, "team", *MODEL_FEATURES, *also])
    training_df = materialize(
        features_df.select(*columns).join(target_df, AGENT_DAY, "left"), "training-set"
    )
    daily_counts_df = aggregate(
        training_df,
        ["metric_date"],
        total="count(*)",
        dates="1",
        not_finite=f"count_if(NOT {all_finite(MODEL_FEATURES)})",
        unlabelled="count_if(actual IS NULL)",
        positives="count_if(actual = 1)",
        negatives="count_if(actual = 0)",
    )
    counts = sum_by_key(daily_counts_df.drop("metric_date"), []).fillna(0).collect()[0]
    grid_gaps = roster.usable_count * counts.dates - counts.total
    gap_message = f"{grid_gaps} agent-days are missing from the grid"
    checks = {
        f"{counts.not_finite} rows have a feature that is not finite": counts.not_finite,
        f"{counts.unlabelled} rows lack a target of 0 or 1": counts.unlabelled,
        "the target does not have both classes": not (
            counts.positives and counts.negatives
        ),
        gap_message: strict and grid_gaps,
    }
    raise_if_any(message for message, failed in checks.items() if failed)
    if grid_gaps:
        logger.warning(gap_message)
    return TrainingSet(training_df, grid_gaps)


def describe_dataset(df: DataFrame) -> DataFrame:
    """Return one row with counts, the date range and a fingerprint of keys, features and target.

    Features are rounded to six decimal places so floating-point noise does not change the
    fingerprint.
    """
    rounded_features = [round_half_even(name, 6, TOLERANCE) for name in MODEL_FEATURES]
    return aggregate(
        df,
        [],
        row_count="count(*)",
        agent_count="count(DISTINCT agent_id)",
        positive_rows="count_if(actual = 1)",
        start_date="min(metric_date)",
        end_date="max(metric_date)",
        fingerprint=table_digest([*AGENT_DAY, *rounded_features, "actual"]),
    )
