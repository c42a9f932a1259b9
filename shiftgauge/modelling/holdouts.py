"""Temporal holdout and team-grouped cross-validation for the linear baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.evaluation.predictions import SQUARED_ERROR
from shiftgauge.features.agent_days import AGENT_DAY
from shiftgauge.functions.sql import case_when, day_literal
from shiftgauge.modelling.models import LogisticModel, SingleClassError
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_row_number
from shiftgauge.session import map_concurrently
from shiftgauge.sources.scratch import materialize


def _fit_probability_expr(train_df: DataFrame) -> str:
    """Fit a model and return its SQL probability expression, or SQL NULL if a class is missing."""
    try:
        return LogisticModel.fit(train_df).probability
    except SingleClassError:
        return "double(NULL)"


def predict_final_days(df: DataFrame, days: int = 7) -> DataFrame:
    """Predict the last ``days`` calendar days with a model trained on all earlier rows."""
    validate_integer("days", days, minimum=1)
    max_date = df.agg(F.max("metric_date")).collect()[0][0]
    is_holdout = F.expr(f"datediff({day_literal(max_date)}, metric_date) < {days}")
    predictions_df = with_columns(
        df.filter(is_holdout), probability=_fit_probability_expr(df.filter(~is_holdout))
    )
    return predictions_df.selectExpr(
        *AGENT_DAY, "actual", "probability", "int(probability > 0.5D) AS predicted"
    )


def predict_unseen_teams(df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return out-of-fold metrics per team, assigning teams to folds round-robin in name order."""
    validate_integer("folds", num_folds, minimum=2)
    teams_df = add_row_number(df.select("team").distinct(), ["team"], "place")
    fold_lookup = Lookup(
        teams_df.selectExpr("team", f"int((place - 1) % {num_folds}) AS fold"), "team"
    )
    folds_df = fold_lookup.attach(df)
    if not fold_lookup.is_small:
        folds_df = materialize(folds_df, "folds")
    fold_exprs = map_concurrently(
        df.sparkSession,
        lambda fold: _fit_probability_expr(folds_df.filter(f"fold != {fold}")),
        range(num_folds),
    )
    probability_expr = case_when(
        {f"fold = {fold}": expr for fold, expr in fold_exprs.items()}
    )
    return aggregate(
        with_columns(folds_df, probability=probability_expr),
        ["team", "fold"],
        row_count="count(*)",
        positive_rows="count_if(actual = 1)",
        mean_probability="avg(probability)",
        brier_score=f"avg({SQUARED_ERROR})",
    )
