"""Predefined modelling queries over a directory of raw or preprocessed feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.evaluation.comparison import MODEL_FLAG
from shiftgauge.features.agent_days import AGENT_DAY, rolling_features
from shiftgauge.features.inputs import load_roster_and_agent_days
from shiftgauge.modelling.dataset import assemble_training_set, describe_dataset
from shiftgauge.modelling.holdouts import predict_final_days, predict_unseen_teams
from shiftgauge.modelling.models import (
    ForestModel,
    LogisticModel,
    Model,
    PriorModel,
    load_model,
)
from shiftgauge.modelling.split import SEED, TEST_SHARE, describe_splits, split_agents
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.scoring.rules import UNDER_REVIEW
from shiftgauge.scoring.scores import SCORE_INPUTS, compute_current_scores
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path


def training_set(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the eleven allowed features and the target for each agent-day.

    Identities, time off, scores and pressure values are excluded from the features to prevent
    agent memorization and target leakage. If ``strict`` is set, missing agent-days raise an error.
    """
    roster, agent_days = load_roster_and_agent_days(spark, data_dir)
    return assemble_training_set(
        rolling_features(agent_days), roster, strict=strict
    ).rows


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a training set fingerprint that links a stored run to its exact input data.

    It depends on keys, features and target, but not on row order or partitioning. Two runs with the
    same fingerprint are therefore comparable.
    """
    return describe_dataset(training_set(spark, data_dir))


def agent_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a reproducible random train/test split grouped by agent, along with its summary.

    Rows from the same agent are correlated, so a row-level split would inflate model metrics. The
    split is resampled until the train and test sets each contain both classes.
    """
    split = split_agents(training_set(spark, data_dir), test_share, seed)
    with Journal(spark, output_dir or scratch_path(spark, "split")).publish() as entry:
        entry.write_document("split_summary.json", split.summary)
        return entry.write_table("agent_sides", split.agents)


def split_summary(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return agent, row, class and overlapping agent counts for the train and test sets.

    Check this before relying on any metric: too few positive test rows make it unstable, and any
    train/test overlap invalidates it.
    """
    return describe_splits(
        split_agents(training_set(spark, data_dir), test_share, seed).agents
    )


def _fit_and_predict_holdout(
    spark: SparkSession, data_dir: str, fit: Callable[[DataFrame], Model]
) -> DataFrame:
    df = training_set(spark, data_dir)
    df = split_agents(df).label(df)
    predictions_df = fit(df.filter("side = 'train'")).predict(df)
    return predictions_df.select(
        *AGENT_DAY, "side", "actual", "probability", "predicted"
    )


def prior_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the train split's positive rate for every row.

    This is the no-skill baseline that a useful model must outperform. Rows in the test split are
    the holdout predictions.
    """
    return _fit_and_predict_holdout(spark, data_dir, PriorModel.fit)


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standardized, class-balanced logistic regression on the train split and score all rows.

    Scaling and class weights are computed from the training rows only, so no test data leaks into
    the model.
    """
    return _fit_and_predict_holdout(spark, data_dir, LogisticModel.fit)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest on the train split and score all rows.

    This shows whether thresholds and feature interactions improve on the linear baseline. Rows in
    the test split are the holdout predictions.
    """
    return _fit_and_predict_holdout(spark, data_dir, ForestModel.fit)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline on all agent-days and return its scaling parameters and coefficients.

    Coefficients are per standard deviation, so their magnitudes can be compared and their signs
    sanity-checked.
    """
    model = LogisticModel.fit(training_set(spark, data_dir))
    terms = zip(model.features, model.means, model.deviations, model.coefficients)
    schema = "term string, feature_mean double, feature_sd double, coefficient double"
    return create_small_df(
        spark, [*terms, ("intercept", None, None, model.intercept)], schema
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Save and reload the linear baseline, then compare it with each agent's latest review score.

    Agents whose model flag and score flag disagree warrant further review. The model never changes
    the score.
    """
    roster, agent_days = load_roster_and_agent_days(spark, data_dir)
    df = assemble_training_set(
        rolling_features(agent_days), roster, also=SCORE_INPUTS
    ).rows
    model_dir = model_dir or scratch_path(spark, "model")
    LogisticModel.fit(df).save(spark, model_dir)
    predictions_df = load_model(spark, model_dir).predict(compute_current_scores(df))
    comparison_df = predictions_df.selectExpr(
        *AGENT_DAY,
        "risk_score",
        f"{UNDER_REVIEW} AS score_flag",
        "probability",
        f"{MODEL_FLAG} AS model_flag",
    )
    return with_columns(comparison_df, flags_agree="score_flag = model_flag")


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation: fit the linear baseline on earlier days and score the last week.

    In production a model only scores dates after its training period, which a random split does
    not test. Predictions are null if the training period is missing a class.
    """
    return predict_final_days(training_set(spark, data_dir))


def team_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the linear baseline generalizes to unseen teams.

    Teams are assigned to three folds, each scored by a model trained on the other two. A high
    Brier score indicates a team whose work differs from the rest.
    """
    return predict_unseen_teams(training_set(spark, data_dir))
