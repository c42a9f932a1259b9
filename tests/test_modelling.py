"""Tests for the train/test split, dataset fingerprint and models.

Logistic regression is checked against an exact solution computed with Newton's method.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from shiftgauge.errors import DataError
from shiftgauge.features.agent_days import AGENT_DAY, rolling_features
from shiftgauge.features.inputs import prepare_agent_days
from shiftgauge.modelling import queries
from shiftgauge.modelling.dataset import (
    MODEL_FEATURES,
    assemble_training_set,
    describe_dataset,
)
from shiftgauge.modelling.holdouts import predict_final_days, predict_unseen_teams
from shiftgauge.modelling.models import (
    ClassCounts,
    ForestModel,
    LogisticModel,
    PriorModel,
    load_model,
)
from shiftgauge.modelling.split import describe_splits, split_agents
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.sources.tables import load_feeds
from tests.comparing import assert_rows, run_reference_sql

FEATURES = list(MODEL_FEATURES)


@dataclass
class ReferenceLogisticRegression:
    """Class-balanced logistic regression on standardised features, solved by Newton's method."""

    rows: pd.DataFrame

    def __post_init__(self) -> None:
        self.labels = self.rows.actual.to_numpy()
        self.weights = len(self.labels) / (2 * np.bincount(self.labels)[self.labels])
        self.penalty = np.array([1.0] * len(FEATURES) + [0.0])
        self.solution = np.zeros(len(self.penalty))
        design_matrix = self.inputs(self.rows)
        for _ in range(40):
            probs = self.predict(self.rows)
            gradient = design_matrix.T @ (self.weights * (probs - self.labels))
            gradient += self.penalty * self.solution
            hessian = (
                design_matrix.T * self.weights * probs * (1 - probs)
            ) @ design_matrix
            self.solution -= np.linalg.solve(hessian + np.diag(self.penalty), gradient)

    def inputs(self, df: pd.DataFrame) -> np.ndarray:
        train_features = self.rows[FEATURES]
        std_devs = train_features.std(ddof=0).where(
            train_features.nunique() > 1, np.inf
        )
        return (
            ((df[FEATURES] - train_features.mean()) / std_devs)
            .assign(intercept=1.0)
            .to_numpy()
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(df) @ self.solution))

    def objective(self, coefficients: np.ndarray) -> float:
        margins = self.inputs(self.rows) @ coefficients * (2 * self.labels - 1)
        return (
            self.weights @ np.logaddexp(0, -margins)
            + self.penalty @ coefficients**2 / 2
        )

    def excess(self, coefficients) -> float:
        return (
            self.objective(np.array(coefficients)) / self.objective(self.solution) - 1
        )


def rank_auc(predictions: pd.DataFrame) -> float:
    positive_ranks = predictions.probability.rank()[predictions.actual == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )


@pytest.fixture(scope="module")
def table(small):
    return run_reference_sql(small, "training_set")


@pytest.fixture(scope="module")
def rows(spark, messy):
    return queries.training_set(spark, messy)


@pytest.fixture(scope="module")
def logistic(spark, small):
    return queries.logistic_predictions(spark, small).toPandas()


def labelled_agents(spark, agent_count: int, positive_agents: int):
    return spark.range(2 * agent_count).selectExpr(
        f"id % {agent_count} AS agent_id", f"int(id < {positive_agents}) AS actual"
    )


def test_logistic_coefficients_converge_to_optimum(spark, small, table):
    result = queries.logistic_coefficients(spark, small).toPandas().set_index("term")
    assert list(result.feature_mean[FEATURES]) == pytest.approx(
        list(table[FEATURES].mean())
    )
    assert list(result.feature_sd[FEATURES]) == pytest.approx(
        list(table[FEATURES].std(ddof=0))
    )
    assert (
        ReferenceLogisticRegression(table).excess(
            result.coefficient[[*FEATURES, "intercept"]]
        )
        < 1e-6
    )


def test_logistic_handles_constant_feature_and_perfect_separation(rows):
    edge_case_df = with_columns(
        rows, acw_vs_baseline="0.1D", calls_vs_baseline="1e6 * actual"
    )
    model = LogisticModel.fit(edge_case_df)
    assert model.coefficients[FEATURES.index("acw_vs_baseline")] == 0
    assert (
        ReferenceLogisticRegression(edge_case_df.toPandas()).excess(
            [*model.coefficients, model.intercept]
        )
        < 1e-4
    )


def test_logistic_is_fitted_on_train_split_only(logistic, table):
    predictions = logistic.merge(table.drop(columns="actual"), on=AGENT_DAY)
    assert len(predictions) == len(table)
    expected = ReferenceLogisticRegression(
        predictions[predictions.side == "train"]
    ).predict(predictions)
    assert np.abs(predictions.probability - expected).max() < 0.005
    assert (predictions.predicted == (predictions.probability > 0.5)).all()


def test_forest_auc_is_comparable_to_logistic(spark, small, logistic):
    forest = queries.forest_predictions(spark, small).toPandas()
    assert forest.probability.between(0, 1).all()
    holdout_aucs = [rank_auc(df[df.side == "test"]) for df in (forest, logistic)]
    assert holdout_aucs[0] >= holdout_aucs[1] - 0.08 > 0.7


def test_prior_model_predicts_training_positive_rate(spark, messy):
    predictions = queries.prior_predictions(spark, messy).toPandas()
    assert set(predictions.probability) == {
        round(predictions.actual[predictions.side == "train"].mean(), 8)
    }


def test_saved_model_scoring(spark, small, table):
    predictions = (
        queries.saved_model_scoring(spark, small).toPandas().merge(table, on=AGENT_DAY)
    )
    expected_scores = (
        run_reference_sql(small, "scoring_job").set_index("agent_id").risk_score
    )
    assert (
        predictions.set_index("agent_id").risk_score.to_dict()
        == expected_scores.to_dict()
    )
    assert (
        np.abs(
            predictions.probability
            - ReferenceLogisticRegression(table).predict(predictions)
        ).max()
        < 0.005
    )
    assert (
        predictions.flags_agree
        == ((predictions.risk_score >= 35) == (predictions.probability >= 0.5))
    ).all()


def test_temporal_holdout(spark, small, table):
    predictions = (
        queries.temporal_holdout(spark, small).toPandas().merge(table, on=AGENT_DAY)
    )
    is_holdout = table.metric_date > table.metric_date.max() - pd.Timedelta(days=7)
    assert len(predictions) == is_holdout.sum()
    assert (
        np.abs(
            predictions.probability
            - ReferenceLogisticRegression(table[~is_holdout]).predict(predictions)
        ).max()
        < 0.005
    )


def test_team_holdout(spark, small, table):
    fold_by_team = {
        team: index % 3 for index, team in enumerate(sorted(set(table.team)))
    }
    models = [
        ReferenceLogisticRegression(table[table.team.map(fold_by_team) != fold])
        for fold in range(3)
    ]
    results = queries.team_holdout(spark, small).collect()
    assert {row.team: row.fold for row in results} == fold_by_team
    for row in results:
        team_df = table[table.team == row.team]
        expected = models[row.fold].predict(team_df)
        assert row.mean_probability == pytest.approx(expected.mean(), abs=0.005)
        assert row.brier_score == pytest.approx(
            ((expected - team_df.actual) ** 2).mean(), abs=0.005
        )


def test_holdouts_without_both_classes_return_nulls(rows):
    assert predict_final_days(rows, days=999).where("probability IS NOT NULL").isEmpty()
    assert (
        predict_unseen_teams(with_columns(rows, team="'only'")).first().mean_probability
        is None
    )


@pytest.mark.parametrize("kind", [PriorModel, LogisticModel, ForestModel])
def test_models_round_trip_and_are_independent_of_partitioning(
    spark, rows, tmp_path, kind
):
    model = kind.fit(rows)
    model.save(spark, f"{tmp_path}/model")
    predictions = model.predict(rows).select(*AGENT_DAY, "probability")
    assert_rows(
        load_model(spark, f"{tmp_path}/model")
        .predict(rows)
        .select(predictions.columns),
        predictions,
    )
    refitted = (
        kind.fit(rows.repartition(3)).predict(rows).orderBy(*AGENT_DAY).toPandas()
    )
    original = predictions.orderBy(*AGENT_DAY).toPandas()
    assert np.abs(refitted.probability - original.probability).max() < 1e-7


def test_forbidden_features_are_rejected(rows):
    with pytest.raises(DataError, match="agent_id may not be"):
        LogisticModel.fit(rows, ["agent_id", "calls_vs_baseline"])


def test_invalid_training_set_is_rejected(spark, messy):
    roster, agent_days_df = prepare_agent_days(load_feeds(spark, messy))
    features = with_columns(
        rolling_features(agent_days_df), acw_vs_baseline="double('inf')"
    )
    single_class_roster = replace(
        roster, labels=with_columns(roster.labels, synthetic_stress_label="0")
    )
    with pytest.raises(
        DataError, match="not finite; .*both classes; .*missing from the grid"
    ):
        assemble_training_set(features, single_class_roster, strict=True)


def test_split_holds_out_a_quarter_of_agents(spark, small, table, tmp_path):
    split_df = queries.agent_holdout_split(spark, small, str(tmp_path)).toPandas()
    assert (
        dict(zip(split_df.agent_id, split_df.row_count))
        == table.agent_id.value_counts().to_dict()
    )
    assert (split_df.side == "test").sum() == math.ceil(len(split_df) / 4)
    assert (
        '"overlapping_agents": 0'
        in next(tmp_path.glob("*/split_summary.json")).read_text()
    )


def test_split_summary_reports_train_and_test_counts(spark, small, logistic):
    expected = [
        (
            split_name,
            group.agent_id.nunique(),
            len(group),
            sum(group.actual),
            sum(1 - group.actual),
            0,
        )
        for split_name, group in logistic.groupby("side")
    ]
    assert_rows(queries.split_summary(spark, small), expected)


def test_agent_in_both_splits_is_counted_as_overlapping(spark):
    schema = "agent_id long, side string, row_count long, positive_rows long"
    split_df = create_small_df(
        spark, [(1, "train", 1, 0), (1, "test", 1, 1), (2, "test", 1, 0)], schema
    )
    assert_rows(
        describe_splits(split_df).select("agents", "overlapping_agents"),
        [(1, 1), (2, 1)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_split_depends_on_seed_not_partitioning(spark):
    agents = labelled_agents(spark, 100, 50)
    split = split_agents(agents, test_share=0.07)
    assert split.summary["test_agents"] == 7
    assert_rows(
        split_agents(agents.repartition(3), test_share=0.07).agents, split.agents
    )
    assert (
        not split_agents(agents, 0.07, seed=1).agents.exceptAll(split.agents).isEmpty()
    )


def test_split_resamples_until_train_and_test_have_both_classes(spark):
    summaries = [
        split_agents(labelled_agents(spark, 12, 2), seed=n).summary for n in range(3)
    ]
    assert all(summary["test_positive_rows"] == 1 for summary in summaries)
    assert any(summary["draws"] > 1 for summary in summaries)
    with pytest.raises(DataError, match="at least 4"):
        split_agents(labelled_agents(spark, 3, 2))
    with pytest.raises(DataError, match="both classes"):
        split_agents(labelled_agents(spark, 8, 1))


def test_fingerprint_depends_only_on_training_content(spark, messy, rows):
    def compute_fingerprint(df):
        return describe_dataset(df).first().fingerprint

    def build_row_predicate(label: int) -> str:
        row = rows.where(f"actual = {label}").first()
        return f"(agent_id = {row.agent_id} AND metric_date = '{row.metric_date}')"

    original = queries.dataset_fingerprint(spark, messy).first().fingerprint
    assert (
        compute_fingerprint(with_columns(rows.repartition(5), team="'other'"))
        == original
    )
    negative_predicate = build_row_predicate(0)
    positive_predicate = build_row_predicate(1)
    variants = [
        rows.where(f"NOT {negative_predicate}"),
        rows.union(rows.where(negative_predicate)).union(
            rows.where(negative_predicate)
        ),
        with_columns(rows, actual=f"if({negative_predicate}, 1, actual)"),
        with_columns(
            rows,
            actual=f"if({negative_predicate} OR {positive_predicate}, 1 - actual, actual)",
        ),
        with_columns(
            rows, acw_vs_baseline=f"acw_vs_baseline + if({positive_predicate}, 1e-5, 0)"
        ),
    ]
    assert len({original, *map(compute_fingerprint, variants)}) == len(variants) + 1


def test_forest_class_weights_balance_exactly_in_any_summation_order(spark):
    labels_df = spark.range(97).selectExpr("int(id < 31) AS actual")
    weights = np.array(
        labels_df.select(ClassCounts.of(labels_df).whole_weight).collect()
    ).ravel()
    assert weights[:31].cumsum()[-1] == weights[31:].cumsum()[-1]
    assert weights.cumsum()[-1] == weights[::-1].cumsum()[-1]
