"""Training stage: fit three baseline models and publish them with test predictions and metrics."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, validate_integer, raise_if_any
from shiftgauge.evaluation.comparison import compare_with_scores
from shiftgauge.evaluation.groups import errors_by_team
from shiftgauge.evaluation.metrics import (
    CONFUSION_CELLS,
    HEADLINE_METRICS,
    calibration,
    evaluate_models,
)
from shiftgauge.evaluation.predictions import PREDICTION_COLUMNS
from shiftgauge.features.agent_days import (
    DEFAULT_WINDOW,
    FEATURE_TABLE,
    TARGET,
    rolling_features,
)
from shiftgauge.modelling.dataset import (
    FORBIDDEN_FEATURES,
    MODEL_FEATURES,
    assemble_training_set,
    describe_dataset,
)
from shiftgauge.modelling.models import (
    TREE_DEPTH,
    TREES,
    ClassCounts,
    ForestModel,
    LogisticModel,
    Model,
    PriorModel,
)
from shiftgauge.modelling.split import (
    SEED,
    TEST_SHARE,
    validate_test_share,
    split_agents,
)
from shiftgauge.operators.frames import union_all
from shiftgauge.plans.source import open_source
from shiftgauge.scoring.outputs import SCORING_MANIFEST
from shiftgauge.scoring.scores import SCORE_INPUTS, compute_current_scores
from shiftgauge.session import run_concurrently
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import releases_scratch

EVALUATION = "evaluation.json"
TRAINING_MANIFEST = "training_manifest.json"
TRAINING_TABLES = ("test_predictions", "model_metrics", "calibration", "team_errors")
MODEL_NAMES = (PriorModel.name, LogisticModel.name, ForestModel.name)

_LIMITATION = (
    "The metrics show how well observable features recover a research label. "
    "They say nothing about anyone's health and must not inform employment decisions."
)


@dataclass(frozen=True)
class Experiment:
    """Settings needed to reproduce an experiment on the same data."""

    window: int = DEFAULT_WINDOW
    test_share: float = TEST_SHARE
    seed: int = SEED
    trees: int = TREES
    tree_depth: int = TREE_DEPTH

    def __post_init__(self) -> None:
        validate_integer("window", self.window, minimum=1)
        validate_test_share(self.test_share)
        validate_integer("seed", self.seed)
        validate_integer("trees", self.trees, minimum=1)
        validate_integer("tree_depth", self.tree_depth, minimum=1)


DEFAULT_EXPERIMENT = Experiment()


def _load_published_features(
    spark: SparkSession, scored_dir: str, window: int
) -> DataFrame:
    journal = Journal(spark, scored_dir)
    raise_if_any(journal.absent(FEATURE_TABLE, SCORING_MANIFEST))
    stored_window = journal.latest.document(SCORING_MANIFEST)["feature_summary"][
        "window_rows"
    ]
    if stored_window != window:
        raise DataError(
            f"the features in {scored_dir} use a window of {stored_window}, not {window}"
        )
    return journal.latest.table(FEATURE_TABLE)


def _evaluate(
    entry: Entry, models: list[Model], test_rows: DataFrame, test_scores: DataFrame
) -> dict[str, Any]:
    """Write the test predictions and derived metric tables; return the evaluation report."""
    all_predictions = union_all(
        model.predict(test_rows)
        .withColumn("model", F.lit(model.name))
        .select(*PREDICTION_COLUMNS)
        for model in models
    )
    predictions = entry.write_table("test_predictions", all_predictions)
    metrics, comparisons, _ = run_concurrently(
        entry.spark,
        lambda: entry.write_table(
            "model_metrics", evaluate_models(predictions)
        ).collect(),
        lambda: compare_with_scores(predictions, test_scores).collect(),
        lambda: entry.write_tables(
            {
                "calibration": calibration(predictions),
                "team_errors": errors_by_team(predictions),
            }
        ),
    )
    best_model = next(row.model for row in metrics if row.is_best)
    return {
        "evaluation_version": 1,
        "models": {
            row.model: {name: row[name] for name in (*HEADLINE_METRICS, "log_loss")}
            | {"confusion": {name: row[name] for name in CONFUSION_CELLS}}
            for row in metrics
        },
        "best_model": best_model,
        "score_comparison": next(
            row.asDict() for row in comparisons if row.model == best_model
        ),
        "limitation": _LIMITATION,
    }


@releases_scratch
def run_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    scored_dir: str | None = None,
) -> Entry:
    """Split by agent, fit the baselines, evaluate them on held-out agents and publish the results.

    If scoring has already run on the same input, pass its ``scored_dir`` to reuse its features.
    """
    source = open_source(spark, input_dir)
    if scored_dir is None:
        features = rolling_features(source.days, experiment.window)
    else:
        features = _load_published_features(spark, scored_dir, experiment.window)
    dataset = assemble_training_set(features, source.roster, also=SCORE_INPUTS)
    split = split_agents(dataset.rows, experiment.test_share, experiment.seed)
    rows = split.label(dataset.rows)
    train_rows = rows.filter("side = 'train'")
    test_rows = rows.filter("side = 'test'")
    class_counts = ClassCounts(
        split.summary["train_rows"], split.summary["train_positive_rows"]
    )
    forest_params = {
        "trees": experiment.trees,
        "seed": experiment.seed,
        "max_depth": experiment.tree_depth,
    }
    (dataset_stats,), *models = run_concurrently(
        spark,
        lambda: describe_dataset(dataset.rows).collect(),
        lambda: PriorModel.fit(train_rows, class_counts),
        lambda: LogisticModel.fit(train_rows),
        lambda: ForestModel.fit(train_rows, classes=class_counts, **forest_params),
    )

    with Journal(spark, output_dir).publish() as entry:

        def save_models() -> None:
            for model in models:
                model.save(spark, entry.path(model.name))

        test_scores = compute_current_scores(test_rows)
        evaluation, _ = run_concurrently(
            spark, lambda: _evaluate(entry, models, test_rows, test_scores), save_models
        )
        manifest = {
            "manifest_version": 1,
            "dataset": dataset_stats.asDict() | {"grid_gaps": dataset.grid_gaps},
            "target": TARGET,
            "allowed_features": MODEL_FEATURES,
            "forbidden_features": sorted(FORBIDDEN_FEATURES),
            "split": split.summary,
            "settings": asdict(experiment),
            "models": MODEL_NAMES,
            "source_quality_status": source.quality_status,
            "limitation": _LIMITATION,
        }
        entry.write_document(EVALUATION, evaluation)
        entry.write_document(TRAINING_MANIFEST, manifest)
    return entry
