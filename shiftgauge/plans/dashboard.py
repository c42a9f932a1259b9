"""Validate a run's published outputs and expose them as DataFrames for dashboard pages.

This module does no cleaning, scoring, training or writing: pages show exactly what was published.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.analytics import exploration, summaries
from shiftgauge.analytics.exploration import NO_FILTER, REVIEW_COLUMNS, Selection
from shiftgauge.errors import DataError, raise_if_any
from shiftgauge.evaluation.metrics import CONFUSION_CELLS, HEADLINE_METRICS
from shiftgauge.features.agent_days import BASELINE_RATIOS, FEATURE_TABLE
from shiftgauge.operators.checks import check_missing_columns
from shiftgauge.operators.frames import aggregate, create_small_df
from shiftgauge.plans.preprocess import QUALITY_TOTALS
from shiftgauge.plans.training import EVALUATION, TRAINING_MANIFEST
from shiftgauge.quality.report import EVIDENCE_TABLES, QUALITY_REPORT, summarize_feeds
from shiftgauge.scoring.explanations import EXPLANATION_COLUMNS
from shiftgauge.scoring.outputs import REQUIRED_COLUMNS, SCORE_TABLE, validate_scored
from shiftgauge.session import map_concurrently
from shiftgauge.sources.journal import Entry, Journal

# Required sections (for documents) or columns (for tables) of each input.
_QUALITY_INPUTS = {QUALITY_REPORT: ("status", "totals", "tables", "relationships")}
_REVIEW_INPUTS = {
    FEATURE_TABLE: REQUIRED_COLUMNS[FEATURE_TABLE],
    SCORE_TABLE: (
        *REQUIRED_COLUMNS[SCORE_TABLE],
        *REVIEW_COLUMNS,
        *EXPLANATION_COLUMNS,
    ),
}
_MODEL_INPUTS = {
    EVALUATION: ("models", "best_model", "score_comparison", "limitation"),
    TRAINING_MANIFEST: ("dataset", "split", "allowed_features"),
    "calibration": ("model", "bin", "mean_probability", "positive_rate", "row_count"),
    "team_errors": (
        "model",
        "team",
        "row_count",
        "false_positives",
        "false_negatives",
        "accuracy",
    ),
}

_SPLIT_METRICS = ("train_agents", "test_agents", "overlapping_agents")
_COMPARISON_METRICS = (
    "mean_probability",
    "mean_score",
    "mean_absolute_gap",
    "pearson_r",
    "flag_agreement",
)


def _find_input_errors(
    journal: Journal, inputs: Mapping[str, tuple[str, ...]]
) -> list[str]:
    """Return error messages for missing, unreadable or incomplete inputs.

    Table schemas are read from the Parquet files, since the files may have been replaced.
    """

    def check_input(name: str) -> list[str]:
        if missing := journal.absent(name):
            return missing
        try:
            if not name.endswith(".json"):
                df = journal.spark.read.parquet(journal.latest.path(name))
                return check_missing_columns(df, inputs[name], name)
            document = journal.latest.document(name)
        except (DataError, PySparkException, Py4JJavaError):
            return [f"{name} is unreadable in {journal.root}"]
        section_errors = [
            f"{name} lacks the section {key}"
            for key in inputs[name]
            if key not in document
        ]
        if name == EVALUATION and "models" in document and not document["models"]:
            section_errors.append(f"{name} holds no model")
        return section_errors

    errors_by_input = map_concurrently(journal.spark, check_input, inputs)
    return [error for errors in errors_by_input.values() for error in errors]


@dataclass(frozen=True)
class ReviewPages:
    """Dashboard pages for a run's scores. Create with ``open_review_pages``."""

    features: DataFrame
    scores: DataFrame

    def overview(self, presets: Mapping[str, Selection]) -> DataFrame:
        """Return the headline metrics for each filter preset."""
        return exploration.overview(self.features, self.scores, presets)

    def review_lists(self, presets: Mapping[str, Selection]) -> DataFrame:
        """Return ranked agents for each filter preset, with explanations and days of history."""
        return exploration.review_lists(self.features, self.scores, presets)

    def overview_page(self, filters: Selection = NO_FILTER) -> dict[str, DataFrame]:
        """Return the filtered headline metrics, risk levels, team statistics and review table."""
        filtered_df = self.scores.filter(filters.takes_agent())
        return {
            "figures": self.overview({"selection": filters}),
            "levels": summaries.level_distribution(filtered_df),
            "teams": summaries.summarize_team_scores(filtered_df).orderBy("team"),
            "review": filtered_df.select(*REVIEW_COLUMNS).orderBy(
                F.desc("risk_score"), "agent_id"
            ),
        }

    def review_table(self, filters: Selection = NO_FILTER) -> DataFrame:
        """Return the filtered agents with their positions in the review table and agent picker."""
        return exploration.review_table(self.scores.select(*REVIEW_COLUMNS), filters)

    def agent_page(
        self, agent_id: int, filters: Selection = NO_FILTER
    ) -> dict[str, DataFrame]:
        """Return an agent's score, explanation, components, evidence and date-filtered ratios."""
        is_agent = F.col("agent_id") == agent_id
        history_df = self.features.filter(is_agent & filters.takes_day())
        return {
            "score": self.scores.filter(is_agent).select(*REVIEW_COLUMNS),
            "components": exploration.component_profile(self.scores.filter(is_agent)),
            "ratios": history_df.select("metric_date", *BASELINE_RATIOS).orderBy(
                "metric_date"
            ),
        }


@dataclass(frozen=True)
class ModelPages:
    """Dashboard pages for a run's training experiment. Create with ``open_model_pages``."""

    trained: Entry
    evaluation: dict[str, Any]
    manifest: dict[str, Any]

    def ranking(self) -> DataFrame:
        """Rank models by balanced accuracy, then name, with their metrics and confusion counts."""
        models = self.evaluation["models"]
        ranked_names = sorted(
            models, key=lambda name: (-models[name]["balanced_accuracy"], name)
        )
        rows = [
            (
                name,
                rank,
                *(models[name][metric] for metric in HEADLINE_METRICS),
                *(models[name]["confusion"][cell] for cell in CONFUSION_CELLS),
            )
            for rank, name in enumerate(ranked_names, start=1)
        ]
        columns = [f"{name} double" for name in HEADLINE_METRICS]
        columns += [f"{name} long" for name in CONFUSION_CELLS]
        return create_small_df(
            self.trained.spark, rows, f"model string, place int, {', '.join(columns)}"
        )

    def _figures(self) -> list:
        """Return literal columns for split sizes and the best model vs. review score comparison."""
        comparison = self.evaluation["score_comparison"]
        return [
            *(
                F.lit(self.manifest["split"][name]).cast("long").alias(name)
                for name in _SPLIT_METRICS
            ),
            F.lit(comparison["model"]).alias("compared_model"),
            F.lit(comparison["agent_count"]).cast("long").alias("compared_agents"),
            *(
                F.lit(comparison[name]).cast("double").alias(name)
                for name in _COMPARISON_METRICS
            ),
        ]

    def summary(self) -> DataFrame:
        """Return the ranking with calibration and team error row counts and experiment metrics."""
        summary_df = self.ranking()
        count_columns = {
            "calibration": "calibration_rows",
            "team_errors": "team_error_rows",
        }
        for table, name in count_columns.items():
            counts_df = aggregate(
                self.trained.table(table), ["model"], **{name: "sum(row_count)"}
            )
            summary_df = summary_df.join(counts_df, "model", "left").fillna({name: 0})
        return summary_df.select("*", *self._figures())

    def page(self, model: str | None = None) -> dict[str, DataFrame]:
        """Return the ranking and the calibration and team errors of ``model`` (default: best)."""
        model = self.evaluation["best_model"] if model is None else model
        if model not in self.evaluation["models"]:
            raise DataError(f"this run has no evaluated model named {model}")
        is_model = F.col("model") == model
        single_row_df = self.trained.spark.range(1)
        bins_df = self.trained.table("calibration").filter(is_model)
        if bins_df.isEmpty():
            raise DataError(f"calibration has no bins for {model}")
        return {
            "model_metrics": self.ranking().withColumn("is_best", F.col("place") == 1),
            "calibration": bins_df.orderBy("bin"),
            "team_errors": self.trained.table("team_errors")
            .filter(is_model)
            .orderBy("team"),
            "figures": single_row_df.select(*self._figures()),
            "notice": single_row_df.select(
                F.lit(self.evaluation["limitation"]).alias("notice")
            ),
        }


@dataclass(frozen=True)
class Dashboard(ReviewPages):
    """All dashboard pages for a run. Create with ``open_dashboard``."""

    processed: Entry
    models: ModelPages | None

    @property
    def quality_report(self) -> dict[str, Any]:
        """The JSON quality report."""
        return self.processed.document(QUALITY_REPORT)

    def quality_page(self) -> dict[str, DataFrame]:
        """Return the quality totals, each feed's corrections by type, and relationship checks."""
        evidence = {name: self.processed.table(name) for name in EVIDENCE_TABLES}
        return {
            "totals": self.processed.table(QUALITY_TOTALS),
            "feeds": summarize_feeds(evidence).orderBy("table_name"),
            "relationships": evidence["relationships"].orderBy("check_name"),
        }

    def model_page(self, model: str | None = None) -> dict[str, DataFrame]:
        """Return a model's page. The dashboard must have been opened with the training output."""
        if self.models is None:
            raise DataError("this run was opened without the output of training")
        return self.models.page(model)


def _load_validated_scores(journal: Journal) -> tuple[DataFrame, DataFrame]:
    features_df = journal.latest.table(FEATURE_TABLE)
    scores_df = journal.latest.table(SCORE_TABLE)
    validate_scored(features_df, scores_df)
    return features_df, scores_df


def _build_model_pages(journal: Journal) -> ModelPages:
    return ModelPages(
        journal.latest, *map(journal.latest.document, (EVALUATION, TRAINING_MANIFEST))
    )


def open_review_pages(spark: SparkSession, scored_dir: str) -> ReviewPages:
    """Load and validate the scoring output, regardless of the settings that produced it."""
    journal = Journal(spark, scored_dir)
    raise_if_any(_find_input_errors(journal, _REVIEW_INPUTS))
    return ReviewPages(*_load_validated_scores(journal))


def open_model_pages(spark: SparkSession, models_dir: str) -> ModelPages:
    """Load the training output, reporting all missing or unreadable parts in one error."""
    journal = Journal(spark, models_dir)
    raise_if_any(_find_input_errors(journal, _MODEL_INPUTS))
    return _build_model_pages(journal)


def open_dashboard(
    spark: SparkSession,
    processed_dir: str,
    scored_dir: str,
    models_dir: str | None = None,
) -> Dashboard:
    """Load a run's outputs, reporting all missing inputs, columns and sections in one error."""
    processed = Journal(spark, processed_dir)
    scored = Journal(spark, scored_dir)
    trained = None if models_dir is None else Journal(spark, models_dir)
    errors = _find_input_errors(processed, _QUALITY_INPUTS) + _find_input_errors(
        scored, _REVIEW_INPUTS
    )
    raise_if_any(
        errors + (_find_input_errors(trained, _MODEL_INPUTS) if trained else [])
    )
    return Dashboard(
        *_load_validated_scores(scored),
        processed.latest,
        trained and _build_model_pages(trained),
    )
