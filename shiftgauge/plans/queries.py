"""Job entry points that run on a data directory with default settings and return the main result.

Each job runs the upstream stages it depends on. Unless ``output_dir`` is given, outputs are
written to the shared scratch directory and last for the lifetime of the Spark application.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.analytics.exploration import DEFAULT_PRESETS, Selection
from shiftgauge.features.agent_days import AGENT_DAY, DEFAULT_WINDOW
from shiftgauge.features.roster import IDENTITY_COLUMNS
from shiftgauge.modelling.queries import training_set
from shiftgauge.modelling.registry import ModelRegistry
from shiftgauge.plans.analytics import run_analytics
from shiftgauge.plans.dashboard import (
    open_dashboard,
    open_model_pages,
    open_review_pages,
)
from shiftgauge.plans.ingest import RECORD_TABLE, run_ingest
from shiftgauge.plans.lineage import LINEAGE_TABLE, run_lineage
from shiftgauge.plans.preprocess import QUALITY_TOTALS, run_preprocess
from shiftgauge.plans.release import RECEIPT, release_documents, run_release
from shiftgauge.plans.retraining import (
    DEFAULT_POLICY,
    ReviewPolicy,
    WeeklyReview,
    get_latest_run_alerts,
)
from shiftgauge.plans.scoring import run_scoring
from shiftgauge.plans.training import EVALUATION, TRAINING_MANIFEST, run_training
from shiftgauge.scoring.outputs import SCORE_TABLE, SCORING_MANIFEST
from shiftgauge.scoring.rules import CONTRIBUTIONS, DEFAULT_WEIGHTS, Weights
from shiftgauge.session import run_concurrently
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_tables
from shiftgauge.uploads.loading import read_uploads

FIRST_RELEASE = "release-1"


def preprocess_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the five feeds; return the data quality totals per feed and overall.

    Run this once per delivery so that downstream jobs read typed, deduplicated rows with matching
    keys. Corrections count dropped rows, invalid values and imputed values. Any correction, outlier
    or relationship warning changes the status from ``passed`` to ``passed_with_warnings``.
    """
    entry = run_preprocess(
        spark, data_dir, output_dir or scratch_path(spark, "processed")
    )
    return entry.table(QUALITY_TOTALS)


def scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish features and scores; return each agent's contributions, risk score and risk level.

    The score is the pipeline's main output. It ranges from 0 to 100, uses each agent's latest
    labelled day, and indicates where working conditions need review. The four contributions sum to
    it exactly, which keeps it explainable. Agents without usable context are listed but not scored.
    """
    entry = run_scoring(spark, data_dir, output_dir or scratch_path(spark, "scored"))
    return entry.table(SCORE_TABLE).select(
        *AGENT_DAY, *IDENTITY_COLUMNS, *CONTRIBUTIONS, "risk_score", "risk_level"
    )


def analytics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run scoring, publish the aggregate tables and return the team summary.

    The summary lets managers compare teams without seeing individual records. It reports team size,
    typical and maximum score, agents per risk level, component means and review rate. Risk level
    counts, daily trends and correlations are also written.
    """
    root = output_dir or scratch_path(spark, "analytics")
    run_scoring(spark, data_dir, f"{root}/scored")
    return run_analytics(spark, f"{root}/scored", f"{root}/analytics").table(
        "team_summary"
    )


def training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and publish the experiment; return the split sizes and each model's main metrics.

    Measures how well the observable features predict the research label. A class-prior baseline, a
    logistic regression and a random forest are trained on 75% of the agents and evaluated on the
    rest. The best model is selected by balanced accuracy because positive days are rare.
    """
    entry = run_training(spark, data_dir, output_dir or scratch_path(spark, "models"))
    manifest = entry.document(TRAINING_MANIFEST)
    split_keys = ("train_agents", "test_agents", "overlapping_agents")
    return entry.table("model_metrics").selectExpr(
        "model",
        f"{manifest['dataset']['row_count']}L AS total_rows",
        *(f"{manifest['split'][name]}L AS {name}" for name in split_keys),
        "row_count AS test_rows",
        "balanced_accuracy",
        "f1",
        "roc_auc",
        "brier_score",
        "expected_calibration_error",
        "is_best",
    )


def dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    presets: Mapping[str, Selection] = DEFAULT_PRESETS,
) -> DataFrame:
    """Run preprocessing and scoring, then return the dashboard overview metrics for each preset.

    A preset is a named set of filters. Each gets one row, even if no agents match, with its agent,
    team and under-review counts, mean score, and days of history within its date range.
    """
    root = output_dir or scratch_path(spark, "dashboard")
    processed_dir = f"{root}/processed"
    scored_dir = f"{root}/scored"
    run_preprocess(spark, data_dir, processed_dir)
    run_scoring(spark, processed_dir, scored_dir)
    return open_dashboard(spark, processed_dir, scored_dir).overview(presets)


def review_pages_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    presets: Mapping[str, Selection] = DEFAULT_PRESETS,
    window: int = DEFAULT_WINDOW,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return each preset's review table: rank, score, level, explanation and days of history.

    If ``data_dir`` contains scoring output, it is used as is. Otherwise, the feeds are first scored
    with ``window`` and ``weights``. The pages read only published output, so a filter can never
    change a score or its explanation.
    """
    scored_dir = data_dir
    if not Journal(spark, data_dir).holds(SCORING_MANIFEST):
        scored_dir = output_dir or scratch_path(spark, "scored")
        run_scoring(spark, data_dir, scored_dir, window, weights)
    return open_review_pages(spark, scored_dir).review_lists(presets)


def model_page_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Validate an experiment and return its summary: ranked metrics, split and score comparison.

    If ``data_dir`` contains training output, it is used as is. Otherwise, training runs first.
    Fails if the page for ``model`` (default: the best model) is incomplete. Row counts are included
    so readers can check that each model's calibration and team errors cover its predictions.
    """
    models_dir = data_dir
    if not Journal(spark, data_dir).holds(EVALUATION):
        models_dir = output_dir or scratch_path(spark, "models")
        run_training(spark, data_dir, models_dir)
    pages = open_model_pages(spark, models_dir)
    pages.page(model)
    return pages.summary()


def score_lineage_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw source rows for each score; return per-score data quality indicators.

    A score is less reliable if its latest day is stale relative to other agents, if calls in its
    window had imputed values or were dropped, or if a baseline or time-off value was imputed.
    """
    entry = run_lineage(spark, data_dir, output_dir or scratch_path(spark, "lineage"))
    return entry.table(LINEAGE_TABLE)


def upload_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_dir: str | None = (None),
) -> DataFrame:
    """Ingest accepted uploads exactly once into copies of the feeds; return each record's outcome.

    The outcome is ``kept`` or the reason the record was dropped when cleaning the merged feeds.
    Existing rows take precedence over uploaded ones, and a call may match a transcript from any
    file. Uploads are read from ``uploads_dir``, which defaults to ``data_dir``.
    """
    uploads = read_uploads(spark, uploads_dir or data_dir)
    entry = run_ingest(
        spark, data_dir, uploads, output_dir or scratch_path(spark, "ingested")
    )
    return entry.table(RECORD_TABLE)


def release_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage and return the counts from the release receipt, one row per item.

    This is an end-to-end check of the pipeline on this data: each stage reads the upstream output,
    the scores are stored as the first version, and every output is read back before the receipt is
    written. ``output_dir`` must be empty.
    """
    root = output_dir or scratch_path(spark, "release")
    run_release(spark, data_dir, root, FIRST_RELEASE)
    receipt = spark.read.json(
        f"{root}/{RECEIPT}", "amounts map<string, long>", multiLine=True
    )
    return receipt.selectExpr("explode(amounts) AS (item, amount)")


def evidence_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage and return the published JSON reports and manifests.

    Returns one row each for the quality report, scoring manifest, evaluation, training manifest and
    health report, with its stage, top-level keys and content. These documents let auditors and
    external tools inspect a run without Spark.
    """
    root = output_dir or scratch_path(spark, "release")
    run_release(spark, data_dir, root, FIRST_RELEASE)
    return release_documents(spark, root)


def drift_triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    policy: ReviewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Review the model for every week not yet in the registry; return one decision per week.

    Feature drift, an accuracy drop or an alert on the latest scoring run triggers retraining. The
    challenger is registered as a new version, promoted only if it beats the champion on held-out
    agents, and rolled back if it underperforms the previous champion in its first week.
    """
    registry = ModelRegistry(spark, registry_dir or scratch_path(spark, "registry"))
    logs = read_tables(
        spark, data_dir, ["score_runs", "past_scores", "past_predictions"]
    )
    review, run_alerts = run_concurrently(
        spark,
        lambda: WeeklyReview(training_set(spark, data_dir), registry, policy),
        lambda: get_latest_run_alerts(*logs.values(), policy),
    )
    return review.run(run_alerts)
