"""Analytics job: build de-identified aggregate tables from published features and scores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shiftgauge.analytics import summaries
from shiftgauge.errors import raise_if_any
from shiftgauge.features.agent_days import FEATURE_TABLE
from shiftgauge.scoring.outputs import SCORE_TABLE, validate_scored
from shiftgauge.scoring.rules import DISCLAIMER
from shiftgauge.session import run_concurrently, map_concurrently
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import releases_scratch

ANALYTICS_MANIFEST = "analytics_manifest.json"
ANALYTICS_TABLES = (
    "team_summary",
    "risk_distribution",
    "daily_trends",
    "feature_correlations",
)


@releases_scratch
def run_analytics(spark: SparkSession, input_dir: str, output_dir: str) -> Entry:
    """Validate the scoring output, then publish four summary tables and a manifest."""
    journal = Journal(spark, input_dir)
    raise_if_any(journal.absent(FEATURE_TABLE, SCORE_TABLE))
    features_df = journal.latest.table(FEATURE_TABLE)
    scores_df = journal.latest.table(SCORE_TABLE)
    _, feature_row_count, score_row_count = run_concurrently(
        spark,
        lambda: validate_scored(features_df, scores_df),
        features_df.count,
        scores_df.count,
    )
    builders = {
        "team_summary": lambda: summaries.team_summary(scores_df),
        "risk_distribution": lambda: summaries.level_distribution(scores_df),
        "daily_trends": lambda: summaries.trends_by_day(features_df),
        "feature_correlations": lambda: summaries.correlation_matrix(features_df),
    }
    with Journal(spark, output_dir).publish() as entry:
        written_tables = map_concurrently(
            spark,
            lambda name: entry.write_table(name, builders[name]()),
            ANALYTICS_TABLES,
        )
        diagonal = (
            written_tables["feature_correlations"]
            .filter("feature_a = feature_b")
            .collect()
        )
        manifest = {
            "manifest_version": 1,
            "input_rows": {
                FEATURE_TABLE: feature_row_count,
                SCORE_TABLE: score_row_count,
            },
            "outputs": list(written_tables),
            "correlation_columns": sorted(row.feature_a for row in diagonal),
            "notice": DISCLAIMER,
        }
        entry.write_document(ANALYTICS_MANIFEST, manifest)
    return entry
