"""Scoring stage: build agent-day features, one explainable score per agent and a manifest."""

from __future__ import annotations

from dataclasses import asdict
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, validate_integer
from shiftgauge.features.agent_days import (
    DEFAULT_WINDOW,
    FEATURE_TABLE,
    ROLLING_COLUMNS,
    rolling_features,
)
from shiftgauge.functions.numeric import all_finite
from shiftgauge.operators.frames import aggregate
from shiftgauge.plans.source import open_source
from shiftgauge.scoring.outputs import SCORE_TABLE, SCORING_MANIFEST
from shiftgauge.scoring.rules import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    LEVEL_THRESHOLDS,
    DISCLAIMER,
    RISK_LEVELS,
    Weights,
    level_count,
)
from shiftgauge.scoring.scores import SCORE_INPUTS, score_agents
from shiftgauge.session import run_concurrently
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import releases_scratch

EXCLUDED_AGENTS_TABLE = "set_aside_agents"


def _validate_and_summarize(features: DataFrame) -> dict[str, Any]:
    summary = aggregate(
        features,
        [],
        rows="count(*)",
        agents="count(DISTINCT agent_id)",
        start_date="min(metric_date)",
        end_date="max(metric_date)",
        not_finite=f"count_if(NOT {all_finite(dict.fromkeys([*ROLLING_COLUMNS, *SCORE_INPUTS]))})",
    )
    stats = summary.collect()[0].asDict()
    if not stats["rows"]:
        raise DataError("no agent has both a labelled day and usable context")
    if count := stats.pop("not_finite"):
        raise DataError(f"{count} feature rows hold a value that is not finite")
    return stats


def _count_risk_levels(scores: DataFrame) -> dict[str, int]:
    counts = scores.selectExpr(*map(level_count, RISK_LEVELS)).collect()[0]
    return dict(zip(RISK_LEVELS, counts))


@releases_scratch
def run_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    window: int = DEFAULT_WINDOW,
    weights: Weights = DEFAULT_WEIGHTS,
) -> Entry:
    """Publish features, scores (in descending order), excluded agents and the scoring manifest."""
    validate_integer("window", window, minimum=1)
    source = open_source(spark, input_dir)
    # Sort each file by date so the dashboard's date filter can skip data using Parquet statistics.
    features = rolling_features(source.days, window).sortWithinPartitions(
        "metric_date", "agent_id"
    )
    excluded = source.roster.set_aside()

    with Journal(spark, output_dir).publish() as entry:
        tables = entry.write_tables(
            {FEATURE_TABLE: features, EXCLUDED_AGENTS_TABLE: excluded}
        )
        scores = score_agents(tables[FEATURE_TABLE], weights)
        sorted_scores = scores.orderBy(F.desc("risk_score"), "agent_id")
        summary, level_counts, excluded_count = run_concurrently(
            spark,
            lambda: _validate_and_summarize(tables[FEATURE_TABLE]),
            lambda: _count_risk_levels(entry.write_table(SCORE_TABLE, sorted_scores)),
            tables[EXCLUDED_AGENTS_TABLE].count,
        )
        bounds = pairwise([0, *LEVEL_THRESHOLDS, 100])
        manifest = {
            "manifest_version": 1,
            "feature_summary": summary | {"window_rows": window},
            "score_rows": sum(level_counts.values()),
            "agents_set_aside": excluded_count,
            "weights": asdict(weights),
            "ranges": {
                component.name: list(map(asdict, component.factors))
                for component in COMPONENTS
            },
            "levels": {
                level: {"from": low, "to": high, "agents": level_counts[level]}
                for level, (low, high) in zip(RISK_LEVELS, bounds)
            },
            "source_quality_status": source.quality_status,
            "notice": DISCLAIMER,
        }
        entry.write_document(SCORING_MANIFEST, manifest)
    return entry
