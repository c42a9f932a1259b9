"""Validation and health checks for completed runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.hashing import hash_column_names
from shiftgauge.functions.sql import all_of, constant, double, struct_of, string_array
from shiftgauge.functions.text import matches, trim_whitespace
from shiftgauge.monitoring.drift import (
    DECLARED_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    compare_to_baselines,
    declared_columns_expr,
)
from shiftgauge.monitoring.score_files import (
    LEVEL_SHARES,
    compute_score_distribution,
    count_file_violations,
)
from shiftgauge.operators.checks import require_columns
from shiftgauge.operators.frames import with_columns, explode_variants
from shiftgauge.scoring.outputs import REQUIRED_COLUMNS
from shiftgauge.session import run_concurrently
from shiftgauge.sources.scratch import materialize

STORED = "stored"

RUN_COLUMNS = (
    "run_id",
    "run_version",
    "created_at",
    "quality_status",
    "dataset_fingerprint",
    "best_model",
    "model_names",
    "overlapping_agents",
    *DECLARED_COLUMNS.values(),
    "initialize_baseline",
    "baseline_json",
)

# 1 to 100 characters, excluding Unicode's Other and Separator categories but allowing spaces.
_VERSION_PATTERN = r"(?: |[^\p{C}\p{Z}]){1,100}"

# Maps the score distribution fields in reports and baselines to their source columns.
_DISTRIBUTION_FIELDS = {
    "rows": "scored_rows",
    "mean": "mean_score",
    "standard_deviation": "sd_score",
    "minimum": "min_score",
    "p25": "p25",
    "median": "median_score",
    "p75": "p75",
    "maximum": "max_score",
    "risk_level_shares": LEVEL_SHARES,
}


def _nested_struct_expr(value: str | Mapping) -> str:
    """Build nested SQL structs from a mapping of SQL expressions, with fields sorted by key."""
    if isinstance(value, str):
        return value
    return struct_of({name: _nested_struct_expr(value[name]) for name in sorted(value)})


def _schema_indicator_exprs(table: str) -> dict[str, str]:
    declared = declared_columns_expr(table)
    required = string_array(sorted(REQUIRED_COLUMNS[table]))
    return {
        "column_count": f"size({declared})",
        "columns_sha256": hash_column_names(declared),
        "missing_required": f"array_except({required}, {declared})",
        "extra_columns": f"sort_array(array_except({declared}, {required}))",
    }


def _health_check_conditions() -> dict[str, str]:
    """Return the five health check conditions for runs joined with ``count_file_violations``."""
    return {
        "quality_not_failed": "NOT quality_status <=> 'failed'",
        "one_row_per_agent": "row_count > 0 AND repeated_agents = 0",
        "scores_in_range": "not_finite_rows + out_of_range_rows = 0",
        "no_split_overlap": "overlapping_agents <=> 0",
        "required_columns_present": all_of(
            f"size({_schema_indicator_exprs(table)['missing_required']}) = 0"
            for table in DECLARED_COLUMNS
        ),
    }


def evaluate_health_checks(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per run and health check, including rejected runs."""
    runs_with_counts = runs.join(count_file_violations(runs, scores), "run_id")
    variants = [
        {"check_name": constant(name), "passed": condition}
        for name, condition in _health_check_conditions().items()
    ]
    return explode_variants(runs_with_counts, ["run_id"], variants)


def _add_json_reports(
    runs: DataFrame, checks: dict[str, str], thresholds: Thresholds
) -> DataFrame:
    profile = {
        "schema": {table: _schema_indicator_exprs(table) for table in DECLARED_COLUMNS},
        "score_distribution": _DISTRIBUTION_FIELDS,
    }
    report = profile | {
        "report_version": "1",
        "run_id": "run_id",
        "run_version": "run_version",
        "stored_rows": "stored_rows",
        "status": "health",
        "checks": checks,
        "baseline_status": "baseline_status",
        "comparison": {
            "schema_changes": "schema_changes",
            "mean_delta": "mean_delta",
            "max_share_delta": "max_share_delta",
            "share_deltas": {
                level: f"{share}_delta" for level, share in LEVEL_SHARES.items()
            },
            "alerts": "alerts",
            "thresholds": {
                name: double(limit) for name, limit in vars(thresholds).items()
            },
        },
    }
    return with_columns(
        runs,
        profile=f"to_json({_nested_struct_expr(profile)})",
        health_report=f"to_json({_nested_struct_expr(report)})",
    )


def evaluate_runs(
    runs: DataFrame,
    scores: DataFrame,
    existing_versions: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add each run's ``outcome`` and ``health``, its JSON ``health_report`` and its ``profile``.

    Runs are evaluated in creation order. A rejected run does not reserve its version, so the first
    valid run of each version is the one to store, and no loop over the runs is needed. The
    profile is the JSON that serves as a baseline for later runs.
    """
    require_columns(runs, RUN_COLUMNS, "the list of runs")
    violations, profiles = run_concurrently(
        runs.sparkSession,
        lambda: materialize(count_file_violations(runs, scores), "violations"),
        lambda: materialize(compute_score_distribution(scores), "profiles"),
    )
    evaluated = with_columns(runs, run_version=trim_whitespace("run_version")).join(
        violations, "run_id"
    )
    evaluated = evaluated.join(
        profiles.withColumnRenamed("row_count", "scored_rows"), "run_id", "left"
    )
    has_valid_manifest = (
        f"{matches('run_version', _VERSION_PATTERN)}"
        f" AND {matches('dataset_fingerprint', '[0-9a-f]{64}')}"
        " AND array_contains(model_names, best_model)"
    )
    evaluated = with_columns(
        compare_to_baselines(evaluated, thresholds),
        fault=f"""CASE
            WHEN NOT valid THEN 'bad_scores'
            WHEN baseline_status IN ('missing', 'unreadable') THEN 'bad_baseline'
            WHEN ({has_valid_manifest}) IS NOT TRUE THEN 'bad_manifest'
        END""",
    )
    version_window = Window.partitionBy("run_version", "fault").orderBy(
        "created_at", "run_id"
    )
    is_reused = F.row_number().over(version_window) > 1
    if existing_versions is not None:
        version_flags = existing_versions.selectExpr("run_version", "true AS is_taken")
        evaluated = evaluated.join(version_flags, "run_version", "left")
        is_reused |= F.col("is_taken").isNotNull()

    checks = _health_check_conditions()
    is_healthy = all_of([*checks.values(), "size(alerts) = 0"])
    evaluated = with_columns(
        evaluated.withColumn("is_reused", is_reused),
        outcome=f"coalesce(fault, if(is_reused, 'version_reused', '{STORED}'))",
        health=f"if(fault IS NULL AND NOT is_reused, if({is_healthy}, 'healthy', 'review'), NULL)",
    )
    evaluated = with_columns(
        evaluated, stored_rows=f"if(outcome = '{STORED}', row_count, 0)"
    )
    return _add_json_reports(evaluated, checks, thresholds)
