"""Drift detection for runs against their baselines and for model features by week."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_non_negative
from shiftgauge.features.agent_days import FEATURE_TABLE
from shiftgauge.functions.dates import week_start
from shiftgauge.functions.hashing import hash_column_names
from shiftgauge.functions.numeric import round_half_even, snap_to_zero
from shiftgauge.functions.sql import (
    array_of,
    call,
    constant,
    day_literal,
    double,
    names_where,
    string_at,
)
from shiftgauge.monitoring.score_files import LEVEL_SHARES
from shiftgauge.operators.frames import aggregate, with_columns, explode_variants
from shiftgauge.operators.ordered import add_running_totals
from shiftgauge.scoring.outputs import SCORE_TABLE

# Maps each output table to the run column that lists its declared column names.
DECLARED_COLUMNS = {FEATURE_TABLE: "feature_columns", SCORE_TABLE: "score_columns"}

DRIFT_COLUMNS = (
    "baseline_status",
    "schema_changes",
    "mean_delta",
    "max_share_delta",
    "alerts",
)


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for absolute changes in the mean score and in any risk level's share."""

    mean_delta: float = 10.0
    share_delta: float = 0.20

    def __post_init__(self) -> None:
        validate_non_negative("mean_delta", self.mean_delta)
        validate_non_negative("share_delta", self.share_delta)


DEFAULT_THRESHOLDS = Thresholds()


def declared_columns_expr(table: str) -> str:
    """Return SQL for the non-null column names that a run declares for an output table."""
    return f"array_compact(coalesce({DECLARED_COLUMNS[table]}, array()))"


def _parse_baseline_path(path: str, sql_type: str) -> str:
    """Return SQL to extract a path from the baseline JSON. Duplicate keys use the last value."""
    for name in reversed(path.split(".")):
        sql_type = f"STRUCT<{name}: {sql_type}>"
    return f"from_json(baseline_json, '{sql_type}').{path}"


def _is_single_json_value(text: str) -> str:
    """Return SQL that checks whether the text is exactly one JSON value.

    The parser stops after the first value, so the text is wrapped in an array with a trailing
    sentinel. The sentinel is the text's own hash, which the text cannot contain.
    """
    sentinel = f"sha2({text}, 256)"
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed_array = f"""from_json('[' || {text} || ',"' || {sentinel} || '"]', 'ARRAY<STRING>', {options})"""
    return f"(get({parsed_array}, 1) <=> {sentinel})"


def _baseline_field(path: str, json_type: str, sql_type: str) -> str:
    """Return SQL for a baseline field, null on a JSON type mismatch ("12" is not a number)."""
    field = _parse_baseline_path(path, "VARIANT")
    has_type = f"schema_of_variant({field}) RLIKE '^({json_type})'"
    return f"if({has_type}, try_cast({field} AS {sql_type}), NULL)"


def _baseline_number(path: str) -> str:
    return _baseline_field(
        f"score_distribution.{path}", "BIGINT|DECIMAL|DOUBLE", "DOUBLE"
    )


def _distance(current: str, baseline: str) -> str:
    return round_half_even(f"abs({current} - {baseline})", 6)


def _baseline_status_case(value: str, if_created: str) -> str:
    return f"CASE baseline_status WHEN 'compared' THEN {value} WHEN 'created' THEN {if_created} END"


def compare_to_baselines(
    profiled_runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the ``DRIFT_COLUMNS`` to runs that have been joined with their score distribution.

    An alert means the pipeline or population needs review. It does not reflect anyone's health.
    """
    runs = with_columns(
        profiled_runs,
        baseline_status=f"""CASE
            WHEN baseline_json IS NULL THEN if(initialize_baseline, 'created', 'missing')
            WHEN NOT {_is_single_json_value("baseline_json")}
                OR {_parse_baseline_path("schema", "STRUCT<any_key: STRING>")} IS NULL
                OR {_baseline_number("mean")} IS NULL THEN 'unreadable'
            ELSE 'compared'
        END""",
    )
    schema_changed = {
        table: f"NOT {hash_column_names(declared_columns_expr(table))} <=> "
        + _baseline_field(f"schema.{table}.columns_sha256", "STRING", "STRING")
        for table in DECLARED_COLUMNS
    }
    baseline_shares = {
        f"baseline_{share}": call(
            "nvl", [_baseline_number(f"risk_level_shares.{level}"), "0D"]
        )
        for level, share in LEVEL_SHARES.items()
    }
    share_deltas = {
        f"{share}_delta": _baseline_status_case(
            _distance(share, f"baseline_{share}"), "0D"
        )
        for share in LEVEL_SHARES.values()
    }
    runs = with_columns(
        with_columns(runs, **baseline_shares),
        schema_changes=_baseline_status_case(names_where(schema_changed), "array()"),
        mean_delta=_baseline_status_case(
            _distance("mean_score", _baseline_number("mean")), "0D"
        ),
        **share_deltas,
    ).withColumn("max_share_delta", F.greatest(*share_deltas))
    alerts = {
        "schema_changed": "size(schema_changes) > 0",
        "mean_score_shift": f"mean_delta > {double(thresholds.mean_delta)}",
        "risk_level_share_shift": f"max_share_delta > {double(thresholds.share_delta)}",
    }
    return with_columns(
        runs, alerts=_baseline_status_case(names_where(alerts), "array()")
    )


def compute_share_drift(
    profiled_runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the current share, baseline share and alert flag per compared run and risk level."""
    levels = [
        {
            "risk_level": constant(level),
            "share": share,
            "baseline_share": f"baseline_{share}",
            "share_delta": f"{share}_delta",
            "shifted": f"{share}_delta > {double(thresholds.share_delta)}",
        }
        for level, share in LEVEL_SHARES.items()
    ]
    compared = compare_to_baselines(profiled_runs, thresholds).filter(
        "baseline_status = 'compared'"
    )
    return explode_variants(compared, ["run_id"], levels)


def compute_weekly_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance from the first week, per later week.

    The empirical CDFs are running totals over range partitions, so no task sorts all values of a
    feature. Only the list of weeks is collected to the driver.
    """
    df = with_columns(df, own_week=week_start("metric_date"))
    baseline_week, *later_weeks = sorted(
        df.agg(F.collect_set("own_week")).collect()[0][0]
    ) or [None]
    weeks_expr = (
        f"if(in_baseline, {array_of(map(day_literal, later_weeks))}, array(own_week))"
    )
    df = with_columns(df, in_baseline=f"own_week = {day_literal(baseline_week)}")
    samples = df.selectExpr(
        *features, "in_baseline", f"explode({weeks_expr}) AS week_start"
    )
    variants = [
        {"series": str(index), "value": name} for index, name in enumerate(features)
    ]
    group_keys = ["week_start", "series"]
    value_counts = aggregate(
        explode_variants(samples, ["week_start", "in_baseline"], variants),
        [*group_keys, f"{round_half_even('value', 9)} AS step"],
        later="count_if(NOT in_baseline)",
        before="count_if(in_baseline)",
        sum_later="sum(if(in_baseline, 0D, value))",
        sum_before="sum(if(in_baseline, value, 0D))",
    )
    ks_distance = (
        "max(abs(running_later / total_later - running_before / total_before))"
    )
    measures = {
        "row_count": "sum(later)",
        "mean_value": snap_to_zero("sum(sum_later) / sum(later)"),
        "baseline_mean": snap_to_zero("sum(sum_before) / sum(before)"),
        "ks_distance": snap_to_zero(ks_distance),
    }
    cumulative_counts = add_running_totals(
        value_counts, group_keys, ["step"], ["later", "before"]
    )
    return aggregate(cumulative_counts, group_keys, **measures).selectExpr(
        "week_start", f"{string_at(features, 'series')} AS feature", *measures
    )
