"""Compute component scores, risk scores and risk levels from features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.features.agent_days import check_no_target_leakage
from shiftgauge.functions.numeric import (
    TOLERANCE,
    all_finite,
    band,
    clip,
    round_half_even,
    snap_to_zero,
)
from shiftgauge.functions.sql import constant, sum_of
from shiftgauge.operators.checks import guard, require_columns
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import with_columns, named, explode_variants
from shiftgauge.scoring.explanations import explain_scores
from shiftgauge.scoring.rules import (
    COMPONENT_SCORES,
    COMPONENTS,
    CONTRIBUTIONS,
    DEFAULT_WEIGHTS,
    FACTORS,
    LEVEL_THRESHOLDS,
    RISK_LEVELS,
    Component,
    Weights,
)

SCORE_INPUTS = tuple(factor.column for factor in FACTORS)


def _round_points(expr: str) -> str:
    return round_half_even(expr, 2, TOLERANCE)


def get_latest_per_agent(df: DataFrame) -> DataFrame:
    """Return the latest row for each agent. The latest date may differ between agents."""
    return first_per_key(df, ["agent_id"], [F.desc("metric_date")])


def add_components(features_df: DataFrame) -> DataFrame:
    """Add the four component scores, rounded to two decimal places.

    A null or non-finite input fails the job. Spark orders NaN above every number, so clipping
    would otherwise silently turn it into the maximum score.
    """
    require_columns(
        check_no_target_leakage(features_df), SCORE_INPUTS, "the feature table"
    )
    validated_df = guard(
        features_df, all_finite(SCORE_INPUTS), "a scoring input is null or not finite"
    )

    def build_mean_expr(component: Component) -> str:
        total = sum_of(factor.scaled for factor in component.factors)
        return f"{total} / {len(component.factors)}"

    return with_columns(
        validated_df,
        **{
            component.score: _round_points(build_mean_expr(component))
            for component in COMPONENTS
        },
    )


def _apply_weights(
    components_df: DataFrame, weight_exprs: Mapping[Component, str]
) -> DataFrame:
    """Add contributions, score and level, rounding before summing so displayed values add up."""
    df = with_columns(
        components_df,
        **{
            component.contribution: _round_points(
                f"{component.score} * {weight_exprs[component]}"
            )
            for component in COMPONENTS
        },
    )
    df = with_columns(df, risk_score=_round_points(clip(sum_of(CONTRIBUTIONS), 0, 100)))
    return with_columns(
        df, risk_level=band("risk_score", RISK_LEVELS, LEVEL_THRESHOLDS)
    )


def add_risk_score(
    components_df: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the four weighted contributions, their sum ``risk_score`` and its ``risk_level``."""
    return _apply_weights(
        components_df, {component: weights.of(component) for component in COMPONENTS}
    )


def compute_current_scores(features_df: DataFrame) -> DataFrame:
    """Score each agent's latest row with the default weights, without explanations."""
    return add_risk_score(add_components(get_latest_per_agent(features_df)))


def score_agents(
    features_df: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    latest_only: bool = True,
) -> DataFrame:
    """Score and explain each agent's latest feature row, or all rows if ``latest_only`` is false.

    Time-off data is only available as of the snapshot date, so scores for earlier rows are
    hypothetical and not point-in-time correct.
    """
    df = get_latest_per_agent(features_df) if latest_only else features_df
    return explain_scores(add_risk_score(add_components(df), weights))


def compute_factor_points(
    components_df: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return one row per agent and factor with its input, scaled value and unrounded points."""
    factor_exprs = [
        {
            "factor": constant(factor.column),
            "component": constant(component.score),
            "input_value": f"double({factor.column})",
            "scaled_value": factor.scaled,
            "share": f"{weights.of(component)} / {len(component.factors)}",
        }
        for component in COMPONENTS
        for factor in component.factors
    ]
    return with_columns(
        explode_variants(components_df, ["agent_id"], factor_exprs),
        input_value=snap_to_zero("input_value"),
        scaled_value=snap_to_zero("scaled_value"),
        points=snap_to_zero("scaled_value * share"),
    ).drop("share")


def rescore(
    components_df: DataFrame,
    scenarios: Mapping[str, Weights],
    baseline_weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score every agent under each weight scenario and compare the risk level to the baseline."""
    baseline_df = add_risk_score(components_df, baseline_weights).selectExpr(
        "agent_id", *COMPONENT_SCORES, "risk_level AS default_level"
    )
    scenario_structs = [
        F.struct(
            F.lit(name).alias("scenario"),
            *named(
                {
                    f"{component.name}_weight": weights.of(component)
                    for component in COMPONENTS
                }
            ),
        )
        for name, weights in scenarios.items()
    ]
    scenarios_df = baseline_df.select("*", F.inline(F.array(*scenario_structs)))
    return _apply_weights(
        scenarios_df,
        {component: f"{component.name}_weight" for component in COMPONENTS},
    ).selectExpr(
        "scenario",
        "agent_id",
        "risk_score",
        "risk_level",
        "default_level",
        "risk_level != default_level AS level_changed",
    )
