"""Plain-language explanations for risk scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.numeric import TOLERANCE, round_half_even
from shiftgauge.functions.sql import case_when, constant
from shiftgauge.operators.frames import with_columns
from shiftgauge.scoring.rules import COMPONENT_SCORES, COMPONENTS, DISCLAIMER


def _round_for_display(expr: str, decimals: int) -> str:
    """Round half to even before formatting, because ``format_string`` rounds half up."""
    return round_half_even(expr, decimals, TOLERANCE)


# Maps each explanation column to its user-facing template and SQL argument expressions.
_EXPLANATION_TEMPLATES = {
    "workload_explanation": (
        "Rolling calls are %.2f× the agent's personal baseline.",
        _round_for_display("calls_vs_baseline", 2),
    ),
    "efficiency_explanation": (
        "Rolling ACW is %.2f× baseline, duration is %.2f× baseline, hold time is %.0fs, "
        "and transfers average %.2f per call.",
        _round_for_display("acw_vs_baseline", 2),
        _round_for_display("duration_vs_baseline", 2),
        _round_for_display("rolling_avg_hold_seconds", 0),
        _round_for_display("rolling_avg_transfer_count", 2),
    ),
    "tone_explanation": (
        "Negative calls are %.0f%%, average sentiment is %.2f, "
        "and negative keywords average %.2f per call.",
        _round_for_display("100 * rolling_negative_call_rate", 0),
        _round_for_display("rolling_avg_sentiment_score", 2),
        _round_for_display("rolling_avg_negative_keyword_count", 2),
    ),
    "recovery_explanation": (
        "The snapshot shows %.0f PTO hours, %.0f vacation days, %.0f PTO hours used in 30 days, "
        "and %.0f days since PTO.",
        _round_for_display("pto_balance_hours", 0),
        _round_for_display("vacation_days_available", 0),
        _round_for_display("pto_used_hours_30d", 0),
        _round_for_display("days_since_pto_at_snapshot", 0),
    ),
    "explanation": (
        "%s review level (%.1f/100). The largest component is %s at %.1f/100.",
        "risk_level",
        _round_for_display("risk_score", 1),
        "top_component",
        _round_for_display("_top_score", 1),
    ),
}

EXPLANATION_COLUMNS = (
    "workload_explanation",
    "efficiency_explanation",
    "tone_explanation",
    "recovery_explanation",
    "top_component",
    "explanation",
    "notice",
)


def _format_explanation(template: str, *exprs: str) -> Column:
    return F.format_string(template, *map(F.expr, exprs))


def explain_scores(scores_df: DataFrame) -> DataFrame:
    """Add the explanations, the top component (the first on ties) and the disclaimer."""
    top_component_cases = {
        f"{component.score} = _top_score": constant(component.label)
        for component in COMPONENTS
    }
    df = scores_df.withColumn("_top_score", F.greatest(*COMPONENT_SCORES))
    df = with_columns(df, top_component=case_when(top_component_cases))
    explanations = {
        name: _format_explanation(*args)
        for name, args in _EXPLANATION_TEMPLATES.items()
    }
    return df.withColumns({**explanations, "notice": F.lit(DISCLAIMER)}).drop(
        "_top_score"
    )
