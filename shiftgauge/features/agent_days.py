"""Build the agent-day feature table.

Window functions run over agent-days rather than calls, so each agent's partition has at most one
row per calendar day regardless of call volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, validate_integer
from shiftgauge.features.daily import DAILY_METRICS
from shiftgauge.features.roster import CONTEXT_COLUMNS, Roster
from shiftgauge.functions.numeric import snap_to_zero
from shiftgauge.functions.sql import day_literal
from shiftgauge.operators.frames import aggregate, with_columns

DEFAULT_WINDOW = 7

FEATURE_TABLE = "agent_day_features"

AGENT_DAY = ["agent_id", "metric_date"]
ROLLING_COLUMNS = tuple(f"rolling_{name}" for name in DAILY_METRICS)
BASELINE_RATIOS = {
    "calls_vs_baseline": "rolling_call_count / baseline_calls_per_day",
    "acw_vs_baseline": "rolling_avg_acw_seconds / baseline_avg_acw",
    "duration_vs_baseline": "rolling_avg_duration_seconds / baseline_avg_call_duration",
}
RECOVERY_COLUMNS = ("recovery_snapshot_date", "days_since_pto_at_snapshot")

# The training target and its source columns. Using any of them as a feature is target leakage.
TARGET = "synthetic_stress_label"
TARGET_COLUMNS = (
    "latent_pressure_score",
    "pressure_band",
    "simulated_pressure_event",
    TARGET,
)


def check_no_target_leakage(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``DataError`` if it contains a label or pressure column."""
    if leaked_columns := [name for name in TARGET_COLUMNS if name in df.columns]:
        raise DataError(
            f"label or pressure columns reached the features: {', '.join(leaked_columns)}"
        )
    return df


def agent_days(roster: Roster, daily_metrics: DataFrame) -> DataFrame:
    """Join context and metrics to each valid agent's labelled days; days without calls get 0s."""
    spine = roster.labels.selectExpr("agent_id", "label_date AS metric_date")
    filled = spine.join(daily_metrics, AGENT_DAY, "left").fillna(0, list(DAILY_METRICS))
    snapshot = day_literal(roster.snapshot_date)
    enriched = with_columns(
        filled.join(roster.usable, "agent_id"), recovery_snapshot_date=snapshot
    )
    days_since_pto = "greatest(datediff(recovery_snapshot_date, last_pto_date), 0)"
    return check_no_target_leakage(
        with_columns(enriched, days_since_pto_at_snapshot=days_since_pto)
    )


def _add_baseline_ratios(df: DataFrame) -> DataFrame:
    sentiment_column = "rolling_avg_sentiment_score"
    return with_columns(
        df, **BASELINE_RATIOS, **{sentiment_column: snap_to_zero(sentiment_column)}
    )


def rolling_features(daily_df: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Add rolling means over each agent's last ``window`` rows and their ratios to the baselines.

    The window counts rows, not calendar days, and is shorter at the start of an agent's history.
    """
    validate_integer("window", window, minimum=1)
    window_spec = (
        Window.partitionBy("agent_id").orderBy("metric_date").rowsBetween(1 - window, 0)
    )
    means = {f"rolling_{name}": F.avg(name).over(window_spec) for name in DAILY_METRICS}
    return _add_baseline_ratios(
        daily_df.withColumns({**means, "window_rows": F.lit(window)})
    )


def latest_features(
    daily_df: DataFrame, windows: Sequence[int] = (DEFAULT_WINDOW,)
) -> DataFrame:
    """Compute each agent's latest feature row per window size, aggregating only the recent rows."""
    for window in windows:
        validate_integer("window", window, minimum=1)
    recency = F.row_number().over(
        Window.partitionBy("agent_id").orderBy(F.desc("metric_date"))
    )
    recent_days = (
        daily_df.withColumn("recency", recency)
        .filter(f"recency <= {max(windows)}")
        .withColumn("window_rows", F.explode(F.lit(sorted(set(windows)))))
        .filter("recency <= window_rows")
    )
    rolling_means = aggregate(
        recent_days,
        ["agent_id", "window_rows", *CONTEXT_COLUMNS, *RECOVERY_COLUMNS],
        metric_date="max(metric_date)",
        **{f"rolling_{name}": f"avg({name})" for name in DAILY_METRICS},
    )
    return _add_baseline_ratios(rolling_means)
