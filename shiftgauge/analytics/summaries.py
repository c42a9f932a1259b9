"""Summaries by team, level and day. Outputs contain no agent names or ids."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import DataError
from shiftgauge.features.agent_days import BASELINE_RATIOS
from shiftgauge.functions.dates import is_weekend
from shiftgauge.functions.numeric import TOLERANCE, round_half_even
from shiftgauge.functions.sql import array_of, constant, double, string_at
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    create_small_df,
    named,
    round_doubles,
    explode_variants,
)
from shiftgauge.operators.quantiles import aggregate_with_quantiles
from shiftgauge.scoring.outputs import OBSERVED_FEATURES
from shiftgauge.scoring.rules import (
    COMPONENT_SCORES,
    RISK_LEVELS,
    UNDER_REVIEW,
    level_count,
)


def team_summary(scores: DataFrame) -> DataFrame:
    """Compute each team's size, score statistics, level counts, component means and review rate."""
    agg_exprs = {
        "max_risk_score": "max(risk_score)",
        **{f"{level.lower()}_count": level_count(level) for level in RISK_LEVELS},
        **{f"mean_{name}": f"avg({name})" for name in COMPONENT_SCORES},
        "review_count": f"count_if({UNDER_REVIEW})",
        "review_rate": f"count_if({UNDER_REVIEW}) / count(*)",
    }
    summary = aggregate_with_quantiles(
        scores,
        "team",
        "risk_score",
        {"median_risk_score": 0.5},
        agent_count="count(*)",
        mean_risk_score="avg(risk_score)",
        **agg_exprs,
    )
    leading_cols = ["team", "agent_count", "mean_risk_score", "median_risk_score"]
    return round_doubles(summary.select(*leading_cols, *agg_exprs), 4)


def summarize_team_scores(scores: DataFrame) -> DataFrame:
    """Compute the five-number summary of each team's scores."""
    quartiles = {"q1": 0.25, "median_score": 0.5, "q3": 0.75}
    return aggregate_with_quantiles(
        scores,
        "team",
        "risk_score",
        quartiles,
        agent_count="count(*)",
        min_score="min(risk_score)",
        max_score="max(risk_score)",
    ).select("team", "agent_count", "min_score", *quartiles, "max_score")


def level_distribution(scores: DataFrame) -> DataFrame:
    """Count agents per risk level, in ascending level order and including empty levels."""
    level_exprs = [
        {
            "risk_level": constant(level),
            "level_order": str(order),
            "agent_count": level_count(level),
            "percentage": f"try_divide(100 * {level_count(level)}, count(*))",
        }
        for order, level in enumerate(RISK_LEVELS, start=1)
    ]
    return round_doubles(explode_variants(scores, [], level_exprs), 2)


def trends_by_day(features: DataFrame) -> DataFrame:
    """Aggregate rolling workload, baseline ratios and tone by day, weighting agent-days equally."""
    trends = aggregate(
        features,
        ["metric_date"],
        agent_days="count(*)",
        total_rolling_calls="sum(rolling_call_count)",
        **{f"mean_{name}": f"avg({name})" for name in BASELINE_RATIOS},
        mean_negative_call_rate="avg(rolling_negative_call_rate)",
        mean_sentiment_score="avg(rolling_avg_sentiment_score)",
    )
    return round_doubles(trends, 4)


def ratio_trends(daily_trends: DataFrame) -> DataFrame:
    """Unpivot the mean baseline ratios from ``trends_by_day`` and add their deviation from 1."""
    means = daily_trends.selectExpr(
        "metric_date", *(f"mean_{r} AS {r}" for r in BASELINE_RATIOS)
    )
    long_df = means.unpivot(
        "metric_date", list(BASELINE_RATIOS), "series", "mean_ratio"
    )
    return with_columns(long_df, excess=round_half_even("mean_ratio - 1", 4))


def correlation_matrix(
    features: DataFrame, columns: Sequence[str] = OBSERVED_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of non-constant columns.

    The first pass collects column statistics and the second sums products of z-scores. This is
    several times faster than one ``corr`` per pair, which would also fail on a constant column.
    """
    column_stats = features.selectExpr(
        *(f"struct(max({c}) - min({c}), avg({c}), stddev_pop({c}))" for c in columns)
    ).collect()[0]
    zscore_exprs = {
        name: f"({name} - {double(mean)}) / {double(stddev)}"
        for name, (value_range, mean, stddev) in zip(columns, column_stats)
        if value_range is not None and value_range > TOLERANCE
    }
    if len(zscore_exprs) < 2:
        raise DataError("correlations need at least two features that vary")
    pairs = list(combinations(sorted(zscore_exprs), 2))
    corr_array = array_of(f"sum({a} * {b}) / count(*)" for a, b in pairs)
    upper_triangle = with_columns(features, **zscore_exprs).selectExpr(
        f"posexplode({corr_array}) AS (pair, r)"
    )
    a, b = (string_at(names, "pair") for names in zip(*pairs))
    symmetric_exprs = [
        {"feature_a": x, "feature_b": y, "pearson_r": "r"} for x, y in ((a, b), (b, a))
    ]
    corr_df = explode_variants(upper_triangle, [], symmetric_exprs)
    diagonal = [(name, name, 1.0) for name in zscore_exprs]
    return round_doubles(
        corr_df.union(create_small_df(corr_df.sparkSession, diagonal, corr_df.schema)),
        4,
    )


def coverage(agent_days: DataFrame) -> DataFrame:
    """Compute row and agent counts, date range and zero-call days, per team and overall."""
    agg_exprs = {
        "row_count": "count(*)",
        "agent_count": "count(DISTINCT agent_id)",
        "date_count": "count(DISTINCT metric_date)",
        "start_date": "min(metric_date)",
        "end_date": "max(metric_date)",
        "zero_call_days": "count_if(call_count = 0)",
    }
    totals = agent_days.rollup("team").agg(
        F.grouping("team").alias("overall"), *named(agg_exprs)
    )
    return totals.selectExpr(
        "if(overall = 1, 'all', 'team') AS scope",
        "if(overall = 1, '', team) AS team",
        *agg_exprs,
    )


def weekend_comparison(agent_days: DataFrame) -> DataFrame:
    """Compare each team's load-to-baseline ratio and tone between weekends and weekdays."""
    negative_calls = "sum(rint(negative_call_rate * call_count))"
    return aggregate(
        agent_days,
        ["team", f"{is_weekend('metric_date')} AS is_weekend"],
        agent_days="count(*)",
        call_count="sum(call_count)",
        load_vs_baseline="sum(call_count) / sum(baseline_calls_per_day)",
        negative_call_rate=f"try_divide({negative_calls}, sum(call_count))",
    )
