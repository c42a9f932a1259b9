"""Distributed computation of exact quantiles.

Spark's ``percentile`` merges every distinct value of a group into one task's memory. Both
algorithms here avoid that. They interpolate linearly at position p(n-1) of the sorted values.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from shiftgauge.functions.sql import case_when, double
from shiftgauge.operators.frames import aggregate, explode_variants
from shiftgauge.operators.ordered import add_running_totals

_RESOLUTION = 2048


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


def _count_buckets(df: DataFrame, bucket_expr: str) -> dict[int, list[_Bucket]]:
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS bucket")
    counts_df = aggregate(
        bucketed_df,
        ["series", "bucket"],
        low="min(value)",
        high="max(value)",
        size="sum(weight)",
    )
    histograms = defaultdict(list)
    for series, bucket_id, low, high, size in counts_df.collect():
        if bucket_id is not None:
            histograms[series].append(_Bucket(low, high, size))
    return histograms


def _find_bounding_buckets(
    buckets: list[_Bucket], probability: float
) -> tuple[_Bucket, _Bucket, float]:
    """Return the buckets of the two values bounding a quantile, and the interpolation fraction."""
    buckets = sorted(buckets)
    cum_counts = list(accumulate(bucket.size for bucket in buckets))
    position = probability * (cum_counts[-1] - 1)
    lower = math.floor(position)
    upper = math.ceil(position)
    return (
        buckets[bisect_right(cum_counts, lower)],
        buckets[bisect_right(cum_counts, upper)],
        position - lower,
    )


def compute_series_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Compute quantiles for a few series from rows of ``series``, finite ``value`` and ``weight``.

    Uses histogram-based selection. Values are counted in logarithmic buckets: at most about
    113,000 per series for magnitudes below 1e12, regardless of row count. A bucket that contains
    a target rank and more than one distinct value is subdivided in another pass. Seconds, counts
    and low-precision decimals need only one pass. Series with no values are omitted.
    """
    histograms = _count_buckets(
        df, f"floor(signum(value) * log1p(abs(value)) * {_RESOLUTION})"
    )
    while buckets_to_split := {
        (series, bucket)
        for series, buckets in histograms.items()
        for probability in probabilities
        for bucket in _find_bounding_buckets(buckets, probability)[:2]
        if bucket.low < bucket.high
    }:
        branches = {}
        for index, (series, bucket) in enumerate(sorted(buckets_to_split)):
            histograms[series].remove(bucket)
            low = double(bucket.low)
            high = double(bucket.high)
            sub_bucket_expr = (
                f"floor((value - {low}) / ({high} - {low}) * {_RESOLUTION - 1})"
            )
            in_bucket = f"series = {series} AND value BETWEEN {low} AND {high}"
            branches[in_bucket] = f"{index * _RESOLUTION} + {sub_bucket_expr}"
        for series, sub_buckets in _count_buckets(df, case_when(branches)).items():
            histograms[series] += sub_buckets

    def interpolate_quantile(buckets: list[_Bucket], probability: float) -> float:
        lower, upper, fraction = _find_bounding_buckets(buckets, probability)
        return (
            lower.low
            if lower == upper
            else lower.low * (1 - fraction) + upper.low * fraction
        )

    return {
        series: [
            interpolate_quantile(buckets, probability) for probability in probabilities
        ]
        for series, buckets in histograms.items()
    }


def compute_column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles of numeric columns or expressions over a whole table, ignoring nulls."""
    if not columns:
        return {}
    variants = [
        {"series": str(index), "value": f"double({column})"}
        for index, column in enumerate(columns)
    ]
    quantiles = compute_series_quantiles(
        explode_variants(rows, ["1L AS weight"], variants), probabilities
    )
    return {columns[series]: quantiles[series] for series in sorted(quantiles)}


def aggregate_with_quantiles(
    rows: DataFrame,
    key: str,
    value: str,
    probabilities: Mapping[str, float],
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute the SQL aggregates ``agg_exprs`` and the quantiles in ``probabilities`` per group.

    Scales to any number of groups of any size: rows are first counted per distinct value, and the
    counts are then accumulated across range partitions.
    """
    keyed_df = rows.selectExpr("*", f"struct({key}) AS _group")
    counts_df = aggregate(
        keyed_df.filter(f"{value} IS NOT NULL"), ["_group", value], copies="count(*)"
    )
    cumulative_df = add_running_totals(counts_df, ["_group"], [value], ["copies"])

    def build_quantile_expr(probability: float) -> str:
        position = f"({double(probability)} * (total_copies - 1))"
        lower = f"min(if(running_copies > floor({position}), {value}, NULL))"
        upper = f"min(if(running_copies > ceil({position}), {value}, NULL))"
        return f"{lower} + ({upper} - {lower}) * min({position} - floor({position}))"

    quantiles_df = aggregate(
        cumulative_df,
        ["_group"],
        **{name: build_quantile_expr(p) for name, p in probabilities.items()},
    )
    summary_df = aggregate(keyed_df, ["_group"], **agg_exprs).join(
        quantiles_df, "_group", "left"
    )
    return summary_df.select("_group.*", *agg_exprs, *probabilities)
