"""IQR-based outlier detection. Outliers are reported for review and never removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_non_negative
from shiftgauge.functions.numeric import TOLERANCE
from shiftgauge.functions.sql import any_of, double
from shiftgauge.operators.frames import (
    sum_by_key,
    aggregate,
    with_columns,
    create_small_df,
    round_doubles,
    explode_variants,
    union_all,
)
from shiftgauge.operators.quantiles import (
    compute_column_quantiles,
    compute_series_quantiles,
)
from shiftgauge.quality.reading import read_values
from shiftgauge.schema import CALLS, FEEDS
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds

IQR_MULTIPLIER = 1.5

# The (feed, column) pairs screened for outliers. A value's series is its column's index here.
_SERIES = [(feed.name, column) for feed in FEEDS.values() for column in feed.screened]


@dataclass(frozen=True)
class IqrBounds:
    """Outlier bounds set ``multiplier`` interquartile ranges below Q1 and above Q3."""

    q1: float
    q3: float
    multiplier: float

    @property
    def lower(self) -> float:
        """The smallest value that is not an outlier."""
        return self.q1 - self.multiplier * (self.q3 - self.q1)

    @property
    def upper(self) -> float:
        """The largest value that is not an outlier."""
        return self.q3 + self.multiplier * (self.q3 - self.q1)


def _is_outside(value: str, lower: str, upper: str) -> str:
    return f"({value} < {lower} - {double(TOLERANCE)} OR {value} > {upper} + {double(TOLERANCE)})"


def _unpivot_screened_columns(tables: Feeds) -> DataFrame:
    """Unpivot all screened columns into rows of ``series``, ``value`` and ``weight``."""

    def unpivot_table(name: str) -> DataFrame:
        variants = [
            {"series": str(_SERIES.index((name, column))), "value": f"double({column})"}
            for column in FEEDS[name].screened
        ]
        return explode_variants(tables[name], ["1L AS weight"], variants)

    return union_all(map(unpivot_table, tables)).filter("value IS NOT NULL")


def _count_outliers(
    values_df: DataFrame, quartiles: Mapping[int, Sequence[float]], multiplier: float
) -> DataFrame:
    bounds_by_series = {
        series: IqrBounds(*q1_q3, multiplier) for series, q1_q3 in quartiles.items()
    }
    bounds_df = create_small_df(
        values_df.sparkSession,
        [
            (series, *_SERIES[series], bounds.q1, bounds.q3, bounds.lower, bounds.upper)
            for series, bounds in bounds_by_series.items()
        ],
        "series int, table_name string, column_name string, "
        "q1 double, q3 double, lower_bound double, upper_bound double",
    )
    counts = aggregate(
        values_df.join(F.broadcast(bounds_df), "series"),
        ["series"],
        value_count="sum(weight)",
        outlier_count=f"sum(if({_is_outside('value', 'lower_bound', 'upper_bound')}, weight, 0))",
    )
    return counts.join(F.broadcast(bounds_df), "series").selectExpr(
        "table_name",
        "column_name",
        "value_count",
        "q1",
        "q3",
        "q3 - q1 AS iqr",
        "lower_bound",
        "upper_bound",
        "outlier_count",
    )


def build_outlier_report(
    cleaned: Feeds, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report exact quartiles, IQR bounds and outlier counts for the screened columns.

    The cleaned tables are scanned once to compute value counts, which all later steps use.
    """
    validate_non_negative("iqr_multiplier", multiplier, positive=True)
    value_counts = materialize(
        sum_by_key(_unpivot_screened_columns(cleaned), ["series", "value"]),
        "value-counts",
    )
    outlier_counts = _count_outliers(
        value_counts, compute_series_quantiles(value_counts, [0.25, 0.75]), multiplier
    )
    report_df = with_columns(
        outlier_counts, percentage="100 * outlier_count / value_count"
    ).drop("value_count")
    return round_doubles(report_df, 4, TOLERANCE)


def screen_raw_outliers(raw: Feeds, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Run a cheap initial outlier check on the raw feeds, using approximate quartiles.

    The quartiles come from mergeable sketches, with a rank error of at most 0.02% of the rows.
    Counts outside the resulting bounds are exact.
    """
    validate_non_negative("iqr_multiplier", multiplier, positive=True)
    values_df = _unpivot_screened_columns(
        {name: read_values(df, FEEDS[name]) for name, df in raw.items()}
    )
    quartiles_expr = "percentile_approx(value, array(0.25D, 0.75D), 5000)"
    quartiles = dict(
        aggregate(values_df, ["series"], quartiles=quartiles_expr).collect()
    )
    return _count_outliers(values_df, quartiles, multiplier).drop("iqr")


def count_outliers_per_agent(
    calls: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count each agent's outlier calls, using IQR bounds computed over all cleaned calls."""
    validate_non_negative("iqr_multiplier", multiplier, positive=True)
    quartiles = compute_column_quantiles(calls, CALLS.screened, [0.25, 0.75])
    outlier_conditions = {}
    for name in CALLS.screened:
        bounds = IqrBounds(*quartiles.get(name, (0.0, 0.0)), multiplier)
        alias = f"{name.removesuffix('_seconds')}_outliers"
        outlier_conditions[alias] = _is_outside(
            name, double(bounds.lower), double(bounds.upper)
        )
    counts = aggregate(
        calls,
        ["agent_id"],
        call_count="count(*)",
        **{
            name: f"count_if({condition})"
            for name, condition in outlier_conditions.items()
        },
        outlier_calls=f"count_if({any_of(outlier_conditions.values())})",
    )
    return with_columns(counts, outlier_share="outlier_calls / call_count")
