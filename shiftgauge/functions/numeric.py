"""Numeric expressions that are robust to floating-point error."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from shiftgauge.functions.sql import all_of, case_when, constant, double

# Absolute tolerance for comparing a value with a threshold, zero or a rounding tie.
TOLERANCE = 1e-9

_FIXED_POINT = 2.0**26


def round_half_even(value: str, places: int, tolerance: float = 1e-12) -> str:
    """Round half to even, treating values within ``tolerance`` of a tie as ties.

    The value is first quantized to a fine grid that contains every tie, so 2.675 counts as a tie
    despite its inexact binary representation. The result is never negative zero.
    """
    grid_scale = round(0.5 / tolerance)
    scale = 10**places
    rounded = (
        f"rint(rint(({value}) * {double(grid_scale)}) / {double(grid_scale / scale)})"
    )
    return f"({rounded} / {double(scale)} + 0D)"


def clip(value: str, low: float, high: float) -> str:
    """Clamp a finite value to ``low..high``."""
    return f"least(greatest({value}, {double(low)}), {double(high)})"


def snap_to_zero(value: str) -> str:
    """Replace values within ``TOLERANCE`` of zero with exact zero to remove cancellation error."""
    return f"if(abs({value}) <= {double(TOLERANCE)}, 0D, {value})"


def meets_threshold(value: str, threshold: float, tolerance: float = TOLERANCE) -> str:
    """Check whether a computed value is at least ``threshold``, within ``tolerance``."""
    return f"({value} >= {double(threshold - tolerance)})"


def band(
    value: str,
    labels: Sequence[str],
    thresholds: Sequence[float],
    tolerance: float = 0.0,
) -> str:
    """Bucket a value into a labelled band. Each ascending threshold starts the next band."""
    conditions = [
        f"{value} IS NOT NULL",
        *(meets_threshold(value, threshold, tolerance) for threshold in thresholds),
    ]
    bands = list(zip(conditions, map(constant, labels), strict=True))
    return case_when(dict(reversed(bands)))


def is_finite(value: str) -> str:
    """Check whether a value is a number other than NaN or infinity. Never null."""
    return f"((abs(try_cast({value} AS DOUBLE)) < double('inf')) IS TRUE)"


def all_finite(values: Iterable[str]) -> str:
    """Check whether all values are finite. Never null."""
    return all_of(map(is_finite, values))


def fixed_point_parts(value: str) -> tuple[str, str]:
    """Split a value within -1..1 into two integers that preserve 52 fractional bits.

    Integer addition is exact, so totals are independent of partitioning, and a term can be
    subtracted later without rounding error. Each sum can hold 2**37 terms before overflowing.
    """
    scaled = f"({value} * {double(_FIXED_POINT)})"
    return (
        f"floor({scaled})",
        f"bigint(({scaled} - floor({scaled})) * {double(_FIXED_POINT)})",
    )


def from_fixed_point(high: str, low: str) -> str:
    """Convert sums of the two ``fixed_point_parts`` back to a double."""
    return f"(({high} + ({low}) / {double(_FIXED_POINT)}) / {double(_FIXED_POINT)})"


def deterministic_sum(value: str) -> str:
    """Aggregate values within -1..1 into a sum that is bit-identical for any row order."""
    high, low = fixed_point_parts(value)
    return from_fixed_point(f"sum({high})", f"sum({low})")


def pearson(left: str, right: str) -> str:
    """Aggregate to a Pearson correlation, or null for a constant column, where ``corr`` fails."""
    stddev_product = f"stddev_pop({left}) * stddev_pop({right})"
    has_variance = f"min({left}) < max({left}) AND min({right}) < max({right})"
    return f"if({has_variance}, try_divide(covar_pop({left}, {right}), {stddev_product}), NULL)"
