"""Data quality checks for failing a job on invalid data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import raise_if_any
from shiftgauge.functions.sql import constant


def check_missing_columns(
    df: DataFrame, required: Iterable[str], label: str
) -> list[str]:
    """Return an error message listing the missing required columns, if any."""
    missing = sorted(set(required) - set(df.columns))
    return [f"{label} lacks the columns {', '.join(missing)}"] if missing else []


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise an error if any required column is missing."""
    raise_if_any(check_missing_columns(df, required, label))


def check_row_violations(
    df: DataFrame, violations: Mapping[str, str], label: str
) -> list[str]:
    """Count violations in one pass and return error messages. Empty input is also an error."""
    counters = [f"count_if({condition})" for condition in violations.values()]
    total, *counts = df.selectExpr("count(*)", *counters).collect()[0]
    if not total:
        return [f"{label} has no rows"]
    return [
        f"{label} has {count} rows with {name}"
        for name, count in zip(violations, counts)
        if count
    ]


def repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)


def check_duplicate_keys(df: DataFrame, keys: Sequence[str], label: str) -> list[str]:
    """Return an error message if ``keys`` do not uniquely identify the rows."""
    count = repeated(df, keys).count()
    return [f"{label} repeats {count} values of {'+'.join(keys)}"] if count else []


def guard(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Return the rows unchanged, failing the job at the first one that violates the condition.

    This needs no extra pass. It uses a filter because Spark would prune an unused column and skip
    the assertion.
    """
    return df.filter(F.expr(f"assert_true({condition}, {constant(message)}) IS NULL"))
