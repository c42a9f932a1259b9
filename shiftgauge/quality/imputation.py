"""Median and mode imputation of missing values."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.sql import day_literal
from shiftgauge.operators.modes import compute_column_modes
from shiftgauge.operators.quantiles import compute_column_quantiles
from shiftgauge.schema import ColumnRule, ColumnType
from shiftgauge.session import run_concurrently

UNKNOWN_TEXT = "Unknown"

_EPOCH = datetime.date(1970, 1, 1)


@dataclass(frozen=True)
class FillValue:
    """The value used to impute a column's nulls.

    ``value`` is ``None`` if the column has no nulls, or is a date column with only nulls.
    """

    rule: ColumnRule
    strategy: str | None = None
    value: float | str | bool | datetime.date | None = None

    @classmethod
    def from_statistic(
        cls, rule: ColumnRule, statistic: float | str | None
    ) -> FillValue:
        """Build a fill from a median or mode. ``statistic`` is ``None`` for an empty column."""
        if rule.kind is ColumnType.DATE:
            median_date = (
                None
                if statistic is None
                else _EPOCH + datetime.timedelta(math.floor(statistic))
            )
            return cls(rule, "median_date", median_date)
        if _uses_median(rule):
            return cls(rule, "median", statistic or 0.0)
        strategy = "fallback" if statistic is None else "mode"
        if rule.kind is ColumnType.FLAG:
            return cls(rule, strategy, statistic == "true")
        return cls(rule, strategy, statistic or UNKNOWN_TEXT)

    @property
    def number(self) -> float | None:
        """The fill value of a numeric column, before any rounding."""
        return self.value if self.strategy == "median" else None

    @property
    def text(self) -> str | None:
        """The fill value of a non-numeric column, formatted as in an export."""
        if self.value is None or self.number is not None:
            return None
        return (
            str(self.value).lower()
            if self.rule.kind is ColumnType.FLAG
            else str(self.value)
        )


def _uses_median(rule: ColumnRule) -> bool:
    return rule.kind not in (ColumnType.TEXT, ColumnType.FLAG)


def _compute_medians(df: DataFrame, rules: Sequence[ColumnRule]) -> dict[str, float]:
    names_by_expr = {
        (
            f"unix_date({rule.name})" if rule.kind is ColumnType.DATE else rule.name
        ): rule.name
        for rule in rules
    }
    quantiles = compute_column_quantiles(df, list(names_by_expr), [0.5])
    return {names_by_expr[expr]: median for expr, (median,) in quantiles.items()}


def compute_fill_values(df: DataFrame, rules: Sequence[ColumnRule]) -> list[FillValue]:
    """Compute the fill value for each rule's column. Long text columns are not supported."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: _compute_medians(df, list(filter(_uses_median, rules))),
        lambda: compute_column_modes(
            df, [rule.name for rule in rules if not _uses_median(rule)]
        ),
    )
    statistics = medians | modes
    return [FillValue.from_statistic(rule, statistics.get(rule.name)) for rule in rules]


def impute_missing_values(df: DataFrame, fills: Iterable[FillValue]) -> DataFrame:
    """Replace nulls with their fill values, then round integer columns half to even."""
    imputed_columns = {}
    for fill in fills:
        is_date = fill.rule.kind is ColumnType.DATE
        fill_literal = F.expr(day_literal(fill.value)) if is_date else F.lit(fill.value)
        value = F.coalesce(fill.rule.name, fill_literal)
        is_integer = fill.rule.kind is ColumnType.WHOLE
        imputed_columns[fill.rule.name] = (
            F.rint(value).cast("long") if is_integer else value
        )
    return df.withColumns(imputed_columns)
