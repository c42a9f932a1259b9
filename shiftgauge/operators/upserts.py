"""Compute the minimal set of upserts needed to update a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftgauge.functions.sql import call
from shiftgauge.operators.frames import sum_by_key
from shiftgauge.sources.incremental import DELETED


def differences(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that make ``target_df`` match ``source_df``."""
    if target_df is None:
        return source_df
    value_struct = call(
        "struct", (name for name in source_df.columns if name not in keys)
    )
    joined_df = source_df.selectExpr(*keys, f"{value_struct} AS _fresh").join(
        target_df.selectExpr(*keys, f"{value_struct} AS _stored"), list(keys), "full"
    )
    changed_df = joined_df.filter("NOT _fresh <=> _stored")
    return changed_df.selectExpr(*keys, "_fresh.*", f"_fresh IS NULL AS {DELETED}")


def apply_increments(
    target_df: DataFrame | None, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments_df``, which must have one row per key."""
    if target_df is None:
        return increments_df
    matched_df = target_df.join(increments_df, list(keys), "left_semi").select(
        *increments_df.columns
    )
    return sum_by_key(matched_df.unionByName(increments_df), keys)
