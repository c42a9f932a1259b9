"""Skew-resistant window operations for groups too large for a single task.

A standard window sends each group to one task. These operators range-partition the rows into
partitions of similar size, compute within each partition, and carry one summary row across
partition boundaries. ``order`` must define a total ordering within each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"


def _slice(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition ``df`` and tag each row with its partition ID.

    Range boundaries are resampled in every job, so callers must materialize the result.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )


def _attach_carry(
    partitioned_df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``_carry`` to the rows of groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the broadcast holds at most
    two rows per partition.
    """
    join_key = F.struct(*keys, _SLICE).alias("_place")
    spanning_df = carry_df.filter("_carry IS NOT NULL").select(join_key, "_carry")
    joined_df = partitioned_df.select("*", join_key).join(
        F.broadcast(spanning_df), "_place", "left"
    )
    return joined_df.drop("_place", _SLICE)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum ``running_<column>`` and group total ``total_<column>`` per column."""
    partitioned_df = materialize(_slice(df, keys, order), "slices")

    def build_window_sums(window: WindowSpec, running_end: int) -> dict[str, Column]:
        frame_ends = {"running": running_end, "total": Window.unboundedFollowing}
        return {
            f"{prefix}_{name}": F.sum(name).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name in columns
            for prefix, end in frame_ends.items()
        }

    cross_partition_sums = build_window_sums(
        Window.partitionBy(*keys).orderBy(_SLICE), -1
    )
    carry = F.struct(
        *(value.alias(name) for name, value in cross_partition_sums.items())
    )
    carry_df = (
        partitioned_df.groupBy(*keys, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumn(
            "_carry", F.when(F.count("*").over(Window.partitionBy(*keys)) > 1, carry)
        )
    )
    local_sums = build_window_sums(
        Window.partitionBy(*keys, _SLICE).orderBy(*order), Window.currentRow
    )
    return with_columns(
        _attach_carry(partitioned_df.withColumns(local_sums), carry_df, keys),
        **{
            f"running_{c}": f"running_{c} + coalesce(_carry.running_{c}, 0)"
            for c in columns
        },
        **{f"total_{c}": f"coalesce(_carry.total_{c}, total_{c})" for c in columns},
    ).drop("_carry")


def add_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, if any."""
    partitioned_df = materialize(_slice(df, keys, order), "slices")
    values = F.struct(*columns)
    carry_df = (
        partitioned_df.groupBy(*keys, _SLICE)
        .agg(F.max_by(values, F.struct(*order)).alias("_last"))
        .withColumn(
            "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
    )
    local_lag = F.lag(values).over(Window.partitionBy(*keys, _SLICE).orderBy(*order))
    joined_df = _attach_carry(
        partitioned_df.withColumn("previous", local_lag), carry_df, keys
    )
    return joined_df.withColumn("previous", F.coalesce("previous", "_carry")).drop(
        "_carry"
    )


def add_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global, 1-based row number according to ``order``.

    Only three numbers per shuffle partition are collected to compute the broadcast offsets.
    """
    sorted_df = _slice(df, [], order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_tick", F.monotonically_increasing_id()), "slices"
    )
    stats = sorted(
        indexed_df.groupBy(_SLICE).agg(F.min("_tick"), F.count("*")).collect()
    )
    starts = accumulate((count for _, _, count in stats), initial=1)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(stats, starts)
    ]
    schema = indexed_df.selectExpr(_SLICE, "_tick AS _shift").schema
    joined_df = indexed_df.join(
        F.broadcast(create_small_df(df.sparkSession, offsets, schema)), _SLICE
    )
    return joined_df.withColumn(output_col, F.expr("_tick + _shift")).drop(
        _SLICE, "_tick", "_shift"
    )
