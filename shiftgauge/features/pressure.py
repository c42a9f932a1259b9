"""Sustained workload features: exponentially smoothed pressure and consecutive overload days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.functions.numeric import (
    TOLERANCE,
    band,
    clip,
    meets_threshold,
    snap_to_zero,
)
from shiftgauge.functions.sql import double
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.schema import PRESSURE_BANDS, PRESSURE_THRESHOLDS

# Ratio of call volume to the agent's baseline at which the workload component reaches its maximum.
OVERLOAD_RATIO = 1.15

# Smoothing weights for the previous day's pressure and the current day's excess load.
CARRY_OVER_WEIGHT = 0.55
NEW_LOAD_WEIGHT = 0.45


def _smoothing_step(previous: str, day: str) -> str:
    return f"{double(CARRY_OVER_WEIGHT)} * {previous} + {double(NEW_LOAD_WEIGHT)} * {day}.excess_load"


def compute_smoothed_pressure(daily_df: DataFrame) -> DataFrame:
    """Exponentially smooth each agent's excess load, clipping to [0, 1] at every step.

    Clipping makes the recurrence sequential, but a composition of clipped linear functions is
    itself a clipped linear function. Each month is therefore reduced to four parameters, which
    are folded to get the initial pressure of later months. This covers the full history while
    limiting each daily array to 31 elements.
    """
    excess_load = "call_count / baseline_calls_per_day - 1 AS excess_load"
    monthly = aggregate(
        daily_df.select("agent_id", "metric_date", F.expr(excess_load)).repartition(
            "agent_id"
        ),
        ["agent_id", "trunc(metric_date, 'MONTH') AS month"],
        days="sort_array(collect_list(struct(metric_date, excess_load)))",
    )
    clipped_step = f"(level, day) -> {clip(_smoothing_step('level', 'day'), 0, 1)}"
    month_params = f"""struct(
        power({double(CARRY_OVER_WEIGHT)}, size(days)) AS slope,
        aggregate(days, 0D, (level, day) -> {_smoothing_step("level", "day")}) AS shift,
        aggregate(days, 0D, {clipped_step}) AS lowest,
        aggregate(days, 1D, {clipped_step}) AS highest
    )"""
    window_spec = Window.partitionBy("agent_id").orderBy("month")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.withColumn(
        "earlier", F.collect_list(F.expr(month_params)).over(window_spec)
    )
    initial_pressure = """aggregate(
        earlier, 0D, (level, m) -> least(greatest(m.slope * level + m.shift, m.lowest), m.highest)
    )"""
    levels = f"""aggregate(
        days,
        array({initial_pressure}),
        (so_far, day) -> so_far || array({clip(_smoothing_step("element_at(so_far, -1)", "day"), 0, 1)}),
        so_far -> slice(so_far, 2, size(days))
    )"""
    exploded = monthly.selectExpr(
        "agent_id", f"inline(arrays_zip(days, {levels})) AS (day, level)"
    )
    banded = exploded.selectExpr(
        "agent_id",
        "day.*",
        f"{snap_to_zero('level')} AS carried",
        f"{band('level', PRESSURE_BANDS, PRESSURE_THRESHOLDS, TOLERANCE)} AS band",
    )
    return with_columns(banded, flagged=f"band = '{PRESSURE_BANDS[-1]}'")


def find_overload_spells(features: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each agent's maximal overload streaks of ``min_days`` or more consecutive calendar days."""
    validate_integer("min_days", min_days, minimum=1)
    overloaded = features.filter(meets_threshold("calls_vs_baseline", OVERLOAD_RATIO))
    row_number = F.row_number().over(
        Window.partitionBy("agent_id").orderBy("metric_date")
    )
    spells = aggregate(
        overloaded.withColumn("spell", F.unix_date("metric_date") - row_number),
        ["agent_id", "spell"],
        start_date="min(metric_date)",
        end_date="max(metric_date)",
        day_count="int(count(*))",
        peak_ratio="max(calls_vs_baseline)",
        call_count="sum(call_count)",
        ongoing="max(metric_date) = max(recovery_snapshot_date)",
    )
    return spells.filter(f"day_count >= {min_days}").drop("spell")
