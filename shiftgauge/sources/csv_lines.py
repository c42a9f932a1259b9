"""Detect record boundaries in CSV files that are read line by line across parallel tasks.

A task that starts mid-file cannot know whether it is inside a quoted field. Each line, and each
block of lines, is therefore treated as a state transition, with an ending quote state for both
possible starting states. Composing a file's block transitions resolves each block's starting state.
Lines without quotes leave the state unchanged, so only the flags of boundary lines and the lines
of multiline records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.errors import DataError
from shiftgauge.functions import csv_text
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.operators.lookup import Lookup
from shiftgauge.sources.scratch import TEXT_COMPRESSION, materialize

# Reject larger records so that two distant stray quotes cannot exhaust a task's memory.
MAX_RECORD_BYTES = 256 * 2**20

# Sort key for records within a file. ``tick`` is the line ID; a block has at most 65,536 lines.
POSITION_EXPR = "struct(block, tick, part)"


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS tick",
    )
    lines = with_columns(
        raw_df,
        block="struct(split, shiftright(tick, 16) AS run)",
        is_utf8="is_valid_utf8(value)",
        from_outside=csv_text.has_unclosed_quote("value"),
    )
    return materialize(lines.drop("split"), "csv-lines", TEXT_COMPRESSION)


def _chain(steps: DataFrame, window: str) -> DataFrame:
    """Compute the quote state before and after each step, for both possible initial states.

    ``from_outside`` and ``from_inside`` indicate whether a step ends inside quotes for each starting
    state. A step therefore preserves, toggles or sets the state, so the current state is the last
    value set, flipped once for each subsequent toggle.
    """
    steps = with_columns(
        steps, swapped=f"count_if(from_outside AND NOT from_inside) {window} % 2 = 1"
    )
    last_set_expr = f"last(if(from_outside = from_inside, from_outside != swapped, NULL), true) {window}"
    initial_states = {"outside": "false", "inside": "true"}
    after_exprs = {
        f"after_{name}": f"coalesce({last_set_expr}, {state}) != swapped"
        for name, state in initial_states.items()
    }
    before_exprs = {
        f"before_{name}": f"lag(after_{name}, 1, {state}) {window}"
        for name, state in initial_states.items()
    }
    return with_columns(with_columns(steps, **after_exprs), **before_exprs)


def _find_boundary_lines(lines: DataFrame) -> DataFrame:
    """Return quote flags and the block's ``last_tick`` for lines that have a quote or start a block."""
    lines = with_columns(lines, home="struct(file, block)")
    block_bounds_df = aggregate(
        lines, ["home"], first_tick="min(tick)", last_tick="max(tick)"
    )
    joined_df = Lookup(materialize(block_bounds_df, "csv-block-ends"), "home").attach(
        lines
    )
    boundary_df = with_columns(
        joined_df.filter("""tick = first_tick OR contains(value, '"')"""),
        from_inside=csv_text.has_unclosed_quote("""concat('"', value)"""),
    )
    flags_df = boundary_df.select(
        "file", "block", "tick", "last_tick", "from_outside", "from_inside"
    )
    return materialize(flags_df, "csv-landmarks")


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line ID (``tick``) in a multiline record to the record's first line ID (``first``).

    If a boundary line ends inside quotes, all lines up to the next one belong to the same record.
    """
    block_window = "OVER (PARTITION BY file, block ORDER BY tick)"
    line_states_df = with_columns(
        _chain(_find_boundary_lines(lines), block_window),
        reach=f"coalesce(lead(tick) {block_window} - 1, last_tick)",
        first_outside=f"max(if(before_outside, NULL, tick)) {block_window}",
        first_inside=f"max(if(before_inside, NULL, tick)) {block_window}",
    )
    blocks_df = aggregate(
        line_states_df,
        ["file", "block"],
        from_outside="max_by(after_outside, tick)",
        from_inside="max_by(after_inside, tick)",
        first_outside="max(first_outside)",
        first_inside="max(first_inside)",
    )
    file_window_spec = "PARTITION BY file ORDER BY block"
    preceding_window = (
        f"OVER ({file_window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    block_states_df = _chain(blocks_df, f"OVER ({file_window_spec})").selectExpr(
        "file",
        "block",
        "before_outside AS starts_inside",
        f"last(if(before_outside, first_inside, first_outside), true) {preceding_window} AS carried",
        f"after_outside AND lead(block) OVER ({file_window_spec}) IS NULL AS is_cut_off",
    )
    resolved_df = with_columns(
        line_states_df.join(block_states_df, ["file", "block"]),
        first="coalesce(if(starts_inside, first_inside, first_outside), carried)",
        goes_on="if(starts_inside, after_inside, after_outside)",
    )
    return resolved_df.filter("goes_on OR first != tick").selectExpr(
        "explode(sequence(tick, if(goes_on, reach, tick))) AS tick",
        "first",
        "is_cut_off",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record that contains quoted newlines into a single row."""
    multiline_df = materialize(_find_multiline_record_lines(lines), "csv-continuations")
    if not multiline_df.filter("is_cut_off").isEmpty():
        raise DataError("a quote is never closed")
    first_line_lookup = Lookup(multiline_df.select("tick", "first"), "tick")
    line_sizes_df = first_line_lookup.attach(
        lines.selectExpr("tick", "octet_length(value) + 1 AS bytes")
    )
    (largest_record_bytes,) = (
        aggregate(line_sizes_df, ["first"], bytes="sum(bytes)")
        .selectExpr("max(bytes)")
        .first()
    )
    if largest_record_bytes > MAX_RECORD_BYTES:
        raise DataError(f"a quoted record runs on for {largest_record_bytes} bytes")
    merged_df = aggregate(
        first_line_lookup.attach(lines),
        ["file", "first"],
        block="min(block)",
        value=r"array_join(sort_array(collect_list(struct(block, tick, value))).value, '\n')",
    ).withColumnRenamed("first", "tick")
    return (
        first_line_lookup.attach(lines, "left_anti")
        .select(merged_df.columns)
        .union(merged_df)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record``, including headers, with its ``file`` and ``POSITION_EXPR`` columns."""
    lines = _materialize_lines(spark, path)
    invalid_utf8_count, unclosed_quote_count = lines.selectExpr(
        "count_if(NOT is_utf8)", "count_if(from_outside)"
    ).first()
    if invalid_utf8_count:
        raise DataError(f"{invalid_utf8_count} lines are not UTF-8")
    records_expr = rf"if(contains(value, '\r') OR value = '', {csv_text.records('value')}, array(value))"
    merged_df = _merge_multiline_records(lines) if unclosed_quote_count else lines
    return merged_df.selectExpr(
        "file", "block", "tick", f"posexplode({records_expr}) AS (part, record)"
    )
