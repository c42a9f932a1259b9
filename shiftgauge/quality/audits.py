"""Consistency checks between a source's labels and its numeric scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.functions.numeric import TOLERANCE, band
from shiftgauge.functions.sql import constant
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    filter_without_pushdown,
    explode_variants,
)
from shiftgauge.quality.reading import read_values
from shiftgauge.schema import (
    DAILY_LABELS,
    PRESSURE_BANDS,
    PRESSURE_THRESHOLDS,
    ROW_NO,
    SENTIMENT_LABELS,
    TRANSCRIPTS,
)

# Call difficulty thresholds (0 to 1) at which the tone becomes Neutral and Negative, respectively.
TONE_THRESHOLDS = (0.45, 0.75)


def crosstab_tone_by_label(raw_transcripts: DataFrame) -> DataFrame:
    """Cross-tabulate the tone derived from the sentiment score against the source label."""
    parsed_df = read_values(raw_transcripts, TRANSCRIPTS)
    scored_df = with_columns(parsed_df, difficulty="(1 - sentiment_score) / 2")
    tone_expr = band("difficulty", SENTIMENT_LABELS, TONE_THRESHOLDS, TOLERANCE)
    counts = aggregate(
        scored_df,
        [f"{tone_expr} AS tone", "sentiment_label AS label"],
        labelled="count(sentiment_label)",
    )

    def build_cell_exprs(tone: str, label: str) -> dict[str, str]:
        in_band = f"tone = {constant(tone)}"
        count_expr = f"sum(if({in_band} AND label = {constant(label)}, labelled, 0))"
        return {
            "tone_band": constant(tone),
            "sentiment_label": constant(label),
            "row_count": f"coalesce({count_expr}, 0)",
            "band_share": f"try_divide({count_expr}, sum(if({in_band}, labelled, 0)))",
        }

    cells = [
        build_cell_exprs(tone, label)
        for tone in SENTIMENT_LABELS
        for label in SENTIMENT_LABELS
    ]
    return explode_variants(counts, [], cells)


def find_pressure_mismatches(raw_labels: DataFrame) -> DataFrame:
    """Return the rows whose stored band or target label does not match their pressure score."""
    labels = read_values(raw_labels, DAILY_LABELS)
    expected_df = with_columns(
        labels,
        expected_band=band(
            "latent_pressure_score", PRESSURE_BANDS, PRESSURE_THRESHOLDS
        ),
    )
    expected_df = with_columns(
        expected_df, expected_label=f"int(expected_band = '{PRESSURE_BANDS[-1]}')"
    )
    comparison_df = expected_df.selectExpr(
        ROW_NO,
        "agent_id",
        "label_date",
        "expected_band",
        "expected_label",
        "(pressure_band != expected_band) IS TRUE AS band_differs",
        "(synthetic_stress_label != expected_label) IS TRUE AS label_differs",
    )
    return filter_without_pushdown(comparison_df, "band_differs OR label_differs")
