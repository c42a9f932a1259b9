"""Streaming aggregations that upsert changed groups.

State has one row per hour, model-day or agent rather than per event, so these jobs run without a
watermark and never drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.evaluation.predictions import IS_VALID, SQUARED_ERROR
from shiftgauge.functions.dates import utc_date
from shiftgauge.functions.sql import all_of, call, sum_of
from shiftgauge.monitoring.score_files import LEVEL_RANK, filter_valid_scores
from shiftgauge.operators.frames import aggregate
from shiftgauge.quality.census import cell_class_conditions
from shiftgauge.quality.reading import parse_cells
from shiftgauge.schema import CALLS, RECEIVED_AT
from shiftgauge.streaming.job import StreamJob


class QualityCounters(StreamJob):
    """Counts data quality issues in the call feed per UTC hour of arrival."""

    table = "quality_counters"
    keys = ("hour_start",)
    output_mode = "update"

    def transform(self, calls: DataFrame) -> DataFrame:
        """Count total rows, rows missing a key, invalid cells by type, and rows over a day late."""
        conditions_by_column = {
            rule.name: cell_class_conditions(rule) for rule in CALLS.rules
        }
        has_keys = all_of(
            conditions_by_column[name]["valid_cells"] for name in CALLS.required
        )
        issue_counts = {
            issue: call(
                "sum",
                [
                    sum_of(
                        f"int({conditions[issue]})"
                        for conditions in conditions_by_column.values()
                    )
                ],
            )
            for issue in ("missing_cells", "unreadable_cells", "out_of_range_cells")
        }
        hour = f"timestamp_seconds(floor(unix_seconds({RECEIVED_AT}) / 3600) * 3600)"
        return aggregate(
            parse_cells(calls, CALLS),
            [f"{hour} AS hour_start"],
            row_count="count(*)",
            keyless_rows=f"count_if(NOT {has_keys})",
            **issue_counts,
            late_rows=f"count_if(datediff({utc_date(RECEIVED_AT)}, call_date) > 1)",
        )


class PredictionMonitor(StreamJob):
    """Tracks prediction, calibration and error drift per model and day."""

    table = "model_days"
    keys = ("model", "metric_date")
    output_mode = "update"

    def transform(self, predictions: DataFrame) -> DataFrame:
        """Count valid and invalid predictions, and average each metric over the valid ones."""
        metric_exprs = {
            "mean_probability": "probability",
            "positive_rate": "actual",
            "flagged_rate": "predicted",
            "error_rate": "int(predicted != actual)",
            "brier_score": SQUARED_ERROR,
        }
        return aggregate(
            predictions,
            self.keys,
            usable_rows=f"count_if({IS_VALID})",
            unusable_rows=f"count_if(NOT {IS_VALID})",
            **{
                name: f"avg(if({IS_VALID}, {expr}, NULL))"
                for name, expr in metric_exprs.items()
            },
        )


class LatestScores(StreamJob):
    """Maintains the latest score per agent regardless of arrival order, omitting name and team."""

    table = "latest_scores"
    keys = ("agent_id",)
    output_mode = "update"

    def transform(self, scores: DataFrame) -> DataFrame:
        """Aggregate each agent's latest score and last high-risk date.

        Both aggregates use ``max``, so stale or duplicate rows never overwrite newer values.
        """
        sort_key = f"metric_date, run_id, risk_score, {LEVEL_RANK} AS level_rank"
        latest_df = aggregate(
            filter_valid_scores(scores),
            self.keys,
            latest=f"max(struct({sort_key}, risk_level))",
            last_high_date="max(if(risk_level = 'High', metric_date, NULL))",
        )
        score_columns = ["run_id", "metric_date", "risk_score", "risk_level"]
        return latest_df.select(
            *self.keys, *(f"latest.{name}" for name in score_columns), "last_high_date"
        )
