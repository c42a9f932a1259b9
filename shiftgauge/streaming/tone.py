"""Enrich streaming calls with sentiment from streaming transcripts.

A call and a transcript match if both IDs are equal and they arrive within ``wait_hours`` of each
other. Each match is appended exactly once, and no transcript text is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.functions.sql import all_of
from shiftgauge.operators.frames import with_columns, union_all
from shiftgauge.quality.reading import filter_complete_rows
from shiftgauge.schema import CALL_PAIR, CALLS, RECEIVED_AT, ROW_NO, TRANSCRIPTS, Feed
from shiftgauge.sources.journal import Entry
from shiftgauge.streaming.job import StreamJob

WAIT_HOURS = 48

_PAYLOAD_COLUMNS = {
    CALLS: ("agent_id", "call_date"),
    TRANSCRIPTS: ("sentiment_label", "sentiment_score"),
}
_MICROSECONDS_PER_HOUR = 3_600_000_000


def _prepare_join_input(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the row number, join keys, payload and arrival time of each complete row.

    Arrival time is stored as epoch microseconds so that Parquet keeps min/max statistics for it.
    """
    return filter_complete_rows(raw_df, feed).selectExpr(
        ROW_NO,
        *CALL_PAIR,
        *_PAYLOAD_COLUMNS[feed],
        f"unix_micros({RECEIVED_AT}) AS arrival",
    )


def _join_within_interval(
    calls: DataFrame, transcripts: DataFrame, wait_micros: int
) -> DataFrame:
    """Join calls to transcripts that arrived within ``wait_micros`` of them.

    The join key includes an arrival time bucket, so duplicates that arrived far apart are never
    compared. A bucket is as wide as the full two-sided interval, so each transcript maps to at most
    two buckets.
    """

    def time_bucket(offset: int) -> str:
        return f"(arrival + ({offset})) div {2 * wait_micros + 1}"

    calls = with_columns(calls, period=time_bucket(0))
    transcripts = with_columns(
        transcripts,
        period=f"explode(sequence({time_bucket(-wait_micros)}, {time_bucket(wait_micros)}))",
    )
    key_conditions = [f"c.{name} = t.{name}" for name in (*CALL_PAIR, "period")]
    join_condition = all_of(
        [*key_conditions, f"abs(c.arrival - t.arrival) <= {wait_micros}"]
    )
    joined_df = calls.alias("c").join(transcripts.alias("t"), F.expr(join_condition))
    return joined_df.selectExpr(
        f"c.{ROW_NO} AS call_row_no",
        f"t.{ROW_NO} AS transcript_row_no",
        *(f"c.{name}" for name in ("call_id", *_PAYLOAD_COLUMNS[CALLS])),
        *(f"t.{name}" for name in _PAYLOAD_COLUMNS[TRANSCRIPTS]),
    )


class CallToneJoin(StreamJob):
    """Joins calls to transcripts, finding every match regardless of file arrival order.

    Rows are buffered in a Parquet table, and each batch reads only the arrival time range that can
    contain matches. The joins run as batch joins, so Spark can split skewed keys across tasks.
    """

    table = "calls_with_tone"

    def __init__(
        self, spark: SparkSession, root: str, wait_hours: int = WAIT_HOURS
    ) -> None:
        validate_integer("wait_hours", wait_hours, minimum=0)
        super().__init__(spark, root)
        self._wait = wait_hours * _MICROSECONDS_PER_HOUR

    def transform(self, calls: DataFrame, transcripts: DataFrame) -> DataFrame:
        """Union both feeds into one stream so that they share a checkpoint and commit together."""
        return with_columns(
            _prepare_join_input(calls, CALLS), is_call="true"
        ).unionByName(
            with_columns(
                _prepare_join_input(transcripts, TRANSCRIPTS), is_call="false"
            ),
            allowMissingColumns=True,
        )

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Buffer the batch and append all matches that involve at least one of its rows."""
        new_df = entry.write_table("arrivals", batch_df)
        join_inputs = [(new_df, new_df)]
        if (buffered_df := self.journal.appended("arrivals")) is not None:
            min_arrival, max_arrival = (
                new_df.selectExpr("min(arrival)", "max(arrival)").fillna(0).collect()[0]
            )
            candidates_df = buffered_df.filter(
                F.col("arrival").between(
                    min_arrival - self._wait, max_arrival + self._wait
                )
            )
            join_inputs = [
                (new_df, new_df.union(candidates_df)),
                (candidates_df, new_df),
            ]
        matches = (
            _join_within_interval(
                calls.filter("is_call"), transcripts.filter("NOT is_call"), self._wait
            )
            for calls, transcripts in join_inputs
        )
        entry.write_table(self.table, union_all(matches))
