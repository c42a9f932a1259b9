"""Incremental risk scoring over streaming calls and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.errors import validate_integer
from shiftgauge.features.agent_days import AGENT_DAY, DEFAULT_WINDOW, latest_features
from shiftgauge.features.ledger import LEDGER_AGGREGATE_KEYS, CallLedger, ledger_columns
from shiftgauge.features.roster import Roster
from shiftgauge.operators.upserts import differences
from shiftgauge.schema import CALLS, TRANSCRIPTS
from shiftgauge.scoring.rules import COMPONENT_SCORES, DEFAULT_WEIGHTS, Weights
from shiftgauge.scoring.scores import add_components, add_risk_score
from shiftgauge.sources.journal import Entry
from shiftgauge.streaming.job import StreamJob


class LiveScores(StreamJob):
    """Maintains risk scores that match a full batch recomputation after every micro-batch."""

    table = "risk_scores"
    keys = ("agent_id",)
    sums = LEDGER_AGGREGATE_KEYS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster: Roster,
        window: int = DEFAULT_WINDOW,
        weights: Weights = DEFAULT_WEIGHTS,
    ) -> None:
        validate_integer("window", window, minimum=1)
        super().__init__(spark, root)
        self._ledger = CallLedger(
            self.journal, settings={"window": window, **vars(weights)}
        )
        self._roster = roster
        self._window = window
        self._weights = weights

    def transform(self, calls: DataFrame, transcripts: DataFrame) -> DataFrame:
        """Union both feeds into one stream so that they share a checkpoint and commit together."""
        return calls.selectExpr(*ledger_columns(CALLS), "true AS is_call").unionByName(
            transcripts.selectExpr(*ledger_columns(TRANSCRIPTS), "false AS is_call"),
            allowMissingColumns=True,
        )

    def write(self, batch_df: DataFrame, entry: Entry) -> None:
        """Apply the batch to the ledger, rescore affected agents and upsert changed scores."""
        calls = batch_df.filter("is_call")
        transcripts = batch_df.filter("NOT is_call")
        affected = self._ledger.absorb(entry, self._roster, calls, transcripts)
        components = add_components(latest_features(affected.days, [self._window]))
        scores = add_risk_score(components, self._weights).select(
            *AGENT_DAY, *COMPONENT_SCORES, "risk_score", "risk_level"
        )
        entry.write_table(
            self.table, differences(affected.among(self.stored()), scores, self.keys)
        )
