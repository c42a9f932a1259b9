"""A versioned model registry with an audit log of serving decisions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.modelling.models import Model, load_model
from shiftgauge.operators.frames import create_small_df
from shiftgauge.sources.journal import Journal

_DECISION_SCHEMA = (
    "week_start date, action string, alerts array<string>, max_ks_distance double, "
    "champion_version int, champion_accuracy double, rival_version int, rival_accuracy double, "
    "serving_version int"
)


@dataclass(frozen=True)
class Decision:
    """The outcome of a weekly review, with balanced accuracies on that week's holdout agent rows.

    The ``rival_*`` fields describe the newly trained challenger or, in a rollback, the previous
    champion.
    """

    week_start: datetime.date
    action: str
    alerts: Sequence[str] = ()
    max_ks_distance: float | None = None
    champion_version: int | None = None
    champion_accuracy: float | None = None
    rival_version: int | None = None
    rival_accuracy: float | None = None
    serving_version: int | None = None


@dataclass(frozen=True)
class ModelVersion:
    """A registered model with its last training week and its accuracy for that week."""

    number: int
    model: Model
    week_start: datetime.date
    accuracy: float | None


class ModelRegistry:
    """An append-only log of decisions under ``root``. A model is committed with its decision."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._journal = Journal(spark, root)

    @property
    def decisions(self) -> list[Decision]:
        """All recorded decisions, oldest first."""
        records = [entry.notes["decision"] for entry in self._journal.entries]
        return [
            Decision(
                **fields
                | {"week_start": datetime.date.fromisoformat(fields["week_start"])}
            )
            for fields in records
        ]

    @property
    def next_version(self) -> int:
        """The version number to assign to the next registered model."""
        return len(self._journal.notes.get("versions", [])) + 1

    @property
    def handled_run(self) -> int | None:
        """The latest scoring run whose monitoring alerts were handled by a review."""
        return self._journal.notes.get("handled_run")

    def version(self, version_number: int) -> ModelVersion:
        """Load a registered model by version number."""
        entry_index = self._journal.notes["versions"][version_number - 1]
        model = load_model(
            self._journal.spark, self._journal.entries[entry_index].path("model")
        )
        decision = self.decisions[entry_index]
        return ModelVersion(
            version_number, model, decision.week_start, decision.rival_accuracy
        )

    def serving(self) -> ModelVersion | None:
        """Return the model version currently being served, if any."""
        version_number = (
            self.decisions[-1].serving_version if self._journal.entries else None
        )
        return self.version(version_number) if version_number else None

    def record(
        self,
        decision: Decision,
        model: Model | None = None,
        handled_run: int | None = None,
    ) -> None:
        """Commit a decision together with the model trained for it, if any."""
        with self._journal.append() as entry:
            entry.notes["decision"] = asdict(decision) | {
                "week_start": str(decision.week_start)
            }
            if handled_run is not None:
                entry.notes["handled_run"] = handled_run
            if model is not None:
                model.save(self._journal.spark, entry.path("model"))
                entry_indices = entry.notes.get("versions", [])
                entry.notes["versions"] = [*entry_indices, len(self._journal.entries)]

    def history(self) -> DataFrame:
        """Return the decision history as a DataFrame."""
        return create_small_df(
            self._journal.spark, map(astuple, self.decisions), _DECISION_SCHEMA
        )
