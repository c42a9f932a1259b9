"""An append-only, versioned history of scores without names, teams or text."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError
from shiftgauge.functions.hashing import table_digest
from shiftgauge.monitoring.drift import DEFAULT_THRESHOLDS, Thresholds
from shiftgauge.monitoring.health import STORED, evaluate_runs
from shiftgauge.operators.frames import aggregate, with_columns, create_small_df
from shiftgauge.operators.lookup import Lookup
from shiftgauge.scoring.outputs import REDUCED_COLUMNS
from shiftgauge.session import run_concurrently
from shiftgauge.sources import files
from shiftgauge.sources.journal import Journal, read_table_parts

_RUN_RECORD_COLUMNS = (
    "run_id",
    "run_version",
    "created_at",
    "quality_status",
    "feature_rows",
    "stored_rows",
    "dataset_fingerprint",
    "best_model",
    "health",
)
_SUBMISSION_COLUMNS = (
    *_RUN_RECORD_COLUMNS,
    "outcome",
    "baseline_status",
    "model_names",
    "model_metrics",
)

# Optional run columns and their SQL types.
_OPTIONAL_COLUMNS = {"feature_rows": "BIGINT", "model_metrics": "MAP<STRING, STRING>"}


class RunStore:
    """A store of runs under ``root``, which is created on first use.

    Each submission is one atomic commit, so readers never see a partial run and an interrupted
    submission can be retried. Stored runs are never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._journal = Journal(spark, root)

    def offer(
        self,
        runs: DataFrame,
        scores: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        baseline_path: str | None = None,
    ) -> DataFrame:
        """Validate the runs, store the accepted ones, and return every run's outcome.

        If no baseline exists at ``baseline_path``, the profile of the first stored run that
        requests baseline initialization is written there. This happens after the commit; if the
        job stops between the two steps, resubmitting the run writes the baseline.
        """
        missing_columns = {
            name: f"CAST(NULL AS {sql_type})"
            for name, sql_type in _OPTIONAL_COLUMNS.items()
            if name not in runs.columns
        }
        evaluated = evaluate_runs(
            runs, scores, self._journal.appended("runs"), thresholds
        )
        evaluated = with_columns(evaluated, **missing_columns)
        with self._journal.append() as entry:
            submissions = entry.write_table(
                "offers",
                evaluated.select(*_SUBMISSION_COLUMNS, "profile", "health_report"),
            )
            stored = submissions.filter(f"outcome = '{STORED}'")
            models = stored.selectExpr(
                "run_version",
                "model_metrics",
                "explode(array_distinct(model_names)) AS model",
            ).selectExpr("run_version", "model", "model_metrics[model] AS metrics_json")
            run_concurrently(
                self._journal.spark,
                lambda: entry.write_table("scores", self._reduced(scores, stored)),
                lambda: entry.write_table("runs", stored.select(*_RUN_RECORD_COLUMNS)),
                lambda: entry.write_table("models", models),
                lambda: stored.select("health_report").write.text(
                    entry.path("health_reports")
                ),
            )
        self._create_baseline(
            submissions, baseline_path or f"{self._journal.root}/baseline.json"
        )
        return submissions

    @staticmethod
    def _reduced(scores: DataFrame, stored_runs: DataFrame) -> DataFrame:
        versions = Lookup(stored_runs.select("run_id", "run_version"), "run_id")
        return versions.attach(scores).select("run_version", *REDUCED_COLUMNS)

    def _create_baseline(self, submissions: DataFrame, path: str) -> None:
        if files.exists(self._journal.spark, path):
            return
        creates_baseline = F.col("baseline_status") == "created"
        candidates = (
            self._stored_offers()
            .filter(creates_baseline)
            .join(submissions.filter(creates_baseline), "run_version", "left_semi")
        )
        sorted_candidates = candidates.orderBy("created_at", "run_id")
        if first_run := sorted_candidates.select("profile").first():
            files.write_document(
                self._journal.spark, path, json.loads(first_run.profile)
            )

    def _table(self, name: str) -> DataFrame:
        df = self._journal.appended(name)
        if df is None:
            raise DataError(f"no run has been offered to {self._journal.root}")
        return df

    def _stored_offers(self) -> DataFrame:
        return self._table("offers").filter(F.col("outcome") == STORED)

    def health_report(
        self, run_version: str, fingerprint: str, scores: DataFrame
    ) -> str | None:
        """Return a stored version's JSON report if its fingerprint and scores match, else None."""
        matches_version = F.col("run_version") == run_version
        submission = self._stored_offers().filter(matches_version).first()
        if submission is None or submission.dataset_fingerprint != fingerprint:
            return None
        score_dfs = self.scores().filter(matches_version), scores
        stored_digest, input_digest = (
            df.selectExpr(table_digest(REDUCED_COLUMNS)).first()[0] for df in score_dfs
        )
        return submission.health_report if stored_digest == input_digest else None

    def next_run_id(self) -> int:
        """Return a run ID greater than any submitted so far."""
        submissions = self._journal.appended("offers")
        return (
            1
            if submissions is None
            else submissions.selectExpr("nvl(max(run_id), 0) + 1").collect()[0][0]
        )

    def runs(self) -> DataFrame:
        """Return stored runs' version, time, quality status, sizes, fingerprint and best model."""
        return self._table("runs")

    def scores(self) -> DataFrame:
        """Return the reduced scores of all stored runs, with their ``run_version``."""
        return self._table("scores")

    def models(self) -> DataFrame:
        """Return each stored run's models, with any declared metrics as compact JSON."""
        return self._table("models")

    def _remains_of(self, name: str) -> DataFrame:
        """Read a table, skipping journal entries whose directory for it is missing."""
        spark = self._journal.spark
        latest = self._journal.latest
        available = [
            entry
            for entry in self._journal.entries
            if files.exists(spark, entry.path(name))
        ]
        return (
            read_table_parts(available, name)
            if available
            else create_small_df(spark, [], latest.schema(name))
        )

    def audit(self) -> DataFrame:
        """Return each run's metadata with score row and model counts from the files. Read-only.

        A run is recorded in both the ``runs`` and ``offers`` tables, so it is still listed if
        either is missing. A submission missing both produces one row with a null version.
        """
        spark = self._journal.spark
        journal = self._journal
        runs = with_columns(self._remains_of("runs"), is_listed="true")
        accepted = (
            self._remains_of("offers")
            .filter(F.col("outcome") == STORED)
            .select(*_RUN_RECORD_COLUMNS)
        )
        missing_entries = [
            (False,)
            for entry in journal.entries
            if not any(
                files.exists(spark, entry.path(name)) for name in ("runs", "offers")
            )
        ]
        unlisted_runs = accepted.join(runs, "run_version", "left_anti")
        for df in (
            unlisted_runs,
            create_small_df(spark, missing_entries, "is_listed boolean"),
        ):
            runs = runs.unionByName(df, allowMissingColumns=True)
        scores = aggregate(
            self._remains_of("scores"), ["run_version"], score_rows="count(*)"
        )
        models = aggregate(
            self._remains_of("models"), ["run_version"], model_count="count(*)"
        )
        run_counts = runs.join(scores, "run_version", "left").join(
            models, "run_version", "left"
        )
        is_complete = (
            "(is_listed AND score_rows = stored_rows AND model_count > 0) IS TRUE"
        )
        return with_columns(run_counts, is_whole=is_complete).drop(
            "feature_rows", "is_listed"
        )
