"""Weekly champion/challenger review: drift-triggered retraining, promotion and rollback."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_non_negative
from shiftgauge.evaluation.metrics import confusion
from shiftgauge.evaluation.predictions import SQUARED_ERROR, usable
from shiftgauge.functions.dates import week_start
from shiftgauge.functions.sql import day_literal
from shiftgauge.modelling.dataset import MODEL_FEATURES
from shiftgauge.modelling.models import LogisticModel, Model, SingleClassError
from shiftgauge.modelling.registry import Decision, ModelRegistry, ModelVersion
from shiftgauge.modelling.split import split_agents
from shiftgauge.monitoring.drift import compare_to_baselines, compute_weekly_drift
from shiftgauge.monitoring.score_files import compute_score_distribution
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.session import run_concurrently


@dataclass(frozen=True)
class ReviewPolicy:
    """Retraining thresholds and the balanced accuracy margins for promotion and rollback."""

    max_ks_distance: float = 0.15
    max_accuracy_drop: float = 0.05
    max_brier_rise: float = 0.02
    promotion_margin: float = 0.002
    rollback_margin: float = 0.02

    def __post_init__(self) -> None:
        for name, threshold in vars(self).items():
            validate_non_negative(name, threshold)


DEFAULT_POLICY = ReviewPolicy()

_WEEKS_AHEAD = 3


@dataclass(frozen=True)
class RunAlerts:
    """Monitoring alerts for the latest scoring run."""

    run_id: int | None = None
    alerts: tuple[str, ...] = ()


def get_latest_run_alerts(
    runs: DataFrame,
    scores: DataFrame,
    predictions: DataFrame,
    policy: ReviewPolicy = DEFAULT_POLICY,
) -> RunAlerts:
    """Return the latest run's alerts for drift and for a rise in its best model's Brier score."""
    latest_run = runs.orderBy(F.desc("created_at"), F.desc("run_id")).first()
    if latest_run is None:
        return RunAlerts()
    is_latest = F.col("run_id") == latest_run.run_id
    weekly_brier = aggregate(
        usable(predictions).filter(F.col("model") == F.lit(latest_run.best_model)),
        [f"{week_start('metric_date')} AS week"],
        brier=f"avg({SQUARED_ERROR})",
    )

    def collect_drift_alerts() -> list[str]:
        run_stats = runs.filter(is_latest).join(
            compute_score_distribution(scores.filter(is_latest)), "run_id"
        )
        alert_rows = (
            compare_to_baselines(run_stats).selectExpr("explode(alerts)").collect()
        )
        return [alert for (alert,) in alert_rows]

    drift_alerts, ((brier_increase,),) = run_concurrently(
        runs.sparkSession,
        collect_drift_alerts,
        weekly_brier.selectExpr(
            "nvl(max_by(brier, week) - min_by(brier, week), 0D)"
        ).collect,
    )
    decay_alerts = (
        ["prediction_decay"] if brier_increase > policy.max_brier_rise else []
    )
    return RunAlerts(latest_run.run_id, (*drift_alerts, *decay_alerts))


class WeeklyReview:
    """Reviews each week of a training set after the registry's last decision, oldest first.

    To prevent leakage, no model uses rows from after the week under review. Models are fitted on
    the training agents and always compared on the same test set: that week's held-out agent rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        registry: ModelRegistry,
        policy: ReviewPolicy = DEFAULT_POLICY,
    ) -> None:
        self._rows = split_agents(rows).label(
            with_columns(rows, week=week_start("metric_date"))
        )
        self._registry = registry
        self._policy = policy
        self._weeks = sorted(self._rows.agg(F.collect_set("week")).collect()[0][0])
        self._distances: dict[tuple[datetime.date, datetime.date], float] = {}

    def run(self, run_alerts: RunAlerts) -> DataFrame:
        """Review every pending week and return the full registry history."""
        reviewed_weeks = {decision.week_start for decision in self._registry.decisions}
        for week in self._weeks:
            if not reviewed_weeks or week > max(reviewed_weeks):
                self._review(week, run_alerts)
        return self._registry.history()

    def _review(self, week: datetime.date, run_alerts: RunAlerts) -> None:
        champion = self._registry.serving()
        if champion is None:
            self._challenge(Decision(week, "skipped"))
            return
        decision = self._assess(champion, week)
        if rollback := self._rollback(decision):
            self._registry.record(rollback)
            return
        if run_alerts.run_id != self._registry.handled_run:
            decision = replace(decision, alerts=(*run_alerts.alerts, *decision.alerts))
        if decision.alerts:
            self._challenge(decision, run_alerts.run_id)
        else:
            self._registry.record(decision)

    def _accuracy(self, model: Model, week: datetime.date) -> float | None:
        """Return balanced accuracy on the week's test rows, or ``None`` if a class is missing."""
        test_rows = self._rows.filter(f"side = 'test' AND week = {day_literal(week)}")
        metrics = confusion(
            with_columns(model.predict(test_rows), model="'candidate'")
        ).collect()
        return metrics[0].balanced_accuracy if metrics else None

    def _distance(self, baseline: datetime.date, week: datetime.date) -> float | None:
        """Return the maximum KS distance across features, or ``None`` if the baseline has no data.

        Distances are computed and cached a few weeks at a time to handle backlogs in batches.
        """
        if baseline not in self._weeks:
            return None
        if (baseline, week) not in self._distances:
            in_batch = (
                f"datediff(week, {day_literal(week)}) BETWEEN 0 AND {7 * _WEEKS_AHEAD}"
            )
            rows = self._rows.filter(f"week = {day_literal(baseline)} OR {in_batch}")
            drift = (
                compute_weekly_drift(rows, MODEL_FEATURES)
                .groupBy("week_start")
                .max("ks_distance")
            )
            self._distances |= {
                (baseline, batch_week): ks for batch_week, ks in drift.collect()
            }
        return self._distances[baseline, week]

    def _assess(self, champion: ModelVersion, week: datetime.date) -> Decision:
        """Check for feature drift or an accuracy drop since the champion's last training week."""
        distance, accuracy = run_concurrently(
            self._rows.sparkSession,
            lambda: self._distance(champion.week_start, week),
            lambda: self._accuracy(champion.model, week),
        )
        alerts = {
            "feature_drift": distance is not None
            and distance > self._policy.max_ks_distance,
            "accuracy_drop": _exceeds_by_margin(
                champion.accuracy, accuracy, self._policy.max_accuracy_drop
            ),
        }
        return Decision(
            week,
            "kept",
            alerts=tuple(alert for alert, triggered in alerts.items() if triggered),
            max_ks_distance=distance,
            champion_version=champion.number,
            champion_accuracy=accuracy,
            serving_version=champion.number,
        )

    def _rollback(self, decision: Decision) -> Decision | None:
        """Return a rollback decision if a model underperforms its predecessor in its first week."""
        last_decision = self._registry.decisions[-1]
        if last_decision.action != "promoted":
            return None
        predecessor = self._registry.version(last_decision.champion_version)
        accuracy = self._accuracy(predecessor.model, decision.week_start)
        if not _exceeds_by_margin(
            accuracy, decision.champion_accuracy, self._policy.rollback_margin
        ):
            return None
        return replace(
            decision,
            action="rolled_back",
            rival_version=predecessor.number,
            rival_accuracy=accuracy,
            serving_version=predecessor.number,
        )

    def _challenge(self, decision: Decision, handled_run_id: int | None = None) -> None:
        """Fit and register a challenger; serve it if it is the first or beats the champion."""
        rows_to_date = self._rows.filter(f"week <= {day_literal(decision.week_start)}")
        try:
            model = LogisticModel.fit(rows_to_date.filter("side = 'train'"))
        except SingleClassError:
            self._registry.record(decision)
            return
        version = self._registry.next_version
        accuracy = self._accuracy(model, decision.week_start)
        decision = replace(decision, rival_version=version, rival_accuracy=accuracy)
        if decision.champion_version is None:
            decision = replace(decision, action="initial", serving_version=version)
        elif _exceeds_by_margin(
            accuracy, decision.champion_accuracy, self._policy.promotion_margin
        ):
            decision = replace(decision, action="promoted", serving_version=version)
        else:
            decision = replace(decision, action="rejected")
        self._registry.record(decision, model, handled_run_id)


def _exceeds_by_margin(
    value: float | None, reference: float | None, margin: float
) -> bool:
    return value is not None and reference is not None and value - reference > margin
