"""Scoring rules: factor ranges, components, weights and risk levels."""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

from shiftgauge.errors import validate_non_negative
from shiftgauge.features.pressure import OVERLOAD_RATIO
from shiftgauge.functions.numeric import TOLERANCE, clip
from shiftgauge.functions.sql import constant, double

# Risk levels in ascending order, and the lower score bounds for Moderate and High.
RISK_LEVELS = ("Low", "Moderate", "High")
LEVEL_THRESHOLDS = (35, 65)
UNDER_REVIEW = "risk_level IN ('Moderate', 'High')"

DISCLAIMER = (
    "This score helps to review working conditions. "
    "It is not a diagnosis and not a performance rating."
)


@dataclass(frozen=True)
class Factor:
    """An input that scales linearly from 0 points at ``calm`` to 100 points at ``strained``."""

    column: str
    calm: float
    strained: float

    @property
    def scaled(self) -> str:
        """SQL expression for the scaled factor value, clipped to 0..100."""
        span = double(self.strained - self.calm)
        return f"({clip(f'100 * ({self.column} - {double(self.calm)}) / {span}', 0, 100)} + 0D)"


@dataclass(frozen=True)
class Component:
    """A score component that averages its factors. ``label`` is its name in explanations."""

    name: str
    label: str
    factors: tuple[Factor, ...]

    @property
    def score(self) -> str:
        """Column name for the unweighted component score."""
        return f"{self.name}_score"

    @property
    def contribution(self) -> str:
        """Column name for the weighted contribution to the risk score."""
        return f"{self.name}_contribution"


COMPONENTS = (
    Component(
        "workload", "workload", (Factor("calls_vs_baseline", 0.75, OVERLOAD_RATIO),)
    ),
    Component(
        "efficiency_friction",
        "efficiency friction",
        (
            Factor("acw_vs_baseline", 1, 1.35),
            Factor("duration_vs_baseline", 1, 1.35),
            Factor("rolling_avg_hold_seconds", 40, 120),
            Factor("rolling_avg_transfer_count", 0.15, 0.8),
        ),
    ),
    Component(
        "tone",
        "customer tone",
        (
            Factor("rolling_negative_call_rate", 0, 0.15),
            Factor("rolling_avg_sentiment_score", 0, -0.6),
            Factor("rolling_avg_negative_keyword_count", 0, 0.5),
        ),
    ),
    Component(
        "recovery_context",
        "recovery context",
        (
            Factor("pto_balance_hours", 80, 0),
            Factor("vacation_days_available", 10, 0),
            Factor("pto_used_hours_30d", 16, 0),
            Factor("days_since_pto_at_snapshot", 14, 120),
        ),
    ),
)

FACTORS = tuple(factor for component in COMPONENTS for factor in component.factors)
COMPONENT_SCORES = tuple(component.score for component in COMPONENTS)
CONTRIBUTIONS = tuple(component.contribution for component in COMPONENTS)
SCORE_COLUMNS = ("risk_score", *COMPONENT_SCORES)


@dataclass(frozen=True)
class Weights:
    """The weight of each component in the risk score."""

    workload: float = 0.40
    efficiency_friction: float = 0.20
    tone: float = 0.25
    recovery_context: float = 0.15

    def __post_init__(self) -> None:
        for component, weight in asdict(self).items():
            validate_non_negative(f"the weight of {component}", weight)
        if abs((total := sum(astuple(self))) - 1) > TOLERANCE:
            raise ValueError(f"the weights must add up to 1, not {total}")

    def of(self, component: Component) -> str:
        """Return the component's weight as a SQL literal."""
        return double(getattr(self, component.name))


DEFAULT_WEIGHTS = Weights()


def level_count(level: str) -> str:
    """Return a SQL aggregate that counts the rows at the given risk level."""
    return f"count_if(risk_level = {constant(level)})"
