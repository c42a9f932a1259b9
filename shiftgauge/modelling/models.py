"""Baseline classifiers: class prior, logistic regression and random forest."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, validate_integer
from shiftgauge.features.agent_days import AGENT_DAY
from shiftgauge.functions.numeric import TOLERANCE, round_half_even
from shiftgauge.functions.sql import array_of, double
from shiftgauge.modelling.dataset import MODEL_FEATURES, require_allowed_features
from shiftgauge.modelling.split import SEED
from shiftgauge.operators.frames import with_columns
from shiftgauge.sources import files

TREES = 100
TREE_DEPTH = 6

_MODEL_FILE = "model.json"
_FOREST_ROWS_PER_TASK = 250_000
_FOREST_MIN_TASKS = 8


class SingleClassError(DataError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class ClassCounts:
    """Total and positive row counts of the training data, computed with ``COUNTS``."""

    COUNTS: ClassVar[tuple[str, str]] = ("count(*)", "count_if(actual = 1)")

    total: int
    positives: int

    def __post_init__(self) -> None:
        if self.positives in (0, self.total):
            raise SingleClassError("the training rows do not have both classes")

    @classmethod
    def of(cls, rows: DataFrame) -> ClassCounts:
        return cls(*rows.selectExpr(*cls.COUNTS).collect()[0])

    @property
    def balancing_weight(self) -> Column:
        """Balanced sample weights that sum to half the total row count for each class."""
        class_count = (
            f"if(actual = 1, {self.positives}L, {self.total - self.positives}L)"
        )
        return F.expr(f"{double(self.total / 2)} / {class_count} AS weight")

    @property
    def whole_weight(self) -> Column:
        """Integer-valued balanced sample weights, whose sum does not depend on summation order."""
        other_class_count = (
            f"if(actual = 1, {self.total - self.positives}L, {self.positives}L)"
        )
        return F.expr(f"double({other_class_count}) AS weight")


def _to_vector(exprs: Sequence[str]) -> Column:
    return array_to_vector(F.expr(array_of(f"double({expr})" for expr in exprs)))


class Model(ABC):
    """A fitted classifier that can be saved and then reloaded with ``load_model``."""

    name: ClassVar[str]

    @abstractmethod
    def _add_probability(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` of the positive class."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, rounded to eight decimals, and ``predicted`` (1 if above 0.5)."""
        scored_df = with_columns(
            self._add_probability(rows), probability=round_half_even("probability", 8)
        )
        return with_columns(scored_df, predicted="int(probability > 0.5D)")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory as JSON, so loading it executes no code."""
        files.write_document(
            spark, f"{path}/{_MODEL_FILE}", {"model": self.name, **asdict(self)}
        )


@dataclass(frozen=True)
class PriorModel(Model):
    """Predicts the training set's positive rate for every row."""

    name: ClassVar[str] = "dummy_prior"
    positive_rate: float

    @classmethod
    def fit(cls, rows: DataFrame, classes: ClassCounts | None = None) -> PriorModel:
        """Compute the unweighted positive rate, reusing the counts in ``classes`` if provided."""
        classes = classes or ClassCounts.of(rows)
        return cls(classes.positives / classes.total)

    def _add_probability(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, probability=double(self.positive_rate))


def _standardize_features(
    features: Sequence[str], means: Sequence[float], stddevs: Sequence[float]
) -> list[str]:
    return [
        f"(({name} - {double(mean)}) / {double(stddev)})" if stddev else "0D"
        for name, mean, stddev in zip(features, means, stddevs, strict=True)
    ]


@dataclass(frozen=True)
class LogisticModel(Model):
    """A class-balanced logistic regression, with coefficients on the standardized scale."""

    name: ClassVar[str] = "logistic_regression"
    features: list[str]
    means: list[float]
    deviations: list[float]
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> LogisticModel:
        """Minimize the weighted log loss plus half the sum of squared coefficients (L2 penalty).

        Spark minimizes the mean loss instead of the sum, so the penalty is divided by the total
        weight. Features are standardized here because Spark uses the sample standard deviation.
        """
        require_allowed_features(rows, features)
        stddevs_expr = array_of(
            f"if(max({name}) - min({name}) > {double(TOLERANCE)}, stddev_pop({name}), 0D)"
            for name in features
        )
        means_expr = array_of(f"avg({name})" for name in features)
        means, stddevs, *counts = rows.selectExpr(
            means_expr, stddevs_expr, *ClassCounts.COUNTS
        ).collect()[0]
        classes = ClassCounts(*counts)
        train_df = rows.select(
            _to_vector(_standardize_features(features, means, stddevs)).alias(
                "features"
            ),
            F.col("actual").alias("label"),
            classes.balancing_weight,
        )
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / classes.total,
            standardization=False,
            maxIter=1000,
            tol=1e-7,
        ).fit(train_df)
        coefficients = model.coefficients.toArray().tolist()
        return cls(list(features), means, stddevs, coefficients, model.intercept)

    @property
    def probability(self) -> str:
        """The SQL expression for the probability of the positive class."""
        scaled_exprs = _standardize_features(self.features, self.means, self.deviations)
        terms = [
            f"{double(coef)} * {expr}"
            for coef, expr in zip(self.coefficients, scaled_exprs)
        ]
        return f"(1 / (1 + exp(-({' + '.join([double(self.intercept), *terms])}))))"

    def _add_probability(self, rows: DataFrame) -> DataFrame:
        require_allowed_features(rows, self.features)
        return with_columns(rows, probability=self.probability)


@dataclass(frozen=True)
class ForestModel(Model):
    """A class-balanced random forest."""

    name: ClassVar[str] = "random_forest"
    features: list[str]
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        *,
        trees: int = TREES,
        seed: int = SEED,
        max_depth: int = TREE_DEPTH,
        classes: ClassCounts | None = None,
    ) -> ForestModel:
        """Train the forest on bootstrap samples, with at least two rows per leaf.

        Spark's sampling depends on partitioning and row order, so rows are repartitioned and sorted
        by key to make training deterministic across clusters and retries. Weights are
        integer-valued because Spark sums them in task completion order. Pass precomputed
        ``classes`` to avoid recounting the rows.
        """
        validate_integer("trees", trees, minimum=1)
        validate_integer("seed", seed)
        require_allowed_features(rows, features)
        classes = classes or ClassCounts.of(rows)
        num_partitions = max(
            _FOREST_MIN_TASKS, math.ceil(classes.total / _FOREST_ROWS_PER_TASK)
        )
        partitioned_df = rows.repartition(
            num_partitions, *AGENT_DAY
        ).sortWithinPartitions(*AGENT_DAY)
        # Setting the class and feature counts in column metadata saves Spark one scan for each.
        train_df = partitioned_df.select(
            _to_vector(features).alias(
                "features", metadata={"ml_attr": {"num_attrs": len(features)}}
            ),
            F.expr("double(actual)").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
            ),
            classes.whole_weight,
        )
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        # The estimator scans its input several times, so persist it to avoid repeating the shuffle.
        try:
            return cls(list(features), estimator.fit(train_df.persist()))
        finally:
            train_df.unpersist()

    def _add_probability(self, rows: DataFrame) -> DataFrame:
        require_allowed_features(rows, self.features)
        scored_df = self.forest.transform(
            rows.withColumn("features", _to_vector(self.features))
        )
        return scored_df.select(
            *rows.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest in Spark ML format, then the metadata file that marks it complete."""
        self.forest.write().save(f"{path}/trees")
        metadata = {"model": self.name, "features": self.features}
        files.write_document(spark, f"{path}/{_MODEL_FILE}", metadata)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any supported type."""
    params = files.read_json_document(spark, f"{path}/{_MODEL_FILE}")
    match params.pop("model", None):
        case PriorModel.name:
            return PriorModel(**params)
        case LogisticModel.name:
            return LogisticModel(**params)
        case ForestModel.name:
            forest = RandomForestClassificationModel.load(f"{path}/trees")
            return ForestModel(**params, forest=forest)
    raise DataError(f"{path} does not hold a known kind of model")
