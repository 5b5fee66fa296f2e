"""Linear models trained with Spark ML on all examples, persisted as tables and scored with column expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucolake.storage.versioned import VersionedTable

# A small ridge penalty keeps the fit stable with collinear or constant features.
_REG_PARAM = 1e-5
_TOLERANCE = 1e-4
MAX_PASSES = 100
# Each iteration does little work per example, so keep the task count low.
_TASKS_PER_CORE = 4
# Buckets per unit of log odds for ranking probabilities: typically a few thousand in total, at most 200,000.
_BUCKETS_PER_LOGIT = 256

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with weights keyed by feature name, holdout ``metrics`` and a ``converged`` flag."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    converged: bool = True

    def score(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (weight * features[name] for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        return 1 / (1 + F.exp(-self.score(features)))

    def save(self, spark: SparkSession, location: str) -> None:
        columns = [
            F.lit(self.intercept).alias("intercept"),
            _map_literal(self.weights, "weights"),
            _map_literal(self.metrics, "metrics"),
        ]
        columns.append(F.lit(self.converged).alias("converged"))
        VersionedTable(spark, location).replace(
            spark.range(1, numPartitions=1).select(*columns)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearModel:
        return cls(**VersionedTable(spark, location).read().first().asDict())


def fit_least_squares(
    examples: DataFrame, features: Mapping[str, Column], target: Column
) -> LinearModel:
    """Fit a least-squares regression in a single pass. For empty input, return a model that predicts zero."""
    if examples.isEmpty():
        return LinearModel(0.0)
    fitted = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        _assemble_features(examples, features, target)
    )
    return LinearModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
    )


def fit_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    max_iter: int = MAX_PASSES,
) -> LinearModel:
    """Fit a logistic regression. If either class is missing, the model predicts the smoothed base rate."""
    n_positive, n_negative = _count_outcomes(examples, label)
    if not (n_positive and n_negative):
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
    estimator = LogisticRegression(
        maxIter=max_iter, regParam=_REG_PARAM, tol=_TOLERANCE
    )
    n_partitions = (
        _TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    fitted = estimator.fit(
        _assemble_features(examples, features, label).coalesce(n_partitions)
    )
    converged = fitted.summary.totalIterations < max_iter
    if not converged:
        log.warning(
            "the logistic regression had not converged after %d passes", max_iter
        )
    weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
    return LinearModel(fitted.intercept, weights, converged=converged)


def area_under_roc(
    scored: DataFrame, probability: Column, label: Column
) -> float | None:
    """Return the exact ROC AUC, or None if either class is missing.

    AUC is the fraction of positive-negative pairs in which the positive example has the higher
    probability, with ties counting as half. Pairs are counted within narrow buckets, then across buckets.
    """
    score = F.col("value")
    n_positive = F.col("n_true")
    n_negative = F.col("n_false")
    log_odds = F.log(
        F.greatest(score, F.lit(1e-300)) / F.greatest(1 - score, F.lit(1e-17))
    )
    bucket_window = Window.partitionBy("range").orderBy(score)
    global_window = Window.orderBy("range")
    n_concordant, n_pairs = (
        scored.groupBy(probability.alias("value"))
        .agg(
            F.count_if(label).cast("double").alias("n_true"),
            F.count_if(~label).alias("n_false"),
        )
        .withColumn("range", F.floor(_BUCKETS_PER_LOGIT * log_odds))
        .withColumn(
            "n_won",
            n_positive * (F.sum(n_negative).over(bucket_window) - n_negative / 2),
        )
        .groupBy("range")
        .agg(*(F.sum(name).alias(name) for name in ("n_true", "n_false", "n_won")))
        .withColumn(
            "n_won",
            F.col("n_won")
            + n_positive * (F.sum(n_negative).over(global_window) - n_negative),
        )
        .agg(F.sum("n_won"), F.sum(n_positive) * F.sum(n_negative))
        .first()
    )
    return n_concordant / n_pairs if n_pairs else None


def _count_outcomes(examples: DataFrame, label: Column) -> tuple[int, int]:
    return tuple(examples.agg(F.count_if(label), F.count_if(~label)).first())


def _assemble_features(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(value.cast("double") for value in features.values()))
    )
    return examples.select(
        label.cast("double").alias("label"), vector.alias("features")
    )


def _map_literal(values: Mapping[str, float | None], name: str) -> Column:
    entries = (
        part
        for key, value in values.items()
        for part in (F.lit(key), F.lit(value).cast("double"))
    )
    return F.create_map(*entries).cast("map<string,double>").alias(name)
