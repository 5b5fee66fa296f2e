"""Quality scoring with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training to
one small linear system whose two sides are summed across partitions. Every labelled row is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import lists_to_matrix
from glucolake.llm.corpus import clean_binary_labels
from glucolake.llm.text_statistics import STATISTICS, text_statistics
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

# Lower bound on the standard deviation, so that standardisation does not amplify near-constant statistics.
_MIN_SPREAD = 0.02
# The regression targets are 0 and 1. For calibration, scores are clipped to this range and binned at 0.001.
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose inner products approximate the kernel. The last is a bias term of 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        cosines = np.cos(
            lists_to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and an isotonic calibration curve through (``knots``, ``levels``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics``, so that training and scoring scan the texts only once."""
    return materialize(
        docs.select(F.col("doc_id").cast("long"), text_statistics().alias("statistics"))
    )


def predict_quality(
    model: QualityModel, statistics: Column | str = "statistics"
) -> Column:
    """Return the probability of label 1. Null text is scored as empty, and identical texts get the same score."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features.of(values) @ model.weights, model.knots, model.levels
            ).round(9)
        )

    return score(statistics)


def fit_quality_model(
    doc_statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 256,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the rows from :func:`compute_document_statistics` that have a 0 or 1 in ``labels``.

    Null and conflicting labels are ignored, and documents are not deduplicated. With only one class,
    the model always predicts that class; with no training examples, it predicts 0.5.
    """
    labelled = lookup_join(
        doc_statistics.select("doc_id", "statistics"),
        clean_binary_labels(labels, label_col),
        ["doc_id"],
        "inner",
    )
    examples = materialize(labelled.select("statistics", "label"))
    features = _sample_fourier_features(examples, n_features, seed)
    gram, moments = _compute_normal_equations(examples, features)
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            *_leave_one_out_scores(examples, features, weights, gram_inverse)
        ),
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.stack([scores * counts, positives, counts], axis=1):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    score_sums, pooled_positives, pool_sizes = np.transpose(pools)
    return score_sums / pool_sizes, pooled_positives / pool_sizes


def _sample_fourier_features(
    examples: DataFrame, n_features: int, seed: int
) -> FourierFeatures:
    """Sample features for a kernel on standardised statistics, with the RMS distance from the mean as bandwidth."""
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    bandwidths = np.array(
        [max(round(stddev or 0, 6), _MIN_SPREAD) for stddev in stddevs]
    ) * np.sqrt(len(STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y``. Each partition emits one partial matrix, and a shuffle sums them element-wise."""
    dim = len(features.phases) + 1
    upper_indices = np.triu_indices(dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [features.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            total += augmented.T @ augmented
        if total.any():
            values = total[np.triu_indices(dim + 1)]
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    cells = (
        examples.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    cell, value = (column.to_numpy() for column in cells.columns)
    products = np.zeros((dim + 1, dim + 1))
    products[upper_indices[0][cell], upper_indices[1][cell]] = products[
        upper_indices[1][cell], upper_indices[0][cell]
    ] = value
    return products[:dim, :dim], products[:dim, dim]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[np.ndarray]:
    """Return binned leave-one-out scores, with the positive count and total count of each bin.

    Ridge regression gives these in closed form, so calibration avoids leakage without a holdout set.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = features.of(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = (design_matrix @ gram_inverse * design_matrix).sum(axis=1)
            scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(*_SCORE_RANGE).round(3), "label": labels}
            )

    bins = (
        examples.mapInArrow(score_batches, "score double, label int")
        .groupBy("score")
        .agg(F.sum("label"), F.count("*"))
    )
    return [column.to_numpy() for column in bins.toArrow().sort_by("score").columns]
