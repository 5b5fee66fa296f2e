"""Forecast glucose 30 minutes ahead, as a linear correction to a persistence (no-change) baseline."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.models.features import (
    block_window,
    with_lag_columns,
    split_train_test,
    trend_features,
)
from glucolake.models.linear import LinearModel, fit_least_squares
from glucolake.operators.series import SERIES_KEY
from glucolake.settings import DEFAULT_RULES, Rules
from glucolake.storage.scratch import materialize

HORIZON_SECONDS = 30 * 60

log = logging.getLogger(__name__)


def build_examples(readings: DataFrame) -> DataFrame:
    """Return the points that have a reading exactly 30 minutes later, with that reading as ``actual_sg``."""
    second = F.col("second")
    # Sorting by time modulo the horizon makes points that are one horizon apart adjacent.
    phase_window = block_window().orderBy(
        F.pmod(second, F.lit(HORIZON_SECONDS)), second
    )
    actual_sg = F.when(
        F.lead(second).over(phase_window) == second + HORIZON_SECONDS,
        F.lead("sg").over(phase_window),
    )
    return with_lag_columns(readings, HORIZON_SECONDS, {"actual_sg": actual_sg}).filter(
        F.col("actual_sg").isNotNull()
    )


def train_and_score(
    readings: DataFrame, cutoff: date, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on the history before ``cutoff`` and score the examples at or after it.

    The model is saved at ``location`` with its test RMSE and that of the persistence baseline.
    """
    train_df, test_df = split_train_test(
        materialize(build_examples(readings)), cutoff, HORIZON_SECONDS
    )
    model = fit_least_squares(
        train_df, trend_features(), F.col("actual_sg") - F.col("sg")
    )
    predictions = test_df.select(
        *SERIES_KEY, "dt", "sg", "actual_sg", _predict_glucose(model, rules)
    )
    metrics = (
        predictions.agg(
            _rmse("predicted_sg").alias("rmse"), _rmse("sg").alias("baseline_rmse")
        )
        .first()
        .asDict()
    )
    log.info("glucose forecast: %s", metrics)
    replace(model, metrics=metrics).save(readings.sparkSession, location)
    return predictions


def forecast(
    readings: DataFrame, model: LinearModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply a saved model to every point, including the latest ones, whose target is not yet known."""
    return with_lag_columns(readings).select(
        *SERIES_KEY, "dt", "sg", _predict_glucose(model, rules)
    )


def _predict_glucose(model: LinearModel, rules: Rules) -> Column:
    prediction = F.col("sg") + model.score(trend_features())
    return F.least(
        F.greatest(prediction, F.lit(rules.valid_low)), F.lit(rules.valid_high)
    ).alias("predicted_sg")


def _rmse(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual_sg")) ** 2))
