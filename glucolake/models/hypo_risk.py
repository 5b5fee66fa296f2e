"""Predict the risk of glucose falling below the target range within the next hour."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucolake.models.features import (
    block_window,
    with_lag_columns,
    split_train_test,
    trend_features,
)
from glucolake.models.linear import LinearModel, area_under_roc, fit_logistic
from glucolake.operators.series import SERIES_KEY
from glucolake.settings import DEFAULT_RULES, Rules
from glucolake.storage.scratch import materialize

HORIZON_SECONDS = 60 * 60

log = logging.getLogger(__name__)


def build_examples(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build labeled examples from non-low readings that have another reading within the next hour.

    The ``goes_low`` label is true if any reading in that hour is low.
    """
    second = F.col("second")
    is_low = F.col("sg") < rules.target_low
    future_window = (
        block_window().orderBy(second.desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    next_reading_at = F.min(second).over(future_window)
    next_low_at = F.min(F.when(is_low, second)).over(future_window)
    outcome_columns = {
        "followed": next_reading_at <= second + HORIZON_SECONDS,
        "goes_low": F.coalesce(next_low_at <= second + HORIZON_SECONDS, F.lit(False)),
    }
    labeled = with_lag_columns(
        readings, HORIZON_SECONDS, outcome_columns, newest_first=True
    )
    return labeled.filter(F.col("followed") & ~is_low).drop("followed")


def train_and_score(
    readings: DataFrame, cutoff: date, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on examples before ``cutoff`` and predict ``risk`` for those on or after it.

    The model is saved to ``location`` with its ROC AUC on the test set.
    """
    train_df, test_df = split_train_test(
        materialize(build_examples(readings, rules)), cutoff, HORIZON_SECONDS
    )
    model = fit_logistic(train_df, trend_features(), F.col("goes_low"))
    scored = test_df.select(
        *SERIES_KEY,
        "dt",
        "sg",
        "goes_low",
        model.probability(trend_features()).alias("risk"),
    )
    metrics = {
        "area_under_roc": area_under_roc(scored, F.col("risk"), F.col("goes_low"))
    }
    log.info("risk of a low: %s", metrics)
    replace(model, metrics=metrics).save(readings.sparkSession, location)
    return scored


def risk(
    readings: DataFrame, model: LinearModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score every reading that is not already low with a saved model, including the latest readings."""
    not_low = with_lag_columns(readings).filter(F.col("sg") >= rules.target_low)
    return not_low.select(
        *SERIES_KEY, "dt", "sg", model.probability(trend_features()).alias("risk")
    )
