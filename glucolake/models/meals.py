"""Detect meals that had no manual bolus.

A bolus entered with carbohydrates marks an announced meal. The model is trained on the glucose curves
and times of day of announced meals, then detects similar patterns where no bolus was given.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from glucolake.errors import NoInputError
from glucolake.functions.dates import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
)
from glucolake.models.features import (
    clock_features,
    block_window,
    split_train_test,
    with_window_columns,
)
from glucolake.models.linear import LinearModel, area_under_roc, fit_logistic
from glucolake.operators.series import SERIES_KEY
from glucolake.storage.scratch import materialize

STEP_SECONDS = 15 * 60

# Offsets, in steps from the start of a meal, at which the glucose curve is sampled.
_GLUCOSE_FEATURE_OFFSETS = {
    "before_2": -2,
    "before_1": -1,
    "after_1": 1,
    "after_2": 2,
    "after_3": 3,
    "after_4": 4,
    "after_6": 6,
}
_FEATURE_WINDOW_SECONDS = (max(_GLUCOSE_FEATURE_OFFSETS.values()) + 1) * STEP_SECONDS
# A bolus within this many steps before or after a meal covers it. Distinct meals must be further apart.
_NEARBY_STEPS = 4
_NEARBY_SECONDS = _NEARBY_STEPS * STEP_SECONDS

log = logging.getLogger(__name__)


def build_quarter_hour_steps(observations: DataFrame) -> DataFrame:
    """Aggregate readings and boluses into 15-minute steps with ``announced``, ``covered`` and ``has_curve`` flags."""
    step_start = (
        F.floor(to_epoch_seconds(F.col("dt")) / STEP_SECONDS) * STEP_SECONDS
    ).alias("second")
    steps = (
        observations.filter(F.col("sg").isNotNull() | (F.col("bolus") > 0))
        .groupBy(*SERIES_KEY, step_start)
        .agg(
            F.avg("sg").alias("sg"),
            (F.count_if(F.col("bolus") > 0) > 0).alias("dosed"),
            (F.count_if((F.col("bolus") > 0) & (F.col("carb") > 0)) > 0).alias(
                "announced"
            ),
        )
    )
    # A step N intervals away is at most N rows away, so cheap lag/lead lookups are enough to find it.
    window = block_window().orderBy("second")
    offsets = range(
        min(_GLUCOSE_FEATURE_OFFSETS.values()) - 1,
        max(_GLUCOSE_FEATURE_OFFSETS.values()) + 2,
    )
    second = F.col("second")
    dosed_at_sql = "if(dosed, second, null)"
    window_columns = {
        _offset_column_name(name, offset): F.lead(name, offset).over(window)
        for offset in offsets
        if offset
        for name in ("second", "sg")
    }
    window_columns |= {
        f"_{func}_dose": F.expr(f"{func}({dosed_at_sql}) ignore nulls").over(window)
        for func in ("lag", "lead")
    }
    seconds_to_dose = F.least(second - F.col("_lag_dose"), F.col("_lead_dose") - second)
    measured_columns = {
        _offset_column_name("step", offset): _measured_glucose_at(offset)
        for offset in offsets
    }
    imputed_columns = {
        name: _imputed_glucose_at(offset)
        for name, offset in (_GLUCOSE_FEATURE_OFFSETS | {"sg": 0}).items()
    }
    return (
        with_window_columns(
            steps, _NEARBY_SECONDS, _FEATURE_WINDOW_SECONDS, window_columns
        )
        .withColumns(measured_columns)
        .withColumns(
            imputed_columns
            | {
                "covered": F.col("dosed")
                | F.coalesce(seconds_to_dose <= _NEARBY_SECONDS, F.lit(False))
            }
        )
        .withColumn(
            "has_curve", sum(map(F.col, ["sg", *_GLUCOSE_FEATURE_OFFSETS])).isNotNull()
        )
        .drop(*window_columns, *measured_columns)
    )


def train_and_flag(
    observations: DataFrame,
    cutoff: date | None,
    location: str,
    sensitivity: float = 0.7,
) -> DataFrame:
    """Train a meal classifier on data before ``cutoff`` and flag missed boluses across the full history.

    The default cutoff puts two thirds of the announced meals in the training set. The score threshold is
    chosen to reach ``sensitivity`` on those meals. The model is saved to ``location`` with the threshold,
    its ROC AUC on the test set, and the number of steps with too few surrounding readings to be scored.
    Raises ``NoInputError`` if the training set has no announced meals.
    """
    all_steps = materialize(build_quarter_hour_steps(observations))
    is_announced = F.col("announced")
    steps = all_steps.filter("has_curve")
    cutoff = cutoff or _compute_default_cutoff(steps.filter(is_announced))
    # Exclude unannounced steps near a bolus because their label is ambiguous.
    train_df, test_df = split_train_test(
        steps.filter(is_announced | ~F.col("covered")), cutoff, _FEATURE_WINDOW_SECONDS
    )
    if train_df.filter(is_announced).isEmpty():
        raise NoInputError(
            "no bolus with carbohydrates has a glucose curve around it, so meals cannot be learned"
        )
    model = fit_logistic(train_df, _build_features(), is_announced)
    score = model.probability(_build_features())
    metrics = {
        "threshold": train_df.filter(is_announced)
        .agg(F.percentile_approx(F.round(score, 3), 1 - sensitivity))
        .first()[0],
        "area_under_roc": area_under_roc(test_df, score, is_announced),
        "n_without_curve": all_steps.filter(~F.col("has_curve")).count(),
    }
    log.info("meal detection: %s", metrics)
    model = replace(model, metrics=metrics)
    model.save(observations.sparkSession, location)
    return detect_missed_boluses(steps, model)


def detect_missed_boluses(steps: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per predicted meal that has no manual bolus within an hour of it.

    ``steps`` is the output of :func:`build_quarter_hour_steps`.
    """
    peak = F.greatest(
        *(name for name, offset in _GLUCOSE_FEATURE_OFFSETS.items() if offset > 0)
    )
    scored = steps.filter("has_curve").withColumns(
        {"meal_score": model.probability(_build_features()), "peak_sg": peak}
    )
    candidates = scored.filter(
        (F.col("meal_score") >= F.lit(model.metrics["threshold"]))
        & (peak > F.col("sg"))
    )
    max_score_at = F.max_by("second", F.struct("meal_score", -F.col("second"))).over(
        _steps(-_NEARBY_STEPS, _NEARBY_STEPS)
    )
    return (
        with_window_columns(
            candidates, _NEARBY_SECONDS, _NEARBY_SECONDS, {"best": max_score_at}
        )
        .filter((F.col("best") == F.col("second")) & ~F.col("covered"))
        .withColumns(
            {
                "dt": from_epoch_seconds(F.col("second")),
                "rise": F.col("peak_sg") - F.col("sg"),
            }
        )
        .select(*SERIES_KEY, "dt", "sg", "peak_sg", "rise", "meal_score")
    )


def _compute_default_cutoff(meals: DataFrame) -> date:
    window_end_day = F.floor(
        (F.col("second") + _FEATURE_WINDOW_SECONDS) / SECONDS_PER_DAY
    )
    return date(1970, 1, 2) + timedelta(
        days=meals.agg(F.floor(F.percentile(window_end_day, 2 / 3))).first()[0] or 0
    )


def _imputed_glucose_at(offset: int) -> Column:
    """Return the glucose value ``offset`` steps away, imputed from the adjacent steps if it is missing."""
    prev_sg, sg, next_sg = (
        F.col(_offset_column_name("step", step))
        for step in range(offset - 1, offset + 2)
    )
    return F.coalesce(sg, (prev_sg + next_sg) / 2, prev_sg, next_sg)


def _measured_glucose_at(offset: int) -> Column:
    if not offset:
        return F.col("sg")
    target_second = F.col("second") + offset * STEP_SECONDS
    row_offsets = range(offset, 0, -1 if offset > 0 else 1)
    return F.coalesce(
        *(
            F.when(
                F.col(_offset_column_name("second", i)) == target_second,
                F.col(_offset_column_name("sg", i)),
            )
            for i in row_offsets
        )
    )


def _offset_column_name(name: str, offset: int) -> str:
    return f"_{name}_{'ahead' if offset > 0 else 'back'}_{abs(offset)}"


def _build_features() -> dict[str, Column]:
    glucose_deltas = {
        name: (F.col(name) - F.col("sg")) / 100 for name in _GLUCOSE_FEATURE_OFFSETS
    }
    return (
        glucose_deltas
        | {"level": F.col("sg") / 100}
        | clock_features(cycles=(1, 2, 3, 4))
    )


def _steps(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        block_window()
        .orderBy("second")
        .rangeBetween(start_offset * STEP_SECONDS, end_offset * STEP_SECONDS)
    )
