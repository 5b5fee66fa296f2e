"""Feature engineering for glucose time series."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from glucolake.functions.dates import SECONDS_PER_DAY, to_epoch_seconds
from glucolake.operators import series
from glucolake.operators.series import SERIES_KEY

# Row offsets for trend features. Lagged points outside the lookback window are ignored.
_LAGS = (1, 2, 3, 6)
_LOOKBACK_SECONDS = 2 * 3600

# Glucose does not move faster than about 4 mg/dL a minute; a step of over 50 is a sensor spike.
_MAX_SLOPE = 4.0
_SPIKE_THRESHOLD = 50
_SAMPLING_INTERVAL_SECONDS = 300


def block_window() -> WindowSpec:
    """Return the window spec for columns passed to :func:`with_window_columns`."""
    return Window.partitionBy(*SERIES_KEY, "block")


def with_window_columns(
    df: DataFrame, lookback: int, lookahead: int, columns: Mapping[str, Column]
) -> DataFrame:
    """Add window columns that read at most ``lookback`` seconds before and ``lookahead`` after a row's ``second``.

    Each series is partitioned by day, with overlapping rows replicated from adjacent days, so
    that no task has to sort a device's entire history.
    """
    second = F.col("second")
    blocks = F.sequence(
        F.floor((second - lookahead) / SECONDS_PER_DAY),
        F.floor((second + lookback) / SECONDS_PER_DAY),
    )
    replicated = df.withColumn("block", F.explode(blocks)).withColumns(dict(columns))
    return replicated.filter(F.col("block") == F.floor(second / SECONDS_PER_DAY)).drop(
        "block"
    )


def with_lag_columns(
    readings: DataFrame,
    lookahead: int = 0,
    targets: Mapping[str, Column] | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Average readings by timestamp, then add ``targets`` and the lag columns for :func:`trend_features`.

    Targets may read up to ``lookahead`` seconds ahead. Set ``newest_first`` if their window is in
    descending time order, so that the lag columns reuse the same sort.
    """
    window = block_window().orderBy(F.desc("second") if newest_first else "second")
    lag_fn = F.lead if newest_first else F.lag
    lag_columns = {
        f"{name}_{lag}": F.col(column) - lag_fn(column, lag).over(window)
        for lag in _LAGS
        for name, column in (("change", "sg"), ("age", "second"))
    }
    points = series.average_readings_by_timestamp(readings).withColumn(
        "second", to_epoch_seconds(F.col("dt"))
    )
    return with_window_columns(
        points, _LOOKBACK_SECONDS, lookahead, lag_columns | dict(targets or {})
    )


def trend_features() -> dict[str, Column]:
    """Return glucose level, recent slope, spike and time-of-day features. None of them uses future rows."""
    features = {"level": F.col("sg") / 100, "log_level": F.log("sg")}
    is_sparse = F.col("age_1") > 1.5 * _SAMPLING_INTERVAL_SECONDS
    for lag in _LAGS:
        change = F.col(f"change_{lag}")
        age = F.col(f"age_{lag}")
        slope_per_minute = (
            60 * change / F.greatest(age, F.lit(_SAMPLING_INTERVAL_SECONDS))
        )
        clipped_slope = F.least(
            F.greatest(slope_per_minute, F.lit(-_MAX_SLOPE)), F.lit(_MAX_SLOPE)
        )
        features[f"slope_{lag}"] = F.when(
            age <= _LOOKBACK_SECONDS, clipped_slope
        ).otherwise(0.0)
        # The same lag spans more time at a lower sampling rate, so sparse series get separate weights.
        features[f"sparse_slope_{lag}"] = F.when(
            is_sparse, features[f"slope_{lag}"]
        ).otherwise(0.0)
    is_spike = (F.col("age_1") < 1800) & (F.abs("change_1") > _SPIKE_THRESHOLD)
    features["spike"] = F.when(is_spike, F.col("change_1")).otherwise(0.0)
    return features | clock_features(cycles=(1, 4))


def clock_features(cycles: Sequence[int]) -> dict[str, Column]:
    """Encode the time of day as sine and cosine features with the given numbers of cycles per day."""
    angle = 2 * math.pi * F.pmod("second", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_DAY
    return {
        f"{name}_{n}": trig_fn(n * angle)
        for n in cycles
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos))
    }


def split_train_test(
    examples: DataFrame, cutoff: date, lookahead: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples, whose target is known before ``cutoff``, and test examples at or after it."""
    cutoff_seconds = (cutoff - date(1970, 1, 1)).days * SECONDS_PER_DAY
    return examples.filter(
        F.col("second") < cutoff_seconds - lookahead
    ), examples.filter(F.col("second") >= cutoff_seconds)
