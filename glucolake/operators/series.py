"""Glucose time series analysis per subject and device: gaps, episodes, sessions and bolus responses.

Readings are first reduced to at most one point per second. Windows over points are partitioned by day
or a shorter interval, so no partition exceeds 86,400 rows. A small second pass merges the results
across partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.dates import to_epoch_seconds
from glucolake.operators import typed
from glucolake.operators.relational import lookup_join, union_with_stored
from glucolake.operators.typed import HYPO, TARGET
from glucolake.settings import DEFAULT_RULES, Rules
from glucolake.storage.scratch import materialize

SERIES_KEY = ("subject_id", "device")
MAX_GAP_MINUTES = 30


def mean_reading() -> Column:
    """Aggregate the mean ``sg`` at a timestamp, rounding off floating-point error that could cross a threshold."""
    return F.when(F.count("sg") > 1, F.round(F.avg("sg"), 10)).otherwise(F.avg("sg"))


def average_readings_by_timestamp(readings: DataFrame) -> DataFrame:
    """Return one row per series and timestamp, averaging readings that share a timestamp."""
    return readings.groupBy(*SERIES_KEY, "dt").agg(mean_reading().alias("sg"))


def find_sensor_gaps(
    readings: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find gaps longer than ``max_gap_minutes`` between consecutive readings of a device.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed.
    """
    max_gap_seconds = 60 * max_gap_minutes
    buckets = readings.groupBy(
        *SERIES_KEY,
        F.floor(to_epoch_seconds(F.col("dt")) / max_gap_seconds).alias("slot"),
    ).agg(F.min("dt").alias("first_dt"), F.max("dt").alias("gap_start"))
    return (
        buckets.withColumn(
            "gap_end",
            F.lead("first_dt").over(Window.partitionBy(*SERIES_KEY).orderBy("slot")),
        )
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            _seconds_between(F.col("gap_start"), F.col("gap_end")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


def find_runs(
    classified_points: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find maximal runs of consecutive points of the same ``kind``, with no gap over ``max_gap_minutes``.

    Returns ``start_dt``, ``end_dt``, ``n_points``, ``low_sg`` and ``high_sg`` for each run.
    """
    max_gap_seconds = 60 * max_gap_minutes
    return _merge_runs_across_days(
        _find_runs_within_days(classified_points, max_gap_seconds), max_gap_seconds
    )


def _find_runs_within_days(
    classified_points: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Find runs within each calendar day. ``at_border`` flags each day's first and last run."""
    day_window = Window.partitionBy(*SERIES_KEY, "day").orderBy("dt")
    previous_dt = F.lag("dt").over(day_window)
    continues_run = (F.lag("kind").over(day_window) == F.col("kind")) & (
        _seconds_between(previous_dt, F.col("dt")) <= max_gap_seconds
    )
    return (
        classified_points.withColumn("day", F.col("dt").cast("date"))
        .withColumns(
            {
                "opens": F.when(continues_run, None).otherwise(F.col("dt")),
                "at_border": previous_dt.isNull()
                | F.lead("dt").over(day_window).isNull(),
            }
        )
        .withColumn(
            "piece_start",
            F.max("opens").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*SERIES_KEY, "day", "piece_start", "kind")
        .agg(
            F.max("dt").alias("end_dt"),
            F.count("*").alias("n_points"),
            F.min("sg").alias("low_sg"),
            F.max("sg").alias("high_sg"),
            F.bool_or("at_border").alias("at_border"),
        )
    )


def _merge_runs_across_days(daily_runs: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge runs split at midnight. All but each day's first and last run stay partitioned by day."""
    cross_day_window = Window.partitionBy(*SERIES_KEY, "inner_day").orderBy(
        "piece_start"
    )
    continues_run = (
        (F.lag("kind").over(cross_day_window) == F.col("kind"))
        & (F.lag("day").over(cross_day_window) < F.col("day"))
        & (
            _seconds_between(
                F.lag("end_dt").over(cross_day_window), F.col("piece_start")
            )
            <= max_gap_seconds
        )
    )
    return (
        daily_runs.withColumn("inner_day", F.when(~F.col("at_border"), F.col("day")))
        .withColumn(
            "opens", F.when(continues_run, None).otherwise(F.col("piece_start"))
        )
        .withColumn(
            "start_dt",
            F.max("opens").over(
                cross_day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*SERIES_KEY, "inner_day", "start_dt", "kind")
        .agg(
            F.max("end_dt").alias("end_dt"),
            F.sum("n_points").alias("n_points"),
            F.min("low_sg").alias("low_sg"),
            F.max("high_sg").alias("high_sg"),
        )
        .drop("inner_day")
    )


def detect_episodes(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_minutes: int = 15,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Find runs below or above the target range that last at least ``min_minutes``."""
    extreme_sg = F.when(F.col("kind") == HYPO, F.col("low_sg")).otherwise(
        F.col("high_sg")
    )
    return (
        find_runs(
            average_readings_by_timestamp(readings).withColumn(
                "kind", typed.classify_band(F.col("sg"), rules)
            ),
            max_gap_minutes,
        )
        .filter(
            (F.col("kind") != TARGET)
            & (_seconds_between(F.col("start_dt"), F.col("end_dt")) >= 60 * min_minutes)
        )
        .select(
            *SERIES_KEY,
            "start_dt",
            "end_dt",
            "kind",
            "n_points",
            extreme_sg.alias("extreme_sg"),
        )
    )


def find_new_lows(low_readings: DataFrame, known_lows: DataFrame | None) -> DataFrame:
    """Find lows with a new timestamp (``n_times`` 1) or a lower value than in ``known_lows`` (``n_times`` 0)."""
    keys = [*SERIES_KEY, "month", "dt"]
    rows = low_readings.select(
        *keys, "sg", F.lit(None).cast("double").alias("known_sg")
    )
    if known_lows is not None:
        rows = rows.unionByName(
            known_lows.select(*keys, F.col("sg").alias("known_sg")),
            allowMissingColumns=True,
        )
    is_new_timestamp = F.col("known_sg").isNull()
    return (
        rows.groupBy(*keys)
        .agg(F.min("sg").alias("sg"), F.min("known_sg").alias("known_sg"))
        .filter(is_new_timestamp | (F.col("sg") < F.col("known_sg")))
        .select(*keys, "sg", is_new_timestamp.cast("long").alias("n_times"))
    )


def low_sessions(
    lows: DataFrame, stored: DataFrame | None, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Sessionize the output of :func:`find_new_lows` and return all sessions of the affected devices.

    New lows may extend or merge ``stored`` sessions. Lows at most ``max_gap_minutes`` apart share a
    session, regardless of the readings between them. Lows in one time bucket of that length therefore
    always share a session, so only buckets and sessions (a few dozen per day) need to be sorted.
    """
    max_gap_seconds = 60 * max_gap_minutes
    session_aggs = [
        F.min("start_dt"),
        F.max("end_dt"),
        F.sum("n_times"),
        F.min("low_sg"),
    ]
    columns = [*SERIES_KEY, "start_dt", "end_dt", "n_times", "low_sg"]

    def merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
        return (
            intervals.withColumn("group", group_key)
            .groupBy(*SERIES_KEY, "group")
            .agg(*session_aggs)
            .drop("group")
            .toDF(*columns)
        )

    point_intervals = lows.select(*SERIES_KEY, "dt", "dt", "n_times", "sg").toDF(
        *columns
    )
    buckets = merge_intervals(
        point_intervals, F.floor(to_epoch_seconds(F.col("start_dt")) / max_gap_seconds)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("start_dt")
    max_previous_end = F.max("end_dt").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = union_with_stored(buckets, stored, SERIES_KEY).withColumn(
        "opens", _seconds_between(max_previous_end, F.col("start_dt")) > max_gap_seconds
    )
    return merge_intervals(flagged_intervals, F.count_if("opens").over(series_window))


def compute_bolus_response(
    boluses: DataFrame,
    readings: DataFrame,
    before_minutes: int = 15,
    after_minutes: int = 120,
) -> DataFrame:
    """For each bolus, return the device's last reading shortly before it and summarize the readings after it.

    Avoids a range join between boluses and readings. Time is split into blocks of ``after_minutes``, so
    the response interval of a bolus covers the rest of its own block plus the start of the next. Probe
    rows at both ends of the interval are sorted with the readings, so that the running aggregates at
    the probes cover exactly those two parts.
    """
    if not 0 <= before_minutes <= after_minutes:
        raise ValueError("before_minutes must lie between 0 and after_minutes")
    before_seconds = 60 * before_minutes
    after_seconds = 60 * after_minutes
    bolus_events = materialize(
        boluses.select(
            "row_id",
            *SERIES_KEY,
            "dt",
            "bolus",
            to_epoch_seconds(F.col("dt")).alias("given"),
        )
    )
    bolus_time = F.col("given")
    last_reading_time = F.col("last_second")
    responses = (
        _attach_readings_to_probes(
            _build_probes(bolus_events, before_seconds, after_seconds),
            readings,
            after_seconds,
        )
        .groupBy(*SERIES_KEY, bolus_time)
        .agg(
            F.max_by(
                "last_sg",
                F.when(
                    last_reading_time.between(bolus_time - before_seconds, bolus_time),
                    last_reading_time,
                ),
            ).alias("before_sg"),
            F.coalesce(F.sum("n_after"), F.lit(0)).alias("n_after"),
            F.max("peak_sg").alias("peak_sg"),
            F.min("low_sg").alias("low_sg"),
        )
    )
    return (
        lookup_join(bolus_events, responses, [*SERIES_KEY, "given"])
        .select(
            "row_id",
            "subject_id",
            "dt",
            "bolus",
            "before_sg",
            "n_after",
            "peak_sg",
            "low_sg",
        )
        .withColumn("rise", F.col("peak_sg") - F.col("before_sg"))
    )


def _build_probes(
    bolus_events: DataFrame, before_seconds: int, after_seconds: int
) -> DataFrame:
    """Build probe rows at the ``start`` and ``end`` of each response interval, with the epoch time in ``second``.

    If the lookback reaches into the previous block, a third probe is added at that block's last second.
    """
    bolus_time = F.col("given")
    probe_times = {
        "start": bolus_time,
        "end": bolus_time + after_seconds,
        "look_back": bolus_time - F.pmod(bolus_time, F.lit(after_seconds)) - 1,
    }
    probes = F.array(
        *(
            F.struct(F.lit(role).alias("role"), probe_time.alias("second"))
            for role, probe_time in probe_times.items()
        )
    )
    distinct_times = bolus_events.select(*SERIES_KEY, bolus_time).distinct()
    return distinct_times.select("*", F.inline(probes)).filter(
        F.col("second") >= bolus_time - before_seconds
    )


def _attach_readings_to_probes(
    probes: DataFrame, readings: DataFrame, block_seconds: int
) -> DataFrame:
    """Add to each probe the as-of reading in its block and aggregates over its part of the response interval."""
    readings_by_second = readings.groupBy(
        *SERIES_KEY, to_epoch_seconds(F.col("dt")).alias("second")
    ).agg(
        F.count("*").alias("n"),
        F.max("sg").alias("peak"),
        F.min("sg").alias("low"),
        F.max_by("sg", "row_id").alias("sg"),
    )
    second, role = F.col("second"), F.col("role")
    block_window = Window.partitionBy(*SERIES_KEY, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Readings have a null role, so those tied with a probe fall in its preceding window, not its following one.
    preceding_window = block_window.orderBy(second, role.asc_nulls_first())
    following_window = block_window.orderBy(second.desc(), role.desc_nulls_last())

    def aggregate_over_interval(aggregate: Column) -> Column:
        return F.when(role == "start", aggregate.over(following_window)).when(
            role == "end", aggregate.over(preceding_window)
        )

    return (
        readings_by_second.unionByName(probes, allowMissingColumns=True)
        .withColumn("block", F.floor(second / block_seconds))
        .select(
            *SERIES_KEY,
            "given",
            role,
            F.max(F.when(role.isNull(), second))
            .over(preceding_window)
            .alias("last_second"),
            F.last("sg", ignorenulls=True).over(preceding_window).alias("last_sg"),
            aggregate_over_interval(F.sum("n")).alias("n_after"),
            aggregate_over_interval(F.max("peak")).alias("peak_sg"),
            aggregate_over_interval(F.min("low")).alias("low_sg"),
        )
        .filter(role.isNotNull())
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")
