"""The ambulatory glucose profile (AGP): five exact percentiles for each half hour of the day.

An ordinary subject's readings are shuffled as one short array per month and bin, and percentiles are computed
from the sorted arrays. Large subjects and whole populations are counted by value instead. Such a *histogram*
has a few hundred rows per bin regardless of the number of readings, and histograms are additive. A *curve* row
holds a profile's 48 bins as arrays, with nulls where a bin is empty.

Functions that take ``history`` count it to find the large subjects, which is cheaper than counting readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.dates import BINS_PER_DAY, half_hour_bin
from glucolake.operators.numbering import transform_by_subject_size
from glucolake.operators.relational import dense_list, ordered_list, with_rollup_label
from glucolake.settings import GLOBAL

PERCENTILES = {"p10": 10, "p25": 25, "med": 50, "p75": 75, "p90": 90}


def build_histogram(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each ``sg`` value per key and half-hour ``bin``."""
    return readings.groupBy(*keys, half_hour_bin(F.col("dt")).alias("bin"), "sg").agg(
        F.count("*").alias("n")
    )


def merge_histograms(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge histograms into one per key by summing their counts."""
    return counts.groupBy(*keys, "bin", "sg").agg(F.sum("n").alias("n"))


def compute_bin_percentiles(
    counts: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs``, ``n_readings`` and the percentiles for each key and bin of a histogram."""
    value_window = Window.partitionBy(*keys, "bin").orderBy("sg")
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("n").over(
                value_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("n").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return cumulative_counts.groupBy(*keys, "bin").agg(
        *(value.alias(name) for name, value in extra_aggs.items()),
        F.max("total").alias("n_readings"),
        *(_percentile(percent).alias(name) for name, percent in PERCENTILES.items()),
    )


def curves(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``bins`` into one row per key, with each measure column as a 48-element array."""
    measures = [name for name in bins.columns if name not in (*keys, "bin")]
    packed = bins.groupBy(*keys).agg(
        dense_list("bin", F.struct(*measures), BINS_PER_DAY).alias("bins")
    )
    return packed.select(*keys, *(F.col("bins")[name].alias(name) for name in measures))


def explode_curves(profile_curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each curve into 48 rows, with ``x`` as the bin's left edge in hours. Empty bins have 0 readings."""
    measures = [name for name in profile_curves.columns if name not in keys]
    return (
        profile_curves.select(
            *keys, F.posexplode(F.arrays_zip(*measures)).alias("bin", "values")
        )
        .select(*keys, "bin", (F.col("bin") / 2).alias("x"), "values.*")
        .fillna({"n_readings": 0})
    )


def compute_global_curves(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute one curve per subject over their whole history."""
    return _compute_subject_curves(readings, ["subject_id"], history)


def compute_monthly_curves(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute one curve per subject and month."""
    return _compute_subject_curves(readings, ["subject_id", "month"], history)


def compute_report_curves(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute one curve per subject and month, plus a GLOBAL curve merged from the monthly partial aggregates."""
    return _compute_subject_curves(
        readings, ["subject_id", "month"], history, with_global=True
    )


def compute_global_profile(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute each subject's profile over their whole history."""
    return explode_curves(compute_global_curves(readings, history), ["subject_id"])


def compute_monthly_profile(
    readings: DataFrame, month: str | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Compute each subject's profile for every month, or only for ``month`` (``YYYY-MM``)."""
    filtered_readings = (
        readings if month is None else readings.filter(F.col("month") == month)
    )
    return explode_curves(
        compute_monthly_curves(filtered_readings, history), ["subject_id", "month"]
    )


def median_comparison(month_curves: DataFrame) -> DataFrame:
    """Return 48 rows per subject, each with an array of that bin's monthly medians."""
    curves_by_subject = month_curves.groupBy("subject_id").agg(
        ordered_list("month", F.struct("month", "med")).alias("all")
    )
    bin_no = F.col("bin")
    return curves_by_subject.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(BINS_PER_DAY - 1)))
    ).select(
        "subject_id",
        bin_no,
        (bin_no / 2).alias("x"),
        F.col("all.month").alias("months"),
        F.transform("all", lambda curve: curve["med"][bin_no]).alias("medians"),
    )


def format_chart_curves(period_curves: DataFrame) -> DataFrame:
    """Format curves for charts: add the ``x`` axis and round the percentiles to one decimal place."""
    x = F.transform(
        F.sequence(F.lit(0), F.lit(BINS_PER_DAY - 1)), lambda bin_no: bin_no / 2
    )
    rounded = (
        F.transform(name, _round_to_one_decimal).alias(name) for name in PERCENTILES
    )
    return period_curves.select("subject_id", "month", x.alias("x"), *rounded)


def rank_unusual_days(readings: DataFrame) -> DataFrame:
    """Rank each subject's days by the share of readings outside their own 10th to 90th percentile."""
    daily_histogram = build_histogram(readings, ["subject_id", "day"])
    baseline = compute_bin_percentiles(daily_histogram, ["subject_id"]).select(
        "subject_id", "bin", "p10", "p90"
    )
    daily_stats = (
        daily_histogram.join(baseline, ["subject_id", "bin"])
        .groupBy("subject_id", "day")
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum(F.when(F.col("sg") < F.col("p10"), F.col("n")).otherwise(0)).alias(
                "n_below"
            ),
            F.sum(F.when(F.col("sg") > F.col("p90"), F.col("n")).otherwise(0)).alias(
                "n_above"
            ),
        )
        .withColumn(
            "outside_pct",
            100.0 * (F.col("n_below") + F.col("n_above")) / F.col("n_readings"),
        )
    )
    rank_window = Window.partitionBy("subject_id").orderBy(F.desc("outside_pct"), "day")
    return daily_stats.withColumn("place", F.row_number().over(rank_window))


def _compute_subject_curves(
    readings: DataFrame,
    keys: Sequence[str],
    history: DataFrame | None,
    with_global: bool = False,
) -> DataFrame:
    def compute_from_arrays(df: DataFrame) -> DataFrame:
        bin_values = df.groupBy(*keys, half_hour_bin(F.col("dt")).alias("bin")).agg(
            F.collect_list("sg").alias("values")
        )
        if with_global:
            with_rollup = with_rollup_label(
                bin_values.repartition("subject_id"), "month", GLOBAL
            )
            bin_values = with_rollup.groupBy(*keys, "bin").agg(
                F.flatten(F.collect_list("values")).alias("values")
            )
        percentiles = (
            _percentile_from_sorted_array(percent).alias(name)
            for name, percent in PERCENTILES.items()
        )
        sorted_values = bin_values.withColumn("values", F.sort_array("values"))
        return sorted_values.select(
            *keys,
            "bin",
            F.size("values").cast("long").alias("n_readings"),
            *percentiles,
        )

    def compute_from_histogram(df: DataFrame) -> DataFrame:
        counts = build_histogram(df, keys)
        return compute_bin_percentiles(
            with_rollup_label(counts, "month", GLOBAL) if with_global else counts, keys
        )

    sizes = (readings if history is None else history).groupBy("subject_id").count()
    return curves(
        transform_by_subject_size(
            readings, compute_from_arrays, compute_from_histogram, sizes
        ),
        keys,
    )


def _percentile_from_sorted_array(percent: int) -> Column:
    """Compute the same percentile as :func:`_percentile` from the sorted array column ``values``."""
    position = percent * (F.size("values") - 1)
    lower, upper = (
        F.get("values", round_fn(position / 100).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position % 100) / 100


def _percentile(percent: int) -> Column:
    """Return an aggregate that linearly interpolates the sorted values at position ``percent / 100 * (total - 1)``.

    The position is kept in integer hundredths, so a percentile that falls on a reading equals it exactly.
    """
    position = percent * (F.col("total") - 1)
    scaled_cumulative_count = 100 * F.col("up_to")
    lower = F.min(F.when(scaled_cumulative_count > position, F.col("sg")))
    upper = F.min(F.when(scaled_cumulative_count >= position + 100, F.col("sg")))
    return lower + (upper - lower) * (F.max(position) % 100) / 100


def _round_to_one_decimal(value: Column) -> Column:
    # Casting to ten decimal places removes the interpolation's floating-point error, so ties round half to even.
    return F.bround(value.cast("decimal(18,10)"), 1).cast("double")
