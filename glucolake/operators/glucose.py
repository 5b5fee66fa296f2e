"""Mean glucose, management indicator and time in range, per month and overall.

Readings are aggregated once into *totals*: a count, an exact sum and the out-of-range counts. Totals
are additive, so overall rows, clinic rows and incremental updates never rescan the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.dates import month_label
from glucolake.functions.numbers import exact_sum, narrow_total, rounded_ratio
from glucolake.operators.relational import with_rollup_label
from glucolake.operators.typed import BANDS, HYPER, HYPO, TARGET
from glucolake.settings import DEFAULT_RULES, GLOBAL, Rules

TOTAL_COLUMNS = ("n_readings", "sum_sg", "n_hypo", "n_hyper")
SUMMARY_COLUMNS = (
    "n_readings",
    "mean_glucose",
    "gmi",
    "hypo_pct",
    "target_pct",
    "hyper_pct",
)

# Glucose management indicator in percent, from the mean in mg/dL (Bergenstal et al., 2018).
GMI_INTERCEPT = 3.31
GMI_SLOPE = 0.02392
_GMI_SCALE = 100_000


def reading_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute totals from ``sg`` and ``band``, ignoring nulls."""
    return [
        F.count("sg").alias("n_readings"),
        exact_sum(F.col("sg")).alias("sum_sg"),
        F.count_if(F.col("band") == HYPO).alias("n_hypo"),
        F.count_if(F.col("band") == HYPER).alias("n_hyper"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def band_count(band: str) -> Column:
    """Return the number of readings in a band, given a row of totals."""
    if band == TARGET:
        return F.col("n_readings") - F.col("n_hypo") - F.col("n_hyper")
    return F.col(f"n_{band}")


def band_pct(band: str) -> Column:
    """Return the unrounded percentage in a band, given a row of totals; null if there are no readings."""
    return F.try_divide(100.0 * band_count(band), "n_readings").alias(f"{band}_pct")


def summary_columns() -> list[Column]:
    """Return the rounded report metrics, given a row of totals; null if there are no readings."""
    count = F.col("n_readings")
    total = F.col("sum_sg")
    # Scale the coefficients to integers so that GMI is a single exact ratio.
    intercept = round(GMI_INTERCEPT * _GMI_SCALE)
    slope = round(GMI_SLOPE * _GMI_SCALE)
    scaled_gmi = intercept * count.cast("decimal(16,0)") + slope * narrow_total(total)
    return [
        count,
        _rounded_mean(total, count).alias("mean_glucose"),
        rounded_ratio(scaled_gmi, count * _GMI_SCALE, 1).alias("gmi"),
        *(
            rounded_ratio(100 * band_count(band), count, 1).alias(f"{band}_pct")
            for band in BANDS
        ),
    ]


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings into totals per subject and month."""
    return readings.groupBy("subject_id", "month").agg(*reading_total_aggs())


def with_global_totals(monthly: DataFrame) -> DataFrame:
    """Add a GLOBAL rollup row per subject to the monthly totals."""
    return (
        with_rollup_label(monthly, "month", GLOBAL)
        .groupBy("subject_id", "month")
        .agg(*rollup_total_aggs())
    )


def monthly_summary(monthly: DataFrame) -> DataFrame:
    """Build the report's main table from :func:`monthly_totals`: one row per month plus a GLOBAL row."""
    return with_global_totals(monthly).select("subject_id", "month", *summary_columns())


def band_shares(monthly: DataFrame) -> DataFrame:
    """Return the three band percentages of :func:`monthly_summary` in long format, one row per band."""
    bands = F.array(
        *(
            F.struct(F.lit(band).alias("band"), band_count(band).alias("n_in_band"))
            for band in BANDS
        )
    )
    return (
        with_global_totals(monthly)
        .select("subject_id", "month", "n_readings", F.inline(bands))
        .select(
            "subject_id",
            "month",
            "band",
            F.col("n_in_band").alias("n_readings"),
            rounded_ratio(100 * F.col("n_in_band"), F.col("n_readings"), 1).alias(
                "pct"
            ),
        )
    )


def mean_evolution(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each month's mean glucose alongside the subject's overall mean."""
    subject_window = Window.partitionBy("subject_id")
    return monthly.select(
        "subject_id",
        "month",
        month_label(F.col("month"), rules.month_names).alias("label"),
        _rounded_mean(F.col("sum_sg"), F.col("n_readings")).alias("mean_glucose"),
        _rounded_mean(
            F.sum("sum_sg").over(subject_window),
            F.sum("n_readings").over(subject_window),
        ).alias("global_mean"),
    )


def report_months(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List each subject's months that have readings, with a zero-based index and a label."""
    month_no = (
        F.row_number().over(Window.partitionBy("subject_id").orderBy("month")) - 1
    )
    label = month_label(F.col("month"), rules.month_names)
    return monthly.select(
        "subject_id", "month", month_no.alias("month_no"), label.alias("label")
    )


def period_total_aggs() -> list[Column]:
    """Return aggregate expressions for the date ranges and bolus count of a set of observations."""
    reading_day = F.when(F.col("sg").isNotNull(), F.col("day"))
    return [
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.min(reading_day).alias("first_reading_date"),
        F.max(reading_day).alias("last_reading_date"),
        F.count("bolus").alias("n_boluses"),
    ]


def period_summary(partial_totals: DataFrame) -> DataFrame:
    """Return the period covered for each subject and whether there are any readings to report.

    ``partial_totals`` holds the :func:`period_total_aggs` columns and ``n_readings`` at any grain within a subject.
    """
    return partial_totals.groupBy("subject_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("first_reading_date").alias("first_reading_date"),
        F.max("last_reading_date").alias("last_reading_date"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_boluses").alias("n_boluses"),
        (F.sum("n_readings") > 0).alias("reportable"),
    )


def compute_personal_target_shares(
    readings: DataFrame, subjects: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute time in range against each subject's own bounds. Null or inverted bounds fall back to the defaults."""
    subject_low = F.coalesce("target_low", F.lit(rules.target_low))
    subject_high = F.coalesce("target_high", F.lit(rules.target_high))
    bounds = {
        "low": F.when(subject_low <= subject_high, subject_low).otherwise(
            rules.target_low
        ),
        "high": F.when(subject_low <= subject_high, subject_high).otherwise(
            rules.target_high
        ),
    }
    sg = F.col("sg")
    low = F.col("low")
    high = F.col("high")
    range_conditions = {
        "below_pct": sg < low,
        "within_pct": sg.between(low, high),
        "above_pct": sg > high,
    }
    # Pre-aggregate by value so that even the largest account contributes only a few rows per month to the join.
    counts = readings.groupBy("subject_id", "month", "sg").count()
    return (
        with_rollup_label(
            counts.join(subjects, "subject_id", "left").withColumns(bounds),
            "month",
            GLOBAL,
        )
        .groupBy("subject_id", "month", "low", "high")
        .agg(
            F.sum("count").alias("n_readings"),
            *(
                (
                    100.0
                    * F.sum(F.when(condition, F.col("count")).otherwise(0))
                    / F.sum("count")
                ).alias(name)
                for name, condition in range_conditions.items()
            ),
        )
    )


def _rounded_mean(total: Column, count: Column) -> Column:
    return rounded_ratio(total, count).cast("int")
