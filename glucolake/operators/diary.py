"""Daily metrics. Data is pre-aggregated per subject and day, so window functions only scan daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.numbers import to_amount, amount_to_double, sum_amounts
from glucolake.operators import glucose, typed
from glucolake.operators.typed import BANDS, TARGET
from glucolake.settings import DEFAULT_RULES, LOOKBACK_DAYS, WINDOW_DAYS, Rules


def compute_daily_summary(observations: DataFrame) -> DataFrame:
    """Summarize glucose, manual insulin and carbohydrates for each day with a reading or a manual bolus."""
    return _aggregate_daily_totals(observations).select(
        "subject_id",
        "day",
        "n_readings",
        F.try_divide(F.col("sum_sg").cast("double"), "n_readings").alias("mean_sg"),
        "min_sg",
        "max_sg",
        *(glucose.band_pct(band) for band in BANDS),
        "n_boluses",
        amount_to_double(F.col("units")).alias("units"),
        amount_to_double(F.col("carb_grams")).alias("carb_grams"),
    )


def compute_lookback_summary(
    observations: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize each subject over the day of their latest reading and the preceding ``lookback_days``."""
    has_readings = F.col("n_readings") > 0
    end_date = F.max(F.when(has_readings, F.col("day"))).over(
        Window.partitionBy("subject_id")
    )
    n_dose_days = F.greatest(F.count_if(F.col("n_boluses") > 0), F.lit(1))
    return (
        _aggregate_daily_totals(observations)
        .withColumn("end_date", end_date)
        .withColumn("start_date", F.date_sub("end_date", lookback_days))
        .filter(F.col("day").between(F.col("start_date"), F.col("end_date")))
        .groupBy("subject_id", "start_date", "end_date")
        .agg(
            *glucose.rollup_total_aggs(),
            F.count_if(has_readings).cast("int").alias("n_reading_days"),
            (amount_to_double(sum_amounts(F.col("units"))) / n_dose_days).alias(
                "daily_dose"
            ),
        )
        .select(
            "subject_id",
            "start_date",
            "end_date",
            *glucose.summary_columns(),
            "n_reading_days",
            "daily_dose",
        )
    )


def compute_rolling_summary(
    readings: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute mean, variability and time in range over the trailing ``window_days`` for each day with a reading."""
    daily_totals = readings.groupBy("subject_id", "day").agg(
        *glucose.reading_total_aggs(),
        F.struct(
            F.count("*").alias("n"),
            F.avg("sg").alias("mean"),
            F.var_pop("sg").alias("variance"),
        ).alias("spread"),
    )
    rolling_window = (
        Window.partitionBy("subject_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_totals = daily_totals.select(
        "subject_id",
        "day",
        F.collect_list("spread").over(rolling_window).alias("days"),
        *(
            F.sum(name).over(rolling_window).alias(name)
            for name in glucose.TOTAL_COLUMNS
        ),
    ).withColumn("mean_sg", F.col("sum_sg").cast("double") / F.col("n_readings"))
    mean = F.col("mean_sg")
    # Combine within-day and between-day variance; a raw sum of squares would suffer catastrophic cancellation.
    sum_sq_deviations = F.aggregate(
        "days",
        F.lit(0.0),
        lambda acc, day: acc + day["n"] * (day["variance"] + (day["mean"] - mean) ** 2),
    )
    return rolling_totals.select(
        "subject_id",
        "day",
        F.size("days").alias("n_days"),
        "n_readings",
        mean,
        (glucose.GMI_INTERCEPT + glucose.GMI_SLOPE * mean).alias("gmi"),
        (
            100
            * F.sqrt(F.try_divide(sum_sq_deviations, F.col("n_readings") - 1))
            / mean
        ).alias("cv_pct"),
        glucose.band_pct(TARGET),
    )


def compute_bolus_source_mix(
    boluses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each subject's monthly insulin by bolus source, including automatic sources."""
    source = F.coalesce("source", F.lit("")).alias("source")
    month_window = Window.partitionBy("subject_id", "month")
    totals = boluses.groupBy("subject_id", "month", source).agg(
        F.count("*").alias("n_boluses"),
        sum_amounts(to_amount(F.col("bolus"))).alias("total"),
    )
    units = amount_to_double(F.col("total"))
    monthly_units = amount_to_double(sum_amounts(F.col("total"), over=month_window))
    return totals.select(
        "subject_id",
        "month",
        "source",
        typed.is_manual(F.col("source"), rules).alias("is_manual"),
        "n_boluses",
        units.alias("units"),
        (100 * F.try_divide(units, monthly_units)).alias("units_pct"),
    )


def _aggregate_daily_totals(observations: DataFrame) -> DataFrame:
    return (
        observations.filter(F.col("sg").isNotNull() | F.col("bolus").isNotNull())
        .groupBy("subject_id", "day")
        .agg(
            *glucose.reading_total_aggs(),
            F.min("sg").alias("min_sg"),
            F.max("sg").alias("max_sg"),
            F.count("bolus").alias("n_boluses"),
            sum_amounts(to_amount(F.col("bolus"))).alias("units"),
            sum_amounts(to_amount(F.col("carb"))).alias("carb_grams"),
        )
    )
