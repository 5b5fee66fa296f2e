"""Machine learning queries on the history: nearest neighbours, clustering, forecasting and dosing patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from glucolake.models import day_clusters, dose_fit, forecast, meals
from glucolake.models import hypo_risk as low_risk
from glucolake.operators import neighbours, typed
from glucolake.queries.inputs import load_manual_boluses, load_history, load_readings
from glucolake.storage.scratch import output_path

# Train/test split for the forecast and risk models: train before this date, test on or after it.
CUTOFF = date(2026, 2, 1)


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five subjects with a similar median daily glucose profile for each subject."""
    profiles_df = neighbours.compute_median_profiles(
        load_readings(spark, data_dir), load_history(spark, data_dir)
    )
    return neighbours.find_nearest_profiles(profiles_df).neighbours


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four daily profile clusters, and assign each complete day to the nearest one."""
    profiles_df = day_clusters.day_profiles(load_readings(spark, data_dir))
    return day_clusters.cluster_days(profiles_df, output_path(spark, "typical_days"))


def glucose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-minute glucose forecasts and actual values for the test period."""
    return forecast.train_and_score(
        load_readings(spark, data_dir), CUTOFF, output_path(spark, "forecast_model")
    )


def hypo_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk of hypoglycemia within an hour and the actual outcome for the test period."""
    return low_risk.train_and_score(
        load_readings(spark, data_dir), CUTOFF, output_path(spark, "risk_model")
    )


def missed_bolus_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely meals with no manual bolus."""
    observations_df = typed.get_observations(load_history(spark, data_dir))
    return meals.train_and_flag(observations_df, None, output_path(spark, "meal_model"))


def dose_carb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of manual dose on entered carbohydrates for each subject."""
    return dose_fit.dose_carb_fit(load_manual_boluses(spark, data_dir))
