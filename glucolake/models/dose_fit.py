"""Per-subject linear regression of insulin dose on carbohydrates entered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dose_carb_fit(manual_boluses: DataFrame, min_boluses: int = 10) -> DataFrame:
    """Return the least-squares line and its RMSE for each subject with enough meals of varying size.

    The fit uses co-moments merged from partial aggregates, so no task has to hold all of a subject's boluses.
    """
    regression_columns = ("bolus", "carb")
    slope = F.try_divide(
        F.regr_sxy(*regression_columns), F.regr_sxx(*regression_columns)
    )
    raw_rss = F.regr_syy(*regression_columns) - slope * F.regr_sxy(*regression_columns)
    # A perfect fit leaves floating-point error of either sign, which the square root would amplify.
    rss = F.when(raw_rss > 1e-13 * F.regr_syy(*regression_columns), raw_rss).otherwise(
        0.0
    )
    return (
        manual_boluses.filter((F.col("bolus") > 0) & (F.col("carb") > 0))
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("n_boluses"),
            slope.alias("slope"),
            (F.avg("bolus") - slope * F.avg("carb")).alias("intercept"),
            F.sqrt(rss / F.count("*")).alias("rmse"),
            (F.min("carb") < F.max("carb")).alias("varied"),
        )
        .filter((F.col("n_boluses") >= min_boluses) & F.col("varied"))
        .drop("varied")
    )
