"""Report metrics aggregated per clinic and across all subjects.

Totals are pre-aggregated per subject before joining the subjects table, so large accounts and clinics
do not cause join skew. The join strategy depends on the measured size of the subjects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.dates import half_hour_bin
from glucolake.functions.numbers import amount_to_double
from glucolake.operators import doses, glucose, profiles
from glucolake.operators.relational import broadcast_if_small, with_rollup_label
from glucolake.operators.typed import HYPO

EVERYONE, NO_CLINIC = "ALL", "NONE"


def with_clinic(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add a ``clinic`` column with the subject's clinic ID as a string, or NONE if it is missing."""
    clinic_lookup = subjects.select(
        "subject_id", F.col("clinic_id").cast("string").alias("clinic")
    )
    return df.join(clinic_lookup, "subject_id", "left").fillna({"clinic": NO_CLINIC})


def with_cohorts(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Emit each row twice: once with its ``clinic`` and once with the ALL rollup label."""
    return with_rollup_label(with_clinic(df, subjects), "clinic", EVERYONE)


def summarize_cohorts(readings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Summarize each cohort's pooled readings by month, including its subject count."""
    subject_totals = glucose.with_global_totals(glucose.monthly_totals(readings))
    return (
        with_cohorts(subject_totals, subjects)
        .groupBy("clinic", "month")
        .agg(F.count("*").alias("n_subjects"), *glucose.rollup_total_aggs())
        .select("clinic", "month", "n_subjects", *glucose.summary_columns())
    )


def compute_cohort_profiles(readings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the exact daily glucose profile of each cohort.

    A subject rarely repeats a value within a bin, so per-subject value counts would leave nearly one row
    per reading. Values are counted per clinic instead, and the same pass counts distinct subjects per bin.
    If the subjects table is too large to broadcast, Spark uses a shuffle join and splits skewed partitions.
    """
    keys = ["clinic", "bin"]
    clinic_lookup = broadcast_if_small(subjects.select("subject_id", "clinic_id"))
    # Rows grouped by sg hold the reading count and n_subjects = 0; rows grouped by subject have null sg and n_subjects = 1.
    partial_counts = (
        with_clinic(
            readings.withColumn("bin", half_hour_bin(F.col("dt"))), clinic_lookup
        )
        .groupingSets([[*keys, "sg"], [*keys, "subject_id"]], *keys, "sg", "subject_id")
        .agg(
            (F.count("*") * F.grouping("subject_id")).alias("n"),
            F.grouping("sg").alias("n_subjects"),
        )
    )
    counts = (
        with_rollup_label(partial_counts, "clinic", EVERYONE)
        .groupBy(*keys, "sg")
        .agg(F.sum("n").alias("n"), F.sum("n_subjects").alias("n_subjects"))
    )
    bins = profiles.compute_bin_percentiles(
        counts, ["clinic"], n_subjects=F.sum("n_subjects")
    )
    return (
        profiles.explode_curves(profiles.curves(bins, ["clinic"]), ["clinic"])
        .drop("x")
        .fillna({"n_subjects": 0})
    )


def compute_cohort_doses(boluses: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute each cohort's manual insulin dose by hour of day, averaged over active subject-days."""
    packed = doses.pack_hours(
        with_cohorts(doses.with_opened_days(doses.hour_totals(boluses)), subjects),
        ["clinic"],
    )
    return packed.select(
        "clinic", "n_days", F.posexplode("hours").alias("hour", "totals")
    ).select(
        "clinic",
        "hour",
        F.col("n_days").alias("n_subject_days"),
        F.coalesce("totals.n_boluses", F.lit(0)).alias("n_boluses"),
        (amount_to_double(F.col("totals.units")) / F.col("n_days")).alias("dose"),
    )


def rank_subjects_by_hypo(
    readings: DataFrame, subjects: DataFrame, top_n: int = 5, min_readings: int = 100
) -> DataFrame:
    """Return the ``top_n`` subjects by fraction of low readings for each clinic and month."""
    n_readings = F.col("n_readings")
    n_hypo = F.col("n_hypo")
    candidates = glucose.monthly_totals(readings).filter(
        (n_readings >= min_readings) & (n_hypo > 0)
    )
    hypo_ratio = n_hypo.cast("decimal(15,0)") / n_readings.cast("decimal(22,0)")
    # Spark also applies the rank limit before the shuffle, so even a large clinic shuffles few rows.
    rank_window = Window.partitionBy("clinic", "month").orderBy(
        hypo_ratio.desc(), "subject_id"
    )
    return (
        with_clinic(candidates, subjects)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "clinic",
            "month",
            "place",
            "subject_id",
            n_readings,
            n_hypo,
            glucose.band_pct(HYPO),
        )
    )
