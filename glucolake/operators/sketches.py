"""Approximate percentiles and distinct counts from mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.functions.dates import half_hour_bin, month_or_undated, quarter_key
from glucolake.operators.cohorts import EVERYONE, with_clinic
from glucolake.operators.history import fill_null_cells
from glucolake.operators.profiles import PERCENTILES
from glucolake.operators.relational import broadcast_if_small, with_rollup_label
from glucolake.operators.typed import with_time
from glucolake.settings import GLOBAL, RECORD_KEY

# Both sizes keep the error several times below the stated tolerances: 1% on rank, 5% on distinct counts.
KLL_SIZE = 1024
HLL_LOG2_BUCKETS = 15


def approx_cohort_profiles(readings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Estimate profile percentiles per cohort, month and half-hour bin.

    Each task builds partial sketches of its readings, so only sketches are shuffled and merged per
    cohort. A subject lookup too large to broadcast uses a shuffle join, where Spark splits skewed subjects.
    """
    keys = ["clinic", "month", "bin"]
    clinic_lookup = broadcast_if_small(subjects.select("subject_id", "clinic_id"))
    clinic_sketches = _build_sketches(
        with_clinic(
            readings.withColumn("bin", half_hour_bin(F.col("dt"))), clinic_lookup
        ),
        keys,
    )
    return _estimate_percentiles(
        with_rollup_label(clinic_sketches, "clinic", EVERYONE), keys
    )


def build_monthly_sketches(readings: DataFrame) -> DataFrame:
    """Build a quantile sketch per subject and month, each at most a few tens of kilobytes."""
    return _build_sketches(readings, ["subject_id", "month"])


def roll_up_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly and overall percentiles per subject using only :func:`build_monthly_sketches` output."""
    by_quarter = sketches.withColumn("period", quarter_key(F.col("month")))
    return _estimate_percentiles(
        with_rollup_label(by_quarter, "period", GLOBAL), ["subject_id", "period"]
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct records and subjects, per month and overall.

    This estimates the row count after a deduplicating merge without shuffling any records.
    """
    monthly_sketches = (
        with_time(fill_null_cells(rows))
        .groupBy(month_or_undated(F.col("dt")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*RECORD_KEY), HLL_LOG2_BUCKETS).alias(
                "n_unique"
            ),
            F.hll_sketch_agg("subject_id", HLL_LOG2_BUCKETS).alias("n_subjects"),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("n_unique", "n_subjects")
    )
    return (
        with_rollup_label(monthly_sketches, "month", GLOBAL)
        .groupBy("month")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _build_sketches(readings: DataFrame, keys: list[str]) -> DataFrame:
    sketch = F.kll_sketch_agg_double("sg", KLL_SIZE)
    return readings.groupBy(*keys).agg(
        F.count("*").alias("n_readings"), sketch.alias("sketch")
    )


def _estimate_percentiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    fractions = F.lit([percent / 100 for percent in PERCENTILES.values()])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", KLL_SIZE), fractions
    )
    merged = sketches.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"), quantiles.alias("values")
    )
    return merged.select(
        *keys,
        "n_readings",
        *(F.col("values")[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )
