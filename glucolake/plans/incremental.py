"""Report tables maintained incrementally from the history, updating only the rows affected by new records.

Each stores additive totals alongside its published metrics. An update adds the totals of the new records
to the stored ones and never rescans old records, even when late data revises an old month.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.concurrency import run_together
from glucolake.operators import doses, glucose, profiles, typed
from glucolake.operators.relational import union_with_stored
from glucolake.operators.report_data import ReportData
from glucolake.plans.history import accumulate_exports, get_history_table
from glucolake.plans.merge import merge_table, read_merge
from glucolake.settings import DEFAULT_RULES, Rules
from glucolake.storage.versioned import VersionedTable

SUBJECT_KEY = ["subject_id"]
SUBJECT_BIN_KEY = ["subject_id", "bin"]
SUBJECT_MONTH_KEY = ["subject_id", "month"]


class MonthlySummary:
    """The monthly glucose summary, upserted by subject and month."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = VersionedTable(spark, f"{location}/summary", key=SUBJECT_MONTH_KEY)
        self.rules = rules

    def relevant(self, df: DataFrame) -> DataFrame:
        return typed.get_valid_readings(df, self.rules)

    def follow(self, history: VersionedTable) -> None:
        self.table.follow(history, self._updated)

    def read(self) -> DataFrame:
        return self.table.read().select(*SUBJECT_MONTH_KEY, *glucose.SUMMARY_COLUMNS)

    def _updated(self, new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        new_totals = glucose.with_global_totals(
            glucose.monthly_totals(self.relevant(new_df))
        )
        totals = (
            union_with_stored(new_totals, stored_df, SUBJECT_MONTH_KEY)
            .groupBy(*SUBJECT_MONTH_KEY)
            .agg(*glucose.rollup_total_aggs())
        )
        return totals.select(
            *SUBJECT_MONTH_KEY,
            *glucose.summary_columns(),
            "sum_sg",
            "n_hypo",
            "n_hyper",
        )


class DailyProfile:
    """The daily glucose profile over the whole history. Only half-hour bins with new readings are recomputed."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.histograms = VersionedTable(
            spark, f"{location}/histograms", key=SUBJECT_BIN_KEY
        )
        self.table = VersionedTable(spark, f"{location}/profile", key=SUBJECT_KEY)
        self.rules = rules

    def relevant(self, df: DataFrame) -> DataFrame:
        return typed.get_valid_readings(df, self.rules)

    def follow(self, history: VersionedTable) -> None:
        self.histograms.follow(history, self._updated)
        self.table.follow(self.histograms, self._redrawn)

    def read(self) -> DataFrame:
        return self.table.read()

    def _updated(self, new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        new_histograms = profiles.build_histogram(self.relevant(new_df), SUBJECT_KEY)
        return profiles.merge_histograms(
            union_with_stored(new_histograms, stored_df, SUBJECT_BIN_KEY), SUBJECT_KEY
        )

    @staticmethod
    def _redrawn(changed_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        bins = profiles.compute_bin_percentiles(changed_df, SUBJECT_KEY)
        if stored_df is not None:
            bins = bins.unionByName(stored_df.join(bins, SUBJECT_BIN_KEY, "left_anti"))
        return profiles.explode_curves(
            profiles.curves(bins, SUBJECT_KEY), SUBJECT_KEY
        ).drop("x")


class HourlyDoses:
    """The hourly manual doses per month and overall, upserted by subject."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.totals = VersionedTable(spark, f"{location}/dose_totals", key=SUBJECT_KEY)
        self.table = VersionedTable(spark, f"{location}/doses", key=SUBJECT_KEY)
        self.rules = rules

    def relevant(self, df: DataFrame) -> DataFrame:
        return typed.get_manual_boluses(df, self.rules)

    def follow(self, history: VersionedTable) -> None:
        self.totals.follow(history, self._updated)
        self.table.follow(
            self.totals,
            lambda changed_df, _: doses.hourly_dose(doses.dose_curves(changed_df)),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("hour_label")

    def _updated(self, new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        return doses.added_hour_totals(
            union_with_stored(
                doses.hour_totals(self.relevant(new_df)), stored_df, SUBJECT_KEY
            )
        )


IncrementalTable = MonthlySummary | DailyProfile | HourlyDoses


def upsert_summary(
    export_rows: DataFrame,
    history_path: str,
    location: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append exports to a history and update its stored monthly summary.

    Returns the full summary, with a ``change`` column marking each row as inserted, updated or unchanged.
    """
    spark = export_rows.sparkSession
    summary = MonthlySummary(spark, location, rules)
    history_table = get_history_table(spark, history_path)
    if summary.table.head() is None:
        summary.follow(history_table)
    before_df = summary.read().select(
        *SUBJECT_MONTH_KEY, F.col("n_readings").alias("n_before")
    )
    accumulate_exports(export_rows, history_path)
    summary.follow(history_table)
    change_type = F.when(F.col("n_before").isNull(), "inserted").when(
        F.col("n_before") < F.col("n_readings"), "updated"
    )
    after_df = summary.read().join(before_df, SUBJECT_MONTH_KEY, "left")
    return after_df.withColumn("change", change_type.otherwise("unchanged")).drop(
        "n_before"
    )


def refresh_history_aggregates(
    spark: SparkSession, history_path: str, rules: Rules = DEFAULT_RULES
) -> ReportData:
    """Refresh the report aggregates stored alongside a history, rereading only changed subjects."""
    return _refresh_aggregates(
        get_history_table(spark, history_path), lambda df: df, rules
    )


def refresh_merge_aggregates(
    spark: SparkSession, merge_path: str, rules: Rules = DEFAULT_RULES
) -> ReportData:
    """Refresh the report aggregates of a stored merge, resolving columns from each subject's own header."""
    merged = read_merge(spark, merge_path)
    return _refresh_aggregates(
        merge_table(spark, merge_path),
        lambda df: replace(merged, records=df).standard_rows(),
        rules,
    )


def _refresh_aggregates(
    source: VersionedTable, standardize: Callable[[DataFrame], DataFrame], rules: Rules
) -> ReportData:
    aggregates_dir = f"{source.root}/_digests/{hashlib.sha256(repr(rules).encode()).hexdigest()[:16]}"

    def refresh_aggregate(name: str) -> DataFrame:
        def recompute(changed_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
            df = changed_df if stored_df is None else source.read(touching=changed_df)
            return getattr(ReportData.of(standardize(df), rules), name)

        table = VersionedTable(
            source.spark, f"{aggregates_dir}/{name}", key=SUBJECT_KEY
        )
        table.follow(source, recompute, redoes_owners=True)
        return table.read()

    activity, curves = run_together(refresh_aggregate, ["activity", "curves"])
    return ReportData(standardize(source.read()), activity, rules, curves)
