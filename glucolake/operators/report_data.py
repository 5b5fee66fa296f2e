"""Report data sets, derived from two small aggregate tables of the history."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.concurrency import run_together
from glucolake.functions.dates import HOURS_PER_DAY, hour_label, month_label
from glucolake.operators import doses, glucose, profiles, typed
from glucolake.operators.relational import ordered_list
from glucolake.settings import DEFAULT_RULES, GLOBAL, Rules
from glucolake.storage.scratch import materialize

# Headings for the label columns of both report tables, and for the glucose table's metrics.
LABEL_HEADINGS = ("Mois", "Heure")
SUMMARY_HEADINGS = {
    "n_readings": "Lectures",
    "mean_glucose": "Moyenne",
    "gmi": "GMI (%)",
    "hypo_pct": "Hypo <{low} (%)",
    "target_pct": "Cible (%)",
    "hyper_pct": "Hyper >{high} (%)",
}
GLUCOSE_SHEET, DOSE_SHEET = 1, 2


@dataclass(frozen=True)
class ReportData:
    """Aggregate tables of a history and the data sets derived from them.

    ``activity`` holds glucose, dose and period totals, at most 25 rows per subject and month.
    ``curves`` holds one glucose profile per subject and month, plus a GLOBAL profile per subject.
    """

    history: DataFrame
    activity: DataFrame
    rules: Rules = DEFAULT_RULES
    stored_curves: DataFrame | None = None

    @classmethod
    def of(cls, history: DataFrame, rules: Rules = DEFAULT_RULES) -> ReportData:
        """Define the aggregate tables lazily. Each scans the history once when it is evaluated."""
        bolus_hour = F.when(F.col("bolus").isNotNull(), F.col("hour")).alias("hour")
        activity = (
            typed.get_observations(history, rules)
            .groupBy("subject_id", "month", bolus_hour)
            .agg(
                *glucose.reading_total_aggs(),
                *glucose.period_total_aggs(),
                *doses.dose_totals(),
            )
        )
        return cls(history, activity, rules)

    @cached_property
    def curves(self) -> DataFrame:
        if self.stored_curves is not None:
            return self.stored_curves
        return profiles.compute_report_curves(
            typed.get_valid_readings(self.history, self.rules), self.history
        )

    def materialized(self, curves: bool = True) -> ReportData:
        """Materialize the aggregate tables so that derived data sets do not rescan the history."""
        if not curves:
            return replace(self, activity=materialize(self.activity))
        activity, stored_curves = run_together(
            lambda name: materialize(getattr(self, name)), ["activity", "curves"]
        )
        return replace(self, activity=activity, stored_curves=stored_curves)

    def monthly_totals(self) -> DataFrame:
        with_readings = self.activity.filter(F.col("n_readings") > 0)
        return (
            with_readings.repartition("subject_id")
            .groupBy("subject_id", "month")
            .agg(*glucose.rollup_total_aggs())
        )

    def dose_curves(self) -> DataFrame:
        """Return dose curves for subjects with readings, since only those subjects get a report."""
        has_readings = F.max("n_readings").over(Window.partitionBy("subject_id")) > 0
        activity = self.activity.withColumn("reportable", has_readings).filter(
            "reportable"
        )
        no_bolus = F.col("hour").isNull()
        time_keys = {
            "month": F.when(no_bolus, GLOBAL).otherwise(F.col("month")),
            "hour": F.coalesce("hour", F.lit(0)),
        }
        return doses.dose_curves(activity.withColumns(time_keys))

    def period_summary(self) -> DataFrame:
        return glucose.period_summary(self.activity)

    def data_sets(self) -> dict[str, DataFrame]:
        """Return the report's data sets in page order. Dose data sets only include subjects with a manual bolus."""
        monthly_totals = self.monthly_totals()
        is_global = F.col("month") == GLOBAL
        dose_curves = self.dose_curves().filter("has_boluses")
        return {
            "monthly_summary": glucose.monthly_summary(monthly_totals),
            "agp_global": profiles.explode_curves(
                self.curves.filter(is_global).drop("month"), ["subject_id"]
            ),
            "agp_monthly": profiles.explode_curves(
                self.curves.filter(~is_global), ["subject_id", "month"]
            ),
            "median_comparison": profiles.median_comparison(
                self.curves.filter(~is_global)
            ),
            "mean_evolution": glucose.mean_evolution(monthly_totals, self.rules),
            "band_shares": glucose.band_shares(monthly_totals),
            "hourly_dose": doses.hourly_dose(dose_curves),
            "hourly_dose_wide": doses.hourly_dose_wide(dose_curves),
        }

    def payload(self) -> DataFrame:
        """Return one nested row per subject with all chart data; ``doses`` is null without a manual bolus."""
        label = self._label(F.col("month"))
        is_global = F.col("month") == GLOBAL
        agp = F.struct("x", *profiles.PERCENTILES).alias("agp")
        shares = F.struct(
            label,
            F.col("hypo_pct").alias("hypo"),
            F.col("target_pct").alias("cible"),
            F.col("hyper_pct").alias("hyper"),
        )
        period = F.struct(label, agp, "mean_glucose", shares.alias("shares"))
        periods = (
            glucose.monthly_summary(self.monthly_totals())
            .join(profiles.format_chart_curves(self.curves), ["subject_id", "month"])
            .groupBy("subject_id")
            .agg(
                ordered_list("month", period, where=~is_global).alias("months"),
                ordered_list("month", period, where=is_global)[0].alias("whole"),
            )
        )
        medians = F.transform(
            "months", lambda month: _series_struct(month["label"], month["agp"]["med"])
        )
        return periods.join(self._dose_charts(), "subject_id", "left").select(
            "subject_id",
            F.col("whole.agp").alias("agp_global"),
            F.transform(
                "months", lambda month: month.dropFields("mean_glucose", "shares")
            ).alias("agp_monthly"),
            F.struct("whole.agp.x", medians.alias("series")).alias("comparison"),
            F.struct(
                F.col("months.label").alias("labels"),
                F.col("months.mean_glucose").alias("means"),
                F.col("whole.mean_glucose").alias("global"),
            ).alias("mean_evol"),
            F.array_append("months.shares", F.col("whole.shares")).alias("tir"),
            "doses",
        )

    def table_cells(self) -> DataFrame:
        """Return the monthly glucose and hourly dose tables in long format, one row per cell with its position."""
        # GLOBAL sorts after every month key.
        period_no = F.row_number().over(
            Window.partitionBy("subject_id").orderBy("month")
        )
        label = self._label(F.col("month"))
        bounds = {"low": self.rules.target_low, "high": self.rules.target_high}
        headings = F.lit(
            [heading.format(**bounds) for heading in SUMMARY_HEADINGS.values()]
        )
        metrics = F.array(*(F.col(name).cast("double") for name in SUMMARY_HEADINGS))
        index = F.col("place")
        glucose_cells = (
            glucose.monthly_summary(self.monthly_totals())
            .select(
                "subject_id",
                period_no.alias("period_no"),
                label,
                metrics.alias("figures"),
            )
            .select("*", F.posexplode("figures").alias("place", "value"))
            .select(
                "subject_id",
                F.lit(GLUCOSE_SHEET),
                "period_no",
                index + 1,
                "label",
                headings[index],
                "value",
            )
        )
        dose_cells = (
            self.dose_curves()
            .select("subject_id", period_no.alias("period_no"), label, "doses")
            .select("*", F.posexplode("doses").alias("place", "value"))
            .select(
                "subject_id",
                F.lit(DOSE_SHEET),
                index + 1,
                "period_no",
                hour_label(index),
                "label",
                "value",
            )
        )
        column_names = (
            "subject_id",
            "sheet_no",
            "row_no",
            "col_no",
            "row_label",
            "heading",
            "value",
        )
        return glucose_cells.toDF(*column_names).unionByName(
            dose_cells.toDF(*column_names)
        )

    def _dose_charts(self) -> DataFrame:
        series = F.transform(
            "monthly",
            lambda month: _series_struct(self._label(month["month"]), month["doses"]),
        )
        chart = F.struct(
            F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)).alias("hours"),
            series.alias("series"),
            F.col("overall").alias("global"),
        )
        return doses.subject_doses(self.dose_curves().filter("has_boluses")).select(
            "subject_id", chart.alias("doses")
        )

    def _label(self, month: Column) -> Column:
        return month_label(month, self.rules.month_names).alias("label")


def format_cell_text() -> Column:
    """Format the value of a ``table_cells`` row for display, with zero, one or two decimal places."""
    integer, one_decimal, two_decimals = (
        F.col("value").try_cast(f"decimal(38,{scale})").cast("string")
        for scale in range(3)
    )
    formatted = (
        F.when(F.col("sheet_no") == DOSE_SHEET, two_decimals)
        .when(F.col("col_no") > 2, one_decimal)
        .otherwise(integer)
    )
    return F.coalesce(formatted, F.col("value").cast("string"))


def build_table_rows(cells: DataFrame) -> DataFrame:
    """Group ``table_cells`` into table rows, each with its formatted ``numbers`` and the table's ``headings``."""
    label_heading = F.element_at(F.lit(list(LABEL_HEADINGS)), F.col("sheet_no"))
    return cells.groupBy("subject_id", "sheet_no", "row_no", "row_label").agg(
        F.array_prepend(ordered_list("col_no", "heading"), label_heading).alias(
            "headings"
        ),
        ordered_list("col_no", format_cell_text()).alias("numbers"),
    )


def _series_struct(label: Column, values: Column) -> Column:
    return F.struct(label.alias("label"), values.alias("y"))
