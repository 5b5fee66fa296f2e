"""Deduplicate export rows in the standard schema and merge them into a history.

Two rows of a subject are duplicates if their nine content columns hold the same text, treating null
as empty. Grouping and joining on the full record key avoids skew even for a single huge account,
and partial aggregation collapses duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.functions.dates import (
    to_epoch_seconds,
    month_key,
    month_or_undated,
    format_date_time_cells,
)
from glucolake.operators import relational
from glucolake.operators.numbering import number_rows
from glucolake.operators.relational import keep_first
from glucolake.operators.typed import with_time
from glucolake.settings import CONTENT_COLUMNS, RECORD_KEY

FEED_ORDER = ("export_id", "line_no")
FROM_EXPORT, FROM_HISTORY = "export", "history"


def fill_null_cells(rows: DataFrame) -> DataFrame:
    """Replace nulls in the content columns with empty strings, so records can be compared with plain equality."""
    return rows.fillna("", list(CONTENT_COLUMNS))


def deduplicate_exports(export_rows: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record, with its source export, line number and original Index."""
    return keep_first(
        fill_null_cells(export_rows).select(*RECORD_KEY, *FEED_ORDER, "index_text"),
        RECORD_KEY,
        FEED_ORDER,
    )


def union_exports(export_rows: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_exports` and count the exports that contain each record."""
    rows = fill_null_cells(export_rows).select(*RECORD_KEY, *FEED_ORDER, "index_text")
    return (
        keep_first(rows, [*RECORD_KEY, "export_id"], ["line_no"])
        .groupBy(*RECORD_KEY)
        .agg(
            F.min(F.struct(*FEED_ORDER, "index_text")).alias("first"),
            F.count("*").alias("n_exports"),
        )
        .select(
            "first.export_id",
            "first.line_no",
            "subject_id",
            "first.index_text",
            *CONTENT_COLUMNS,
            "n_exports",
        )
    )


def find_new_records(export_rows: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return the first occurrence of each exported record not in the history, regardless of age, with its ``dt``."""
    new_records = deduplicate_exports(export_rows)
    if history is not None:
        existing_keys = (
            _prune_history_to_export_dates(export_rows, fill_null_cells(history))
            .select(*RECORD_KEY)
            .distinct()
        )
        # Both sides are already partitioned by the record key. The hint keeps a well-compressed history,
        # which looks small on disk, from being broadcast.
        new_records = new_records.join(
            existing_keys.hint("merge"), list(RECORD_KEY), "left_anti"
        )
    return with_time(new_records).select(
        *FEED_ORDER, "subject_id", "index_text", "dt", *CONTENT_COLUMNS
    )


def rebuild_history(
    export_rows: DataFrame, history: DataFrame | None, stored_order: Sequence[Column]
) -> DataFrame:
    """Merge exports into the history, deduplicate, and assign ``idx`` in time order with undated rows last.

    Export rows sort before history rows, so they take precedence in deduplication and come first
    among rows with the same timestamp. ``stored_order`` is the history's own sort key: three numeric
    columns, the first of which must be positive.
    """
    # The timestamp is derived from the content. Including it in the key avoids reparsing it for stored rows.
    dedup_key = ["subject_id", "dt", *CONTENT_COLUMNS]
    order_columns = ["_turn", "_major", "_minor"]
    # Text that can be rebuilt from the timestamp is nulled for the shuffle, then restored. No other cell is null.
    canonical_text = format_date_time_cells(F.col("dt"))
    nulled_columns = {
        name: F.nullif(name, text) for name, text in canonical_text.items()
    }
    restored_columns = {
        name: F.coalesce(name, text) for name, text in canonical_text.items()
    }

    def prepare_for_union(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
        return (
            with_time(fill_null_cells(rows))
            .withColumns(nulled_columns)
            .select(*dedup_key, *order)
            .toDF(*dedup_key, *order_columns)
        )

    rows, subjects = prepare_for_union(
        export_rows, [F.lit(0), *map(F.col, FEED_ORDER)]
    ), export_rows.select("subject_id")
    if history is not None:
        rows, subjects = rows.union(
            prepare_for_union(history, stored_order)
        ), subjects.union(history.select("subject_id"))
    numbered = number_rows(
        rows,
        [F.asc_nulls_last("dt"), *order_columns],
        "idx",
        prepare=lambda df: keep_first(df, dedup_key, order_columns),
        sizes=subjects.groupBy("subject_id").count(),
    )
    origin = F.when(F.col("_turn") == 0, FROM_EXPORT).otherwise(FROM_HISTORY)
    return numbered.withColumns(restored_columns).select(
        "subject_id", "idx", origin.alias("origin"), "dt", *CONTENT_COLUMNS
    )


def count_late_records(export_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Count new and late-arriving records per subject and month. Late ones predate their device's latest stored row."""
    device_key = ["subject_id", "device_serial"]
    epoch_seconds = to_epoch_seconds(F.col("dt"))
    high_watermarks = (
        with_time(fill_null_cells(history))
        .groupBy(*device_key)
        .agg(F.max("dt").alias("history_end"))
    )
    lateness = F.when(
        F.col("dt") < F.col("history_end"),
        to_epoch_seconds(F.col("history_end")) - epoch_seconds,
    )
    return (
        relational.lookup_join(
            find_new_records(export_rows, history).filter(F.col("dt").isNotNull()),
            high_watermarks,
            device_key,
        )
        .groupBy("subject_id", month_key(F.col("dt")).alias("month"))
        .agg(
            F.count("*").alias("n_new"),
            F.count(lateness).alias("n_late"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def _prune_history_to_export_dates(
    export_rows: DataFrame, history: DataFrame
) -> DataFrame:
    """Filter out history rows that cannot match any export row before the history is shuffled.

    Duplicates share their subject and date text. A history partitioned by month is pruned to the
    months present in the exports. If the exports' distinct subject-day keys are few enough to
    broadcast, a semi-join on them filters it further; a larger batch skips that step.
    """
    day_key = F.xxhash64("subject_id", "date_text").alias("_day_key")
    normalized_exports = fill_null_cells(export_rows)
    if "month" in history.columns:
        by_month = with_time(normalized_exports).groupBy(
            month_or_undated(F.col("dt")).alias("month")
        )
        n_keys_by_month = dict(by_month.agg(F.count_distinct(day_key)).collect())
        history = history.filter(F.col("month").isin(list(n_keys_by_month)))
        n_keys = sum(n_keys_by_month.values())
    else:
        n_keys = normalized_exports.select(day_key).distinct().count()
    if n_keys > relational.MAX_BROADCAST_ROWS:
        return history
    return history.select("*", day_key).join(
        F.broadcast(normalized_exports.select(day_key).distinct()),
        "_day_key",
        "left_semi",
    )
