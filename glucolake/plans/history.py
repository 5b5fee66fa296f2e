"""The history table: all subjects' records in the standard schema, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.errors import JobError, NoInputError, SchemaMismatchError
from glucolake.functions.dates import month_or_undated
from glucolake.operators.history import (
    FEED_ORDER,
    FROM_EXPORT,
    FROM_HISTORY,
    rebuild_history,
    find_new_records,
)
from glucolake.operators.typed import with_time
from glucolake.settings import CELL_COLUMNS
from glucolake.storage.filesystem import Location
from glucolake.storage.versioned import VERSION, VersionedTable

# Rows are ordered by idx. Rows added since the last rewrite have no idx yet and use export_id and line_no instead.
_POSITION_COLUMN_TYPES = {"idx": "bigint", "export_id": "bigint", "line_no": "int"}


def get_history_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the history table at ``location``, which may not exist yet."""
    return VersionedTable(
        spark,
        location,
        partition_by=["month"],
        owner="subject_id",
        sort_by=["idx", "dt"],
    )


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read a history table, or any Parquet table of records in the standard schema.

    An external table's ``dt`` and ``month`` columns are dropped because their meaning is unknown.
    """
    if not Location(spark, location).exists():
        raise NoInputError(f"no history at {location}")
    table = get_history_table(spark, location)
    df = (
        spark.read.parquet(table.root).drop("dt", "month")
        if table.holds_other_data()
        else table.read()
    )
    missing = [
        name
        for name in ("subject_id", "date_text", "time_text")
        if name not in df.columns
    ]
    if missing:
        raise SchemaMismatchError(
            f"the history at {location} lacks {', '.join(missing)}"
        )
    return df


def import_history(df: DataFrame, location: str) -> DataFrame:
    """Create a history table from existing rows in ``row_id`` order, without deduplicating them."""
    _check_columns(df, ["row_id"])
    table = get_history_table(df.sparkSession, location)
    if table.head():
        raise JobError(f"{location} already holds a history")
    return table.add(
        _to_storage_schema(
            df.withColumns({"idx": F.col("row_id"), "origin": F.lit(FROM_HISTORY)})
        )
    )


def append_exports(export_rows: DataFrame, location: str) -> DataFrame:
    """Append exports and return the history deduplicated and reindexed in time order.

    Only subjects with exports, or with rows imported or added since the last rewrite, are
    read and rewritten. If there are none, nothing is written.
    """
    _check_columns(export_rows, FEED_ORDER)
    table = get_history_table(export_rows.sparkSession, location)
    head = table.head()

    def rebuild(stored_df: DataFrame | None) -> DataFrame:
        stored_order = [
            F.col(VERSION),
            F.coalesce("idx", "export_id"),
            F.coalesce("line_no", F.lit(0)),
        ]
        rebuilt_df = rebuild_history(export_rows, stored_df, stored_order)
        return _to_storage_schema(
            rebuilt_df.withColumn("index_text", F.col("idx").cast("string"))
        )

    if head is None or not head.rewritten:
        return table.replace(rebuild(head and table.read(with_version=True)))
    changed_subjects = export_rows.select("subject_id").union(
        table.read(after=head.rewritten).select("subject_id")
    )
    if not changed_subjects.isEmpty():
        table.revise(rebuild(table.read(with_version=True, touching=changed_subjects)))
    return table.read()


def accumulate_exports(export_rows: DataFrame, location: str) -> DataFrame:
    """Append and return only the records not already in the history. Existing rows are unchanged.

    This is the cheap daily load: it writes only new records, whereas :func:`append_exports` rewrites whole subjects.
    """
    _check_columns(export_rows, FEED_ORDER)
    table = get_history_table(export_rows.sparkSession, location)
    new_records = find_new_records(
        export_rows, table.read(touching=export_rows) if table.head() else None
    )
    return table.add(
        _to_storage_schema(new_records.withColumn("origin", F.lit(FROM_EXPORT)))
    )


def compute_monthly_growth(history: DataFrame) -> DataFrame:
    """Count a history table's initial rows, rows added from exports and total rows per subject and month."""
    return history.groupBy("subject_id", "month").agg(
        F.count_if(F.col("origin") == FROM_HISTORY).alias("n_before"),
        F.count_if(F.col("origin") == FROM_EXPORT).alias("n_added"),
        F.count("*").alias("n_after"),
    )


def _check_columns(df: DataFrame, order_columns: Sequence[str]) -> None:
    """Raise ``SchemaMismatchError`` for missing or unexpected columns, or non-string cell columns."""
    actual = set(df.columns) - {"received_at"}
    expected = {"subject_id", *order_columns, *CELL_COLUMNS}
    if actual != expected:
        raise SchemaMismatchError(
            f"the columns differ from a history's: added {sorted(actual - expected)}, absent {sorted(expected - actual)}"
        )
    non_string_columns = [
        name for name, dtype in df.dtypes if name in CELL_COLUMNS and dtype != "string"
    ]
    if non_string_columns:
        raise SchemaMismatchError(
            f"records are compared as text, but these cells are not text: {non_string_columns}"
        )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    position_columns = [
        (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _POSITION_COLUMN_TYPES.items()
    ]
    month = month_or_undated(F.col("dt")).alias("month")
    return with_time(df).select(
        "subject_id", *position_columns, "origin", "dt", *CELL_COLUMNS, month
    )
