"""Input table schemas and readers. Each table is ``<folder>/<name>.parquet``, a single file or a folder of files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from glucolake.settings import CELL_COLUMNS
from glucolake.sizing import (
    is_small,
    count_rows_per_partition,
    size_tasks_for,
    rebalance_records,
)

_CELL_COLUMNS = ", ".join(f"{name} string" for name in CELL_COLUMNS)

SCHEMAS = {
    "history_rows": f"row_id bigint, subject_id bigint, {_CELL_COLUMNS}",
    "export_rows": f"export_id bigint, line_no int, subject_id bigint, received_at timestamp_ntz, {_CELL_COLUMNS}",
    "export_files": "file_id bigint, subject_id bigint, file_path string, landed_at timestamp_ntz, file_text string",
    "fetch_requests": (
        "request_id bigint, subject_id bigint, requested_at timestamp_ntz, start_text string, end_text string"
    ),
    "merge_inputs": "input_id bigint, subject_id bigint, input_item string",
    "subjects": "subject_id bigint, clinic_id bigint, target_low int, target_high int",
}

FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` under ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, tuning partition sizes to the size of the table."""
    size_tasks_for(spark, table_path(folder, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_records(
    spark: SparkSession, folder: str, name: str, order_columns: Sequence[str]
) -> DataFrame:
    """Read a record-level table, repartitioning by ``order_columns`` if its row groups are too large for a task."""
    df = read_table(spark, folder, name)
    return (
        df
        if is_small(spark, table_path(folder, name))
        else rebalance_records(df, order_columns)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an input table as a Parquet file stream, with at most ``files_per_batch`` files per micro-batch."""
    size_tasks_for(spark, table_path(folder, name))
    # The file stream source treats a plain path as a folder, whereas a glob can also match a single file.
    escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(folder))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned table of file contents to the core count or split count, whichever is larger.

    A megabyte of compressed text holds 100,000 records to parse. A large table skips the shuffle if none
    of its partitions is empty. An empty partition suggests that another read a row group spanning many splits.
    """
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    n_splits = files_df.rdd.getNumPartitions()
    if n_splits > n_cores and len(count_rows_per_partition(files_df)) == n_splits:
        return files_df
    return files_df.repartition(max(n_cores, n_splits), "file_id")
