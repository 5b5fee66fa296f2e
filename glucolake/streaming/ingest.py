"""Streaming ingestion of new records into a stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glucolake.operators.history import FEED_ORDER
from glucolake.plans.history import accumulate_exports
from glucolake.plans.landings import apply_files, ingest_new_files
from glucolake.sizing import rebalance_records
from glucolake.sources.folders import read_export_files
from glucolake.sources.tables import repartition_files
from glucolake.storage.scratch import scratch_path
from glucolake.streaming.batches import start


def ingest_rows(
    export_rows: DataFrame, history_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append streamed export rows that are not yet in the history, however late they arrive."""

    def apply_batch(batch: DataFrame) -> None:
        accumulate_exports(rebalance_records(batch, FEED_ORDER), history_path)

    return start(
        export_rows, f"{history_path}/_row_stream", apply_batch, trigger_interval
    )


def ingest_files(
    export_files: DataFrame, history_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append new records from a stream of export files, quarantining files without the standard header."""

    def apply_batch(batch: DataFrame) -> None:
        apply_files(repartition_files(batch), history_path, accumulate_exports)

    return start(
        export_files, f"{history_path}/_file_stream", apply_batch, trigger_interval
    )


def ingest_folder(
    spark: SparkSession,
    exports_path: str,
    history_path: str,
    subject_id: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append new records from a folder of text files, where a retried download reuses the same file name.

    Spark's file stream source reads each path only once, so a rate source is used just to trigger polling.
    Each trigger lists the folder and compares it with the history's ledger by path, modification time and length.
    """

    def poll_folder(_: DataFrame) -> None:
        ingest_new_files(
            read_export_files(spark, exports_path, subject_id),
            history_path,
            accumulate_exports,
        )

    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(
        rate_stream, scratch_path(spark, "clock"), poll_folder, trigger_interval
    )
