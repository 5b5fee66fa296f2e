"""Streaming queries that incrementally update report tables from the feed of overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glucolake.operators.history import FEED_ORDER
from glucolake.plans.history import accumulate_exports, get_history_table
from glucolake.plans.incremental import IncrementalTable
from glucolake.sizing import rebalance_records
from glucolake.streaming.batches import start


def maintain_table(
    export_rows: DataFrame,
    table: IncrementalTable,
    history_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``table`` from a stream of export rows, counting each record once.

    Relevant records accumulate in a history table at ``history_path``, from which ``table`` is refreshed.
    """

    def apply_batch(batch_df: DataFrame) -> None:
        accumulate_exports(
            table.relevant(rebalance_records(batch_df, FEED_ORDER)).select(
                *batch_df.columns
            ),
            history_path,
        )
        table.follow(get_history_table(export_rows.sparkSession, history_path))

    return start(export_rows, f"{history_path}/_stream", apply_batch, every)
