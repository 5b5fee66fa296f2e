"""Start ``foreachBatch`` queries that apply micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glucolake.storage.scratch import short_lived_tables


def start(
    stream: DataFrame,
    checkpoint_path: str,
    apply_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on each micro-batch and checkpoints to ``checkpoint_path``.

    The query processes all available data and stops, unless ``trigger_interval`` (e.g. ``"5 minutes"``) is set.
    Intermediate tables are deleted after each micro-batch, so scratch space does not grow over time.
    """

    def apply_batch_with_cleanup(batch: DataFrame, _: int) -> None:
        with short_lived_tables(batch.sparkSession):
            apply_batch(batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
