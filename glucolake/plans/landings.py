"""Incremental ingestion of landed files into a history table, reading each landing once.

A ledger alongside the history tracks processed landings. It is written last, and applying a
file is idempotent, so an interrupted run can be completed by repeating the same call.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.concurrency import run_together
from glucolake.operators import exports
from glucolake.operators.exports import FILE_KEY
from glucolake.operators.relational import broadcast_if_small
from glucolake.storage.scratch import materialize
from glucolake.storage.versioned import VersionedTable

AddRows = Callable[[DataFrame, str], object]


def get_rejected_table(spark: SparkSession, history_path: str) -> VersionedTable:
    """Return the table of rejected landings and rejection reasons for the history at ``history_path``."""
    return VersionedTable(spark, f"{history_path}/_refused", key=FILE_KEY)


def apply_files(files: DataFrame, history_path: str, add_rows: AddRows) -> DataFrame:
    """Ingest files with the standard header using ``add_rows``, quarantine the rest, and return both."""
    parsed_files = exports.split_files(exports.validate_standard_headers(files))
    writes = [
        partial(add_rows, exports.standard_rows(parsed_files), history_path),
        partial(
            get_rejected_table(files.sparkSession, history_path).add,
            exports.get_rejected_files(parsed_files).distinct(),
        ),
    ]
    run_together(call, writes)
    return parsed_files


def ingest_new_files(files: DataFrame, history_path: str, add_rows: AddRows) -> bool:
    """Run :func:`apply_files` on landings not yet in the ledger. Return False without writing if there are none."""
    ledger = VersionedTable(files.sparkSession, f"{history_path}/_landings")
    landing_key = F.struct(
        *FILE_KEY, F.xxhash64("file_path").alias("path_hash"), "landed_at"
    ).alias("landing")
    if ledger.head():
        landings = files.filter(exports.needs_validation()).select(landing_key)
        new_landings = materialize(landings.join(ledger.read(), "landing", "left_anti"))
        # The files table grows over time, so scan only from the earliest new landing onward.
        min_landed_at = new_landings.agg(
            F.min("landing.landed_at").cast("string")
        ).first()[0]
        if min_landed_at is None:
            return False
        recent_files = files.filter(
            F.col("landed_at") >= F.lit(min_landed_at).cast("timestamp_ntz")
        )
        files = (
            recent_files.select("*", landing_key)
            .join(broadcast_if_small(new_landings), "landing", "left_semi")
            .drop("landing")
        )
    ledger.add(apply_files(files, history_path, add_rows).select(landing_key))
    return True
