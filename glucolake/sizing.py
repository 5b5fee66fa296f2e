"""Partition sizing that keeps tasks small regardless of table size.

A record takes about 5 bytes in Parquet, 30 in a shuffle and 200 in a sort or a hash table. Spark sizes
tasks by the first two, so with default settings a task needs gigabytes of memory and spills to disk.
Smaller splits only help down to the row group size: a Parquet row group is always read by a single task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.storage.filesystem import Location

# Target Parquet bytes per scan task: under a million records.
SPLIT_BYTES = 4 << 20
# Beyond this many splits, the split size grows instead of the split count.
MAX_SPLITS = 50_000
# If any scan partition exceeds this record count, repartition to about half as many records per partition.
MAX_SCAN_RECORDS = 1_200_000

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_tasks_for(spark: SparkSession, *paths: str) -> None:
    """Tune the session's scan and shuffle partition sizes for the Parquet data at ``paths``.

    Partition sizes are only ever reduced, and are left unchanged for small tables. Adaptive query
    execution coalesces small shuffle partitions and splits join partitions skewed by a single subject.
    """
    n_bytes = _size(spark, *paths)
    if n_bytes <= 2 * SPLIT_BYTES:
        return
    split_size = max(SPLIT_BYTES, n_bytes // MAX_SPLITS)
    _lower_byte_setting(spark, "spark.sql.files.maxPartitionBytes", split_size)
    _lower_byte_setting(spark, "spark.sql.files.openCostInBytes", split_size // 32)
    _lower_byte_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 4 * split_size
    )
    _lower_byte_setting(
        spark,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        4 * split_size,
    )
    _increase_shuffle_partitions(spark, 2 * n_bytes // split_size)


def is_small(spark: SparkSession, path: str) -> bool:
    """Return whether the Parquet data at ``path`` is small enough for a single task."""
    return _size(spark, path) <= 2 * SPLIT_BYTES


def splittable_parquet_options() -> dict[str, str]:
    """Return Parquet write options that limit row groups to the split size, however much a task writes."""
    return {"parquet.block.size": str(SPLIT_BYTES)}


def rebalance_records(df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Bound the partition sizes of a freshly scanned DataFrame, regardless of its row group sizes.

    Repartitions only if a partition is oversized. Runs of 256 consecutive records by the numeric ``order_columns``
    stay together, because adjacent records compress well. Also raises the session's shuffle partitions as needed.
    """
    partition_counts = count_rows_per_partition(df)
    n_partitions = math.ceil(2 * sum(partition_counts) / MAX_SCAN_RECORDS)
    _increase_shuffle_partitions(df.sparkSession, n_partitions)
    if max(partition_counts, default=0) <= MAX_SCAN_RECORDS:
        return df
    return df.repartition(
        n_partitions, *order_columns[:-1], F.shiftright(order_columns[-1], 8)
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    counts_df = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    return [n_rows for _, n_rows in counts_df.collect()]


def _size(spark: SparkSession, *paths: str) -> int:
    locations = (Location(spark, path) for path in paths)
    return sum(location.size() for location in locations if location.exists())


def _increase_shuffle_partitions(spark: SparkSession, n_partitions: int) -> None:
    if n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, n_partitions)


def _lower_byte_setting(spark: SparkSession, setting: str, n_bytes: int) -> None:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(setting).strip().lower()
    ).groups()
    if n_bytes < int(number) * 1024 ** "bkmgtp".index(unit or "b"):
        spark.conf.set(setting, n_bytes)
