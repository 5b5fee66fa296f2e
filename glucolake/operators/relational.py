"""Generic DataFrame operators that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold for tables with a few fixed-width columns (tens of megabytes at this row count).
MAX_BROADCAST_ROWS = 1_000_000


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse a
    cell three or four times. It cannot inline through a generator, so a single-row generator is used.
    The trade-off is that the columns are computed even if nothing downstream uses them.
    """
    return rows.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def with_rollup_label(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to ``label``, so that grouping also produces totals."""
    return rows.withColumn(column, F.explode(F.array(F.col(column), F.lit(label))))


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and computing ``extra_aggs`` per group.

    Uses an aggregate instead of a window so that partial aggregation drops duplicates before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    aggregates = {"_first": F.min(F.struct(*order_by, *value_columns))} | extra_aggs
    first_rows = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return first_rows.select(*keys, "_first.*", *extra_aggs)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup with few rows per key, allowing Spark to split skewed keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream depends on the join's partitioning. A lookup built by grouping on ``keys``
    violates the first condition. Adding a hash of the keys to the join key satisfies both.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (rows, lookup)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def filter_by_changed_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``changes``."""
    return lookup_join(stored, changes.select(*keys).distinct(), keys, "left_semi")


def union_with_stored(
    new_totals: DataFrame, stored: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Union new totals with the stored totals for the same keys, ready for re-aggregation."""
    if stored is None:
        return new_totals
    return new_totals.unionByName(
        filter_by_changed_keys(stored.select(*new_totals.columns), new_totals, keys)
    )


def broadcast_if_small(narrow_rows: DataFrame) -> DataFrame:
    """Count fixed-width rows and hint a broadcast join if within the threshold, else a sort-merge join."""
    return (
        F.broadcast(narrow_rows)
        if narrow_rows.count() <= MAX_BROADCAST_ROWS
        else narrow_rows.hint("merge")
    )


def ordered_list(
    order_by: Column | str, value: Column | str, where: Column | None = None
) -> Column:
    """Aggregate a small group's values into an array sorted by ``order_by``, preserving nulls."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def dense_list(position: str, value: Column, length: int) -> Column:
    """Aggregate values into an array of size ``length`` indexed by ``position``, filling gaps with null."""
    by_position = F.map_from_entries(F.collect_list(F.struct(position, value)))
    positions = F.sequence(F.lit(0), F.lit(length - 1))
    # The outer one-element transform builds the map once, not once per position.
    return F.transform(
        F.array(by_position), lambda values: F.transform(positions, lambda i: values[i])
    )[0]


def assign_join_tiles(
    rows: DataFrame, identifier: str, own: tuple[str, Column], other: tuple[str, Column]
) -> DataFrame:
    """Salt one side of a many-to-many join over a grid of tiles to spread a skewed key across tasks.

    Each axis is a (column name, tile count) pair. A row is hashed to one tile on its ``own`` axis and
    replicated along the ``other``. With the axes swapped for the second side, each pair of rows shares
    exactly one tile.
    """
    (own_name, n_own), (other_name, n_other) = own, other
    salted_rows = rows.withColumn(own_name, F.pmod(F.xxhash64(identifier), n_own))
    return salted_rows.withColumn(
        other_name, F.explode(F.sequence(F.lit(0).cast("long"), n_other - 1))
    )
