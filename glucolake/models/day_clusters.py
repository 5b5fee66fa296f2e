"""K-means clustering of daily glucose profiles, pooled across all subjects."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.functions.numbers import exact_sum
from glucolake.operators.numbering import number_by_range_partition
from glucolake.operators.relational import ordered_list, with_columns_once
from glucolake.operators.series import SERIES_KEY
from glucolake.storage.scratch import materialize
from glucolake.storage.versioned import VersionedTable

BLOCK_HOURS = 3
N_BLOCKS = 24 // BLOCK_HOURS
DAY_KEYS = (*SERIES_KEY, "day")

# Training stops when an iteration reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 1e-3
MAX_PASSES = 30

Centroids = list[list[float]]


def day_profiles(readings: DataFrame) -> DataFrame:
    """Return the mean glucose of each three-hour block as ``profile``, for days with readings in all eight."""
    return (
        readings.groupBy(*DAY_KEYS, F.floor(F.col("hour") / BLOCK_HOURS).alias("block"))
        .agg((exact_sum(F.col("sg")).cast("double") / F.count("*")).alias("mean"))
        .groupBy(*DAY_KEYS)
        .agg(ordered_list("block", "mean").alias("profile"))
        .filter(F.size("profile") == N_BLOCKS)
    )


def cluster_days(
    profiles: DataFrame,
    location: str,
    n_clusters: int = 4,
    max_iterations: int = MAX_PASSES,
) -> DataFrame:
    """Assign each day a ``cluster``, numbered from low to high glucose, and its ``distance`` to the centroid.

    Clusters are initialized by splitting the days into equal-sized groups by mean glucose. Each iteration
    can only improve on that, and the initialization is deterministic. The centroids are saved at
    ``location``, along with whether training ``converged`` within ``max_iterations``.
    """
    days = materialize(profiles)
    centroids, converged = _fit_kmeans(days, n_clusters, max_iterations)
    assigned = _assign_clusters(days, centroids)
    means, _ = _compute_centroids_and_cost(assigned)
    sorted_groups = sorted(means, key=lambda group: (sum(means[group]), means[group]))
    final_centroids = _centroids_literal([means[group] for group in sorted_groups])
    centroids_df = days.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(final_centroids).alias("cluster", "mean_profile")
    )
    VersionedTable(days.sparkSession, location).replace(
        centroids_df.withColumn("converged", F.lit(converged))
    )
    cluster = (
        F.array_position(F.lit(sorted_groups).cast("array<int>"), F.col("group")) - 1
    ).cast("int")
    distance = F.sqrt(_squared_distance(final_centroids[cluster]))
    return assigned.select(
        *DAY_KEYS, "profile", cluster.alias("cluster"), distance.alias("distance")
    )


def _fit_kmeans(
    days: DataFrame, n_clusters: int, max_iterations: int
) -> tuple[Centroids, bool]:
    profile_sum = sum(F.col("profile")[block] for block in range(N_BLOCKS))
    ranked_days = number_by_range_partition(
        days.withColumn("level", profile_sum), [], ["level", *DAY_KEYS], "place"
    )
    initial_group = F.floor(F.col("place") * n_clusters / max(days.count(), 1))
    means, _ = _compute_centroids_and_cost(
        ranked_days.withColumns({"group": initial_group, "squared": F.lit(0.0)})
    )
    centroids, cost = list(means.values()), math.inf
    for _ in range(max_iterations):
        assigned = _assign_clusters(days, centroids)
        previous_cost = cost
        means, cost = _compute_centroids_and_cost(assigned)
        centroids = list(means.values())
        if len(centroids) < n_clusters and cost > 1e-9:
            # Reinitialize an empty cluster with the day farthest from its centroid.
            centroids.append(
                assigned.orderBy(F.desc("squared"), *DAY_KEYS).first().profile
            )
        elif cost >= previous_cost * (1 - _TOLERANCE):
            return centroids, True
    return centroids, False


def _assign_clusters(days: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``group``, the index of the nearest centroid, and the ``squared`` distance to it."""
    with_distances = with_columns_once(
        days, distances=F.transform(_centroids_literal(centroids), _squared_distance)
    )
    min_distance = F.array_min("distances")
    return with_distances.withColumns(
        {
            "group": (F.array_position("distances", min_distance) - 1).cast("int"),
            "squared": min_distance,
        }
    )


def _compute_centroids_and_cost(
    assigned: DataFrame,
) -> tuple[dict[int, list[float]], float]:
    """Return the mean profile of each group and the sum of all squared distances."""
    mean = F.array(*(F.avg(F.col("profile")[block]) for block in range(N_BLOCKS)))
    rows = sorted(assigned.groupBy("group").agg(mean, F.sum("squared")).collect())
    return {group: profile for group, profile, _ in rows}, sum(
        cost for _, _, cost in rows
    )


def _squared_distance(centre: Column) -> Column:
    return F.aggregate(
        F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return F.lit(centroids).cast("array<array<double>>")
