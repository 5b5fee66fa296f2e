"""Group accounts that are linked by uploads from the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.operators.components import connected_components
from glucolake.operators.relational import lookup_join
from glucolake.operators.typed import with_time
from glucolake.storage.scratch import materialize


def group_linked_subjects(history: DataFrame) -> DataFrame:
    """Assign each subject to the group of subjects transitively connected by shared devices.

    Each subject of a device is linked only to the device's owner, its lowest subject ID. This avoids
    pairwise edges: a serial shared by a million accounts adds a million edges instead of half a trillion.
    """
    serial = F.when(
        F.col("dt").isNotNull(), F.nullif("device_serial", F.lit(""))
    ).alias("serial")
    subject_serials = materialize(
        with_time(history).select("subject_id", serial).distinct()
    )
    device_usage = subject_serials.filter(F.col("serial").isNotNull())
    owners = device_usage.groupBy("serial").agg(F.min("subject_id").alias("owner"))
    edges = lookup_join(device_usage, owners, ["serial"]).select(
        F.lit(0).cast("long"), "subject_id", "owner"
    )
    labels = connected_components(edges.toDF("scope", "a", "b")).select(
        F.col("node").alias("subject_id"), "component"
    )
    device_counts = owners.groupBy(F.col("owner").alias("subject_id")).agg(
        F.count("*").alias("n_owned")
    )
    memberships = (
        subject_serials.select("subject_id")
        .distinct()
        .join(labels, "subject_id", "left")
    )
    memberships = memberships.withColumn(
        "component", F.coalesce("component", "subject_id")
    )
    groups = (
        memberships.join(device_counts, "subject_id", "left")
        .groupBy("component")
        .agg(
            F.min("subject_id").alias("group_id"),
            F.count("*").alias("n_subjects"),
            F.coalesce(F.sum("n_owned"), F.lit(0)).alias("n_devices"),
        )
    )
    return lookup_join(memberships, groups, ["component"]).drop("component")
