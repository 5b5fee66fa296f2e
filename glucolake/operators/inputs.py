"""Resolve the folders, glob patterns and file names that subjects list into an ordered list of files.

Items are matched to paths using only equi-joins. Each item is converted to a literal prefix and a regex,
and the regex is evaluated only against the subject's paths that start with that prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.functions.paths import (
    is_glob,
    literal_prefix,
    escape_regex,
    glob_to_regex,
)
from glucolake.functions.text import template
from glucolake.operators.numbering import number_rows
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

FOUND, MISSING = "found", "missing"


def resolve_inputs(items: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per subject and matched path, numbered ``file_ord`` in input order, and one per missing item.

    A folder, or ``.`` for the subject's root, expands to the ``.csv`` files directly in it. A glob expands to
    its matches, possibly none. A path matched more than once keeps its first position.
    """
    paths = files.select("subject_id", "file_path").distinct()
    target = F.regexp_replace(F.regexp_replace("input_item", r"\A\./", ""), r"/\z", "")
    patterns = materialize(
        _with_path_patterns(items.withColumn("target", target), paths)
    )
    file_counts = files.groupBy("subject_id").count()
    found = number_rows(
        _match_paths(patterns, paths),
        ["input_id", "file_path"],
        "file_ord",
        sizes=file_counts,
    )
    missing = patterns.filter(F.col("prefix").isNull()).select(
        "input_id",
        F.col("input_item").alias("file_path"),
        "subject_id",
        F.lit(MISSING).alias("status"),
    )
    return missing.unionByName(
        found.withColumn("status", F.lit(FOUND)), allowMissingColumns=True
    )


def get_latest_file_versions(landed_files: DataFrame) -> DataFrame:
    """Return the most recently landed ``file_id`` for each subject and path."""
    latest_file_id = F.max_by("file_id", F.struct("landed_at", "file_id"))
    return landed_files.groupBy("subject_id", "file_path").agg(
        latest_file_id.alias("file_id")
    )


def _with_path_patterns(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Add the ``prefix`` and ``regex`` that match each item's paths. ``prefix`` is null for a missing item."""
    segments = F.split("file_path", "/")
    path_and_ancestors = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    existing = (
        paths.withColumn("target", F.explode(path_and_ancestors))
        .groupBy("subject_id", "target")
        .agg(F.bool_or(F.col("target") != F.col("file_path")).alias("is_folder"))
    )
    target = F.col("target")
    is_folder = F.col("is_folder")
    is_root = F.col("input_item").isin(".", "./")
    prefix = (
        F.when(is_root, "")
        .when(is_folder, F.concat(target, F.lit("/")))
        .when(is_glob(target), literal_prefix(target))
        .when(is_folder.isNotNull(), target)
    )
    child_csv_regex = template(r"\A{}[^/]*\.csv\z", escape_regex(prefix))
    regex = F.when(is_root | is_folder, child_csv_regex).otherwise(
        glob_to_regex(target)
    )
    return lookup_join(items, existing, ["subject_id", "target"]).withColumns(
        {"prefix": prefix, "regex": regex}
    )


def _match_paths(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each path that matches a pattern, with the lowest matching ``input_id``."""
    valid_patterns = patterns.filter(F.col("prefix").isNotNull())
    distinct_patterns = valid_patterns.groupBy("subject_id", "prefix", "regex").agg(
        F.min("input_id").alias("input_id")
    )
    prefix_lengths = valid_patterns.groupBy("subject_id").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("file_path", length))
    )
    candidates = lookup_join(paths, prefix_lengths, ["subject_id"], "inner").select(
        "subject_id", "file_path", F.explode(prefixes).alias("prefix")
    )
    return (
        lookup_join(candidates, distinct_patterns, ["subject_id", "prefix"], "inner")
        .filter(F.regexp_like("file_path", F.col("regex")))
        .groupBy("subject_id", "file_path")
        .agg(F.min("input_id").alias("input_id"))
    )
