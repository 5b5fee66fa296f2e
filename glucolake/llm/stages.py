"""Sequential pipeline runner in which each stage reads the persisted output of the previous stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from glucolake.storage.scratch import short_lived_tables
from glucolake.storage.versioned import VersionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Run each stage, commit it as Parquet to ``<output_dir>/<name>/version=N``, and return the outputs by name.

    With ``resume``, a stage is skipped if its output was built from the current upstream version, so an
    interrupted run continues where it stopped. This assumes the input is unchanged. Without ``resume``, all
    stages are rerun. A stage's intermediate tables are released once its output is committed.
    """
    spark = docs.sparkSession
    results = {}
    source_version = 0
    for name, stage in stages:
        stage_output = VersionedFolder(spark, f"{output_dir}/{name}")
        head = stage_output.head()
        if not (resume and head and head.source_version == source_version):
            with short_lived_tables(spark), stage_output.new_version(
                source_version=source_version
            ) as path:
                stage(spark, docs, data_dir).write.parquet(path)
            resume = False
        results[name] = docs = spark.read.parquet(stage_output.current())
        source_version = stage_output.head().version
    return results
