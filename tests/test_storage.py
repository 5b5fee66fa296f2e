"""Test that writes to versioned tables are atomic and that scratch data is stored in the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from glucolake.errors import (
    ConcurrentWriteError,
    JobError,
    NoInputError,
    SchemaMismatchError,
)
from glucolake.storage import scratch, versioned
from glucolake.storage.filesystem import Location
from glucolake.storage.versioned import VersionedFolder, VersionedTable
from tests.support import final_plan, plan_metrics, collect_sorted_tuples


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value bigint").coalesce(1)


def test_failed_write_preserves_existing_rows_and_retry_succeeds(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "with space"))
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error(F.lit("stopped")).cast("long")
            )
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert [path.rsplit("/", 1)[1] for path in table.superseded()] == [
        "version=1",
        "version=2",
    ]


def test_upsert_replaces_all_rows_for_matching_keys_and_triggers_compaction(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), key=["key"], max_live=2)
    table.add(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)))
    table.add(make_key_value_df(spark, ("a", 4)))
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("b", 3)]
    table.add(make_key_value_df(spark, ("c", 5), ("c", 6)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 4),
        ("b", 3),
        ("c", 5),
        ("c", 6),
    ]
    assert len(table.head().live) == 1


def test_follow_processes_each_row_once_and_rebuilds_after_overwrite(spark, tmp_path):
    source, target = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("source", "follower")
    )
    calls = []

    def update(batch_df, existing_df):
        calls.append((collect_sorted_tuples(batch_df, "value"), existing_df is None))
        return batch_df

    for write, value in ((source.add, 1), (source.add, 2), (source.replace, 3)):
        write(make_key_value_df(spark, ("a", value)))
        target.follow(source, update)
        target.follow(source, update)
    assert calls == [([(1,)], True), ([(2,)], False), ([(3,)], True)]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    assert table.replace(make_key_value_df(spark)).dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    table.add(make_key_value_df(spark, ("007", 1)))
    assert collect_sorted_tuples(table.read()) == [("007", 1)]


def test_missing_table_reads_and_unsafe_writes_are_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(NoInputError):
        table.read()
    with pytest.raises(ConcurrentWriteError), VersionedFolder(
        spark, table.root
    ).new_version():
        table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SchemaMismatchError):
        table.add(make_key_value_df(spark, ("a", 1)).drop("value"))
    with pytest.raises(JobError, match="other data"):
        VersionedTable(spark, str(tmp_path)).replace(make_key_value_df(spark))


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_compaction_bounds_live_versions_without_rebuilding_target_or_rewriting_base(
    spark, tmp_path
):
    source = VersionedTable(spark, str(tmp_path / "source"), max_live=3)
    target = VersionedTable(spark, str(tmp_path / "sums"), key=["key"], max_live=3)
    batch_sizes = []

    def update(batch_df, existing_df):
        batch_sizes.append(batch_df.count())
        return (
            (batch_df if existing_df is None else batch_df.union(existing_df))
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

    source.add(
        spark.range(20_000).select(
            F.col("id").cast("string").alias("key"), F.col("id").alias("value")
        )
    )
    for batch_id in range(8):
        if batch_id % 2 == 0:
            target.follow(source, update)
        source.add(make_key_value_df(spark, ("7", 1)))
        assert source.head().live[0] == 1 and len(source.head().live) <= 3
    target.follow(source, update)
    assert (
        batch_sizes == [20_000, 2, 2, 2, 2]
        and target.head().live[0] == 1
        and len(target.head().live) <= 3
    )
    assert collect_sorted_tuples(target.read().filter("key in ('7', '8')")) == [
        ("7", 15),
        ("8", 8),
    ]


def test_revision_supersedes_older_rows_of_same_owner_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), owner="key", max_live=3)
    table.add(
        spark.range(20_000).select(
            F.col("id").cast("string").alias("key"), F.col("id").alias("value")
        )
    )
    table.add(make_key_value_df(spark, ("1", 10), ("2", 20)))
    table.revise(make_key_value_df(spark, ("1", 11)))
    table.add(make_key_value_df(spark, ("1", 12)))
    assert len(table.head().live) == 2
    assert collect_sorted_tuples(table.read().filter("key in ('1', '2')")) == [
        ("1", 11),
        ("1", 12),
        ("2", 2),
        ("2", 20),
    ]


@pytest.mark.parametrize("n_owners", [1, 60])
def test_read_by_key_prunes_buckets_and_shuffles_only_matching_rows(
    spark, tmp_path, monkeypatch, n_owners
):
    monkeypatch.setattr(versioned, "PARTITIONS_PER_BUCKET", 1)
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    table.add(spark.range(5000).withColumn("value", F.lit(0)))
    table.add(spark.range(2500).withColumn("value", F.lit(1)))
    matched_df = table.read(touching=spark.range(n_owners))
    assert collect_sorted_tuples(matched_df) == [
        (owner, 1) for owner in range(n_owners)
    ]
    assert max(plan_metrics(matched_df, "shuffleRecordsWritten")) == n_owners
    assert table.head().n_buckets == 4
    assert (
        "_bucket"
        in final_plan(matched_df).split("PartitionFilters: [")[1].split("]")[0]
    )


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_tables(spark):
        scoped_df = scratch.materialize(before_df)
    after_df = scratch.materialize(before_df)
    assert [
        Location(spark, df.inputFiles()[0]).exists()
        for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]
