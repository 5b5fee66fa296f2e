"""Scratch space that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from glucolake.errors import JobError
from glucolake.storage.filesystem import Location

# Session config key for the folder where queries write models, documents and quarantined data.
OUTPUT_SETTING = "spark.glucolake.output.dir"
# Parquet write options for records. Writer version 2 delta-encodes sequence numbers and timestamps.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise JobError("set spark.checkpoint.dir to a folder that every executor can reach")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder, which is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    shared_root = shared_folder(spark)
    with _lock:
        if (app_id, shared_root) not in _application_folders:
            folder = Location(spark, f"{shared_root}/glucolake-{uuid.uuid4().hex}")
            folder.create_temporary()
            _application_folders[app_id, shared_root] = folder.uri
    return f"{_application_folders[app_id, shared_root]}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """Return the path for a query output: under ``OUTPUT_SETTING`` if set, otherwise in scratch space."""
    folder = spark.conf.get(OUTPUT_SETTING, None)
    return f"{folder}/{name}" if folder else scratch_path(spark, name)


def write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` in scratch space with the given Parquet ``options``, truncating their lineage.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it is columnar and has a
    known size, so downstream steps benefit from column pruning and accurate planner statistics.
    """
    folder = _step_folder.get()
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else scratch_path(rows.sparkSession, "rows")
    )
    return write_and_read(rows, path, **options)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. For steps that write their own output."""
    with Location(spark, scratch_path(spark, "step")).temporarily() as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)
