"""Versioned outputs with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new ``version=N`` folder and becomes visible only once its ``_COMMITTED`` marker exists.
Nothing is overwritten or deleted, which also lets a job read a table while writing its next version.
``superseded`` lists obsolete folders for cleanup under the deployment's retention policy.
Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glucolake.errors import (
    ConcurrentWriteError,
    JobError,
    NoInputError,
    SchemaMismatchError,
)
from glucolake.operators.relational import broadcast_if_small
from glucolake.sizing import size_tasks_for, splittable_parquet_options
from glucolake.storage.filesystem import Location
from glucolake.storage.scratch import COMPACT

VERSION = "version"
MAX_LIVE_VERSIONS = 32
# Shuffle partitions per bucket for a new table. The session's shuffle partition count is a proxy for data volume.
PARTITIONS_PER_BUCKET = 128
# Up to this many buckets, each task writes its own file per bucket. Above it, shuffle first to avoid small files.
MAX_UNSHUFFLED_BUCKETS = 8
# Up to this many owners are selected with an IN filter, which is pushed down to the Parquet statistics.
_MAX_LISTED_OWNERS = 50
_BUCKET = "_bucket"
_WRITTEN = "_written"
_REPLACES = "_replaces"

# The leading underscore makes Spark skip this folder when it scans the enclosing version.
_SIDECAR = "_annex"

Update = Callable[[DataFrame, DataFrame | None], DataFrame]
# Given the stored rows and a folder, writes sidecar tables that describe the write.
SidecarWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Commit:
    """Commit metadata stored in a ``_COMMITTED`` file.

    ``live`` lists the versions that make up a table, with their ``sizes`` in bytes. Versions in ``overlays``
    supersede rows of older ones. ``rewritten`` is the last version that did more than append or upsert,
    ``replaced`` the last that replaced the whole table, and ``annexed`` the last that has sidecar tables.
    """

    version: int
    live: list[int]
    schema: dict | None = None
    source_version: int = 0
    sizes: list[int] = field(default_factory=list)
    overlays: list[int] = field(default_factory=list)
    rewritten: int = 0
    n_buckets: int = 1
    replaced: int = 0
    annexed: int = 0


class VersionedFolder:
    """A folder whose entire contents are replaced atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).uri

    def head(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed."""
        for version in sorted(self._started_versions(), reverse=True):
            marker = self._marker(version)
            if marker.exists():
                return Commit(**json.loads(marker.read_text()))
        return None

    def current(self) -> str:
        """Return the path of the latest committed version."""
        return self._folder(self._required_head().version)

    def superseded(self) -> list[str]:
        """Return the paths of replaced or abandoned versions, which new readers never open."""
        head = self._required_head()
        older_versions = {
            version for version in self._started_versions() if version < head.version
        }
        return [
            self._folder(version)
            for version in sorted(older_versions - {*head.live, head.annexed})
        ]

    def holds_other_data(self) -> bool:
        """Return whether the location is a file, or a folder that contains unversioned data."""
        return any(
            not name.startswith((f"{VERSION}=", "_", "."))
            for name in Location(self.spark, self.root).names()
        )

    @contextmanager
    def new_version(self, keep: Sequence[int] = (), **metadata) -> Iterator[str]:
        """Yield a new version's path and commit it if the block succeeds. The ``keep`` versions stay live."""
        base = self.head()
        if base is None and self.holds_other_data():
            raise JobError(
                f"{self.root} already holds other data; choose a new or empty folder"
            )
        version = self._next_version()
        yield self._folder(version)
        if self.head() != base:
            raise ConcurrentWriteError(
                f"{self.root} changed while version {version} was written"
            )
        known_sizes = dict(zip(base.live, base.sizes)) if base else {}
        live = [*keep, version]
        sizes = (
            [
                known_sizes.get(v) or Location(self.spark, self._folder(v)).size()
                for v in live
            ]
            if keep
            else []
        )
        self._marker(version).publish_text(
            json.dumps(asdict(Commit(version, live, sizes=sizes, **metadata)))
        )

    def _required_head(self) -> Commit:
        head = self.head()
        if head is None:
            raise NoInputError(f"nothing has been committed to {self.root}")
        return head

    def _started_versions(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{VERSION}=(\d+)", name)
            for name in Location(self.spark, self.root).names()
        )
        return [int(match[1]) for match in matches if match]

    def _next_version(self) -> int:
        return max(self._started_versions(), default=0) + 1

    def _folder(self, version: int) -> str:
        return f"{self.root}/{VERSION}={version}"

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self._folder(version)}/_COMMITTED")


class VersionedTable(VersionedFolder):
    """A merge-on-read Parquet table with atomic writes whose cost is proportional to the size of the change.

    With a ``key``, ``add`` is an upsert: the new rows replace all stored rows with the same key, and
    only the new rows are written. A key may cover several rows, such as a subject's 48 profile bins.
    Rows are bucketed and sorted by the ``owner`` column, by default the first key column, so that an update
    can read only the affected owners. Once the table has more than ``max_live`` live versions, the small
    recent ones are compacted; a large one is rewritten only when at least as much data has been added after it.
    A write may include small sidecar tables (``annex``), which are committed atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        max_live: int | None = None,
        owner: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.max_live = max_live or MAX_LIVE_VERSIONS
        self.owner = owner or next(iter(key), None)
        self.sort_by = list(sort_by)

    def read(
        self,
        after: int = 0,
        with_version: bool = False,
        touching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally only those newer than version ``after`` or with an owner in ``touching``."""
        head = self._required_head()
        versions = [version for version in head.live if version > after] or head.live[
            -1:
        ]
        if self.owner:
            size_tasks_for(self.spark, *map(self._folder, versions))
        rows = self._scan(head, versions)
        if after:
            rows = rows.filter(F.col(_WRITTEN) > after)
        if touching is not None:
            rows = self._of_owners(
                rows, touching.select(self.owner).distinct(), head.n_buckets
            )
        columns = StructType.fromJson(head.schema).names
        rows = self._visible(
            rows, head, [version for version in head.live if version > after]
        )
        return (
            rows.select(*columns, F.col(_WRITTEN).alias(VERSION))
            if with_version
            else rows.select(*columns)
        )

    def annex_folder(self) -> str:
        """Return the path of the most recently committed sidecar folder."""
        sidecar_version = self._required_head().annexed
        if not sidecar_version:
            raise SchemaMismatchError(f"{self.root} was written by another kind of job")
        return f"{self._folder(sidecar_version)}/{_SIDECAR}"

    def replace(
        self,
        rows: DataFrame,
        source_version: int = 0,
        annex: SidecarWriter | None = None,
    ) -> DataFrame:
        """Replace the whole table with ``rows`` and return them as stored."""
        return self._write(rows, None, source_version, rewrites=True, annex=annex)

    def add(self, rows: DataFrame, source_version: int = 0) -> DataFrame:
        """Append or upsert ``rows``, creating the table if needed, and return them as stored."""
        return self._write(rows, self.head(), source_version, rewrites=False)

    def revise(self, rows: DataFrame, annex: SidecarWriter | None = None) -> DataFrame:
        """In a table without a key, replace all stored rows of the owners present in ``rows``."""
        return self._write(rows, self.head(), 0, rewrites=True, annex=annex)

    def follow(
        self, source: VersionedTable, update: Update, redoes_owners: bool = False
    ) -> None:
        """Incrementally refresh this table from its ``source`` table.

        ``update`` receives the unprocessed source rows and the stored rows of the same owners, and returns
        the rows to add. The first run, or a rewrite of the source, triggers a full refresh, in which it receives
        the whole source and ``None``; compaction is not a rewrite. Set ``redoes_owners`` if ``update`` recomputes
        owners from all their rows, so that only replacing the source triggers a full refresh. The source version
        is committed with the result, so every source row is applied exactly once across restarts.
        """
        source_head = source._required_head()
        head = self.head()
        full_refresh_version = (
            source_head.replaced if redoes_owners else source_head.rewritten
        )
        if head is None or full_refresh_version > head.source_version:
            self.replace(update(source.read(), None), source_head.version)
        elif source_head.version > head.source_version:
            new_rows = source.read(after=head.source_version)
            self.add(
                update(new_rows, self.read(touching=new_rows if self.owner else None)),
                source_head.version,
            )

    def _scan(self, head: Commit, versions: list[int]) -> DataFrame:
        schema = (
            StructType.fromJson(head.schema)
            .add(_WRITTEN, "integer")
            .add(_REPLACES, "boolean")
        )
        reader = self.spark.read.schema(
            schema.add(_BUCKET, "integer").add(VERSION, "integer")
        )
        rows = reader.option("basePath", self.root).parquet(
            *map(self._folder, versions)
        )
        # Only compacted versions store these metadata columns; other rows derive them from their version folder.
        defaults = {
            _WRITTEN: F.col(VERSION),
            _REPLACES: F.col(VERSION).isin(head.overlays),
        }
        return rows.withColumns(
            {name: F.coalesce(name, default) for name, default in defaults.items()}
        )

    def _of_owners(
        self, rows: DataFrame, owners: DataFrame, n_buckets: int
    ) -> DataFrame:
        if n_buckets > 1:
            buckets = owners.agg(F.collect_set(self._bucket(n_buckets))).first()[0]
            rows = rows.filter(F.col(_BUCKET).isin(buckets))
        owner_ids = [row[0] for row in owners.take(_MAX_LISTED_OWNERS + 1)]
        if len(owner_ids) <= _MAX_LISTED_OWNERS:
            return rows.filter(F.col(self.owner).isin(owner_ids))
        return rows.join(broadcast_if_small(owners), self.owner, "left_semi")

    def _visible(self, rows: DataFrame, head: Commit, versions: list[int]) -> DataFrame:
        """Filter out superseded rows. Only the overlay keys are aggregated, never the base rows."""
        overlays = [version for version in versions[1:] if version in head.overlays]
        if not overlays:
            return rows
        keyed_rows = rows.withColumn("_key", F.struct(*self.key or [self.owner]))
        overlay_rows = keyed_rows.filter(
            F.col(VERSION).isin(overlays) & F.col(_REPLACES)
        )
        latest_versions = overlay_rows.groupBy("_key").agg(
            F.max(_WRITTEN).alias("_newest")
        )
        joined = keyed_rows.join(broadcast_if_small(latest_versions), "_key", "left")
        return joined.filter(F.col(_WRITTEN) >= F.coalesce("_newest", F.lit(0))).select(
            *rows.columns
        )

    def _write(
        self,
        rows: DataFrame,
        base: Commit | None,
        source_version: int,
        rewrites: bool,
        annex: SidecarWriter | None = None,
    ) -> DataFrame:
        if base is None:
            n_buckets = max(
                int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                // PARTITIONS_PER_BUCKET,
                1,
            )
            base = Commit(
                0, [], rows.schema.jsonValue(), n_buckets=n_buckets if self.owner else 1
            )
        columns = StructType.fromJson(base.schema).names
        if sorted(rows.columns) != sorted(columns):
            raise SchemaMismatchError(
                f"{self.root} has columns {columns}, not {rows.columns}"
            )
        version = self._next_version()
        new_overlays = [version] if base.live and (self.key or rewrites) else []
        pending_commit = replace(
            base,
            source_version=source_version,
            overlays=base.overlays + new_overlays,
            rewritten=version if rewrites else base.rewritten,
            replaced=base.replaced if base.live else version,
            annexed=version if annex else base.annexed,
        )
        with self._version_on(pending_commit) as folder:
            self._store(rows.select(*columns), folder, base.n_buckets)
            written_rows = self._scan(pending_commit, [version]).select(*columns)
            if annex:
                annex(written_rows, f"{folder}/{_SIDECAR}")
        if len(base.live) >= self.max_live:
            self._merge_recent_versions()
        return written_rows

    def _merge_recent_versions(self) -> None:
        head = self._required_head()
        candidate_indices = (
            i
            for i, size in enumerate(head.sizes[:-1])
            if size <= sum(head.sizes[i + 1 :])
        )
        start_index = next(candidate_indices, len(head.live) - 2)
        retained_versions = head.live[:start_index]
        versions_to_compact = head.live[start_index:]
        overlays = [
            version for version in retained_versions if version in head.overlays
        ]
        if retained_versions and set(versions_to_compact) & set(head.overlays):
            overlays.append(self._next_version())
        rows = self._visible(
            self._scan(head, versions_to_compact), head, versions_to_compact
        ).drop(VERSION, _BUCKET)
        with self._version_on(
            replace(head, live=retained_versions, overlays=overlays)
        ) as folder:
            self._store(rows, folder, head.n_buckets, regroup=True)

    def _version_on(self, commit: Commit) -> AbstractContextManager[str]:
        """Start a new version that retains the live versions of ``commit`` and inherits its other metadata."""
        metadata = {
            name: value
            for name, value in asdict(commit).items()
            if name not in ("version", "live", "sizes")
        }
        return self.new_version(commit.live, **metadata)

    def _store(
        self, rows: DataFrame, folder: str, n_buckets: int, regroup: bool = False
    ) -> None:
        partition_columns = self.partition_by
        if n_buckets > 1:
            rows = rows.withColumn(_BUCKET, self._bucket(n_buckets))
            partition_columns = [_BUCKET, *partition_columns]
        if regroup or n_buckets > MAX_UNSHUFFLED_BUCKETS:
            rows = rows.hint("rebalance", *partition_columns)
        if self.owner:
            rows = rows.sortWithinPartitions(
                *partition_columns, self.owner, *self.sort_by
            )
        rows.write.options(
            **COMPACT | splittable_parquet_options() if self.owner else {}
        ).partitionBy(*partition_columns).parquet(folder)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.owner).cast("string")), F.lit(n_buckets)
        ).cast("int")
