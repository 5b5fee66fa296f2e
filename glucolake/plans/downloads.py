"""Download window planning and the landing store for downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.operators import fetching
from glucolake.operators.exports import FILE_KEY
from glucolake.operators.fetching import PATH_KEY
from glucolake.operators.relational import union_with_stored
from glucolake.settings import LOOKBACK_DAYS, WINDOW_DAYS
from glucolake.storage.scratch import write_and_read
from glucolake.storage.versioned import VersionedFolder, VersionedTable


def plan_downloads(
    requests: DataFrame,
    location: str,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write the ``windows`` to fetch and the ``rejected`` requests with their reason; return the windows."""
    validation_results = fetching.validate_requests(
        requests, window_days, lookback_days
    )
    rejected = validation_results.filter(F.col("status") != fetching.OK).select(
        *requests.columns, F.col("status").alias("reason")
    )
    windows = fetching.build_request_windows(requests, window_days, lookback_days).drop(
        "requested_at"
    )
    with VersionedFolder(requests.sparkSession, location).new_version() as folder:
        rejected.write.parquet(f"{folder}/rejected")
        return write_and_read(windows, f"{folder}/windows")


class LandingStore:
    """Store of downloaded files keyed by subject and path, where the latest landed version is current.

    File contents are written once, unchanged, to the ``landings`` table. The small ``catalog`` table
    tracks the current version of each file, so replacing a file never moves or rewrites stored contents.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.landings = VersionedTable(
            spark, f"{location}/landings", owner="subject_id"
        )
        self.catalog = VersionedTable(spark, f"{location}/catalog", key=PATH_KEY)

    def land(self, files: DataFrame) -> DataFrame:
        """Ingest files and return the updated catalog. Idempotent and independent of arrival order."""
        if self.landings.head():
            files = files.join(
                self.landings.read(touching=files).select(*FILE_KEY),
                list(FILE_KEY),
                "left_anti",
            )
        n_bytes = F.coalesce(F.octet_length("file_text"), F.lit(0)).cast("long")
        self.landings.add(
            files.select(
                "file_id", *PATH_KEY, "landed_at", n_bytes.alias("n_bytes"), "file_text"
            )
        )
        self.catalog.follow(self.landings, _build_catalog_updates)
        return self.catalog.read()

    def current_files(self) -> DataFrame:
        """Return the current version of every file, with the schema of the ``export_files`` table."""
        return (
            self.landings.read()
            .drop("n_bytes")
            .join(self.catalog.read(), list(FILE_KEY), "left_semi")
        )


def _build_catalog_updates(landings: DataFrame, catalog: DataFrame | None) -> DataFrame:
    entries = landings.drop("file_text").distinct().withColumn("n_landings", F.lit(1))
    return (
        union_with_stored(entries, catalog, PATH_KEY)
        .groupBy(*PATH_KEY)
        .agg(
            F.max(F.struct("landed_at", "file_id", "n_bytes")).alias("last"),
            F.sum("n_landings").alias("n_landings"),
        )
        .select(
            *PATH_KEY, "last.file_id", "last.landed_at", "last.n_bytes", "n_landings"
        )
    )
