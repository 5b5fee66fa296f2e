"""Streaming monitors for latest readings, low-glucose sessions and download progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glucolake.operators import fetching, series, typed
from glucolake.operators.relational import filter_by_changed_keys
from glucolake.operators.series import MAX_GAP_MINUTES, SERIES_KEY
from glucolake.settings import DEFAULT_RULES, SESSION_MINUTES, Rules
from glucolake.storage.versioned import VersionedTable
from glucolake.streaming.batches import start


class LatestReadings:
    """Track each device's latest reading by device time, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = VersionedTable(spark, location, key=SERIES_KEY)
        self.rules = rules

    def start(self, export_rows: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of export rows. State is one row per device, and only updates are written."""
        latest_df = (
            typed.get_valid_readings(export_rows, self.rules)
            .groupBy(*SERIES_KEY)
            .agg(F.max(F.struct("dt", "export_id", "line_no", "sg")).alias("latest"))
            .select(*SERIES_KEY, "latest.dt", "latest.sg", "latest.export_id")
            .withColumn("band", typed.classify_band(F.col("sg"), self.rules))
        )
        return start(
            latest_df,
            f"{self.table.root}/_stream",
            self.table.add,
            every,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LowSessions:
    """Sessionize low readings per device. A late-arriving reading may extend a session or merge two.

    Low readings are stored, partitioned by month, only for deduplication. New readings are merged into
    their device's sessions, and the result replaces all its stored sessions, so no stale ones remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Rules = DEFAULT_RULES,
        max_gap_minutes: int = MAX_GAP_MINUTES,
    ) -> None:
        self.checkpoint = f"{location}/_stream"
        self.lows = VersionedTable(
            spark, f"{location}/lows", partition_by=["month"], owner="subject_id"
        )
        self.table = VersionedTable(spark, f"{location}/sessions", key=SERIES_KEY)
        self.rules = rules
        self.max_gap_minutes = max_gap_minutes

    def start(self, export_rows: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of export rows."""
        lows_df = typed.get_valid_readings(export_rows, self.rules).filter(
            F.col("band") == typed.HYPO
        )
        return start(
            lows_df.select(*SERIES_KEY, "month", "dt", "sg"),
            self.checkpoint,
            self._apply_batch,
            every,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply_batch(self, lows_df: DataFrame) -> None:
        existing_df = None
        if self.lows.head():
            months = [row.month for row in lows_df.select("month").distinct().collect()]
            existing_df = self.lows.read(touching=lows_df).filter(
                F.col("month").isin(months)
            )
        self.lows.add(series.find_new_lows(lows_df, existing_df))
        self.table.follow(
            self.lows,
            partial(series.low_sessions, max_gap_minutes=self.max_gap_minutes),
        )


class FetchProgress:
    """Track how many of each download request's windows were saved before its session expired."""

    def __init__(
        self, spark: SparkSession, location: str, session_minutes: int = SESSION_MINUTES
    ) -> None:
        self.checkpoint = f"{location}/_stream"
        self.awaited = VersionedTable(spark, f"{location}/awaited")
        self.landed = VersionedTable(spark, f"{location}/landed")
        self.table = VersionedTable(spark, f"{location}/status", key=["request_id"])
        self.session_minutes = session_minutes

    def start(
        self, requests_df: DataFrame, files_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the request and landed-file streams; either may lag behind the other."""
        awaited_df = fetching.explode_session_slots(
            fetching.build_request_windows(requests_df), self.session_minutes
        )
        events_df = awaited_df.unionByName(
            files_df.select(*fetching.PATH_KEY, "landed_at"), allowMissingColumns=True
        )
        return start(events_df, self.checkpoint, self._apply_batch, every)

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply_batch(self, events_df: DataFrame) -> None:
        # The status is idempotent under replay: it depends only on distinct windows and min/max timestamps.
        is_landing = F.col("landed_at").isNotNull()
        new_awaited_df = self.awaited.add(
            events_df.filter(~is_landing).drop("landed_at")
        )
        new_landed_df = self.landed.add(
            fetching.aggregate_landings_by_slot(
                events_df.filter(is_landing), self.session_minutes
            )
        )
        new_slots_df = new_awaited_df.select("slot").union(new_landed_df.select("slot"))
        # A request spans two adjacent slots, so files that contain only other slots can be skipped.
        in_slot_range = F.col("slot").between(
            *new_slots_df.agg(F.min("slot") - 1, F.max("slot") + 1).first()
        )
        awaited_df = self.awaited.read().filter(in_slot_range)
        landed_df = self.landed.read().filter(in_slot_range)
        changed_df = filter_by_changed_keys(
            awaited_df, new_landed_df, [*fetching.PATH_KEY, "slot"]
        ).unionByName(new_awaited_df)
        self.table.add(
            fetching.compute_fetch_progress(
                filter_by_changed_keys(awaited_df, changed_df, ["request_id"]),
                landed_df,
            )
        )
