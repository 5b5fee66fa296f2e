"""Plan downloads by splitting date ranges into windows that each fit in a single export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.functions.dates import to_epoch_seconds, parse_hyphenated_date
from glucolake.functions.export_text import WHITESPACE, has_header
from glucolake.functions.paths import landing_path, window_file_name
from glucolake.operators.relational import lookup_join
from glucolake.operators.typed import parse_rows
from glucolake.settings import LOOKBACK_DAYS, SESSION_MINUTES, WINDOW_DAYS

OK = "ok"
BAD_DATE = "bad_date"
REVERSED = "reversed"
PATH_KEY = ("subject_id", "file_path")
WINDOW_KEY = ("subject_id", "w_start", "w_end")


def validate_requests(
    requests: DataFrame,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add each request's date range, ``status``, and day and window counts. Blank dates use the default range."""
    _validate_day_counts(window_days, lookback_days)
    request_date = F.col("requested_at").cast("date")
    start = F.col("start_date")
    end = F.col("end_date")
    n_days = F.when(start <= end, F.datediff(end, start) + 1)
    return requests.withColumns(
        {
            "start_date": _parse_date_or_default(
                F.col("start_text"), default=F.date_sub(request_date, lookback_days)
            ),
            "end_date": _parse_date_or_default(F.col("end_text"), default=request_date),
        }
    ).withColumns(
        {
            "status": F.when(start <= end, OK)
            .when(start > end, REVERSED)
            .otherwise(BAD_DATE),
            "n_days": n_days,
            "n_windows": F.ceil(n_days / window_days).cast("int"),
        }
    )


def split_into_windows(periods: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return one row per window from ``start_date`` to ``end_date`` inclusive, truncating the last window to fit."""
    start = F.col("start_date")
    end = F.col("end_date")
    offsets = F.when(
        start <= end, F.sequence(F.lit(0), F.datediff(end, start), F.lit(window_days))
    )
    w_start = F.date_add(start, F.col("_offset"))
    w_end = F.least(F.date_add(w_start, window_days - 1), end)
    return (
        periods.select("*", F.posexplode(offsets).alias("window_no", "_offset"))
        .withColumns(
            {
                "w_start": w_start,
                "w_end": w_end,
                "file_name": window_file_name(w_start, w_end),
            }
        )
        .drop("_offset")
    )


def build_request_windows(
    requests: DataFrame,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build the download windows for all valid requests."""
    windows = split_into_windows(
        validate_requests(requests, window_days, lookback_days), window_days
    )
    return windows.select(
        "request_id", "window_no", *WINDOW_KEY, "file_name", "requested_at"
    )


def compute_window_coverage(
    windows: DataFrame, files: DataFrame, merged_days: DataFrame
) -> DataFrame:
    """For each window, count the files that landed at its path and the merged records in its date range."""
    file_counts = files.groupBy(*PATH_KEY).agg(F.count("*").alias("n_files"))
    offsets = F.sequence(F.lit(0), F.datediff("w_end", "w_start"))
    # Windows are short, so explode them into days to replace a range join with an equi-join.
    coverage = (
        windows.select(*WINDOW_KEY)
        .distinct()
        .withColumn(
            "day",
            F.explode(
                F.transform(offsets, lambda offset: F.date_add("w_start", offset))
            ),
        )
        .join(merged_days, ["subject_id", "day"])
        .groupBy(*WINDOW_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").cast("int").alias("n_days"))
    )
    count_columns = ["n_files", "n_rows", "n_days"]
    return (
        lookup_join(
            lookup_join(_with_path(windows), file_counts, PATH_KEY),
            coverage,
            WINDOW_KEY,
        )
        .fillna(0, count_columns)
        .select(
            "request_id",
            "window_no",
            *WINDOW_KEY,
            *count_columns,
            (F.col("n_rows") == 0).alias("missing"),
        )
    )


def find_outstanding_windows(windows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the windows for which no readable file has landed since they were requested."""
    readable_files = files.filter(has_header(F.col("file_text")))
    latest_landings = readable_files.groupBy(*PATH_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    return (
        lookup_join(_with_path(windows), latest_landings, PATH_KEY)
        .filter(
            F.col("landed_at").isNull() | (F.col("landed_at") < F.col("requested_at"))
        )
        .groupBy(*WINDOW_KEY, "file_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("waiting_since"),
        )
    )


def build_backfill_windows(
    history: DataFrame,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build windows covering the days with no records in the lookback period before each subject's latest record."""
    _validate_day_counts(window_days, lookback_days)
    subject_window = Window.partitionBy("subject_id")
    lookback_start = F.date_sub(F.max("day").over(subject_window), lookback_days)
    gap_start = F.date_add(F.lag("day").over(subject_window.orderBy("day")), 1)
    gaps = (
        parse_rows(history)
        .select("subject_id", "day")
        .distinct()
        .withColumns(
            {
                "start_date": F.greatest(lookback_start, gap_start),
                "end_date": F.date_sub("day", 1),
            }
        )
    )
    return split_into_windows(gaps, window_days).select(*WINDOW_KEY, "file_name")


def aggregate_landings_by_slot(
    files: DataFrame, session_minutes: int = SESSION_MINUTES
) -> DataFrame:
    """Return the first and last landing time per path and ``slot``, a time bucket of ``session_minutes``."""
    return files.groupBy(
        *PATH_KEY, _time_slot(F.col("landed_at"), session_minutes).alias("slot")
    ).agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def explode_session_slots(
    windows: DataFrame, session_minutes: int = SESSION_MINUTES
) -> DataFrame:
    """Explode each window into two rows, one for each time slot that its request's session overlaps."""
    slot = _time_slot(F.col("requested_at"), session_minutes)
    return _with_path(windows).select(
        "request_id",
        "window_no",
        *PATH_KEY,
        "requested_at",
        (F.col("requested_at") + F.make_dt_interval(mins=F.lit(session_minutes))).alias(
            "expires_at"
        ),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
    )


def compute_fetch_progress(session_slots: DataFrame, landings: DataFrame) -> DataFrame:
    """Count how many of each request's windows landed during its session.

    A session spans the end of one slot and the start of the next, so it contains a landing if and only if
    it contains the first or last landing of either slot. This avoids joining requests to individual landings.
    """
    slot_key = [*PATH_KEY, "slot"]
    landing_bounds = landings.groupBy(*slot_key).agg(
        F.min("first_landed").alias("first"), F.max("last_landed").alias("last")
    )
    session_bounds = (F.col("requested_at"), F.col("expires_at"))
    n_windows = F.col("n_windows")
    n_saved = F.col("n_saved")
    return (
        lookup_join(session_slots, landing_bounds, slot_key)
        .groupBy("request_id", "subject_id", "window_no")
        .agg(
            F.bool_or(
                F.col("first").between(*session_bounds)
                | F.col("last").between(*session_bounds)
            ).alias("saved")
        )
        .groupBy("request_id", "subject_id")
        .agg(
            F.count("*").cast("int").alias("n_windows"),
            F.count_if("saved").cast("int").alias("n_saved"),
        )
        .withColumn(
            "status",
            F.when(n_saved == 0, "failed")
            .when(n_saved < n_windows, "partial")
            .otherwise("complete"),
        )
    )


def _parse_date_or_default(text: Column, default: Column) -> Column:
    trimmed = F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"\A{WHITESPACE}+|{WHITESPACE}+\z", ""
    )
    return F.when(trimmed == "", default).otherwise(parse_hyphenated_date(trimmed))


def _with_path(windows: DataFrame) -> DataFrame:
    return windows.withColumn("file_path", landing_path(F.col("file_name")))


def _time_slot(timestamp: Column, minutes: int) -> Column:
    return F.floor(to_epoch_seconds(timestamp) / (60 * minutes))


def _validate_day_counts(window_days: int, lookback_days: int) -> None:
    if window_days < 1 or lookback_days < 0:
        raise ValueError(
            "a window must be at least one day long and the look-back must not be negative"
        )
