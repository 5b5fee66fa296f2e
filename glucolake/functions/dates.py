"""Wall-clock timestamps and calendar keys.

Device clocks have no time zone. All timestamps are ``timestamp_ntz`` and no expression here depends
on the session time zone, so timestamps in a daylight saving gap need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucolake.settings import FRENCH_MONTHS, UNDATED

HOURS_PER_DAY = 24
BINS_PER_DAY = 48
SECONDS_PER_DAY = 86_400

# Spark's casts accept many other formats, so validate the format before casting.
_RECORD_DATE_PATTERN = r"\A(?!0000)\d{4}+/\d{1,2}+/\d{1,2}+\z"
_RECORD_TIME_PATTERN = r"\A\d{1,2}+:\d{1,2}+:\d{1,2}+\z"
_HYPHENATED_DATE_PATTERN = r"\A(?!0000)\d{4}+-\d{1,2}+-\d{1,2}+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_record_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a timestamp from cells like ``2026/01/05`` and ``7:08:09``; null if invalid."""
    text = F.concat(F.replace(date_text, F.lit("/"), F.lit("-")), F.lit(" "), time_text)
    return F.when(
        date_text.rlike(_RECORD_DATE_PATTERN) & time_text.rlike(_RECORD_TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def format_date_time_cells(timestamp: Column) -> dict[str, Column]:
    """Format a timestamp as zero-padded ``date_text`` and ``time_text`` columns."""
    text = timestamp.cast("string")
    date_text = F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit("/"))
    return {"date_text": date_text, "time_text": F.substring(text, 12, 8)}


def parse_hyphenated_date(text: Column) -> Column:
    """Parse a date like ``2026-01-05`` or ``2026-1-5``; null if invalid."""
    return F.when(text.rlike(_HYPHENATED_DATE_PATTERN), text.try_cast("date"))


def month_key(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_or_undated(timestamp: Column) -> Column:
    """Return the month key, or ``UNDATED`` if the timestamp is null."""
    return F.coalesce(month_key(timestamp), F.lit(UNDATED))


def quarter_key(month: Column) -> Column:
    """Convert a month key to a quarter key, e.g. ``2026-01`` to ``2026-Q1``."""
    quarter = F.ceil(F.substring(month, 6, 2).cast("int") / 3)
    return F.concat(F.substring(month, 1, 4), F.lit("-Q"), quarter.cast("string"))


def month_label(month: Column, month_names: Sequence[str] = FRENCH_MONTHS) -> Column:
    """Format a month key like ``2026-01`` as ``janvier 2026``. Other values, such as GLOBAL, are unchanged."""
    name = F.get(F.lit(list(month_names)), F.substring(month, 6, 2).try_cast("int") - 1)
    label = F.concat(name, F.lit(" "), F.substring(month, 1, 4))
    return F.coalesce(F.when(month.rlike(r"\A\d{4}-\d\d\z"), label), month)


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def half_hour_bin(timestamp: Column) -> Column:
    """Return the half-hour bin (0 to 47). Bins are right-closed: 00:30 is in bin 0 and 00:31 in bin 1."""
    return (F.greatest(minute_of_day(timestamp) - 1, F.lit(0)) / 30).cast("int")


def hour_label(hour: Column) -> Column:
    """Format an hour as a label, e.g. 7 as ``07h``."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit("h"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970, for timestamp arithmetic."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + seconds.cast("interval second")
