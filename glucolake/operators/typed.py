"""Parse text cells into timestamps and numbers, and extract sensor readings and manual boluses.

Every function preserves its input columns and adds derived ones. Malformed text parses to null
instead of raising an error, and a missing numeric or source column is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.errors import SchemaMismatchError
from glucolake.functions.dates import minute_of_day, month_key, parse_record_timestamp
from glucolake.functions.numbers import parse_number
from glucolake.operators.relational import with_columns_once
from glucolake.settings import CONTENT_COLUMNS, DEFAULT_RULES, Rules

HYPO, TARGET, HYPER = "hypo", "target", "hyper"
BANDS = (HYPO, TARGET, HYPER)


def with_time(rows: DataFrame) -> DataFrame:
    """Add the timestamp ``dt``, null for undated rows. A stored history already has it and is not parsed again."""
    if "dt" in rows.columns:
        return rows
    missing_columns = [
        name for name in ("date_text", "time_text") if name not in rows.columns
    ]
    if missing_columns:
        raise SchemaMismatchError(
            f"records cannot be dated without {' and '.join(missing_columns)}"
        )
    return with_columns_once(
        rows, dt=parse_record_timestamp(F.col("date_text"), F.col("time_text"))
    )


def with_numbers(rows: DataFrame) -> DataFrame:
    """Add ``dt`` and numeric ``sg`` and ``bolus`` to all rows, dated or not, without range validation."""
    return with_columns_once(
        _with_derived_columns(rows),
        sg=_parse_numeric_cell("glucose_text"),
        bolus=_parse_numeric_cell("bolus_text"),
    )


def parse_rows(rows: DataFrame) -> DataFrame:
    """Return the dated rows with calendar keys, ``sg``, ``bolus``, ``carb`` and ``source``."""
    return _filter_dated_rows(_with_derived_columns(rows)).withColumns(
        {
            "sg": _parse_numeric_cell("glucose_text"),
            "bolus": _parse_numeric_cell("bolus_text"),
        }
    )


def get_valid_readings(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the dated rows whose glucose ``sg`` is in the sensor's valid range, with their ``band``."""
    glucose_rows = _with_derived_columns(rows).filter(F.col("glucose_text") != "")
    parsed_rows = with_columns_once(
        _filter_dated_rows(glucose_rows), sg=_parse_numeric_cell("glucose_text")
    )
    return parsed_rows.filter(is_valid(F.col("sg"), rules)).withColumn(
        "band", classify_band(F.col("sg"), rules)
    )


def get_boluses(rows: DataFrame) -> DataFrame:
    """Return the dated rows with a ``bolus`` amount, from any source."""
    bolus_rows = _with_derived_columns(rows).filter(F.col("bolus_text") != "")
    return with_columns_once(
        _filter_dated_rows(bolus_rows), bolus=_parse_numeric_cell("bolus_text")
    ).filter(F.col("bolus").isNotNull())


def get_manual_boluses(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return meal and correction boluses, excluding insulin that the pump delivered automatically."""
    return get_boluses(rows).filter(is_manual(F.col("bolus_source"), rules))


def get_observations(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse all rows, for summaries that need both readings and boluses from a single scan.

    ``sg`` and ``band`` are set only on rows that :func:`get_valid_readings` would return; ``bolus``
    and ``carb`` only on rows that :func:`get_manual_boluses` would return.
    """
    is_dated = F.col("dt").isNotNull()
    is_reading = is_dated & is_valid(F.col("sg"), rules)
    is_bolus = (
        is_dated & F.col("bolus").isNotNull() & is_manual(F.col("bolus_source"), rules)
    )
    return with_numbers(rows).withColumns(
        {
            "sg": F.when(is_reading, F.col("sg")),
            "band": F.when(is_reading, classify_band(F.col("sg"), rules)),
            "bolus": F.when(is_bolus, F.col("bolus")),
            "carb": F.when(is_bolus, F.col("carb")),
        }
    )


def is_valid(sg: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the value is within the sensor's measurable range."""
    return sg.between(rules.valid_low, rules.valid_high)


def is_manual(source: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the source exactly matches one of the manual bolus sources."""
    return source.isin(*rules.manual_sources)


def classify_band(sg: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``hypo`` below the target range, ``hyper`` above it, and ``target`` otherwise."""
    return (
        F.when(sg < rules.target_low, HYPO)
        .when(sg > rules.target_high, HYPER)
        .otherwise(TARGET)
    )


def _with_derived_columns(rows: DataFrame) -> DataFrame:
    """Add the derived columns that no filter references; Catalyst prunes the unused ones."""
    timestamped_rows = with_time(rows)
    dt = F.col("dt")
    # A stored history is partitioned by its month column; reusing it enables partition pruning.
    month = F.col("month") if {"dt", "month"} <= set(rows.columns) else month_key(dt)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in CONTENT_COLUMNS
        if name not in timestamped_rows.columns
    }
    return timestamped_rows.withColumns(missing_columns).withColumns(
        {
            "device": F.coalesce("device_serial", F.lit("")),
            "day": dt.cast("date"),
            "month": month,
            "hour": F.hour(dt),
            "minute_of_day": minute_of_day(dt),
            "carb": _parse_numeric_cell("carb_text"),
            "source": F.nullif("bolus_source", F.lit("")),
        }
    )


def _filter_dated_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("dt").isNotNull())


def _parse_numeric_cell(column_name: str) -> Column:
    return parse_number(F.col(column_name))
