"""Parse export files into records and validate the files for merging.

Each file is a single row holding its full text, which stays small because downloads are limited to 15 days.
Parsing needs no shuffle. Validation across files uses only their headers, not the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.functions import export_text
from glucolake.functions.paths import is_landed_export
from glucolake.operators.numbering import number_rows
from glucolake.operators.relational import (
    broadcast_if_small,
    lookup_join,
    with_columns_once,
)
from glucolake.settings import CELL_COLUMNS, HEADINGS_BY_COLUMN, STANDARD_HEADER
from glucolake.sizing import splittable_parquet_options
from glucolake.storage.scratch import COMPACT, materialize

ACCEPTED = "accepted"
IGNORED = "ignored"
NO_HEADER = "no_header"
OTHER_HEADER = "other_header"
UNREADABLE = "unreadable"
FILE_KEY = ("subject_id", "file_id")
FOLDER_ORDER = ("file_path", "file_id")
RECORD_TEXTS = "record_texts"


def is_input() -> Column:
    """Return whether a file is a ``.csv`` file directly inside a subject's landing folder."""
    return F.col("subject_id").isNotNull() & is_landed_export(F.col("file_path"))


def needs_validation() -> Column:
    """Return whether a file must be accepted or rejected, which applies to inputs and files with no subject."""
    return F.col("subject_id").isNull() | is_input()


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header`` (the file's column names, or null) and ``fault`` (the error reason if it has no text)."""
    if "header" in files.columns:
        return files
    default_fault = F.when(F.col("file_text").isNull(), UNREADABLE)
    files = files.withColumn(
        "fault",
        (
            F.coalesce("fault", default_fault)
            if "fault" in files.columns
            else default_fault
        ),
    )
    return with_columns_once(files, header=export_text.parse_header(F.col("file_text")))


def records(files: DataFrame) -> DataFrame:
    """Return one row per record with the file's columns, a zero-based ``record_no`` and ``cells``.

    ``cells`` is padded or truncated to the width of the header.
    """
    cells = export_text.pad_or_truncate(F.col("cells"), F.col("_width"))
    files_with_width = with_header(files).withColumn("_width", F.size("header"))
    return (
        _split_into_records(files_with_width).withColumn("cells", cells).drop("_width")
    )


def parse_ragged_records(files: DataFrame) -> DataFrame:
    """Return one row per record like :func:`records`, without padding or truncating ``cells``."""
    return _split_into_records(files)


def parse_records_by_header(
    files: DataFrame,
    names: Sequence[str] = CELL_COLUMNS,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Return one row per record, resolving the standard columns by header name rather than position.

    A value is null if its column is missing or the record is too short. With ``keep_empty_files``,
    a file with no records produces one row of nulls.
    """
    index_columns = {
        f"_at_{name}": export_text.find_column_index(
            F.col("header"), HEADINGS_BY_COLUMN[name]
        )
        for name in names
    }
    parsed = _split_into_records(
        with_header(files).withColumns(index_columns), keep_empty_files
    )
    return parsed.withColumns(
        {name: F.get("cells", f"_at_{name}") for name in names}
    ).drop(*index_columns)


def split_files(files: DataFrame) -> DataFrame:
    """Split each file's text into ``header``, ``preamble``, raw records and ``n_rows``, and materialize the result.

    Jobs that scan their files more than once call this first, so each file is read and split only once.
    Any function that parses records from file text also accepts this table.
    """
    text = F.coalesce("file_text", F.lit(""))
    parsed = with_columns_once(
        with_header(files), **{RECORD_TEXTS: export_text.extract_records(text)}
    )
    metadata_columns = {
        "preamble": export_text.extract_preamble_lines(text),
        "n_rows": F.size(RECORD_TEXTS).cast("long"),
    }
    return materialize(
        parsed.withColumns(metadata_columns).drop("file_text"),
        **COMPACT,
        **splittable_parquet_options(),
    )


def validate_folder_headers(
    file_metadata: DataFrame, stored_headers: DataFrame | None = None
) -> DataFrame:
    """Run :func:`validate_headers` on each landing folder and add each file's merge position as ``file_ord``.

    Files outside the landing folder or not ending in ``.csv`` are marked as ignored and have a null ``file_ord``.
    """
    validated_files = validate_headers(
        file_metadata.filter(is_input()), FOLDER_ORDER, stored_headers
    )
    inputs = number_rows(
        validated_files,
        FOLDER_ORDER,
        "file_ord",
        sizes=file_metadata.groupBy("subject_id").count(),
    )
    ignored = file_metadata.filter(~is_input()).withColumns(
        {"status": F.lit(IGNORED), "leads": F.lit(False)}
    )
    return inputs.unionByName(ignored, allowMissingColumns=True)


def validate_headers(
    file_metadata: DataFrame,
    order_by: Sequence[str],
    stored_headers: DataFrame | None = None,
) -> DataFrame:
    """Add ``status`` and ``leads``, accepting only files whose header matches the subject's reference file.

    The reference file, flagged by ``leads``, is the first file with a header when sorted by ``order_by``.
    For subjects in ``stored_headers``, it must also match the stored header, so new files with an
    incompatible schema never replace existing history.
    """
    eligible = file_metadata.filter(F.col("header").isNotNull())
    if stored_headers is not None:
        required_headers = stored_headers.select(
            "subject_id", F.col("header").alias("required")
        )
        is_compatible = F.col("required").isNull() | (
            F.col("required") == F.col("header")
        )
        eligible = lookup_join(eligible, required_headers, ["subject_id"]).filter(
            is_compatible
        )
    reference_file = F.min_by(F.struct("header", "file_id"), F.struct(*order_by))
    status = (
        F.when(F.col("header").isNull(), NO_HEADER)
        .when(F.col("header") == F.col("first.header"), ACCEPTED)
        .otherwise(OTHER_HEADER)
    )
    return (
        lookup_join(
            file_metadata,
            eligible.groupBy("subject_id").agg(reference_file.alias("first")),
            ["subject_id"],
        )
        .withColumns(
            {
                "status": status,
                "leads": F.col("file_id").eqNullSafe(F.col("first.file_id")),
            }
        )
        .drop("first")
    )


def get_accepted_files(files: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Return the files that passed validation, with their ``file_ord``."""
    accepted_positions = validated_files.filter(F.col("status") == ACCEPTED).select(
        *FILE_KEY, "file_ord"
    )
    return files.join(broadcast_if_small(accepted_positions), list(FILE_KEY))


def get_first_accepted_files(validated_files: DataFrame) -> DataFrame:
    """Return the ``header`` and ``preamble`` of each subject's first accepted file, for use in the merged output."""
    return validated_files.filter("leads").select(*FILE_KEY, "header", "preamble")


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return input files that failed validation and files with no subject, with the rejection ``reason``."""
    rejected = validated_files.filter(
        F.col("status").isin(NO_HEADER, OTHER_HEADER) | F.col("subject_id").isNull()
    )
    return rejected.select(
        *FILE_KEY, "file_path", "header", F.coalesce("fault", "status").alias("reason")
    )


def validate_standard_headers(files: DataFrame) -> DataFrame:
    """Add ``status`` to the files in the landing folders, accepting only those with the standard header."""
    header = F.col("header")
    status = F.when(header.isNull(), NO_HEADER).when(
        header == F.lit(list(STANDARD_HEADER)), ACCEPTED
    )
    return with_header(files.filter(needs_validation())).withColumn(
        "status", status.otherwise(OTHER_HEADER)
    )


def standard_rows(validated_files: DataFrame) -> DataFrame:
    """Parse the files accepted by :func:`validate_standard_headers` into the schema of the ``export_rows`` feed."""
    return _split_into_records(
        validated_files.filter(F.col("status") == ACCEPTED)
    ).select(
        F.col("file_id").alias("export_id"),
        F.col("record_no").alias("line_no"),
        "subject_id",
        *(F.get("cells", index).alias(name) for index, name in enumerate(CELL_COLUMNS)),
    )


def split_by_last_landing_day(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split input files into those that landed before each subject's latest landing date and those that landed on it."""
    inputs = files.filter(is_input())
    landing_day = F.col("landed_at").cast("date")
    last_days = materialize(
        inputs.groupBy("subject_id").agg(F.max(landing_day).alias("last_day"))
    )
    joined = inputs.join(broadcast_if_small(last_days), "subject_id")
    is_last_day = landing_day == F.col("last_day")
    return joined.filter(~is_last_day).select(*files.columns), joined.filter(
        is_last_day
    ).select(*files.columns)


def extract_preambles(files: DataFrame) -> DataFrame:
    """Return one row per line above a header. ``is_kept`` flags the preamble used in the subject's merged file."""
    preambles = files.filter(export_text.has_header(F.col("file_text"))).select(
        *FILE_KEY,
        "file_path",
        export_text.extract_preamble_lines(F.col("file_text")).alias("lines"),
    )
    first_files = (
        preambles.filter(is_landed_export(F.col("file_path")))
        .groupBy("subject_id")
        .agg(
            F.min_by("file_id", F.struct(*FOLDER_ORDER)).alias("file_id"),
            F.lit(True).alias("is_kept"),
        )
    )
    return (
        preambles.join(first_files, list(FILE_KEY), "left")
        .select("*", F.posexplode("lines").alias("line_no", "line"))
        .select(
            "file_id",
            "line_no",
            "subject_id",
            "line",
            F.coalesce("is_kept", F.lit(False)).alias("is_kept"),
        )
    )


def _split_into_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    raw_records = (
        F.col(RECORD_TEXTS)
        if RECORD_TEXTS in files.columns
        else export_text.extract_records(F.col("file_text"))
    )
    exploded = files.select(
        "*", explode(raw_records).alias("record_no", "_record")
    ).drop("file_text", RECORD_TEXTS)
    return exploded.withColumn(
        "cells", export_text.parse_record(F.col("_record"))
    ).drop("_record")
