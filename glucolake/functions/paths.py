"""Expressions for paths within a subject's folder: landing paths, export file names and glob patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucolake.functions.dates import parse_hyphenated_date
from glucolake.functions.text import joined, template

LANDING_FOLDER = "exports"

_WINDOW_FILE_PATTERN = r"(?:\A|/)export_(\d{8})_(\d{8})\.csv\z"
_NO_LEADING_DOT = r"(?!(?<![^/])\.)"
_GLOB_TOKEN = r"(?s)\*+|\[!?+\]?+[^\]]*+\]|."


def is_landed_export(path: Column) -> Column:
    """Return whether the path is a ``.csv`` file directly in the landing folder."""
    return path.startswith(f"{LANDING_FOLDER}/") & path.rlike(r"\A[^/]*/[^/]*\.csv\z")


def window_file_name(start: Column, end: Column) -> Column:
    """Build the ``export_YYYYMMDD_YYYYMMDD.csv`` file name for a download window."""
    start_text, end_text = (
        F.replace(day.cast("string"), F.lit("-"), F.lit("")) for day in (start, end)
    )
    return template("export_{}_{}.csv", start_text, end_text)


def landing_path(file_name: Column) -> Column:
    """Return the path of a downloaded file in the landing folder."""
    return F.concat(F.lit(f"{LANDING_FOLDER}/"), file_name)


def parse_download_window(path: Column) -> Column:
    """Parse a file name into a struct of ``w_start`` and ``w_end``; null unless both dates are valid."""
    date_texts = (
        F.regexp_extract(path, _WINDOW_FILE_PATTERN, group) for group in (1, 2)
    )
    start, end = (
        parse_hyphenated_date(F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3"))
        for text in date_texts
    )
    return F.when(
        start.isNotNull() & end.isNotNull(),
        F.struct(start.alias("w_start"), end.alias("w_end")),
    )


def is_glob(path: Column) -> Column:
    """Return whether the path contains a glob wildcard."""
    return path.rlike(r"[*?\[\]]")


def literal_prefix(pattern: Column) -> Column:
    """Return the prefix before the first wildcard, which all matching paths share."""
    return F.regexp_extract(pattern, r"\A[^*?\[]*", 0)


def escape_regex(text: Column) -> Column:
    """Escape text so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def glob_to_regex(pattern: Column) -> Column:
    """Translate a glob pattern to a regex that matches entire paths. Wildcards never match a slash.

    Dotfiles match only if the corresponding pattern segment also starts with a dot. Each ``*`` opens
    an atomic group that commits to its first match, which prevents catastrophic backtracking.
    """
    return template(
        r"\A(?>{}\z)",
        joined(F.regexp_extract_all(pattern, F.lit(_GLOB_TOKEN), 0), _token_to_regex),
    )


def _token_to_regex(token: Column) -> Column:
    return (
        F.when(token.startswith("*"), f"){_NO_LEADING_DOT}(?>[^/]*?")
        .when(token == "?", f"{_NO_LEADING_DOT}[^/]")
        .when(
            F.length(token) > 1,
            F.concat(F.lit(_NO_LEADING_DOT), _bracket_to_regex(token)),
        )
        .otherwise(escape_regex(token))
    )


def _bracket_to_regex(bracket: Column) -> Column:
    """Translate ``[a-c]`` or ``[!a-c]`` to a regex. A single ``a`` becomes ``a-a``; reversed ranges are empty."""
    members = F.regexp_extract_all(
        F.regexp_extract(bracket, r"(?s)\A\[!?(.*)\]", 1), F.lit("(?s).-.|."), 0
    )

    def format_range(member: Column) -> Column:
        low = F.substring(member, 1, 1)
        high = F.substring(member, -1, 1)
        return F.when(
            low <= high, template("{}-{}", escape_regex(low), escape_regex(high))
        )

    # The slash keeps the character class non-empty; the negative lookahead prevents matching a slash.
    class_prefix = F.when(bracket.startswith("[!"), "(?!/)[^/").otherwise("(?!/)[/")
    return F.concat(class_prefix, joined(members, format_range), F.lit("]"))
