"""Parse and format export file text.

A file consists of an optional byte order mark, any number of preamble lines, a header starting with
``Index;`` and semicolon-delimited records. A double quote at the start of a cell quotes everything up
to the closing quote or the end of the file; all other quotes are literal characters.

Spark's CSV reader cannot skip a variable-length preamble or report a record's position, so the
format is parsed with regular expressions. Possessive quantifiers keep matching linear in the
input length and avoid stack overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
LINE_END = "\r\n"
WHITESPACE = r"[\s\p{Z}\x1c-\x1f\x85]"

_HEADER_START = r"(?<![^\r\n])\ufeff*+(?=Index;)"
_RECORD_END = r"(?>\r\n|[\r\n]|\z)"
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^;\r\n]*+'
_RECORD = rf"{_CELL}(?:;{_CELL})*+"
_BLANK_CELL = rf'(?:"{WHITESPACE}*+(?:"|\z))?+[{WHITESPACE}&&[^\r\n]]*+'
_BLANK_RECORD = rf"{_BLANK_CELL}(?:;{_BLANK_CELL})*+{_RECORD_END}"
_NEEDS_QUOTES = r'\A[^;"\r\n]*+(?!\z)'
# Fast path: most records start with a digit and contain no quotes, so they match without parsing each cell.
_NEXT_NON_BLANK_RECORD = (
    rf'\G(?:(?!\d){_BLANK_RECORD})*+(?!\z)([^"\r\n]*+|{_RECORD}){_RECORD_END}'
)


def has_header(text: Column) -> Column:
    """Return whether the file has a header line; false for null text."""
    return F.coalesce(text.rlike(_HEADER_START), F.lit(False))


def parse_header(text: Column) -> Column:
    """Return the file's column names, starting with ``Index``; null if there is no header."""
    return F.when(
        has_header(text),
        parse_record(F.regexp_extract(text, rf"{_HEADER_START}({_RECORD})", 1)),
    )


def extract_preamble_lines(text: Column) -> Column:
    """Return the lines before the header, without line endings or the leading byte order mark."""
    preamble = F.regexp_replace(
        F.get(F.split(text, _HEADER_START, 2), 0), r"\A\ufeff", ""
    )
    starts_with_header = text.rlike(rf"\A{_HEADER_START}")
    lines = F.regexp_extract_all(preamble, F.lit(r"([^\r\n]*+)(?:\r\n|[\r\n])"), 1)
    return F.when(starts_with_header, F.array().cast("array<string>")).when(
        has_header(text), lines
    )


def extract_records(text: Column) -> Column:
    """Return the raw records after the header, skipping those whose cells are all blank."""
    return split_records(
        F.regexp_extract(text, rf"{_HEADER_START}{_RECORD}{_RECORD_END}((?s:.*+))", 1)
    )


def split_records(body: Column) -> Column:
    """Split text into raw, non-blank records. The text must start and end on record boundaries."""
    return F.regexp_extract_all(body, F.lit(_NEXT_NON_BLANK_RECORD), 1)


def parse_record(record: Column) -> Column:
    """Parse a raw record into cells. Records without quotes (the common case) use a plain split."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(rf";({_CELL})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_cells, _unquote_cell)
    ).otherwise(F.split(record, ";"))


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Pad the cells with empty strings, or truncate them, to match the header width."""
    return F.slice(F.concat(cells, F.array_repeat(F.lit(""), width)), 1, width)


def find_column_index(header: Column, column_name: str) -> Column:
    """Return the zero-based index of the first matching column, or -1 if absent (``get`` then returns null)."""
    return (F.array_position(header, column_name) - 1).cast("int")


def format_record(cells: Column) -> Column:
    """Serialize cells to a record that round-trips through :func:`parse_record`, quoting only where needed."""
    needs_quotes = F.array_join(cells, "").rlike(_NEEDS_QUOTES)
    return F.array_join(
        F.when(needs_quotes, F.transform(cells, _quote_cell)).otherwise(cells), ";"
    )


def _unquote_cell(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def _quote_cell(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(_NEEDS_QUOTES), quoted).otherwise(cell)
