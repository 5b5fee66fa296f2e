"""Tests that export file parsing matches the standard library's CSV reader.

The random and corrupted file contents are synthetic test data.
"""

import csv
import io
from random import Random

from pyspark.sql import functions as F

from glucolake.functions.export_text import parse_record, format_record
from glucolake.operators import exports
from tests.support import export_text, table, collect_sorted_tuples


def parse_line_by_line(text: str):
    """Return a file's preamble, header and records, or ``(None, None, [])`` if it has no header."""
    stream = io.StringIO(text.removeprefix("\ufeff"), newline="")
    preamble = []
    for line in stream:
        if line.lstrip("\ufeff")[:6] == "Index;":
            header, *body = csv.reader([line.lstrip("\ufeff"), *stream], delimiter=";")
            padded = [
                cells + [""] * len(header) for cells in body if "".join(cells).strip()
            ]
            return preamble, header, [cells[: len(header)] for cells in padded]
        preamble.append(line.rstrip("\r\n"))
    return None, None, []


def test_parser_matches_csv_module_on_random_input(spark):
    rng = Random(11)
    fragments = [
        *'a1;;""',
        '""',
        "\r\n",
        "\n",
        "\r",
        " ",
        "\\",
        "\ufeff",
        "\x85",
        "\U0001f35e",
        "\nIndex;",
    ]
    texts = [
        rng.choice(["", "\ufeff", "Index;", "\ufeff\ufeffIndex;a;b\n"])
        + "".join(rng.choices(fragments, k=length))
        for length in range(50)
        for _ in range(60)
    ]
    files_df = table(
        spark,
        "export_files",
        [{"file_path": "a.csv", "file_text": text} for text in texts],
    )
    expected = [parse_line_by_line(text) for text in texts]

    file_metadata = collect_sorted_tuples(
        exports.split_files(files_df), "file_id", "preamble", "header", "n_rows"
    )
    assert file_metadata == [
        (n, preamble, header, len(rows))
        for n, (preamble, header, rows) in enumerate(expected)
    ]
    records = collect_sorted_tuples(
        exports.records(files_df), "file_id", "record_no", "cells"
    )
    assert records == [
        (n, record_no, cells)
        for n, (_, _, rows) in enumerate(expected)
        for record_no, cells in enumerate(rows)
    ]


def test_parses_long_cells_and_many_blank_lines_without_truncation(spark):
    note = 'say "a;b"\r\n' * 30_000
    quoted = '"' + note.replace('"', '""') + '"'
    text = export_text(
        *[";"] * 50_000, f"0;{quoted}", preamble=("x",) * 50_000, header="Index;Note"
    )
    files_df = table(spark, "export_files", [{"file_path": "a.csv", "file_text": text}])
    assert collect_sorted_tuples(exports.records(files_df), "record_no", "cells") == [
        (0, ["0", note])
    ]


def test_records_round_trip_through_format_and_parse(spark):
    rng = Random(2)
    rows = [
        ["".join(rng.choices('a;" \r\n\\', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(500)
    ]
    df = spark.createDataFrame([(cells,) for cells in rows], "cells array<string>")
    assert [
        row[0]
        for row in df.select(parse_record(format_record(F.col("cells")))).collect()
    ] == rows
