"""Generate input tables with boundary values and malformed data.

All data is synthetic, including the deliberately corrupted cells and files. Values are drawn
from small pools, so that duplicates, ties and collisions of every kind are common.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from glucolake.settings import (
    CELL_COLUMNS,
    HEADINGS_BY_COLUMN,
    MANUAL_SOURCES,
    STANDARD_HEADER,
)
from tests.support import NOON, append_to_table

BOM = "\ufeff"
SUBJECTS = [7, 7, 7, 7, 1, 2, 3, 4, -5, 2**40]

# Start times for series that cross the end of a year, the end of January, and the daylight saving gap.
STARTS = [
    datetime(2025, 12, 31, 22),
    datetime(2026, 1, 31, 21),
    datetime(2026, 3, 29, 0),
    datetime(2012, 1, 1),
]
BAD_DATES = [
    None,
    "",
    "2026/02/30",
    "2026/13/01",
    "2026-01-05",
    "26/01/05",
    "0000/01/01",
    "2026/01/05\n",
    "Date",
]
BAD_TIMES = [
    None,
    "",
    "24:00:00",
    "07:08:60",
    "07:08",
    "07:08:09 ",
    "07:08:09.5",
    "\u0660\u0667:08:09",
]
BAD_NUMBERS = [
    "nan",
    "inf",
    "1e999",
    "1d",
    "5.0f",
    "0x1p3",
    "1.234,5",
    " ",
    "HI",
    "+",
    ".",
    "1 2",
    "\u00a095",
]
EDGE_READINGS = [
    "39",
    "40",
    "69,9",
    "70",
    "70,1",
    "180",
    "180,5",
    "400",
    "400,5",
    " 95\t",
    "+120.",
    "1205e-1",
]
DOSES = [
    "1,5",
    "1,500",
    "0,575",
    "1,225",
    "0",
    "-0",
    "-1,5",
    ",5",
    "1e1",
    "12,345",
    "0,005",
    "2",
]
CARBS = ["45", "20,5", "0", "x"]
SOURCES = [
    *MANUAL_SOURCES,
    *MANUAL_SOURCES,
    "AUTO_CORRECTION",
    "bolus_wizard",
    "BOLUS_WIZARD ",
    "",
    None,
]
NOTES = [
    "a;b",
    'say "hi"',
    "two\r\nlines",
    "one\nIndex;more",
    "back\\slash",
    "é",
    "e\u0301",
    " ",
    '"',
    "\U0001f35e",
]

HEADERS = [
    *[STANDARD_HEADER] * 6,
    (*STANDARD_HEADER, "Battery (%)"),
    (*STANDARD_HEADER, "Date", "", "Battery (%)", "Battery (%)"),
    ("Index", *reversed(STANDARD_HEADER[1:])),
    tuple(heading for heading in STANDARD_HEADER if heading != "Time"),
]
PREAMBLES = [
    "",
    "\n",
    BOM,
    BOM * 2,
    f'{BOM}Note;"open\r\n\r\n',
    f"{BOM * 2}\U0001f35e\rindex;x\n \n{BOM}",
]
NON_RECORD_LINES = [
    "",
    ";;;",
    ' ;"\t";\u00a0',
    "---;Sensor",
    '1;a"b;"c"d"e',
    ";" * 14 + "far",
    ";".join(STANDARD_HEADER),
]
UNREADABLE = [
    None,
    "",
    BOM,
    "<html>Index;</html>",
    "Index,Date,Time\r\n0,2026/01/05,07:00:00\r\n",
]
PATHS = [
    *["exports/export_20251231_20260114.csv", "exports/export_20260130_20260201.csv"]
    * 3,
    "exports/export_20260115_20260129.csv",
    "exports/export_20260201_20260131.csv",
    "exports/export_20260101_20260116.csv",
    "exports/export_20260230_20260301.csv",
    "exports/export_20260329_20260329.CSV",
    "exports/old/export_20260329_20260329.csv",
    "exports/Z (1).csv",
    "exports/\uff21.csv",
    "exports/\U0001f35e.csv",
    "inbox/a.csv",
    "export_20251231_20260114.csv",
]
ITEMS = [
    "exports",
    "./exports/",
    "exports/old",
    "Exports",
    "*/*.csv",
    "*",
    "exports/?.csv",
    "exports/[!e]*",
    "none*",
]
PERIODS = [
    *[("2025-12-31", "2026-02-01")] * 4,
    (" 2026-1-30\t", "2026-2-1\u00a0"),
    ("2026-03-29", "2026-03-29"),
    (None, ""),
    (" ", "2025-01-01"),
    ("2026-02-30", None),
    ("2026-01", "2026-01-05T00"),
]


def write_edge_case_tables(output_dir, seed: int = 1) -> None:
    """Write all six input tables to ``output_dir``, splitting the larger ones across several files."""
    rng = Random(seed)
    records_by_subject = {subject_id: [] for subject_id in SUBJECTS}
    for subject_id in SUBJECTS:
        records_by_subject[subject_id] += _random_record_series(
            rng, subject_id
        ) + _random_record_series(rng, subject_id)
    records_by_subject[8] = [_random_record(rng, 8, NOON, "") | {"date_text": None}] * 3
    records_by_subject[9] = [
        _random_record(rng, 9, NOON, "") | {"glucose_text": "HI", "bolus_text": "2"}
    ] * 3

    history_rows = [
        row
        for subject_id, rows in records_by_subject.items()
        if subject_id != 3
        for row in rng.choices(rows, k=len(rows))
    ]
    history_rows = [row | {"row_id": 10 * n} for n, row in enumerate(history_rows)]
    export_rows = [
        row
        for export_id in range(60)
        for row in _random_export_rows(rng, export_id, records_by_subject)
    ]
    export_rows += rng.sample(export_rows, 100)
    for table_name, rows in {
        "history_rows": history_rows,
        "export_rows": export_rows,
    }.items():
        rng.shuffle(rows)
        for part in range(3):
            append_to_table(output_dir, table_name, rows[part::3])

    append_to_table(
        output_dir,
        "export_files",
        [_random_export_file(rng, records_by_subject) for _ in range(90)],
    )
    append_to_table(
        output_dir, "fetch_requests", [_random_request(rng) for _ in range(50)]
    )
    merge_inputs = [
        {
            "subject_id": rng.choice(SUBJECTS),
            "input_item": rng.choice(ITEMS + PATHS[4:]),
        }
        for _ in range(40)
    ]
    append_to_table(
        output_dir,
        "merge_inputs",
        [*merge_inputs, {"subject_id": 99, "input_item": "./exports/"}],
    )
    subject_rows = [
        (7, 501, None, None),
        (1, 501, 80, 140),
        (2, None, 200, None),
        (4, 502, 160, 90),
        (99, 503, 70, 70),
    ]
    columns = ("subject_id", "clinic_id", "target_low", "target_high")
    append_to_table(
        output_dir, "subjects", [dict(zip(columns, row)) for row in subject_rows]
    )


def _random_record_series(rng: Random, subject_id: int) -> list[dict]:
    timestamp = rng.choice(STARTS)
    device_serial = rng.choice(
        [f"D{subject_id}", f"D{subject_id}", "D7", "d7", "", None]
    )
    rows, glucose_level = [], 120
    for _ in range(90):
        timestamp += timedelta(
            seconds=rng.choice(
                [0, 60, 300, 300, 300, 300, 300, 300, 900, 900, 1800, 1860]
            )
        )
        glucose_level = (
            rng.choice([55, 120, 250]) if rng.random() < 0.15 else glucose_level
        )
        reading = {"glucose_text": str(glucose_level + rng.randrange(-5, 6))}
        rows.append(
            reading
            | _random_record(
                rng,
                subject_id,
                timestamp + timedelta(seconds=rng.random() < 0.1),
                device_serial,
            )
        )
    return rows


def _random_record(
    rng: Random, subject_id: int, timestamp: datetime, device_serial: str | None
) -> dict:
    row = {
        "subject_id": subject_id,
        "device_serial": device_serial,
        "index_text": rng.choice(["0", "7", "x", "", None]),
    }
    row |= {"date_text": f"{timestamp:%Y/%m/%d}", "time_text": f"{timestamp:%H:%M:%S}"}
    mutations = [
        (0.03, {"date_text": BAD_DATES}),
        (0.03, {"time_text": BAD_TIMES}),
        (0.05, {"date_text": [f"{timestamp.year}/{timestamp.month}/{timestamp.day}"]}),
        (
            0.20,
            {"glucose_text": [*EDGE_READINGS, *EDGE_READINGS, *BAD_NUMBERS, "", None]},
        ),
        (
            0.30,
            {
                "bolus_text": [*DOSES * 3, *BAD_NUMBERS],
                "bolus_source": SOURCES,
                "carb_text": CARBS,
            },
        ),
        (0.10, {"note_text": NOTES, "basal_text": ["0,5", "", None]}),
    ]
    for probability, values_by_column in mutations:
        if rng.random() < probability:
            row |= {
                column: rng.choice(values)
                for column, values in values_by_column.items()
            }
    return row


def _sample_records(
    rng: Random, records_by_subject: dict[int, list[dict]]
) -> list[dict]:
    rows = records_by_subject[rng.choice([*SUBJECTS, 8, 9])]
    start = rng.randrange(0, len(rows), 30)
    return rows[start : start + rng.choice([30, 60, 60])]


def _random_export_rows(
    rng: Random, export_id: int, records_by_subject: dict[int, list[dict]]
) -> list[dict]:
    defaults = dict.fromkeys(CELL_COLUMNS, rng.choice(["", None]))
    return [
        defaults | row | {"export_id": export_id, "line_no": n}
        for n, row in enumerate(_sample_records(rng, records_by_subject))
    ]


def _random_export_file(rng: Random, records_by_subject: dict[int, list[dict]]) -> dict:
    rows = _sample_records(rng, records_by_subject)
    header = rng.choice(HEADERS)
    newline = rng.choice(["\r\n", "\r\n", "\n", "\r"])
    lines = [";".join(header)]
    for row in rows[: rng.choice([0, 60, 60, 60, 60])]:
        values_by_heading = {
            heading: row.get(column) for column, heading in HEADINGS_BY_COLUMN.items()
        }
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=";",
            quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL]),
        )
        writer.writerow(
            [
                values_by_heading.get(heading, rng.choice(["", "80"]))
                for heading in header
            ]
        )
        lines.append(buffer.getvalue()[:-2].rstrip(rng.choice(["", ";"])))
        lines += rng.choices(NON_RECORD_LINES, k=rng.random() < 0.1)
    text = (
        rng.choice(PREAMBLES)
        + newline.join(lines)
        + rng.choice([newline, newline, "", f'{newline}9;"cut;\noff'])
    )
    return {
        "subject_id": rows[0]["subject_id"],
        "file_path": rng.choice(PATHS),
        "landed_at": NOON
        + timedelta(seconds=rng.choice([-1, 0, 1500, 3000, 3000.5, 90_000])),
        "file_text": rng.choice(UNREADABLE) if rng.random() < 0.15 else text,
    }


def _random_request(rng: Random) -> dict:
    period = dict(zip(("start_text", "end_text"), rng.choice(PERIODS)))
    requested_at = NOON + timedelta(seconds=rng.choice([-3000, 0, 0, 0.5, 3000]))
    return {"subject_id": rng.choice(SUBJECTS), "requested_at": requested_at} | period
