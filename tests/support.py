"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glucolake.settings import STANDARD_HEADER
from glucolake.sources.tables import SCHEMAS
from glucolake.storage.filesystem import Location
from glucolake.storage.versioned import VersionedFolder

HEADER_LINE = ";".join(STANDARD_HEADER)
NOON = datetime(2026, 1, 20, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def record(timestamp, glucose=None, bolus=None, subject_id=1, **overrides) -> dict:
    """Build a record timestamped with a datetime or a ``date time`` string. Boluses are manual by default."""
    date_text, time_text = (
        timestamp if isinstance(timestamp, str) else f"{timestamp:%Y/%m/%d %H:%M:%S}"
    ).split(" ", 1)
    measurements = {"glucose_text": glucose, "bolus_text": bolus}
    numeric_fields = {
        name: str(value) for name, value in measurements.items() if value is not None
    }
    source = {"bolus_source": "BOLUS_WIZARD"} if bolus is not None else {}
    return (
        {"subject_id": subject_id, "date_text": date_text, "time_text": time_text}
        | numeric_fields
        | source
        | overrides
    )


def reading_line(index: int, time: str, glucose: int, note: str = "") -> str:
    """Return a CSV line for a sensor reading on 5 January 2026, matching the standard header."""
    return f"{index};2026/01/05;{time}:00;D1;{glucose};;;;;{note}"


def export_text(
    *lines: str, header: str = HEADER_LINE, preamble: tuple[str, ...] = ()
) -> str:
    return "\ufeff" + "".join(f"{line}\r\n" for line in (*preamble, header, *lines))


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    """Write files under ``root`` exactly as given, and return ``root``."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow with sequential IDs and default subject, export and arrival time values."""
    schema = pa.schema(
        (column.split()[0], _ARROW_TYPES[column.split()[1]])
        for column in SCHEMAS[name].split(",")
    )
    defaults = {"subject_id": 1, "export_id": 1} | dict.fromkeys(
        ("received_at", "landed_at", "requested_at"), NOON
    )
    id_columns = ("row_id", "line_no", "file_id", "request_id", "input_id")
    return pa.Table.from_pylist(
        [defaults | dict.fromkeys(id_columns, n) | row for n, row in enumerate(rows)],
        schema,
    )


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(name, rows).to_pylist(), SCHEMAS[name])


def append_to_table(data_dir, name: str, rows: list[dict]) -> None:
    """Append rows to an input table on disk as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_stored_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def sql_result(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables match, ignoring row order and floating-point error."""
    left, right = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    assert left.column_names == right.column_names
    sort_keys = [
        (field.name, "ascending")
        for field in left.schema
        if not pa.types.is_nested(field.type)
    ]
    left_rows, right_rows = (
        side.sort_by(sort_keys).to_pylist() for side in (left, right)
    )
    for left_row, right_row in zip(left_rows, right_rows):
        assert _is_close(
            left_row, right_row
        ), f"\n     got {left_row}\nexpected {right_row}"
    assert len(left_rows) == len(right_rows)


def current_folder(spark, location) -> Path:
    """Return the local path of the latest version at ``location``."""
    return Path(urlparse(VersionedFolder(spark, str(location)).current()).path)


def final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metrics(df, metric_name: str) -> list[int]:
    """Execute a DataFrame and return the metric's value from every plan node that reports it."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(monkeypatch, folder_name: str):
    """Inject a failure between writing and committing a version of the named folder, and expect the block to raise."""
    original_publish = Location.publish_text

    def publish_or_fail(marker: Location, text: str) -> None:
        if marker.uri.split("/")[-3] == folder_name:
            raise InterruptedError("stopped for the test")
        original_publish(marker, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Location, "publish_text", publish_or_fail)
        yield


def _sort_key(value):
    if isinstance(value, list | tuple):
        return True, [_sort_key(item) for item in value]
    return value is not None, value


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return (
        isinstance(left, float)
        and isinstance(right, float)
        and math.isclose(left, right, abs_tol=1e-9)
    )
