"""Tests that export overlap and pruning results match processing the exports sequentially."""

from collections import defaultdict
from random import Random

import pytest

from glucolake.operators import overlap
from glucolake.queries import analyses, analyses_sql
from glucolake.settings import CONTENT_COLUMNS
from glucolake.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    record,
    sql_result,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)


def prune_sequentially(rows: list[dict]) -> list[tuple]:
    records_by_export = defaultdict(set)
    for row in rows:
        records_by_export[row["subject_id"], row["export_id"]].add(
            tuple(row.get(name) or "" for name in CONTENT_COLUMNS)
        )
    retained = dict(records_by_export)
    for key in sorted(records_by_export):
        other_record_sets = [
            records
            for other_key, records in retained.items()
            if other_key != key and other_key[0] == key[0]
        ]
        if records_by_export[key] <= set().union(*other_record_sets):
            del retained[key]
    return [
        (*key, len(records_by_export[key]), key in retained)
        for key in sorted(records_by_export)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_pruning_full_tables_matches_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = prune_sequentially(read_stored_rows(data_dir, "export_rows"))
    assert (
        collect_sorted_tuples(analyses.prune_redundant_exports(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("max_task_rows", [25, 10_000])
def test_pruning_handles_order_dependent_overlaps(spark, max_task_rows):
    rng = Random(6)
    export_readings = [
        (1, export, export + offset) for export in range(30) for offset in (0, 1)
    ]
    export_readings += [
        (1, export, 100 + rng.randrange(12))
        for export in range(30, 50)
        for _ in range(3)
    ]
    export_readings += [(2, export, 0) for export in range(50, 60)]
    rows = [
        record(NOON, value, subject_id=subject, export_id=export)
        for subject, export, value in export_readings
    ]
    assert collect_sorted_tuples(
        overlap.prune_exports(table(spark, "export_rows", rows), max_task_rows)
    ) == prune_sequentially(rows)


def test_tiled_export_overlap_matches_reference_sql(spark, awkward_dir):
    tiled_df = overlap.compute_export_overlap(
        read_table(spark, awkward_dir, "export_rows"), tile_exports=2
    )
    assert_same_rows(tiled_df, sql_result(awkward_dir, analyses_sql.EXPORT_OVERLAPS))
