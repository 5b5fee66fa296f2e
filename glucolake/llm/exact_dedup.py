"""Exact deduplication by a tree merge of sorted digest runs.

Every partition starts with one sorted run of its digests. In each round, partitions form groups of
``fan_in``, and each partition receives and merges one shard of its group's runs. For any one shard of the
digests, the rounds form a binomial tree of that radix; overall, the load stays balanced and no partition
grows much beyond its initial size. Equal digests are combined at every level, so a text takes one
record per run however many duplicates it has. The texts themselves are never shuffled for comparison.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import to_byte_buffer, find_run_offsets
from glucolake.llm.corpus import (
    deduplicate_by_group,
    row_key,
    slice_batches,
    sanitize_text,
)
from glucolake.operators.relational import lookup_join
from glucolake.storage.scratch import materialize

# A fingerprint is a SHA-256 digest followed by the text's length and an independent hash.
# To guard against collisions, records merge only when all three match.
_DIGEST_BYTES = 32
RECORD_DTYPE = np.dtype(
    [("fingerprint", "S48"), ("identifier", "<i8"), ("size", "<i8")]
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_RUN_SCHEMA = "node bigint, run binary"


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    keep_largest: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for every row.

    Null texts are treated as empty; ``ignore_case`` lowercases ASCII letters only. Each group keeps its smallest
    id, or its largest with ``keep_largest``. A null id is kept only if the group has no non-null id. Rows
    with duplicate ids are all counted and returned; :func:`drop_exact_duplicates` keeps one of them.
    """
    groups = _assign_duplicate_groups(docs, ignore_case, keep_largest, fan_in)
    digest = F.substring("group", 1, _DIGEST_BYTES).alias("digest")
    return groups.select("row.doc_id", "keep_id", "group_size", "kept", digest)


def drop_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    keep_largest: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """Keep one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    return deduplicate_by_group(
        docs,
        _assign_duplicate_groups(docs, ignore_case, keep_largest, fan_in).filter(
            "group_size > 1"
        ),
    )


def _assign_duplicate_groups(
    docs: DataFrame, ignore_case: bool, keep_largest: bool, fan_in: int
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = to_byte_buffer(
                pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
            )
            fingerprints = [
                _fingerprint(text) for text in np.split(data, offsets[1:-1])
            ]
            yield pa.record_batch(
                {"row": batch["row"], "group": pa.array(fingerprints, pa.binary())}
            )

    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    hashed_rows = materialize(
        texts.mapInArrow(
            compute_fingerprints, texts.select("row").schema.add("group", "binary")
        )
    )
    # Bitwise NOT reverses the order of the ids, so the merge can always keep the smallest identifier.
    sort_key = F.bitwise_not if keep_largest else F.col
    identifier = F.coalesce(sort_key("row.doc_id"), F.lit(_NULL_ID_SENTINEL))
    duplicate_groups = _tree_merge(
        hashed_rows.select("group", identifier.alias("identifier")), fan_in
    )
    keep_id = F.when(
        F.col("identifier") != _NULL_ID_SENTINEL, sort_key("identifier")
    ).otherwise(F.col("row.doc_id"))
    return lookup_join(hashed_rows, duplicate_groups, ["group"]).select(
        "row",
        "group",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("row.doc_id")).alias("kept"),
    )


def _fingerprint(text: np.ndarray) -> bytes:
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8, "big")
        + xxhash.xxh3_64_digest(text)
    )


def _tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return the minimum ``identifier`` and the ``size`` of every ``group`` with more than one entry.

    Nodes are numbered in base ``radix``. Round r routes a record by replacing the r-th digit of its node
    number with the r-th digit of its digest, so equal digests end up on the same node.
    """
    n_partitions = max(entries.rdd.getNumPartitions(), 2)
    n_rounds = math.ceil(math.log(n_partitions, fan_in) - 1e-9)
    radix = math.ceil(n_partitions ** (1 / n_rounds) - 1e-9)

    def partition_run(run: np.ndarray, node: int, stride: int) -> pa.Table:
        digest_prefix = run.view(np.uint64).reshape(len(run), -1)[:, 0]
        digits = digest_prefix // np.uint64(stride) % np.uint64(radix)
        base_node = node - node // stride % radix * stride
        unique_digits = np.unique(digits).tolist()
        shards = [run[digits == digit].tobytes() for digit in unique_digits]
        return pa.table(
            {
                "node": [base_node + digit * stride for digit in unique_digits],
                "run": shards,
            }
        )

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs, node = [], 0
        for batch in filter(len, batches):
            records = np.ones(len(batch), RECORD_DTYPE)
            records["fingerprint"] = to_byte_buffer(batch["group"])[0].view(
                RECORD_DTYPE["fingerprint"]
            )
            records["identifier"] = batch["identifier"].to_numpy()
            runs.append(merge_runs([records]))
            node = batch["node"][0].as_py()
        if runs:
            yield from partition_run(merge_runs(runs), node, 1).to_batches()

    def merge_shards(table: pa.Table) -> np.ndarray:
        return merge_runs(
            np.frombuffer(run.as_buffer(), RECORD_DTYPE) for run in table["run"]
        )

    def shuffle_and_merge(runs: DataFrame, stride: int) -> DataFrame:
        return runs.groupBy("node").applyInArrow(
            lambda table: partition_run(
                merge_shards(table), table["node"][0].as_py(), stride
            ),
            _RUN_SCHEMA,
        )

    def emit_duplicate_groups(table: pa.Table) -> pa.Table:
        run = merge_shards(table)
        run = run[run["size"] > 1]
        fingerprints = pa.array(
            run["fingerprint"].copy(), pa.binary(RECORD_DTYPE["fingerprint"].itemsize)
        )
        return pa.table(
            {
                "group": fingerprints.cast(pa.binary()),
                "identifier": run["identifier"],
                "size": run["size"],
            }
        )

    runs = entries.withColumn(
        "node", F.spark_partition_id() % radix**n_rounds
    ).mapInArrow(build_initial_runs, _RUN_SCHEMA)
    for level in range(1, n_rounds):
        runs = shuffle_and_merge(runs, radix**level)
    return runs.groupBy("node").applyInArrow(
        emit_duplicate_groups, "group binary, identifier bigint, size bigint"
    )


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with the minimum identifier and total size for each fingerprint."""
    records = np.concatenate(list(runs))
    # The stable sort of byte strings is a natural merge sort: it detects the sorted runs and only merges them.
    records = records[records["fingerprint"].argsort(kind="stable")]
    group_starts = find_run_offsets(records["fingerprint"])[:-1]
    merged = records[group_starts]
    merged["identifier"] = np.minimum.reduceat(records["identifier"], group_starts)
    merged["size"] = np.add.reduceat(records["size"], group_starts)
    return merged
