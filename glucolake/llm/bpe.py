"""BPE encoding with a cache of repeated chunks, and decoding.

Content-defined chunking with a rolling hash splits a passage into the same chunks in every document
that contains it. Repeated chunks are found across the corpus and encoded once. A chunk boundary may fall
inside a word, so each boundary is re-encoded over a window that grows until both its ends match the
per-chunk tokens. The resulting ids are identical to those from encoding each text in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    to_list_array,
    find_run_offsets,
)
from glucolake.llm.corpus import SLICE_BYTES, slice_batches, uniform, sanitize_text
from glucolake.llm.vocabulary import Vocabulary
from glucolake.storage.scratch import materialize

# The most frequent chunks are broadcast, up to this many bytes of text and four times as many of token ids.
MAX_CACHE_BYTES = 16 << 20
_HASH_WINDOW = 16
_HASH_BASE = 0x9E3779B1
_MIN_CHUNK_BYTES = 32


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 512,
    max_cache_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for every row. Null or empty texts produce no tokens.

    The ids are decoded in the same pass, and ``lossless`` indicates whether the result matches the text.
    ``chunk_bytes`` is the mean chunk size. Chunks that do not fit in ``max_cache_bytes`` are encoded locally,
    since a shuffle join to their tokens would cost more than it saves; neither parameter affects the
    result. Null and duplicate document ids are preserved, with one output row per input row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    encoder = _build_encoder(texts, vocabulary, chunk_bytes, max_cache_bytes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = encoder(batch["text"])
            lossless = pc.equal(vocabulary.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>, lossless boolean")


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 512,
    max_cache_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Like :func:`encode_documents`, but return the ids ``packed`` for a training shard and the ``decoded`` text.

    Packed ids are little-endian unsigned 32-bit integers. Everything runs in one pass, a small slice at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    encoder = _build_encoder(texts, vocabulary, chunk_bytes, max_cache_bytes)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = encoder(batch["text"])
            results = {"packed": _pack_ids(ids), "decoded": vocabulary.decode(ids)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **results})

    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, packed binary, decoded string"
    )


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including added tokens. A null list decodes to an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = find_run_offsets(id_lists.offsets.to_numpy()[1:] // SLICE_BYTES)
        return pa.concat_arrays(
            [
                vocabulary.decode(id_lists[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    return decode(ids)


def build_chunk_cache(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, max_bytes: int
) -> DataFrame:
    """Return ``chunk`` and ``ids`` for the most frequent repeated chunks, up to ``max_bytes`` of text in total."""
    texts = docs.select(sanitize_text().alias("text"))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = _split_chunks(*to_byte_buffer(batch["text"]), chunk_bytes)
            yield pa.record_batch(
                {
                    "digest": _hash_chunks(chunks),
                    "size": pa.array(map(len, chunks), pa.int32()),
                }
            )

    counts = (
        texts.mapInArrow(compute_digests, "digest bigint, size int")
        .groupBy("digest", "size")
        .count()
    )
    # Bucket frequencies on a fine log scale and break ties randomly, so the cutoff can land close to the budget.
    level = F.floor(256 * F.log2(F.col("count") + uniform(0, "digest"))).alias("level")
    repeated = materialize(
        counts.where(f"count > 1 AND size >= {_MIN_CHUNK_BYTES}").select(
            "digest", "size", level
        )
    )
    levels = (
        repeated.groupBy("level")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by([("level", "descending")])
    )
    cached_levels = levels["level"].to_numpy()[
        np.cumsum(levels["size"].to_numpy()) <= max_bytes
    ]
    selected = repeated.where(
        F.col("level") >= int(cached_levels.min(initial=1 << 32))
    ).select("digest")
    digests_bc = docs.sparkSession.sparkContext.broadcast(
        pd.Index(selected.toArrow()["digest"].to_numpy()).unique()
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched = set()
        for batch in slice_batches(batches):
            chunks = _split_chunks(*to_byte_buffer(batch["text"]), chunk_bytes)
            matched.update(
                chunks[i]
                for i in np.flatnonzero(
                    digests_bc.value.get_indexer(_hash_chunks(chunks)) >= 0
                )
            )
        yield pa.record_batch({"chunk": pa.array(matched, pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "chunk"):
            id_lists = [
                vocabulary.encode(chunk).view(np.int32)
                for chunk in batch["chunk"].to_pylist()
            ]
            yield batch.append_column("ids", pa.array(id_lists, pa.list_(pa.int32())))

    source = texts if len(cached_levels) else texts.limit(0)
    return (
        source.mapInArrow(extract_chunks, "chunk binary")
        .distinct()
        .mapInArrow(encode, "chunk binary, ids array<int>")
    )


def _build_encoder(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, max_cache_bytes: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Broadcast the corpus's chunk cache and return a function that uses it to encode texts on executors."""
    table = build_chunk_cache(docs, vocabulary, chunk_bytes, max_cache_bytes).toArrow()
    ids = table["ids"].combine_chunks()
    id_lists = np.split(
        ids.flatten().to_numpy().view(np.uint32),
        sizes_to_offsets(ids.value_lengths().to_numpy())[1:-1],
    )
    cache_bc = docs.sparkSession.sparkContext.broadcast(
        dict(zip(table["chunk"].to_pylist(), id_lists))
    )
    return lambda texts: _encode(texts, vocabulary, cache_bc.value, chunk_bytes)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    buffers = map(
        pa.py_buffer, (4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"))
    )
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, *buffers])


def _split_chunks(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> list[bytes]:
    """Split at text boundaries, and at character boundaries where the 16-byte rolling hash is below a threshold."""
    hashes = data.astype(np.uint32) * np.uint32(_HASH_BASE)
    width = 1
    while width < _HASH_WINDOW:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width = 2 * width
    candidates = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + _HASH_WINDOW
    candidates = np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets)
    chunk_offsets = np.union1d(
        candidates[1:][np.diff(candidates) >= _MIN_CHUNK_BYTES], offsets
    ).tolist()
    content = data.tobytes()
    return [content[start:end] for start, end in zip(chunk_offsets, chunk_offsets[1:])]


def _hash_chunks(chunks: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)


def _encode(
    texts: pa.Array,
    vocabulary: Vocabulary,
    cache: dict[bytes, np.ndarray],
    chunk_bytes: int,
) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    chunks = _split_chunks(data, offsets, chunk_bytes)
    ids_by_chunk = {
        chunk: cache[chunk] if chunk in cache else vocabulary.encode(chunk)
        for chunk in set(chunks)
    }
    raw_ids = np.concatenate(
        [np.zeros(0, np.uint32), *(ids_by_chunk[chunk] for chunk in chunks)]
    )
    chunk_boundaries = np.setdiff1d(
        sizes_to_offsets([len(chunk) for chunk in chunks]), offsets
    )
    ids = _repair_chunk_boundaries(raw_ids, data, offsets, chunk_boundaries, vocabulary)
    return to_list_array(
        sizes_to_offsets(vocabulary.byte_lengths(ids)).searchsorted(offsets),
        ids.view(np.int32),
    )


def _repair_chunk_boundaries(
    raw_ids: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_boundaries: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Re-encode a window around each chunk boundary, growing it until its first and last tokens match ``raw_ids``."""
    safe_boundaries = _find_safe_boundaries(data, offsets)
    token_starts = sizes_to_offsets(vocabulary.byte_lengths(raw_ids))
    content = data.tobytes()
    text_idx = offsets.searchsorted(chunk_boundaries) - 1
    indices = (
        safe_boundaries.searchsorted(pos, "right") - 1
        for pos in (chunk_boundaries, offsets[text_idx], offsets[text_idx + 1])
    )
    parts, boundary_cursor, token_cursor = [], 0, 0
    for word_idx, text_start, text_end in zip(*(idx.tolist() for idx in indices)):
        lower_limit = max(text_start, boundary_cursor)
        radius = 1
        while word_idx >= boundary_cursor:
            low = max(word_idx - radius, lower_limit)
            high = min(word_idx + 1 + radius, text_end)
            start = safe_boundaries[low]
            end = safe_boundaries[high]
            start_token, end_token = token_starts.searchsorted((start, end))
            window_ids = vocabulary.encode(content[start:end])
            if (low == lower_limit or window_ids[0] == raw_ids[start_token]) and (
                high == text_end or window_ids[-1] == raw_ids[end_token - 1]
            ):
                parts += [raw_ids[token_cursor:start_token], window_ids]
                boundary_cursor, token_cursor = high, end_token
            radius *= 2
    return np.concatenate([*parts, raw_ids[token_cursor:]])


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that no token can span: text boundaries, and a space or line feed right after a word.

    Windows end only at these offsets, so matching end tokens guarantee a correct result. Characters that may be
    other Unicode whitespace (UTF-8 lead byte C2 or E1 to E3) do not count as the end of a word.
    """
    separators = np.flatnonzero((data == 32) | (data == 10))
    separators = separators[separators >= 3]
    prev_byte = data[separators - 1]
    maybe_whitespace = (prev_byte >= 0x80) & (
        (data[separators - 2] == 0xC2) | (data[separators - 3] - np.uint8(0xE1) < 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[(prev_byte > 32) & ~maybe_whitespace]] = is_boundary[
        offsets
    ] = True
    return np.flatnonzero(is_boundary)
