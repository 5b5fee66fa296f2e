"""Span-level deduplication of a corpus by hashing lines or paragraphs.

Units are compared as sequences of lowercased words, ignoring case and whitespace. The earliest unit with
each digest is kept. A passage pasted into the middle of a line changes that line's digest, so long word
windows at content-defined positions are also treated as units. The windows at the ends of a duplicate
span are then extended one word at a time, for as long as they remain duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_segments,
    hash_windows,
    to_list_array,
    mix64,
    ragged_indices,
)
from glucolake.llm.corpus import slice_batches, sanitize_text
from glucolake.llm.words import Words, split_words
from glucolake.operators.relational import broadcast_if_small, lookup_join
from glucolake.storage.scratch import materialize

_LINE_FEEDS = {"line": 1, "paragraph": 2}
# Each task flags duplicates locally within chunks of this many slices (about 30 MB) before the shuffle.
_MAX_CHUNK_SLICES = 64
# A chunk ends early once it has this many units; its remaining slices carry over to the next chunk.
_MAX_CHUNK_UNITS = 1_000_000
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_RESULT_SCHEMA = "doc_id bigint, text string, removed array<struct<start: bigint, end: bigint>>, n_removed_words bigint"

_UnitExtractor = Callable[
    [Words, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class SpanDedupConfig:
    """Granularity and length thresholds for span deduplication.

    ``kind`` is line or paragraph. A duplicate span is removed if it has at least ``min_words`` words; 1
    removes every duplicate unit, however short. Any duplicate of at least ``passage_words`` words is detected
    at any offset and removed in full; None compares whole units only.
    """

    kind: str = "line"
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            self.kind not in _LINE_FEEDS
            or self.passage_words is not None
            and self.passage_words < 1
        ):
            raise ValueError(
                f"kind must be one of {list(_LINE_FEEDS)}, and passage_words positive or None"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words that a passage can extend beyond its fingerprint window."""
        return self.passage_words // 5

    @property
    def window_words(self) -> int:
        return self.passage_words - self.margin


def remove_duplicate_spans(
    docs: DataFrame,
    config: SpanDedupConfig = SpanDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the ``removed`` spans and ``n_removed_words`` for every row.

    The earliest occurrence is kept, ordered by numeric ``rank``, then ``doc_id`` (nulls last in both), then
    position in the text. Spans are half-open ``[start, end)`` code point ranges in the original text and
    include the whitespace on one side; deleting them gives ``text``. Null text is returned as an empty
    string. Rows with the same id and text count as one document, but each gets an output row. Digests are
    64-bit: among a trillion units, fewer than one in ten million is removed because of a hash collision.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.hash(sanitize_text()).alias("text_hash"),
        (F.lit(None) if rank is None else rank).cast("double").alias("rank"),
        sanitize_text().alias("text"),
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_batch_duplicates(batch, config.min_words)
            for batch in slice_batches(batches)
        )

    flagged = _flag_duplicate_units(
        texts, lambda words, _: _extract_units(words, config)
    )
    if config.passage_words and config.margin:
        matched = materialize(_with_margins(flagged.where("matched"), config))
        anchored = _with_anchors(
            texts, matched.where(F.col("n_words") == config.window_words)
        )
        extended = _flag_duplicate_units(
            anchored,
            lambda words, batch: _extend_windows(words, batch["anchors"], config),
        )
        flagged = matched.select(*extended.columns).union(extended)
    duplicates = flagged.where(~F.col("stays"))
    duplicates_by_doc = duplicates.groupBy(_document_key()).agg(
        F.collect_set(F.struct("start", "n_words")).alias("repeats")
    )
    joined = lookup_join(
        texts.select(_document_key(), "text"),
        duplicates_by_doc.hint("merge"),
        ["document"],
    )
    return joined.select("document.doc_id", "text", "repeats").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def _document_key() -> Column:
    return F.struct(*_DOCUMENT_KEYS).alias("document")


def _flag_duplicate_units(texts: DataFrame, extractor: _UnitExtractor) -> DataFrame:
    """Return every unit, flagged with whether it is kept (``stays``) and whether it has a duplicate (``matched``)."""

    def extract_partition_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        for first_slice in slices:
            yield _extract_occurrences(
                chain([first_slice], islice(slices, _MAX_CHUNK_SLICES - 1)), extractor
            )

    schema = "digest bigint, salt int, rank double, doc_id bigint, text_hash int, start int, n_words int, twin boolean"
    sort_keys = [
        F.col(name).asc_nulls_last() for name in ("rank", *_DOCUMENT_KEYS, "start")
    ]
    by_digest = Window.partitionBy("digest", "salt").orderBy(*sort_keys)
    is_first = (F.rank().over(by_digest) == 1) & (F.col("salt") == 0)
    has_match = ~is_first | F.col("twin") | F.lead("start").over(by_digest).isNotNull()
    return (
        texts.mapInArrow(extract_partition_units, schema)
        .withColumns({"stays": is_first, "matched": has_match})
        .drop("salt", "twin")
    )


def _with_margins(matched: DataFrame, config: SpanDedupConfig) -> DataFrame:
    """Add ``before`` and ``after`` columns that describe the margins of each window.

    A margin is ``open`` if it extends outside the window's duplicate span. Its ``context`` identifies another
    matched window that covers it, if any; identical windows with the same context have identical margins.
    """
    start = F.col("start")
    end = F.col("start") + F.col("n_words")
    is_duplicate = ~F.col("stays")
    by_doc = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    word_window = F.when(
        F.col("n_words") == config.window_words, F.struct("start", "digest")
    )
    with_spans = matched.withColumns(
        {
            "reach": F.max(F.when(is_duplicate, end)).over(
                by_doc.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": F.first(word_window, True).over(
                by_doc.rangeBetween(-2 * config.margin, -config.margin)
            ),
            "after": F.first(word_window, True).over(
                by_doc.rangeBetween(config.margin, 2 * config.margin)
            ),
        }
    ).withColumn(
        "stretch", F.count_if(is_duplicate & (start > F.col("reach"))).over(by_doc)
    )
    by_span = Window.partitionBy(*_DOCUMENT_KEYS, "stretch")
    span_start = F.min(F.when(is_duplicate, start)).over(by_span)
    span_end = F.max(F.when(is_duplicate, end)).over(by_span)

    def build_margin(name: str, exceeds_span: Column) -> Column:
        covering_window = F.col(name)
        forward = F.lit(name == "after").alias("forward")
        context = F.when(
            covering_window.isNotNull(),
            F.xxhash64(covering_window["digest"], covering_window["start"] - start),
        )
        return F.struct(
            forward,
            (is_duplicate & exceeds_span).alias("open"),
            context.alias("context"),
        ).alias(name)

    margin_before = build_margin(
        "before", F.greatest(start - config.margin, F.lit(0)) < span_start
    )
    return with_spans.select(
        *matched.columns,
        margin_before,
        build_margin("after", end + config.margin > span_end),
    )


def _with_anchors(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the texts that have ``anchors``: the ``start`` and direction (``forward``) of each window to extend.

    A window with an open margin is also extended at its other occurrences, because the longest match is not
    necessarily the earliest. Occurrences that share a context are represented by the earliest one.
    """
    margins = windows.select(
        "digest", "rank", *_DOCUMENT_KEYS, "start", F.inline(F.array("before", "after"))
    )
    open_keys = materialize(
        margins.where("open").select("digest", "forward").distinct()
    )
    margins = lookup_join(
        margins, broadcast_if_small(open_keys), open_keys.columns, "left_semi"
    )
    sort_key = F.struct(
        F.col("rank").isNull(),
        "rank",
        F.col("doc_id").isNull(),
        *_DOCUMENT_KEYS,
        "start",
    )
    has_context = F.col("context").isNotNull()
    columns = ["forward", *_DOCUMENT_KEYS, "start"]
    earliest = (
        margins.where(has_context)
        .groupBy("digest", "forward", "context")
        .agg(F.min(sort_key).alias("place"))
    )
    to_extend = margins.where(F.col("open") | ~has_context).select(*columns)
    to_extend = to_extend.union(earliest.select("forward", "place.*").select(*columns))
    anchors = materialize(
        to_extend.groupBy(_document_key()).agg(
            F.collect_set(F.struct("start", "forward")).alias("anchors")
        )
    )
    keyed_texts = texts.select("*", _document_key())
    anchored_texts = keyed_texts.join(
        broadcast_if_small(anchors.select("document")), "document", "left_semi"
    )
    return anchored_texts.join(anchors.hint("merge"), "document").drop("document")


def _extract_occurrences(
    chunk: Iterable[pa.RecordBatch], extractor: _UnitExtractor
) -> pa.RecordBatch:
    """Extract the units of a chunk of texts, giving duplicates within the chunk a nonzero ``salt`` to avoid skew.

    A unit that occurs in every document therefore reaches its reducer once per chunk, not once per document.
    ``twin`` flags the units whose digest occurs more than once in the chunk.
    """
    unit_arrays, key_batches, n_rows = [], [], 0
    for batch in chunk:
        words = split_words(batch["text"])
        digest, start, n_words = extractor(words, batch)
        row_idx = words.bounds.searchsorted(start, "right") - 1
        key_batches.append(batch.select(["rank", *_DOCUMENT_KEYS]))
        unit_arrays.append(
            [
                digest.view(np.int64),
                row_idx + n_rows,
                start - words.bounds[row_idx],
                n_words,
            ]
        )
        n_rows += len(batch)
        if sum(len(columns[0]) for columns in unit_arrays) >= _MAX_CHUNK_UNITS:
            break
    digest, row_idx, start, n_words = np.concatenate(unit_arrays, axis=1)
    documents = pa.concat_batches(key_batches)
    keys = documents.to_pandas(types_mapper=pd.ArrowDtype)
    doc_rank = keys.groupby(list(keys), dropna=False).ngroup().to_numpy()
    order = np.flatnonzero(~keys.duplicated().to_numpy()[row_idx])
    order = order[np.argsort(doc_rank[row_idx[order]] << 32 | start[order])]
    salt = np.where(
        pd.Index(digest[order]).duplicated(), np.arange(1, len(order) + 1), 0
    )
    span_columns = (
        values.astype(np.int32) for values in (start[order], n_words[order])
    )
    has_local_match = pd.Index(digest[order]).duplicated(keep=False)
    columns = [
        digest[order],
        salt.astype(np.int32),
        *documents.take(row_idx[order]).columns,
        *span_columns,
        has_local_match,
    ]
    return pa.record_batch(
        columns, ["digest", "salt", *documents.column_names, "start", "n_words", "twin"]
    )


def _extract_units(
    words: Words, config: SpanDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, first word index and word count of every unit."""
    hashes = words.hashes()
    bounds = words.line_bounds(_LINE_FEEDS[config.kind])
    unit_arrays = [(hash_segments(hashes, bounds), bounds[:-1], np.diff(bounds))]
    if config.passage_words and len(hashes) >= config.passage_words:
        # Winnowing: fingerprint each passage by its window with the minimum hash.
        n_candidates = config.margin + 1
        width = config.window_words
        window_hashes, (text_idx, _) = hash_windows(hashes, width), ragged_indices(
            words.counts
        )
        passage_starts = np.arange(len(hashes) - config.passage_words + 1)
        min_hash_starts = passage_starts + np.lib.stride_tricks.sliding_window_view(
            window_hashes, n_candidates
        ).argmin(axis=1)
        selected_starts = pd.unique(
            min_hash_starts[
                text_idx[passage_starts] == text_idx[config.passage_words - 1 :]
            ]
        )
        unit_arrays.append(
            (
                window_hashes[selected_starts],
                selected_starts,
                np.full(len(selected_starts), width),
            )
        )
    return tuple(map(np.concatenate, zip(*unit_arrays)))


def _extend_windows(
    words: Words, anchors: pa.ListArray, config: SpanDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each anchor's window word by word up to the margin or text boundary, returning one unit per step."""
    hashes = words.hashes()
    width = config.window_words
    text_idx = anchors.value_parent_indices().to_numpy()
    start = words.bounds[text_idx] + anchors.flatten().field("start").to_numpy()
    forward = anchors.flatten().field("forward").to_numpy(zero_copy_only=False)
    digest = mix64(hash_windows(hashes, width)[start] + forward)
    unit_arrays = []
    for n_added in range(1, config.margin + 1):
        word_idx = np.where(forward, start + width - 1 + n_added, start - n_added)
        in_bounds = (word_idx >= words.bounds[text_idx]) & (
            word_idx < words.bounds[text_idx + 1]
        )
        digest = mix64(digest * GOLDEN_RATIO_64 + hashes.take(word_idx, mode="clip"))
        unit_arrays.append(
            (
                digest[in_bounds],
                np.minimum(start, word_idx)[in_bounds],
                np.full(in_bounds.sum(), width + n_added),
            )
        )
    return tuple(map(np.concatenate, zip(*unit_arrays)))


def _remove_batch_duplicates(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = split_words(batch["text"], lower=False)
    duplicates = batch["repeats"].flatten()
    row_idx = batch["repeats"].value_parent_indices().to_numpy()
    # One padding position after each text prevents spans in adjacent texts from merging.
    starts = words.bounds[row_idx] + row_idx + duplicates.field("start").to_numpy()
    n_positions = len(words.starts) + len(batch)
    ends = starts + duplicates.field("n_words").to_numpy()
    start_counts, end_counts = (
        np.bincount(positions, minlength=n_positions) for positions in (starts, ends)
    )
    intervals = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    ).reshape(-1, 2)
    intervals = intervals[intervals[:, 1] - intervals[:, 0] >= min_words]
    text_idx = (words.bounds + np.arange(len(words.bounds))).searchsorted(
        intervals[:, 0], "right"
    ) - 1
    start_word, end_word = (intervals - text_idx[:, None]).T
    start_byte, end_byte = _extend_spans_over_whitespace(
        words, text_idx, start_word, end_word
    )

    is_removed = np.zeros(len(words.data), bool)
    is_removed[words.byte_bounds[1:] - 1] = True
    for start, end in zip(start_byte, end_byte):
        is_removed[start:end] = True
    sizes = (
        np.diff(words.byte_bounds)
        - 1
        - np.bincount(text_idx, end_byte - start_byte, len(batch)).astype(np.int64)
    )
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [
            words.character_offsets(text_idx, positions)
            for positions in (start_byte, end_byte)
        ],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.StringArray.from_buffers(
                len(batch), pa.py_buffer(offsets), pa.py_buffer(words.data[~is_removed])
            ),
            "removed": to_list_array(
                text_idx.searchsorted(np.arange(len(batch) + 1)), spans
            ),
            "n_removed_words": np.bincount(
                text_idx, end_word - start_word, len(batch)
            ).astype(np.int64),
        }
    )


def _extend_spans_over_whitespace(
    words: Words, text_idx: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word spans to byte ranges, adding the whitespace on the side with fewer newlines so lines do not merge."""
    at_start = start_word == words.bounds[text_idx]
    at_end = end_word == words.bounds[text_idx + 1]
    start_byte = words.starts[start_word]
    end_byte = words.ends[end_word - 1]
    padded_start = np.where(
        at_start, words.byte_bounds[text_idx], words.ends[start_word - 1]
    )
    padded_end = np.where(
        at_end,
        words.byte_bounds[text_idx + 1] - 1,
        words.starts[np.minimum(end_word, len(words.starts) - 1)],
    )
    newline_counts = np.flatnonzero(words.data == 10).searchsorted(
        [padded_start, start_byte, end_byte, padded_end]
    )
    extend_left = at_end | ~at_start & (
        newline_counts[1] - newline_counts[0] < newline_counts[3] - newline_counts[2]
    )
    return np.where(extend_left | at_start, padded_start, start_byte), np.where(
        ~extend_left | at_end, padded_end, end_byte
    )
