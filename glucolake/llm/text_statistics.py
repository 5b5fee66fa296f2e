"""Language-agnostic statistics on the structure of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from glucolake.llm.arrays import (
    hash_segments,
    hash_windows,
    ragged_indices,
    matrix_to_lists,
    find_run_offsets,
    sum_segments,
)
from glucolake.llm.corpus import map_texts
from glucolake.llm.words import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    split_words,
)

STATISTICS = (
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "white_space",
    "short_words",
    "words_starting_without_letter",
    "words_ending_in_two_marks",
    "sentence_ends",
    "lines_without_sentence_end",
    "commonest_word",
    "words_said_twice",
    "repeated_words",
    "repeated_pairs",
    "repeated_five_grams",
    "repeated_lines",
)


def text_statistics(column: str = "text") -> Column:
    """Return an array of the ``STATISTICS`` computed over each full text; all 0 for null or empty text.

    Apart from the log-scaled values, each is a fraction of the text's bytes, words or lines.
    """
    return map_texts(_compute_statistics, "array<float>", column)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower=False)
    hashes, (text_idx, _), line_bounds = (
        words.hashes(),
        ragged_indices(words.counts),
        words.line_bounds(),
    )
    n_texts = len(texts)
    n_bytes = np.diff(words.byte_bounds) - 1
    n_words = words.counts
    line_text_idx = text_idx[line_bounds[:-1]]
    per_byte, per_word, per_line = (
        1 / np.maximum(count, 1)
        for count in (n_bytes, n_words, np.bincount(line_text_idx, minlength=n_texts))
    )

    def count_class_bytes(char_class: int) -> np.ndarray:
        return np.diff(
            np.flatnonzero(words.classes == char_class).searchsorted(words.byte_bounds)
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.bounds) * per_word

    def duplicate_ngram_fraction(width: int) -> np.ndarray:
        ngrams = hash_windows(hashes, width)
        in_bounds = text_idx[: len(ngrams)] == text_idx[width - 1 :]
        return (
            _count_repeats(
                text_idx[: len(ngrams)][in_bounds], ngrams[in_bounds], n_texts
            )[0]
            * per_word
        )

    ends_sentence = np.isin(words.data[words.ends - 1], list(b".!?"))
    last_class = words.classes[words.ends - 1]
    second_last_class = words.classes[words.ends - 2]
    n_repeated_words, top_word_count = _count_repeats(text_idx, hashes, n_texts)
    values = {
        "log_words": np.log1p(n_words),
        "log_bytes_per_word": np.log1p(n_bytes * per_word),
        "log_words_per_line": np.log1p(n_words * per_line),
        "capitals": count_class_bytes(CAPITAL) * per_byte,
        "digits": count_class_bytes(DIGIT) * per_byte,
        "punctuation": count_class_bytes(PUNCTUATION) * per_byte,
        "symbols": count_class_bytes(SYMBOL) * per_byte,
        "white_space": (count_class_bytes(SPACE) - 1) * per_byte,
        "short_words": word_fraction(words.ends - words.starts <= 3),
        "words_starting_without_letter": word_fraction(
            words.classes[words.starts] < LETTER
        ),
        "words_ending_in_two_marks": word_fraction(
            (last_class <= SYMBOL) & np.isin(second_last_class, (PUNCTUATION, SYMBOL))
        ),
        "sentence_ends": word_fraction(ends_sentence),
        "lines_without_sentence_end": np.bincount(
            line_text_idx, ~ends_sentence[line_bounds[1:] - 1], n_texts
        )
        * per_line,
        "commonest_word": top_word_count * per_word,
        "words_said_twice": (
            n_words
            - np.bincount(
                text_idx[find_run_offsets(text_idx, hashes)[:-1]], minlength=n_texts
            )
        )
        * per_word,
        "repeated_words": n_repeated_words * per_word,
        "repeated_pairs": duplicate_ngram_fraction(2),
        "repeated_five_grams": duplicate_ngram_fraction(5),
        "repeated_lines": _count_repeats(
            line_text_idx, hash_segments(hashes, line_bounds), n_texts
        )[0]
        * per_line,
    }
    return matrix_to_lists(
        np.stack([values[name] for name in STATISTICS], axis=1).astype(np.float32)
    )


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count (excluding first occurrences) and the count of its most frequent item."""
    keys = np.sort(
        text_idx.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
    )
    run_offsets = find_run_offsets(keys)
    run_text_idx = (keys[run_offsets[:-1]] >> np.uint64(44)).astype(np.int64)
    run_lengths = np.diff(run_offsets)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, run_lengths)
    return np.bincount(run_text_idx, run_lengths - 1, n_texts), max_counts
