"""64-bit word shingle hashes, MinHash signatures, and exact intersection sizes within a bounded block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from glucolake.llm.arrays import (
    sizes_to_offsets,
    hash_windows,
    mix64,
    ragged_indices,
    find_run_offsets,
    sum_segments,
)
from glucolake.llm.words import split_words

# Shingles above this document frequency in a block are counted by matrix multiplication, not pair by pair.
_RARE_SHINGLE_THRESHOLD = 8
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, delimited by ``bounds``. Every text has at least one; duplicates are kept."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per text, which are equal for texts with the same shingles."""
        return np.stack(
            [
                sum_segments(values, self.bounds)
                for values in (self.hashes, mix64(self.hashes))
            ],
            axis=1,
        )

    def min_hashes(self, multipliers: np.ndarray) -> np.ndarray:
        """Return one MinHash per text and multiplier. The collision probability of two texts is their Jaccard similarity."""
        values = self.hashes.astype(multipliers.dtype)
        return np.stack(
            [
                np.minimum.reduceat(values * multiplier, self.bounds[:-1])
                for multiplier in multipliers | 1
            ],
            axis=1,
        )

    def overlaps(self, start: int, end: int) -> np.ndarray:
        """Return pairwise shingle set intersection sizes for texts in ``[start, end)``, with set sizes on the diagonal."""
        n_texts, (_, shingle_idx, text_idx) = end - start, self._holdings(start, end)
        doc_freq = np.bincount(shingle_idx)
        is_frequent = doc_freq[shingle_idx] > _RARE_SHINGLE_THRESHOLD

        intersections = np.zeros((n_texts, n_texts), np.int64)
        n_later_postings = doc_freq[shingle_idx] - 1 - ragged_indices(doc_freq)[1]
        rare_idx = np.flatnonzero(~is_frequent)
        for step in range(1, min(n_texts, _RARE_SHINGLE_THRESHOLD)):
            rare_idx = rare_idx[n_later_postings[rare_idx] >= step]
            np.add.at(
                intersections.ravel(),
                text_idx[rare_idx] * n_texts + text_idx[rare_idx + step],
                1,
            )
        intersections = intersections + intersections.T

        col_idx = ragged_indices(doc_freq[doc_freq > _RARE_SHINGLE_THRESHOLD])[0]
        row_idx = text_idx[is_frequent]
        batch_offsets = find_run_offsets(col_idx // _SHINGLE_BATCH_SIZE)
        for low, high in zip(batch_offsets, batch_offsets[1:]):
            incidence = np.zeros(
                (n_texts, col_idx[high - 1] - col_idx[low] + 1), np.float32
            )
            incidence[row_idx[low:high], col_idx[low:high] - col_idx[low]] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, np.bincount(text_idx))
        return intersections

    def around_majority(self) -> tuple[int, np.ndarray]:
        """Return a digest of the shingles found in over half the texts, and each text's Jaccard similarity to that set."""
        n_texts = len(self.bounds) - 1
        unique_hashes, shingle_idx, text_idx = self._holdings(0, n_texts)
        in_majority = 2 * np.bincount(shingle_idx) > n_texts
        intersections = np.bincount(text_idx, in_majority[shingle_idx])
        return int(unique_hashes[in_majority].sum()), intersections / (
            np.bincount(text_idx) + in_majority.sum() - intersections
        )

    def _holdings(
        self, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of texts in ``[start, end)``: distinct hashes and sorted (shingle, text) index pairs."""
        n_texts = end - start
        hashes = self.hashes[self.bounds[start] : self.bounds[end]]
        unique_hashes, shingle_idx = np.unique(hashes, return_inverse=True)
        postings = np.sort(
            shingle_idx * n_texts
            + ragged_indices(np.diff(self.bounds[start : end + 1]))[0]
        )
        return unique_hashes, *np.divmod(
            postings[find_run_offsets(postings)[:-1]], n_texts
        )


def compute_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
    """Hash every window of ``width`` lowercased words. A shorter text, even an empty one, yields one shingle."""
    words = split_words(texts)
    word_text_idx, _ = ragged_indices(words.counts)
    padded = np.ones(len(word_text_idx) + width * len(texts), np.uint64)
    padded[np.arange(len(word_text_idx)) + width * word_text_idx] = words.hashes()
    counts = np.maximum(words.counts - width + 1, 1)
    text_idx, position = ragged_indices(counts)
    return Shingles(
        hash_windows(padded, width)[
            words.bounds[text_idx] + width * text_idx + position
        ],
        sizes_to_offsets(counts),
    )
