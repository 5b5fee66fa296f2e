"""Split a batch of texts into words, operating on UTF-8 bytes to avoid a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glucolake.llm.arrays import (
    to_byte_buffer,
    hash_spans,
    pack_leading_bytes,
    ragged_indices,
)

# Character classes, ordered so that a word is a run of characters at or above a minimum class.
SPACE, PUNCTUATION, SYMBOL, DIGIT, LETTER, CAPITAL = range(6)
_CLASS_BY_CATEGORY = {"P": PUNCTUATION, "N": DIGIT, "L": LETTER, "M": LETTER}


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return (
        CAPITAL
        if character.isupper()
        else _CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], SYMBOL)
    )


_ASCII_CLASSES = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. ``data`` holds the concatenated texts, each followed by a newline."""

    data: np.ndarray
    classes: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def line_bounds(self, min_newlines: int = 1) -> np.ndarray:
        """Return the word offsets that delimit lines containing words, or paragraphs if ``min_newlines`` is 2."""
        next_word_idx, newline_counts = np.unique(
            self.starts.searchsorted(np.flatnonzero(self.data == 10)),
            return_counts=True,
        )
        return np.union1d(next_word_idx[newline_counts >= min_newlines], self.bounds)

    def character_offsets(
        self, text_idx: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.byte_bounds[text_idx]
        return (
            byte_offsets
            - text_starts
            - (
                continuation_offsets.searchsorted(byte_offsets)
                - continuation_offsets.searchsorted(text_starts)
            )
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, min_class: int = PUNCTUATION, lower: bool = True
) -> Words:
    """Split texts on whitespace or, if ``min_class`` is ``DIGIT``, into runs of letters and digits.

    Lower-casing maps code points one to one, so character offsets remain valid for the original texts.
    """
    texts = (pc.utf8_lower(texts) if lower else texts).cast(pa.large_string())
    empty_string, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    data, byte_bounds = to_byte_buffer(
        pc.binary_join_element_wise(texts, empty_string, newline)
    )
    classes = _classify_bytes(data)
    boundaries = np.flatnonzero(np.diff(classes >= min_class, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, classes, byte_bounds, starts, ends, starts.searchsorted(byte_bounds)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encoded = pa.array(
        pack_leading_bytes(data, lead_offsets, widths)
    ).dictionary_encode()
    characters = [
        value.to_bytes(4, "little").rstrip(b"\0").decode()
        for value in encoded.dictionary.to_pylist()
    ]
    multibyte_classes = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )[encoded.indices.to_numpy()]
    char_idx, byte_position = ragged_indices(widths)
    classes[lead_offsets[char_idx] + byte_position] = multibyte_classes[char_idx]
    return classes
