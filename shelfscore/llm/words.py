"""Split a batch of texts into words and word n-grams, represented as 64-bit hashes.

A word is a maximal run of letters, marks and digits, lowercased. Kana and Han characters are
written without spaces, so each is treated as a separate word.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    enumerate_groups,
    hash_ranges,
    mix64,
)


class WordBatch(NamedTuple):
    """The words in a batch of texts. ``bounds`` holds the word offsets delimiting each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram of ``size`` words within a text.

        A text with fewer words, but at least one, yields a single n-gram of all its words.
        """
        n_words = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(n_words)
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[shift : shift + n_words] * (remaining_words > shift)
        is_ngram_start = remaining_words >= size
        is_ngram_start[self.bounds[:-1][self.counts > 0]] = True
        first_words = np.flatnonzero(is_ngram_start)
        return mix64(ngram_hashes[first_words]), first_words

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code-point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[text_indices]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - n_continuations


def split_words(texts: pa.Array) -> WordBatch:
    """Split ``texts`` into words. The array must not contain nulls."""
    # Arrow's case mapping is one-to-one, so code-point offsets stay valid for the original texts.
    data, offsets = get_byte_buffers(pc.utf8_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (
        (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data > 127)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    char_starts, widths, is_separator, is_cjk = _classify_multibyte_characters(data)
    char_idx, byte_idx = enumerate_groups(widths[is_separator])
    in_word[1 + char_starts[is_separator][char_idx] + byte_idx] = False
    is_boundary[char_starts[is_cjk]] = is_boundary[(char_starts + widths)[is_cjk]] = (
        True
    )

    starts = np.flatnonzero(in_word[1:] & (is_boundary | ~in_word[:-1]))
    ends = np.flatnonzero(in_word[:-1] & (is_boundary | ~in_word[1:]))
    hashes = hash_ranges(data, starts, ends)
    return WordBatch(data, offsets, starts, ends, starts.searchsorted(offsets), hashes)


def _classify_multibyte_characters(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each non-ASCII character's byte offset, byte width, separator flag and Kana/Han flag."""
    char_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    code_points = data[char_starts] & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        continuation_bits = data.take(char_starts + byte_idx, mode="clip") & 0x3F
        code_points = np.where(
            widths > byte_idx, code_points << 6 | continuation_bits, code_points
        )
    separators = [
        p
        for p in np.unique(code_points)
        if unicodedata.category(chr(p))[0] not in "LMN"
    ]
    return (
        char_starts,
        widths,
        np.isin(code_points, separators),
        (code_points >= 0x3040) & (code_points <= 0x9FFF),
    )
