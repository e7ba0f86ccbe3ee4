"""Language-agnostic, document-level statistics that measure how closely a text resembles prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscore.llm.arrays import (
    get_byte_buffers,
    hash_ranges,
    matrix_to_list_array,
    apply_text_udf,
    find_run_offsets,
)
from shelfscore.llm.words import WordBatch, split_words

_BYTE_CLASSES = {
    "upper_case": bytes(range(65, 91)),
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "word_bytes",
    "short_words",
    "echoed_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    *_BYTE_CLASSES,
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` array of the `STATISTICS` for ``text``, treating null text as empty."""
    return documents.withColumn(
        "statistics", apply_text_udf(_compute_statistics, "text", "array<double>")
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, n_texts = split_words(texts), len(texts)
    text_ids = words.owners
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.bincount(text_ids, lengths, n_texts)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    trigrams, trigram_starts = words.ngrams(3)
    ratios = [
        word_bytes / np.maximum(np.diff(words.text_offsets), 1),
        np.bincount(text_ids, lengths <= 3, n_texts) / n_words,
        np.bincount(text_ids[1:], repeats_previous, n_texts) / n_words,
        *_compute_repetition_ratios(words.hashes, text_ids, n_texts),
        _compute_repetition_ratios(trigrams, text_ids[trigram_starts], n_texts)[0],
        _compute_repetition_ratios(*_hash_lines(words), n_texts)[0],
        *_compute_byte_class_ratios(texts),
    ]
    # The square root stabilises the variance across small and large ratios.
    columns = [np.log1p(words.counts), np.log1p(word_bytes / n_words), *np.sqrt(ratios)]
    return matrix_to_list_array(np.column_stack(columns))


def _compute_repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    shift = np.uint64(40)
    keys = np.sort(text_ids.view(np.uint64) << shift | hashes >> np.uint64(24))
    run_offsets = find_run_offsets(keys)
    run_text_ids = (keys[run_offsets[:-1]] >> shift).view(np.int64)
    counts = np.diff(run_offsets)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, counts)
    n_items = np.maximum(np.bincount(run_text_ids, counts, n_texts), 1)
    return (
        np.bincount(run_text_ids, counts - 1, n_texts) / n_items,
        max_counts / n_items,
    )


def _hash_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each non-empty line."""
    newlines = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    starts, ends = starts[ends > starts], ends[ends > starts]
    return (
        hash_ranges(words.data, starts, ends),
        words.text_offsets.searchsorted(starts, "right") - 1,
    )


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(texts)
    sizes, n_bins = np.diff(offsets), 256 * len(texts)
    bin_indices = np.repeat(np.arange(0, n_bins, 256), sizes) + data
    counts = np.bincount(bin_indices, minlength=n_bins).reshape(-1, 256)
    class_counts = [
        counts[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    ]
    return np.array(class_counts) / np.maximum(sizes, 1)
