"""Tokenize documents and split the token ids into chunks that fit a context window."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from shelfscore.llm.arrays import (
    sizes_to_offsets,
    get_byte_buffers,
    from_byte_buffers,
    enumerate_groups,
    build_list_array,
    iter_row_slices,
    sanitize_text,
)
from shelfscore.llm.memory import release_unused_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are returned as binary values of packed little-endian uint32s.
ID_BYTES = 4

_SLICE_BYTES = 5 * 2**19
_CACHE_BYTES = 2**24
_FRAGMENTS_PER_CALL = 512


def tokenize_and_chunk(
    documents: DataFrame,
    chunk_size: int,
    eos_id: int,
    tokenizer_file: str | None = None,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``chunk_size`` ids.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, read from ``$TOKENIZER_DIR`` by default and
    shipped with the tasks. Each id is stored in ``id_bytes`` bytes, as few as `min_id_bytes`.
    """
    tokenizer_json = _read_tokenizer_json(tokenizer_file)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or FragmentEncoder(tokenizer_json)
            for rows in iter_row_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                sizes = np.diff(offsets) + 1
                doc_idx, chunk_idx = enumerate_groups(-(-sizes // chunk_size))
                lengths = np.minimum(
                    sizes[doc_idx] - chunk_idx * chunk_size, chunk_size
                )
                packed = _resize_integers(
                    ids_with_eos.view(np.uint8), ID_BYTES, id_bytes
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "start": chunk_idx * chunk_size,
                        "length": lengths,
                        "doc_tokens": sizes[doc_idx],
                        "ids": from_byte_buffers(
                            packed, id_bytes * sizes_to_offsets(lengths), pa.binary()
                        ),
                    }
                )
        del encoder
        release_unused_memory()

    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def min_id_bytes(eos_id: int, tokenizer_file: str | None = None) -> int:
    """Return the smallest byte width that fits ``eos_id`` and every id in the vocabulary."""
    ids = Tokenizer.from_str(_read_tokenizer_json(tokenizer_file)).get_vocab().values()
    return -(-int(max(1, eos_id, *ids)).bit_length() // 8)


def widen_ids(ids: Column, id_bytes: int) -> Column:
    """Widen packed token ids from ``id_bytes`` bytes each to 32 bits."""

    def widen(chunks: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(chunks)
        widened = _resize_integers(data, id_bytes, ID_BYTES)
        return from_byte_buffers(widened, offsets // id_bytes * ID_BYTES, pa.binary())

    return ids if id_bytes == ID_BYTES else arrow_udf(widen, "binary")(ids)


def _resize_integers(data: np.ndarray, old_width: int, new_width: int) -> np.ndarray:
    """Repack little-endian integers from ``old_width`` to ``new_width`` bytes each."""
    if any(data[i::old_width].any() for i in range(new_width, old_width)):
        raise ValueError(f"a token id does not fit {new_width} bytes")
    resized = np.zeros(len(data) // old_width * new_width, np.uint8)
    for i in range(min(old_width, new_width)):
        resized[i::new_width] = data[i::old_width]
    return resized


def _read_tokenizer_json(tokenizer_file: str | None) -> str:
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return path.read_text(encoding="utf-8")


class FragmentEncoder:
    """Tokenizer wrapper that caches ids per distinct text fragment without changing the output.

    A byte-level tokenizer never merges across the boundaries of its pre-tokenizer regex, so texts
    can safely be pre-split there. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = get_byte_buffers(texts)
        split_points = self._cuts(texts, data, offsets)
        fragments = from_byte_buffers(
            data, split_points, pa.string()
        ).dictionary_encode()
        cache_indices = self._learn(fragments.dictionary)
        ids = self._known_ids.take(cache_indices[fragments.indices.to_numpy()])
        token_offsets = ids.offsets.to_numpy()[
            split_points.searchsorted(offsets)
        ].astype(np.int64)
        return ids.flatten().to_numpy().astype("<u4", copy=False), token_offsets

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache the misses among distinct ``fragments``; return each one's cache index."""
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = [self._known_ids]
        for start in range(0, len(misses), _FRAGMENTS_PER_CALL):
            batch = misses[start : start + _FRAGMENTS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded.append(build_list_array(np.array(encoding.ids, np.uint32), offsets))
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(encoded)
        return cache_indices

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of text boundaries and guaranteed pre-tokenizer splits."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            graphic = data - np.uint8(33) < 94
            alphanumeric = ((data | 32) - np.uint8(97) < 26) | (
                data - np.uint8(48) < 10
            )
            # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
            non_space = graphic | ((data > 0xC2) & (data - np.uint8(0xE1) > 2))
            single_newline = graphic[:-2] & (data[1:-1] == 10) & non_space[2:]
            is_boundary[:-2] |= (data[:-1] == 32) & non_space[1:]
            is_boundary[1:-1] |= alphanumeric[:-1] & graphic[1:] & ~alphanumeric[1:]
            is_boundary[1:-2] |= single_newline
            is_boundary[2:-1] |= single_newline
            # Added tokens are matched before the regex, so texts containing one are not split.
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)
