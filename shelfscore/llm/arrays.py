"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Texts are processed in slices of about this size to bound a task's temporary arrays.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given contiguous group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each range of ``data`` as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``data[start:end]`` in eight-byte chunks."""
    sizes = ends - starts
    hashes = mix64(read_uint64_prefixes(data, starts, sizes))
    long_range_idx = np.flatnonzero(sizes > 8)
    group_idx, chunk_idx = enumerate_groups((sizes[long_range_idx] - 1) // 8)
    range_idx = long_range_idx[group_idx]
    offsets = 8 * chunk_idx + 8
    chunks = read_uint64_prefixes(
        data, starts[range_idx] + offsets, sizes[range_idx] - offsets
    )
    np.add.at(hashes, range_idx, mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA))
    return hashes


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array with no nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, "<i8" if is_large else "<i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from byte ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def iter_row_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, row_overhead: int = 256
) -> Iterator[slice]:
    """Split rows into slices of about ``slice_bytes``, adding ``row_overhead`` bytes per row."""
    starts = get_byte_buffers(texts)[1][:-1] + row_overhead * np.arange(len(texts))
    offsets = find_run_offsets(starts // slice_bytes).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by a numeric ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(combined[key].to_numpy())[-2]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def sanitize_text(column: str) -> Column:
    """Cast a column to string, fill nulls with an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_udf(
    func: Callable, column: str, ddl: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column and any ``extra_cols``.

    ``func`` takes Arrow arrays and must return an array or list with one ``ddl`` value per row.
    """
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    def map_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            cast_result(func(*(c[rows] for c in columns)))
            for rows in iter_row_slices(columns[0])
        ]
        return pa.concat_arrays(chunks or [cast_result([])])

    # Marked nondeterministic only to stop filter pushdown from evaluating the UDF a second time.
    return arrow_udf(map_slices, result_type).asNondeterministic()(
        sanitize_text(column), *extra_cols
    )
