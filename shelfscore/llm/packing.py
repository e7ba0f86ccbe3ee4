"""Sequence packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so the whole corpus is planned from its histogram of
chunk lengths, which has at most ``capacity`` entries. Spark then numbers the chunks of each length,
and that row number determines a chunk's sequence and offset. Numbering does not need the token ids,
so they stay in their original partition and the assignments are joined back to them.

Some lengths pack poorly, such as that of a heavily duplicated text just over half a context window
long. A trial plan identifies them, and those chunks are split once more before the final plan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfscore.llm.lookups import ADDRESS, join_by_row_address, with_row_address
from shelfscore.llm.tokens import ID_BYTES, tokenize_and_chunk, min_id_bytes, widen_ids
from shelfscore.session import checkpointed, create_local_frame

CAPACITY = 2048
END_ID = 1
MAX_SLACK = 0.01
# Approximate number of slices for row numbering. Slicing spreads common lengths across many tasks.
NUMBERING_SLICES = 16_384

_SLOTS = "length long, low long, high long, first_sequence long, each long, first_offset long"
_WHOLE, _HEAD, _TAIL = range(3)


def pack_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_file: str | None = None,
    *,
    max_slack: float = MAX_SLACK,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them into sequences.

    Documents are split every ``capacity`` tokens. A chunk may be split once more if the unused
    fraction of its window would exceed ``max_slack``; a value of 1 disables this. Returns one row
    per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and
    ``offset``. If a ``digest`` such as ``F.crc32`` is given, ``ids`` holds the digest instead and
    no token ids are stored.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces no chunks.
    """
    # Token ids dominate the checkpoint size, so store them in a narrow encoding.
    id_bytes = ID_BYTES if digest else min_id_bytes(end_id, tokenizer_file)
    chunks = tokenize_and_chunk(documents, capacity, end_id, tokenizer_file, id_bytes)
    # The split point ("seam") is where a window would end if the chunk began at a random offset.
    # Splitting there gives the lengths that concatenate-and-split would, which fill windows exactly.
    with_split_points = _with_row_id(chunks).withColumn(
        "seam", 1 + _deterministic_randint("seam", capacity)
    )
    part_columns = _chunk_part_columns(col("form"), id_bytes)
    if digest:
        digests = (
            digest(_chunk_part_columns(lit(part), id_bytes)["ids"])
            for part in (_WHOLE, _HEAD, _TAIL)
        )
        with_split_points, part_columns["ids"] = with_split_points.withColumn(
            "ids", array(*digests)
        ), get("ids", "form")
    split_df = _choose_chunk_splits(
        checkpointed(with_split_points), capacity, max_slack
    ).withColumns(part_columns)
    keys = with_row_address(split_df.select("doc_id", "start", "length", "serial"))
    # Set the partition count, or Spark would coalesce these narrow rows into a few large sorts.
    assignments = _assign_sequence_offsets(
        keys, ADDRESS, capacity, n_tasks=keys.rdd.getNumPartitions()
    )
    packed_df = join_by_row_address(split_df.select(chunks.columns), assignments)
    return packed_df.withColumn("ids", widen_ids(col("ids"), id_bytes))


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Chunks are never split. Sequences are numbered from 0 and filled from offset 0 without gaps.
    Chunks with distinct ids get the same assignments regardless of input partitioning.
    """
    input_df = chunks.drop("sequence_id", "offset")
    nested_df = input_df.select(struct("*").alias("piece"), "doc_id", "start", "length")
    packed_df = _assign_sequence_offsets(
        checkpointed(_with_row_id(nested_df)), ["piece"], capacity
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    n_pads = when(bit_count("n_tokens") == 1, 0).otherwise(capacity - col("n_tokens"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pads.cast("int"))
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, concat(ids, padding).alias("ids")
    )


def plan_windows(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and repeat counts that cover all chunks.

    Each pattern takes the longest remaining chunk and the multiset that best fills the rest of the
    window. It is repeated while enough chunks remain, which at least halves the count of one of its
    lengths and leaves it below ``capacity``. The plan's size therefore depends on the capacity, not
    on the corpus size.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        window = _find_fullest_window(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in window.items())
        yield window, repeats
        for length, count in window.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the sum ``s`` is reachable. Equal-length chunks are added
    in batches of 1, 2, 4, ..., and the counts are recovered by backtracking. Lengths that come
    earlier in ``length_counts`` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            history.append((reachable, length, batch_size))
            reachable = (reachable | reachable << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, batch_size in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += batch_size
            target -= length * batch_size
    return selected


def compute_underfilled_fractions(
    length_counts: Mapping[int, int], capacity: int, max_slack: float
) -> dict[int, float]:
    """Return, per length, the fraction of chunks in windows whose slack exceeds ``max_slack``.

    The result is empty if the total slack in these windows is too small to save a whole window.
    """
    underfilled, total_slack = Counter(), 0
    for window, repeats in plan_windows(length_counts, capacity):
        slack = capacity - _total_length(window)
        if slack > max_slack * capacity:
            underfilled.update(
                {length: count * repeats for length, count in window.items()}
            )
            total_slack += slack * repeats
    return (
        {length: n / length_counts[length] for length, n in underfilled.items()}
        if total_slack >= capacity
        else {}
    )


def _find_fullest_window(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the fullest window containing the first (longest) length in ``length_counts``.

    Ties favour as many chunks of that length as fit, saving shorter chunks for other windows.
    """
    longest = next(iter(length_counts))

    def fill_window(count: int) -> Counter:
        rest = solve_subset_sum(
            {**length_counts, longest: length_counts[longest] - count},
            capacity - longest * count,
        )
        return rest + Counter({longest: count})

    max_count = min(length_counts[longest], capacity // longest)
    greedy_window = fill_window(max_count)
    if max_count == 1 or _total_length(greedy_window) == capacity:
        return greedy_window
    return max(greedy_window, fill_window(1), key=_total_length)


def _total_length(window: Mapping[int, int]) -> int:
    return sum(length * count for length, count in window.items())


def _with_row_id(chunks: DataFrame) -> DataFrame:
    """Add a row id to distinguish chunks without a unique id. The result must be checkpointed."""
    return chunks.withColumn("serial", monotonically_increasing_id())


def _deterministic_randint(salt: str, bound: Column | int) -> Column:
    """Hash each chunk to an integer in ``[0, bound)`` that is stable across task retries."""
    fallback_id = when(col("doc_id").isNull(), col("serial"))
    return pmod(xxhash64(lit(salt), "doc_id", "start", fallback_id), lit(bound))


def _chunk_part_columns(part: Column, id_bytes: int) -> dict[str, Column]:
    """Build ``start``, ``length`` and ``ids`` for a whole chunk or one side of its split point."""
    offset = when(part == _TAIL, col("seam")).otherwise(0)
    length = when(part == _HEAD, col("seam")).otherwise(col("length") - offset)
    ids = substring(
        "ids", (id_bytes * offset + 1).cast("int"), (id_bytes * length).cast("int")
    )
    return {"start": col("start") + offset, "length": length, "ids": ids}


def _choose_chunk_splits(
    chunks: DataFrame, capacity: int, max_slack: float
) -> DataFrame:
    """Add ``form``, emitting one row per whole chunk and two (head and tail) per split chunk."""
    fractions = compute_underfilled_fractions(
        _count_lengths(chunks, capacity), capacity, max_slack
    )
    fractions_df = create_local_frame(
        chunks.sparkSession, fractions.items(), "length long, share double"
    )
    is_sampled = _deterministic_randint("misfit", 2**30) / 2**30 < col("share")
    should_split = is_sampled & (col("seam") < col("length"))
    parts = when(should_split, lit([_HEAD, _TAIL])).otherwise(lit([_WHOLE]))
    return chunks.join(broadcast(fractions_df), "length", "left").withColumn(
        "form", explode(parts)
    )


def _count_lengths(chunks: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return length_counts


def _assign_sequence_offsets(
    chunks: DataFrame, kept: Iterable[str], capacity: int, n_tasks: int | None = None
) -> DataFrame:
    """Return the ``kept`` columns of checkpointed chunks, plus ``sequence_id`` and ``offset``."""
    length_counts = _count_lengths(chunks, capacity)
    slots = create_local_frame(
        chunks.sparkSession,
        _iter_slot_assignments(plan_windows(length_counts, capacity)),
        _SLOTS,
    )
    slot_idx = col("number") - col("low")
    return (
        _add_row_number_by_length(chunks, length_counts, n_tasks)
        .join(broadcast(slots), "length")
        .filter((slot_idx >= 0) & (col("number") < col("high")))
        .select(
            *kept,
            expr("first_sequence + (number - low) div each").alias("sequence_id"),
            (col("first_offset") + slot_idx % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def _iter_slot_assignments(
    plan: Iterable[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each length's row number ranges to sequences and starting offsets."""
    assigned, sequence_id = Counter(), 0
    for window, repeats in plan:
        offset = 0
        for length, count in sorted(window.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, sequence_id, count, offset
            assigned[length] += count * repeats
            offset += length * count
        sequence_id += repeats


def _add_row_number_by_length(
    chunks: DataFrame, length_counts: Mapping[int, int], n_tasks: int | None
) -> DataFrame:
    """Number the chunks of each length from 0, slice by slice, using ``n_tasks`` tasks if given."""
    rows_per_slice = max(64, sum(length_counts.values()) / NUMBERING_SLICES)
    slice_counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in length_counts.items()
    ]
    slice_counts_df = create_local_frame(
        chunks.sparkSession, slice_counts, "length long, n_slices long"
    )
    slice_id = _deterministic_randint("slice", col("n_slices"))
    sliced_df = chunks.join(broadcast(slice_counts_df), "length").withColumn(
        "slice", slice_id
    )

    # There are at most ``NUMBERING_SLICES`` slices, plus one per distinct length.
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_sizes = sliced_df.groupBy("length", "slice").count()
    slice_offsets = slice_sizes.select(
        "length", "slice", (running_total - col("count")).alias("first")
    )
    joined_df = sliced_df.join(broadcast(slice_offsets), ["length", "slice"])
    if n_tasks:
        joined_df = joined_df.repartition(n_tasks, "length", "slice")
    window_spec = Window.partitionBy("length", "slice").orderBy(
        "doc_id", "start", "serial"
    )
    row_number = col("first") + F.row_number().over(window_spec) - 1
    return joined_df.withColumn("number", row_number)
