"""Exact removal of long repeated byte strings using sparse suffix arrays.

Identical windows have identical anchors, so only window runs (consecutive windows that share an
anchor) with a repeated anchor are shuffled for sorting. Each anchor's runs are suffix-sorted twice,
forwards and backwards from the anchor. A window is a duplicate when another run falls in the same
interval of both suffix arrays.

Hot anchors are sorted in slices. Each slice deduplicates its runs for the next iteration, which
splits and rekeys them on more context around the anchor, until every group fits in one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfscore.llm import anchors
from shelfscore.llm.arrays import (
    sizes_to_offsets,
    get_byte_buffers,
    from_byte_buffers,
    find_run_offsets,
    iter_row_slices,
    rebatch_by_key,
)
from shelfscore.llm.lookups import join_lookup_columns, content_hash, skew_aware_join
from shelfscore.llm.suffix_sort import sort_suffixes
from shelfscore.session import checkpointed

MIN_BYTES = 400
WINDOW_RUNS_PER_SLICE = 4096

_WINDOW_RUNS_SCHEMA = (
    "text_key binary, start long, n_windows long, lead long, n_echoes long, key long"
)
_RUN_BYTES_SCHEMA = "start long, end long, lead long, key long, n_slices long, text_key binary, bytes binary"
_SLICE_RESULTS_SCHEMA = (
    "text_key binary, start long, end long, key long, lead long, bytes binary"
)
_REFINEMENT_FACTOR = 8


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    slice_rows: int = WINDOW_RUNS_PER_SLICE,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    ``documents`` has ``doc_id`` and ``text``. Adds ``removed``, the maximal removed byte ranges
    (``start``, exclusive ``end``), and ``kept``, the remaining UTF-8 bytes, which may contain
    partial characters. Existing columns with these names are overwritten. All occurrences are
    removed, including the first. Matches may overlap and occur within one text, but never cross
    text boundaries. Null text is treated as empty, and duplicate rows count as repeats regardless
    of id. ``slice_rows`` limits the size of each sort and does not affect the result.
    """
    if min_bytes < 1 or slice_rows < 2:
        raise ValueError("min_bytes must be at least 1 and slice_rows at least 2")
    content = coalesce(col("text").cast("binary"), lit(b""))
    texts = documents.select(
        content_hash(content).alias("text_key"), content.alias("content")
    )
    removals = _find_removals_by_text(texts, min_bytes, slice_rows)
    joined = join_lookup_columns(
        documents, content_hash(content), removals, spread_by="doc_id"
    )
    full_range = array(struct(lit(0).alias("start"), length(content).alias("end")))
    removed = when(col("removed.whole"), full_range).otherwise(
        coalesce("removed.runs", array())
    )
    remaining_bytes = arrow_udf(_remove_byte_ranges, "binary")(content, "removed")
    return joined.withColumn("removed", removed).withColumn("kept", remaining_bytes)


def _find_removals_by_text(texts: DataFrame, window: int, slice_rows: int) -> DataFrame:
    """Return each affected text's ``key``, row count ``n`` and removals (whole text or ranges)."""
    window_runs = checkpointed(_find_window_runs(texts, window))
    periodic_runs = window_runs.filter(col("n_echoes") > 0)
    periodic_end = col("start") + col("n_windows") * (col("n_echoes") + 1) + window - 1
    spans = periodic_runs.select("text_key", "start", periodic_end.alias("end"))

    pending = _with_run_bytes(
        _filter_duplicate_keys(window_runs, slice_rows), texts, window
    )
    leads_per_key = window
    while True:
        slice_results = checkpointed(_find_repeats_in_slices(pending, window))
        spans = spans.union(
            slice_results.filter(col("bytes").isNull()).select(*spans.columns)
        )
        unresolved = slice_results.filter(col("bytes").isNotNull())
        if not unresolved.count():
            break
        leads_per_key = -(-leads_per_key // _REFINEMENT_FACTOR)
        pending = _filter_duplicate_keys(
            _split_and_rekey_runs(unresolved, leads_per_key, window), slice_rows
        )

    # Every row that is at least one window long has exactly one run starting at offset 0.
    text_counts = (
        window_runs.filter(col("start") == 0)
        .groupBy("text_key")
        .agg(count("*").alias("n"))
    )
    removals = (
        _merge_spans(spans)
        .join(text_counts.filter(col("n") > 1), "text_key", "full")
        .fillna({"n": 1})
    )
    removed = struct((col("n") > 1).alias("whole"), "runs").alias("removed")
    return checkpointed(removals.select(col("text_key").alias("key"), "n", removed))


def _find_window_runs(texts: DataFrame, window: int) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["content"], 2**22)
        ):
            run_batches = [
                pa.record_batch(
                    {"text_key": chunk["text_key"].take(columns.pop("row")), **columns}
                )
                for columns in anchors.iter_window_runs(chunk["content"], window)
            ]
            if run_batches:
                yield pa.concat_batches(run_batches)

    return texts.mapInArrow(find_runs, _WINDOW_RUNS_SCHEMA)


def _filter_duplicate_keys(window_runs: DataFrame, slice_rows: int) -> DataFrame:
    """Keep runs whose ``key`` occurs at more than one location and add the key's ``n_slices``."""
    location_hash = xxhash64("text_key", "start")
    is_shared = (F.min(location_hash) != F.max(location_hash)).alias("shared")
    shared_keys = (
        window_runs.groupBy("key")
        .agg(count("*").alias("n"), is_shared)
        .filter("shared")
    )
    candidates = skew_aware_join(
        window_runs,
        checkpointed(shared_keys.drop("shared")),
        "key",
        spread_by=location_hash,
    )
    return candidates.withColumn("n_slices", ceil(col("n") / slice_rows))


def _with_run_bytes(window_runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Extract each run's ``bytes`` from the deduplicated texts."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["content"])
        ):
            contents, rows = (
                chunk["content"].to_pylist(),
                chunk["wanted"].value_parent_indices(),
            )
            runs = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            ranges = np.column_stack([rows, runs["start"], runs["end"]]).tolist()
            run_bytes = pa.array(
                [contents[row][start:end] for row, start, end in ranges], pa.binary()
            )
            runs = runs.append_column("text_key", chunk["text_key"].take(rows))
            yield runs.append_column("bytes", run_bytes)

    end = (col("start") + col("n_windows") + window - 1).alias("end")
    run = struct("start", end, "lead", "key", "n_slices")
    runs_by_text = window_runs.groupBy("text_key").agg(collect_set(run).alias("wanted"))
    unique_texts = texts.dropDuplicates(["text_key"])
    return unique_texts.join(runs_by_text, "text_key").mapInArrow(
        extract_bytes, _RUN_BYTES_SCHEMA
    )


def _split_and_rekey_runs(
    window_runs: DataFrame, leads_per_key: int, window: int
) -> DataFrame:
    """Split runs into anchor-offset buckets and rekey each on the bytes all its windows share."""
    lead = col("lead")
    min_lead = col("lead") + window - length("bytes")
    buckets = sequence(floor(min_lead / leads_per_key), floor(lead / leads_per_key))
    bucket_min = col("range") * leads_per_key
    bucket_max = least(bucket_min + leads_per_key - 1, lit(window - 1))
    upper_lead = least(lead, bucket_max)
    lower_lead = greatest(min_lead, bucket_min)

    def slice_around_anchor(before: Column, after: Column) -> Column:
        return substring(
            "bytes", (lead - before + 1).cast("int"), (before + after).cast("int")
        )

    return window_runs.withColumn("range", explode(buckets)).select(
        "text_key",
        (col("start") + lead - upper_lead).alias("start"),
        upper_lead.alias("lead"),
        xxhash64("range", slice_around_anchor(bucket_min, window - bucket_max)).alias(
            "key"
        ),
        slice_around_anchor(upper_lead, window - lower_lead).alias("bytes"),
    )


def _find_repeats_in_slices(window_runs: DataFrame, window: int) -> DataFrame:
    """Return repeated spans (null ``bytes``) and runs that need another pass (``bytes`` set)."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            starts = batch["start"].to_numpy()
            leads = batch["lead"].to_numpy()
            group_offsets = find_run_offsets(batch["group"].to_numpy())
            first, last = _find_repeated_windows(
                batch["bytes"], leads, group_offsets, window
            )
            spans = {
                "text_key": batch["text_key"],
                "start": starts + first,
                "end": starts + last + window,
                "key": batch["key"],
                "lead": leads,
                "bytes": pa.nulls(len(batch), pa.binary()),
            }
            yield pa.record_batch(spans).filter(last >= 0)

            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            hot_key_runs = indexed.filter(batch["n_slices"].to_numpy() > 1)
            grouped_runs = hot_key_runs.group_by(
                ["group", "lead", "bytes"], use_threads=False
            )
            distinct_runs = grouped_runs.aggregate([("row", "min")])
            full_runs = pa.record_batch(
                {**spans, "start": starts, "bytes": batch["bytes"]}
            )
            yield full_runs.take(distinct_runs["row_min"].to_numpy())

    salted_key = xxhash64("key", pmod(xxhash64("text_key", "start"), col("n_slices")))
    columns = "text_key", "start", "lead", "key", "n_slices", "bytes"
    partitioned = window_runs.select(salted_key.alias("group"), *columns).repartition(
        "group"
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(
        find_repeats, _SLICE_RESULTS_SCHEMA
    )


def _find_repeated_windows(
    run_bytes: pa.Array, leads: np.ndarray, group_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last window that also occurs in another run of its group, or -1.

    Every window in a run contains the anchor, so these two windows cover all bytes between them.
    """
    data, offsets = get_byte_buffers(run_bytes)
    sizes = np.diff(offsets)
    padding = np.zeros(window, np.uint8)
    columns = np.arange(window)
    views = sliding_window_view(np.concatenate([padding, data, padding]), window)
    anchor_positions = offsets[:-1] + leads
    right_context = views[anchor_positions + window] * (
        columns < (sizes - leads)[:, None]
    )
    left_context = views[anchor_positions][:, ::-1] * (columns < leads[:, None])
    right_order, right_lcp = sort_suffixes(right_context, group_offsets)
    left_order, left_lcp = sort_suffixes(left_context, group_offsets)
    right_ranks = np.argsort(right_order)
    left_ranks = np.argsort(left_order)

    first = np.full(len(leads), -1)
    last = np.full(len(leads), -1)
    min_leads = leads + window - sizes
    for lead in range(min_leads.min(), leads.max() + 1):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= leads))
        interval_keys = np.cumsum(right_lcp < window - lead)[right_ranks[rows]] << 32
        interval_keys |= np.cumsum(left_lcp < lead)[left_ranks[rows]]
        key_order = np.argsort(interval_keys)
        matches = np.flatnonzero(np.diff(interval_keys[key_order]) == 0)
        repeated = rows[key_order[np.concatenate([matches, matches + 1])]]
        first[repeated] = leads[repeated] - lead
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return first, last


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``runs`` array."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("text_key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list("span")).alias("runs"))
    )


def _remove_byte_ranges(contents: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each value of ``contents`` without its ``removed`` byte ranges."""
    data, offsets = get_byte_buffers(contents)
    rows = removed.value_parent_indices().to_numpy()
    ranges = removed.flatten()
    starts, ends = (
        offsets[rows] + ranges.field(name).to_numpy() for name in ("start", "end")
    )
    remaining_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True
    )
    remaining_bytes = np.concatenate(
        [data[start:end] for start, end in remaining_ranges]
    )
    n_removed = np.bincount(rows, ends - starts, len(contents)).astype(np.int64)
    return from_byte_buffers(
        remaining_bytes, offsets - sizes_to_offsets(n_removed), pa.binary()
    )
