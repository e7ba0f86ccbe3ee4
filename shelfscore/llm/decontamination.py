"""Detect benchmark items that have leaked into training text, including edited copies.

Every word n-gram of an item is a seed, and each seed's document frequency is computed over the
corpus. Passages around seed hits are joined to items on blocking keys: single rare seeds and pairs
of common seeds. Candidates that share enough seeds are scored by local alignment. Bloom filters
discard all other n-grams during the scan, so they are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    cume_dist,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfscore.llm.alignment import MATCH, align
from shelfscore.llm.arrays import (
    build_list_array,
    apply_text_udf,
    find_run_offsets,
    iter_row_slices,
    sanitize_text,
)
from shelfscore.llm.bloom import BloomFilter
from shelfscore.llm.lookups import (
    join_lookup_columns,
    broadcast_if_small,
    content_hash,
    skew_aware_join,
)
from shelfscore.llm.words import split_words
from shelfscore.session import checkpointed

_PASSAGES_SCHEMA = (
    "array<struct<links:array<long>,common:array<long>,"
    "words:array<long>,starts:array<int>,ends:array<int>>>"
)
# The pair count is quadratic, so an item's common seeds beyond this limit are joined individually.
_MAX_PAIRED_SEEDS = 32
# Generate a passage's pairs for this many seeds at a time to bound array sizes in a task.
_PAIR_BLOCK_SIZE = 64


@dataclass(frozen=True)
class ContaminationConfig:
    """Candidate generation settings and match thresholds for contamination detection.

    A seed is an n-gram of ``seed_words`` words. It is common if its document count times its item
    count exceeds ``common_share`` of the corpus size. Common seeds are joined in pairs instead of
    individually, limited to the most frequent ``max_dropped`` fraction of each segment of
    ``enough_words`` words. ``common_share`` and ``max_dropped`` affect performance, not results.

    A candidate passage must contain ``min_seeds`` of an item's seeds. It is a leak if its alignment
    score reaches ``min_similarity`` times that of an exact copy, or the score of ``enough_words``
    matching words. Items shorter than ``min_words`` words, and scores below that of ``min_words``
    matching words, are ignored as insufficient evidence.
    """

    seed_words: int = 3
    common_share: float = 1e-4
    max_dropped: float = 1 / 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 20


DEFAULT_CONTAMINATION_CONFIG = ContaminationConfig()


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns to ``documents`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id`` and ``text``. ``leaks`` contains the best alignment per matched
    item: ``item_id``, ``score``, ``similarity``, and ``start`` and ``end`` offsets in code points.
    Matching ignores case and punctuation. Results are keyed by text, so duplicate rows and rows
    with a null id are handled like any other. Null or empty texts and items never match, and an
    empty benchmark flags nothing. Existing columns with the same names are replaced.
    """
    leaks = _find_leaks_by_text(documents.select("text"), benchmark, config)
    flagged = join_lookup_columns(
        documents, content_hash(col("text")), leaks, spread_by="doc_id"
    )
    leaks_col = col("leaks")
    return flagged.withColumns(
        {"contaminated": leaks_col.isNotNull(), "leaks": coalesce(leaks_col, array())}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving the input columns."""
    wrapped = documents.select(struct("*").alias("document"), "doc_id", "text")
    flagged = flag_contaminated(wrapped, benchmark, config)
    return flagged.filter(~col("contaminated")).select("document.*")


def _find_leaks_by_text(
    texts: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``key``, ``leaks`` and row count ``n`` of each distinct contaminated text."""
    items = _prepare_benchmark_items(benchmark, config)
    seed_filter = BloomFilter.of(items.select(explode("grams").alias("gram")), "gram")
    seeds = _count_seed_frequencies(texts, items, seed_filter, config)
    blocking_keys = _build_blocking_keys(seeds)
    paired_seeds = seeds.filter("paired")
    max_item_words = items.agg(F.max(size("item_words"))).first()[0] or 0
    passages = _extract_candidate_passages(
        texts,
        seed_filter,
        BloomFilter.of(paired_seeds, "gram"),
        BloomFilter.of(blocking_keys, "link"),
        max_item_words,
        config,
    )

    paired_ngrams = collect_list(when(col("paired"), col("gram"))).alias("item_common")
    common_by_item = checkpointed(seeds.groupBy("item").agg(paired_ngrams))
    n_shared = col("n_single") + size(array_intersect("common", "item_common"))
    passage_keys = passages.select("passage", explode("links").alias("link"))
    candidates = (
        skew_aware_join(passage_keys, blocking_keys, "link", spread_by="passage")
        .groupBy("passage", "item")
        .agg(F.sum("n_single").alias("n_single"))
        .join(broadcast_if_small(common_by_item), "item")
        .join(passages, "passage")
        .filter(n_shared >= config.min_seeds)
        .join(broadcast_if_small(items.drop("grams")), "item")
    )
    alignment = col("alignment")
    n_words = size("item_words")
    capped_threshold = least(config.min_similarity * n_words, lit(config.enough_words))
    required_matches = greatest(capped_threshold, lit(config.min_words))
    # Words missing from the passage cannot match, so this bound prunes most boilerplate overlaps.
    max_matches = n_words - size(array_except("item_words", "words"))
    leak = struct(
        "item_id",
        alignment.score.alias("score"),
        (alignment.score / (MATCH * n_words)).alias("similarity"),
        get("starts", alignment.start).alias("start"),
        get("ends", alignment.end - 1).alias("end"),
    )
    return checkpointed(
        candidates.filter(max_matches >= required_matches)
        .withColumn("alignment", _alignment_column())
        .filter(alignment.score >= MATCH * required_matches)
        .groupBy("key", "item")
        .agg(F.max(leak).alias("leak"), F.max("n").alias("n"))
        .groupBy("key")
        .agg(sort_array(collect_list("leak")).alias("leaks"), F.max("n").alias("n"))
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Deduplicate and tokenize the benchmark items, dropping those that are too short.

    The result has columns ``item``, ``item_id``, ``item_words`` and ``grams``.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ngrams, ngram_starts = words.ngrams(config.seed_words)
        columns = [
            build_list_array(words.hashes.view(np.int64), words.bounds),
            build_list_array(
                ngrams.view(np.int64), ngram_starts.searchsorted(words.bounds)
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["item_words", "grams"])

    tokenized = apply_text_udf(
        tokenize, "text", "item_words array<long>, grams array<long>"
    ).alias("parts")
    items = benchmark.select("item_id", "text").distinct().select("item_id", tokenized)
    valid_items = items.select("item_id", "parts.*").filter(
        size("item_words") >= config.min_words
    )
    return checkpointed(valid_items.withColumn("item", monotonically_increasing_id()))


def _count_seed_frequencies(
    texts: DataFrame,
    items: DataFrame,
    seed_filter: BloomFilter,
    config: ContaminationConfig,
) -> DataFrame:
    """Return one row per ``item`` and ``gram``, with the n-gram's document frequency ``n``.

    ``times`` counts its occurrences in the item, and ``paired`` marks seeds joined in pairs.
    """
    segment = floor(col("place") / (config.enough_words - config.seed_words + 1)).alias(
        "stretch"
    )
    exploded = items.select("item", posexplode("grams").alias("place", "gram"))
    item_ngrams = exploded.select("item", segment, "gram")

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched_seeds = []
            for row_slice in iter_row_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                hashes, ngram_starts = words.ngrams(config.seed_words)
                hit_idx = seed_filter.find(hashes)
                hit_idx = hit_idx[np.argsort(hashes[hit_idx], kind="stable")]
                doc_indices = words.bounds.searchsorted(ngram_starts[hit_idx], "right")
                matched_seeds.append(
                    hashes[hit_idx[find_run_offsets(hashes[hit_idx], doc_indices)[:-1]]]
                )
            unique_seeds, counts = np.unique(
                np.concatenate(matched_seeds), return_counts=True
            )
            yield pa.record_batch({"gram": unique_seeds.view(np.int64), "n": counts})

    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_documents, "gram long, n long"
    )
    frequencies = (
        partial_counts.unionByName(item_ngrams, allowMissingColumns=True)
        .groupBy("gram")
        .agg(coalesce(F.sum("n"), lit(0)).alias("n"), count("item").alias("n_items"))
    )
    n_pairs = col("n") * col("n_items")
    rank = cume_dist().over(
        Window.partitionBy("item", "stretch").orderBy(n_pairs.desc())
    )
    is_common = (n_pairs > config.common_share * texts.count()) & (
        rank <= config.max_dropped
    )
    seeds = (
        item_ngrams.join(frequencies, "gram")
        .withColumn("common", is_common)
        .groupBy("item", "gram", "n", "n_items")
        .agg(count("*").alias("times"), bool_and("common").alias("common"))
    )
    # A seed that could satisfy min_seeds on its own must be joined individually.
    can_pair = col("common") & (col("times") == 1) & lit(config.min_seeds > 1)
    frequency_window = Window.partitionBy("item").orderBy(
        can_pair.desc(), n_pairs.desc(), "gram"
    )
    is_paired = can_pair & (row_number().over(frequency_window) <= _MAX_PAIRED_SEEDS)
    return checkpointed(
        seeds.select("gram", "item", "n", "times", is_paired.alias("paired"))
    )


def _build_blocking_keys(seeds: DataFrame) -> DataFrame:
    """Build each item's blocking keys (``link``): single seeds and XORs of any two paired seeds.

    A passage with two of an item's seeds therefore always shares a key with it. ``n`` is an upper
    bound on the key's document frequency, and ``n_single`` is the number of the item's unpaired
    seed occurrences that the key represents.
    """
    single_keys = seeds.filter(~col("paired")).select(
        col("gram").alias("link"), "item", "n", col("times").alias("n_single")
    )
    paired_seeds = seeds.filter("paired")
    other_seeds = paired_seeds.select(
        "item", col("gram").alias("other"), col("n").alias("n_other")
    )
    seed_pairs = paired_seeds.join(other_seeds, "item").filter(
        col("gram") < col("other")
    )
    pair_keys = seed_pairs.select(
        col("gram").bitwiseXOR(col("other")).alias("link"),
        "item",
        least("n", "n_other").alias("n"),
        lit(0).alias("n_single"),
    )
    return checkpointed(single_keys.unionByName(pair_keys))


def _match_blocking_keys(
    seeds: np.ndarray, common_seeds: np.ndarray, key_filter: BloomFilter
) -> np.ndarray:
    """Return the distinct blocking keys among a passage's ``seeds`` and ``common_seeds`` pairs."""
    matched_keys = [seeds[key_filter.find(seeds)]]
    for start in range(0, len(common_seeds) - 1, _PAIR_BLOCK_SIZE):
        pair_keys = (
            common_seeds[start : start + _PAIR_BLOCK_SIZE, None]
            ^ common_seeds[start + 1 :]
        ).ravel()
        matched_keys.append(pair_keys[key_filter.find(pair_keys)])
    return np.unique(np.concatenate(matched_keys))


def _extract_candidate_passages(
    texts: DataFrame,
    seed_filter: BloomFilter,
    paired_filter: BloomFilter,
    key_filter: BloomFilter,
    max_item_words: int,
    config: ContaminationConfig,
) -> DataFrame:
    """Extract distinct passages around seed hits, each with its text's ``key`` and row count.

    Hits are grouped into windows of ``window_size`` words, and a passage extends ``window_size``
    words beyond a window's hits on both sides. It therefore contains any copy that overlaps those
    hits and is at most twice the item's length.
    """
    window_size = 2 * max(max_item_words, 1)

    def extract_passages(batch: pa.Array) -> list[list[dict]]:
        words = split_words(batch)
        passages = [[] for _ in range(len(batch))]
        ngrams, ngram_starts = words.ngrams(config.seed_words)
        hit_idx = seed_filter.find(ngrams)
        hits = ngram_starts[hit_idx]
        ngrams = ngrams[hit_idx].view(np.int64)
        doc_indices = words.bounds.searchsorted(hits, "right") - 1
        starts, ends = words.code_points(
            words.owners, np.array([words.starts, words.ends])
        )
        for run_start, run_end in pairwise(
            find_run_offsets(
                doc_indices, (hits - words.bounds[doc_indices]) // window_size
            )
        ):
            doc_index = doc_indices[run_start]
            passage_start = max(hits[run_start] - window_size, words.bounds[doc_index])
            passage_end = min(
                hits[run_end - 1] + window_size, words.bounds[doc_index + 1]
            )
            passage_seeds = ngrams[
                slice(*hits.searchsorted([passage_start, passage_end]))
            ]
            if len(passage_seeds) < config.min_seeds:
                continue
            unique_seeds = np.unique(passage_seeds)
            common_seeds = unique_seeds[paired_filter.find(unique_seeds)]
            if len(
                matched_keys := _match_blocking_keys(
                    unique_seeds, common_seeds, key_filter
                )
            ):
                passages[doc_index].append(
                    {
                        "links": matched_keys,
                        "common": common_seeds,
                        "words": words.hashes[passage_start:passage_end].view(np.int64),
                        "starts": starts[passage_start:passage_end].astype(np.int32),
                        "ends": ends[passage_start:passage_end].astype(np.int32),
                    }
                )
        return passages

    extracted = texts.withColumn(
        "passages", apply_text_udf(extract_passages, "text", _PASSAGES_SCHEMA)
    )
    keyed = extracted.filter(size("passages") > 0).select(
        content_hash(col("text")).alias("key"), "passages"
    )
    distinct_passages = (
        keyed.select("key", explode("passages").alias("found"))
        .groupBy("key", "found")
        .agg(count("*").alias("n"))
    )
    return checkpointed(
        distinct_passages.select(
            "key", "n", "found.*", monotonically_increasing_id().alias("passage")
        )
    )


def _alignment_column() -> Column:
    def align_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(items, passages, strict=True)
        alignments = [
            align(item.values.to_numpy(), passage.values.to_numpy())
            for item, passage in pairs
        ]
        return pa.StructArray.from_arrays(
            np.array(alignments, np.int32).reshape(-1, 3).T, ["score", "start", "end"]
        )

    align_udf = arrow_udf(
        align_pairs, "score int, start int, end int"
    ).asNondeterministic()
    return align_udf("item_words", "words")
