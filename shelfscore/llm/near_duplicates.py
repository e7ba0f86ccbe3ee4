"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node with a BagMinHash signature, split into LSH bands.
2. Nodes with a band collision are grouped by the smallest node in their buckets (``family``). Each
   group is split into blocks of bounded size, with a few anchor nodes replicated to every block.
   Candidates within a block are verified on their full shingle multisets, and each task emits at
   most one edge per node.
3. An LSH bucket that still spans multiple blocks and clusters is unresolved. Members outside its
   largest cluster are compared with all its other members, one pair of blocks at a time, so no
   candidate pair is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscore.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    apply_text_udf,
    find_run_offsets,
    sanitize_text,
    rebatch_by_key,
)
from shelfscore.llm.bag_minhash import ShingleBags
from shelfscore.llm.components import connected_components, merge_components
from shelfscore.llm.lookups import (
    join_lookup_columns,
    broadcast_if_small,
    content_hash,
    skew_aware_join,
)
from shelfscore.llm.overlap import merge_similar_groups
from shelfscore.session import checkpointed

# Fixed weight added per text, so the block weight also bounds the number of rows in a block.
_NODE_WEIGHT = 128
# About one in this many nodes of a group's first block is used as an anchor.
_ANCHOR_SHARE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate at the threshold is below one in a million.
    ``block_weight`` is the number of shingles per block; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 4
    block_weight: int = 2**18

    @property
    def n_registers(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_registers

    @property
    def least_agreement(self) -> int:
        """The minimum matching register count: five standard deviations below the expected one."""
        mean = self.n_registers * self.threshold
        return math.floor(mean - 5 * math.sqrt(mean * (1 - self.threshold)))


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Add ``class_id`` and ``class_size`` to every row of ``documents`` (``doc_id``, ``text``).

    A cluster is a connected component of similar texts, and ``class_id`` is its minimum ``doc_id``.
    Matching ignores case and punctuation. A text shorter than a shingle counts as one shingle, a
    text without words matches only exact copies, and null text is treated as empty. Repeated rows
    count as duplicates, and ``class_id`` is null if every id in the cluster is null. Existing
    columns with the same names are replaced.
    """
    clusters = _cluster_distinct_texts(documents, config).drop("keeper")
    clustered = join_lookup_columns(
        documents, _text_key(), clusters, spread_by="doc_id"
    )
    return clustered.withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "class_size": coalesce("class_size", lit(1)),
        }
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per cluster, preserving the input columns."""
    wrapped = documents.select(
        struct("*").alias("document"), "doc_id", _text_key().alias("key")
    )
    clusters = _cluster_distinct_texts(documents, config)
    clustered = skew_aware_join(wrapped, clusters, "key", "left", spread_by="doc_id")
    is_canonical = (col("key") == col("keeper")) & col("doc_id").eqNullSafe(
        col("class_id")
    )
    canonical_docs = clustered.filter(is_canonical).dropDuplicates(["key"])
    return (
        clustered.filter(col("keeper").isNull())
        .unionByName(canonical_docs)
        .select("document.*")
    )


def _text_key() -> Column:
    return content_hash(coalesce(col("text").cast("string"), lit("")))


def _cluster_distinct_texts(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct text that belongs to a cluster of multiple rows.

    Each row has the text's ``key`` and row count ``n``, the cluster's ``class_id`` and
    ``class_size``, and ``keeper``, the key of the cluster's canonical text.
    """
    keyed_docs = documents.select("doc_id", "text", _text_key().alias("key"))
    nodes = _compute_sketches(keyed_docs, config)
    components = _cluster_candidates(
        _with_texts(_find_candidates(nodes, config), keyed_docs), config
    )
    singletons = nodes.select(
        "key", "doc_id", col("n").alias("n_rows"), col("node").alias("root")
    )
    members = _remap_roots(singletons, components)
    clusters = members.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("n_rows").alias("class_size"),
        F.min(struct(col("doc_id").isNull(), "doc_id", "key")).key.alias("keeper"),
        count("*").alias("n"),
    )
    duplicate_clusters = checkpointed(clusters.filter(col("class_size") > 1))
    clustered = skew_aware_join(members, duplicate_clusters, "root", spread_by="key")
    return checkpointed(
        clustered.select(
            "key", col("n_rows").alias("n"), "class_id", "class_size", "keeper"
        )
    )


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's sketch, ``node``, ``key``, minimum ``doc_id`` and count ``n``."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, config.shingle_words)
        columns = [
            bags.weights,
            matrix_to_list_array(bags.signatures(config.n_registers)),
        ]
        return pa.StructArray.from_arrays(columns, ["weight", "signature"])

    sketch = apply_text_udf(sketch_texts, "text", "weight long, signature array<int>")
    distinct_texts = (
        keyed_docs.select("doc_id", "key", sketch.alias("sketch"))
        .groupBy("key", "sketch.weight", "sketch.signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
    )
    return checkpointed(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )


def _find_candidates(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes that share a band with another node and enough registers with all others combined.

    The register check keeps texts that only share a boilerplate passage out of its buckets.
    """
    band_size = config.band_registers
    bands = (
        xxhash64(F.slice("signature", 1 + band_size * i, band_size))
        for i in range(config.n_bands)
    )
    banded = nodes.filter(col("weight") > 0).withColumn("bands", array(*bands))
    colliding = checkpointed(
        banded.join(_filter_by_shared_values(banded, col("bands"), 1), "node")
    )
    registers = transform("signature", lambda value, index: xxhash64(value, index))
    candidate_ids = _filter_by_shared_values(
        colliding, registers, config.least_agreement
    )
    return checkpointed(
        colliding.join(candidate_ids, "node").select(
            "node", "key", "n", "weight", "bands"
        )
    )


def _filter_by_shared_values(
    nodes: DataFrame, values: Column, min_shared: int
) -> DataFrame:
    """Return the nodes that share at least ``min_shared`` of their ``values`` with other nodes."""
    exploded = nodes.select("node", explode(values).alias("value"))
    counts = exploded.groupBy("value").agg(count("*").alias("n"))
    shared = skew_aware_join(
        exploded, checkpointed(counts.filter(col("n") > 1)), "value", spread_by="node"
    )
    return (
        shared.groupBy("node").count().filter(col("count") >= min_shared).select("node")
    )


def _with_texts(candidates: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    candidate_docs = skew_aware_join(
        keyed_docs, candidates.select("key", "node", "n"), "key", spread_by="doc_id"
    )
    texts = candidate_docs.select(
        "node", sanitize_text("text").alias("text")
    ).dropDuplicates(["node"])
    return checkpointed(
        candidates.select("node", "weight", "bands").join(texts, "node")
    )


def _cluster_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected components of all verified candidate pairs."""
    exploded = candidates.select("node", "weight", explode("bands").alias("bucket"))
    buckets = exploded.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("n")
    )
    collisions = skew_aware_join(
        exploded, checkpointed(buckets.filter("n > 1")), "bucket", spread_by="node"
    )
    node_groups = collisions.groupBy("node", "weight").agg(
        F.min("least").alias("family"), collect_list("bucket").alias("buckets")
    )
    node_blocks = _assign_blocks(node_groups, config)

    is_sampled = pmod(xxhash64("node"), col("n_blocks") * _ANCHOR_SHARE) == 0
    is_anchor = is_sampled | (col("node") == col("family"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    block_numbers = explode(when(is_anchor, all_blocks).otherwise(array("number")))
    node_tiles = node_blocks.withColumn("number", block_numbers).select(
        "node", col("node").alias("root"), xxhash64("family", "number").alias("tile")
    )
    components = connected_components(
        _verify_candidate_pairs(node_tiles, candidates, config)
    )

    clustered = _remap_roots(node_blocks.withColumn("root", col("node")), components)
    bucket_members = clustered.withColumn("bucket", explode("buckets"))
    unresolved_buckets = _find_unresolved_buckets(bucket_members)
    if not unresolved_buckets.count():
        return components
    joined = skew_aware_join(
        bucket_members, unresolved_buckets, "bucket", spread_by="node"
    )
    unresolved_members = joined.withColumn("outsider", col("root") != col("largest"))
    merges = connected_components(
        _verify_candidate_pairs(
            _build_comparison_tiles(unresolved_members, config), candidates, config
        )
    )
    return merge_components(components, merges)


def _remap_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``root`` that appears as a node in ``components`` with that node's root."""
    root_mapping = components.select(
        col("node").alias("root"), col("root").alias("new_root")
    )
    joined = df.join(broadcast_if_small(root_mapping), "root", "left")
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _assign_blocks(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each ``family`` into ``n_blocks``, adding a ``number`` and a ``block`` id."""
    nodes = checkpointed(nodes)
    n_blocks = ceil(F.sum(col("weight") + _NODE_WEIGHT) / config.block_weight)
    sizes = nodes.groupBy("family").agg(
        n_blocks.alias("n_blocks"), count("*").alias("n")
    )
    large_groups = checkpointed(sizes.filter(col("n_blocks") > 1))
    joined = skew_aware_join(
        nodes, large_groups, "family", "left", spread_by="node"
    ).fillna({"n_blocks": 1})
    numbered = joined.withColumn("number", pmod(xxhash64("node"), col("n_blocks")))
    return numbered.withColumn("block", xxhash64("family", "number")).drop("n")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Find buckets that span multiple clusters and blocks, each with its ``largest`` cluster."""
    clusters = members.groupBy("bucket", "root").agg(
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = clusters.groupBy("bucket").agg(
        ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("open"),
        max_by("root", "size").alias("largest"),
        F.sum("size").alias("n"),
    )
    return checkpointed(buckets.filter("open"))


def _build_comparison_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build a ``tile`` for each pair of blocks that must be compared.

    Blocks are paired when one contains an ``outsider`` (a node outside its bucket's largest
    cluster) and the other contains any member of that bucket.
    """
    # Put outsiders in separate blocks, so a large cluster is compared against only a few blocks.
    group_key = xxhash64(F.min("family"), F.max("outsider")).alias("family")
    memberships = collect_list(struct("bucket", "outsider")).alias("seats")
    node_blocks = _assign_blocks(
        members.groupBy("node", "root", "weight").agg(group_key, memberships), config
    )

    block_buckets = node_blocks.select("block", inline("seats")).distinct()
    outsider_blocks = block_buckets.filter("outsider").select(
        "bucket", col("block").alias("host")
    )
    sorted_pair = array_sort(array_distinct(array("block", "host"))).alias("both")
    block_pairs = (
        block_buckets.join(outsider_blocks, "bucket").select(sorted_pair).distinct()
    )
    tiles = block_pairs.select(
        xxhash64("both").alias("tile"), explode("both").alias("block")
    )
    return node_blocks.join(tiles, "block").select("node", "root", "tile")


def _verify_candidate_pairs(
    node_tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare nodes within each ``tile`` and return edges between the roots of similar nodes."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            roots = batch["root"].to_numpy()
            bands = list_array_to_matrix(batch["bands"])
            merged_roots = roots.copy()
            offsets = find_run_offsets(batch["tile"].to_numpy())
            for tile in map(slice, offsets[:-1], offsets[1:]):
                tile_data = batch["text"][tile], bands[tile], roots[tile]
                merged_roots[tile] = merge_similar_groups(
                    *tile_data, config.shingle_words, config.threshold
                )
            yield pa.record_batch({"node": roots, "other": merged_roots}).filter(
                roots != merged_roots
            )

    tiles = node_tiles.join(
        candidates.select("node", "bands", "text"), "node"
    ).repartition("tile")
    return tiles.sortWithinPartitions("tile").mapInArrow(
        verify_tiles, "node long, other long"
    )
