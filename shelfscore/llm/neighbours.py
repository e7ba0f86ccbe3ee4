"""Approximate Euclidean nearest neighbour search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Consecutive leaves
form shards of bounded size, and an oversized leaf is split across several shards. Each query is
routed only to the shards of its closest leaves, in best-bin-first order. The number of leaves to
visit is calibrated against exact search results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    row_number,
)

from shelfscore.llm.arrays import (
    list_array_to_matrix,
    sizes_to_offsets,
    enumerate_groups,
    build_list_array,
    find_run_offsets,
)
from shelfscore.llm.kmeans_tree import KMeansTree
from shelfscore.llm.sampling import bounded_sample
from shelfscore.session import checkpointed, create_local_frame

TARGET_RECALL = 0.96

_MATCHES_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_SHARD_BYTES = 2**24
_MIN_SHARD_ROWS = 512
_DISTANCES_PER_BATCH = 2**21
_EXPANSION_FACTOR = 1.1


class SearchCalibration(NamedTuple):
    """The number of leaves to visit and the resulting recall on the probe queries."""

    n_visits: int
    recall: float


class VectorIndex(NamedTuple):
    """A k-means tree, its indexed ``rows`` (``vec_id``, ``vector``, ``leaf``) and leaf sizes."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        n_probes: int = 256,
    ) -> SearchCalibration:
        """Increase ``n_visits`` until a sample of ``n_probes`` queries reaches ``target_recall``.

        The ground-truth neighbours come from a single brute-force scan of all rows.
        """
        unique_queries = _deduplicate_queries(queries)
        probes = bounded_sample(
            unique_queries, unique_queries.count(), n_probes, "vec_id"
        ).toArrow()
        ids = probes["vec_id"].to_numpy()
        vectors = list_array_to_matrix(probes["vector"])

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _Shard.of([batch]).nearest(ids, vectors, k)

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
        ).collect()
        leaf_ranks = {
            query_id: np.argsort(list(self.tree.best_bins(vector)))
            for query_id, vector in zip(ids.tolist(), vectors, strict=True)
        }
        ranks = np.array(
            [leaf_ranks[row.query_id][row.leaf] for row in ground_truth] or [0]
        )
        n_visits = 1
        while np.mean(ranks < n_visits) < min(target_recall, 1):
            n_visits = math.ceil(n_visits * _EXPANSION_FACTOR)
        return SearchCalibration(
            min(n_visits, self.tree.n_leaves), float(np.mean(ranks < n_visits))
        )

    def search(self, queries: DataFrame, k: int, n_visits: int) -> DataFrame:
        """Return the ``k`` nearest rows within each query's ``n_visits`` closest leaves.

        ``queries`` has ``vec_id`` and ``vector``. Returns ``query_id``, ``rank``, ``vec_id`` and
        the exact distance as ``score``; ties go to the smaller id. Additional leaves are visited
        if there are too few candidates. Rows with the query's own id are excluded. Queries are
        deduplicated by id, keeping the lexicographically smallest vector.
        """
        spark = self.rows.sparkSession
        row_bytes = 8 * self.tree.centres.shape[1]
        leaf_offsets = sizes_to_offsets(self.leaf_sizes)
        # Shard size affects how the work is distributed, but not the result.
        rows_per_partition = int(leaf_offsets[-1]) // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        shard_rows = max(
            _MIN_SHARD_ROWS, min(rows_per_partition, _SHARD_BYTES // row_bytes)
        )

        leaf_ranges = zip(
            range(self.tree.n_leaves), leaf_offsets[:-1], self.leaf_sizes, strict=True
        )
        leaves = create_local_frame(
            spark, leaf_ranges, "leaf int, first long, size long"
        )
        shard = expr(f"(first + pmod(xxhash64(vec_id, vector), size)) div {shard_rows}")
        sharded_df = self.rows.join(broadcast(leaves), "leaf").withColumn(
            "shard", shard
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_shard_id = None
            index_batches = []
            current_shard = None
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                is_query = batch["visits"].is_valid().to_numpy(zero_copy_only=False)
                for start, end in pairwise(find_run_offsets(shard_ids, is_query)):
                    run = batch[start:end]
                    if shard_ids[start] != current_shard_id:
                        current_shard_id = shard_ids[start]
                        index_batches = []
                        current_shard = None
                    if not is_query[start]:
                        index_batches.append(run)
                    elif index_batches:
                        current_shard = current_shard or _Shard.of(index_batches)
                        query_arrays = run["vec_id"].to_numpy(), list_array_to_matrix(
                            run["vector"]
                        )
                        yield from current_shard.nearest(
                            *query_arrays, k, run["visits"]
                        )

        matches = (
            sharded_df.drop("first", "size")
            .unionByName(
                self._route(queries, k, n_visits, shard_rows), allowMissingColumns=True
            )
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_last("leaf"))
            .mapInArrow(search_shards, _MATCHES_SCHEMA)
        )
        return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")

    def _route(
        self, queries: DataFrame, k: int, n_visits: int, shard_rows: int
    ) -> DataFrame:
        """Return one row per query and target shard, listing the leaves to search in ``visits``."""
        tree = self.tree
        sizes = self.leaf_sizes
        offsets = sizes_to_offsets(self.leaf_sizes)
        first_shards = offsets[:-1] // shard_rows
        n_shards = np.where(
            sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                min_rows = k + batch["n_own"].to_numpy()
                for row, vector in enumerate(list_array_to_matrix(batch["vector"])):
                    ranked_leaves = tree.best_bins(vector)
                    visited = list(islice(ranked_leaves, n_visits))
                    while sizes[visited].sum() < min_rows[row] and len(visited) < len(
                        sizes
                    ):
                        visited.append(next(ranked_leaves))
                    leaves = np.sort(visited).astype(np.int32)
                    leaf_idx, shard_offsets = enumerate_groups(n_shards[leaves])
                    shard_ids = first_shards[leaves[leaf_idx]] + shard_offsets
                    run_offsets = find_run_offsets(shard_ids)
                    routed = batch.select(["vec_id", "vector"]).take(
                        np.full(len(run_offsets) - 1, row)
                    )
                    routed = routed.append_column(
                        "shard", pa.array(shard_ids[run_offsets[:-1]])
                    )
                    yield routed.append_column(
                        "visits", build_list_array(leaves[leaf_idx], run_offsets)
                    )

        schema = "vec_id long, vector array<double>, shard long, visits array<int>"
        return _deduplicate_queries(queries).mapInArrow(route_queries, schema)


def build_index(
    embeddings: DataFrame,
    *,
    branching: int = 16,
    leaf_rows: int = 32,
    sample_values: int = 2**22,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``).

    The tree is fitted on a hash-based sample of at most ``sample_values`` vector elements (by
    default, 65,536 rows in 64 dimensions). Rows with a null id are dropped, as are vectors that
    are null, are all zeros, differ from the most common dimension, or contain a null or non-finite
    value. Duplicate rows are all indexed, other columns are ignored, and an empty index returns no
    matches.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    valid_df = valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))
    dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dim)

    sample_df = bounded_sample(
        valid_df, n_rows, max(1, sample_values // dim), "vec_id", "vector"
    )
    sample = list_array_to_matrix(sample_df.toArrow()["vector"])
    tree = KMeansTree.fit(
        sample if len(sample) else np.ones((1, 1)), branching, leaf_rows, seed
    )

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.descend(list_array_to_matrix(vectors)))

    indexed_df = checkpointed(
        valid_df.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector"))
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return VectorIndex(tree, indexed_df, leaf_sizes)


class _Shard(NamedTuple):
    """Indexed rows that a task keeps in memory while it processes their queries in batches."""

    ids: np.ndarray
    leaves: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> _Shard:
        table = pa.Table.from_batches(batches)
        return cls(
            table["vec_id"].to_numpy(),
            table["leaf"].to_numpy(),
            list_array_to_matrix(table["vector"]),
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        visits: pa.Array | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``k`` nearest rows, restricted to the leaves in ``visits`` if given.

        Candidates are selected using inner products, with a tolerance for rounding error, and
        then reranked by exact distance.
        """
        squared_norms = np.square(self.vectors).sum(axis=1)
        block_size = max(1, _DISTANCES_PER_BATCH // len(self.ids))
        for start in range(0, len(query_ids), block_size):
            block = slice(start, start + block_size)
            products = self._products(
                queries[block], None if visits is None else visits[block]
            )
            approx_scores = squared_norms - 2 * products
            matches = []
            for query_id, query, approx in zip(
                query_ids[block], queries[block], approx_scores, strict=True
            ):
                rows = np.flatnonzero((approx < np.inf) & (self.ids != query_id))
                if len(rows) > k:
                    tolerance = 1e-10 * (squared_norms[rows] + query @ query)
                    upper_bound = np.partition(approx[rows] + tolerance, k - 1)[k - 1]
                    rows = rows[approx[rows] - tolerance <= upper_bound]
                distances = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
                top_k = np.lexsort((self.ids[rows], distances))[:k]
                matches.append(
                    (np.full(len(top_k), query_id), rows[top_k], distances[top_k])
                )
            match_query_ids, rows, scores = map(
                np.concatenate, zip(*matches, strict=True)
            )
            yield pa.record_batch(
                {
                    "query_id": match_query_ids,
                    "vec_id": self.ids[rows],
                    "leaf": self.leaves[rows],
                    "score": scores,
                }
            )

    def _products(self, queries: np.ndarray, visits: pa.Array | None) -> np.ndarray:
        """Compute query-row inner products, using ``-inf`` for rows in unvisited leaves."""
        if visits is None:
            return queries @ self.vectors.T
        products = np.full((len(queries), len(self.ids)), -np.inf)
        visited_leaves = visits.flatten().to_numpy()
        query_idx = visits.value_parent_indices().to_numpy()
        for start, end in pairwise(find_run_offsets(self.leaves)):
            leaf_query_idx = query_idx[visited_leaves == self.leaves[start]]
            products[leaf_query_idx, start:end] = (
                queries[leaf_query_idx] @ self.vectors[start:end].T
            )
        return products


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return queries.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), count("*").alias("n_own")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
