"""Tests comparing the k-means tree index with a brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfscore.llm.kmeans_tree import KMeansTree
from shelfscore.llm.neighbours import build_index
from shelfscore.session import create_local_frame

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_id, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    nearest_ids = [i for i in np.argsort(distances, kind="stable") if i != query_id][:k]
    return [
        (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest_ids, start=1)
    ]


@pytest.fixture(scope="module")
def vectors():
    """Generate 30 loose clusters, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(1)
    samples = 2 * rng.normal(size=(30, 16))[rng.integers(30, size=4_500)] + rng.normal(
        size=(4_500, 16)
    )
    samples[::3] = samples[0]
    return samples


@pytest.fixture(scope="module")
def index(spark, vectors):
    df = create_local_frame(spark, enumerate(vectors.tolist()), SCHEMA).withColumn(
        "leaf", lit("x")
    )
    return build_index(
        df.repartition(3), branching=4, leaf_rows=8, sample_values=16_000
    )


def test_best_bins_starts_at_assigned_leaf_and_visits_every_leaf(vectors):
    tree = KMeansTree.fit(vectors[:500], branching=4, leaf_rows=8, seed=0)
    for vector, leaf in zip(vectors[500:520], tree.descend(vectors[500:520])):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.n_leaves)
        )


def test_calibrated_recall_generalizes_to_held_out_queries(index, vectors):
    n_visits, estimated_recall = index.calibrate(
        index.rows.filter("vec_id % 20 = 1"), 10
    )
    neighbours = index.search(
        index.rows.filter("vec_id % 20 = 0"), 10, n_visits
    ).collect()
    expected = {
        (query_id, i)
        for q in range(0, 4_500, 20)
        for query_id, _, i, _ in exact_neighbours(vectors, q)
    }
    assert estimated_recall >= 0.95 and n_visits < index.tree.n_leaves / 3
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
    assert index.leaf_sizes.sum() == 4_500


def test_exhaustive_search_is_exact_and_breaks_ties_by_id(index, vectors, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    neighbours_df = index.search(
        index.rows.filter("vec_id % 100 = 0"), 10, index.tree.n_leaves
    )
    assert sorted(neighbours_df.collect()) == [
        row for q in range(0, 4_500, 100) for row in exact_neighbours(vectors, q)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (1, [1.0, 1.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    index = build_index(
        create_local_frame(spark, rows + list(enumerate(invalid_vectors, 3)), SCHEMA),
        leaf_rows=1,
    )
    neighbours_df = index.search(index.rows.filter("vec_id = 0"), 10, n_visits=1)
    assert sorted(neighbours_df.collect()) == [(0, 1, 1, 1.0), (0, 2, 2, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_empty_result_without_candidates(spark, rows):
    index = build_index(create_local_frame(spark, rows, SCHEMA))
    assert index.search(
        index.rows, 10, index.calibrate(index.rows, 10).n_visits
    ).isEmpty()
