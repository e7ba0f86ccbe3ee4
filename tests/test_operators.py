"""Tests for joins, profiling, encoding, feature scoring and models on small synthetic inputs."""

import json
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    elt,
    expr,
    lit,
    pmod,
    sin,
    spark_partition_id,
    when,
)

from shelfscore.errors import ConvergenceError, DataError
from shelfscore.functions.numbers import deterministic_uniform
from shelfscore.operators import (
    embeddings,
    encoding,
    joins,
    linear,
    neighbour_information,
    profile,
    selection,
    skip_gram,
    trees,
)
from shelfscore.operators.checks import require_unique_key
from shelfscore.operators.columns import deduplicate_column_names
from shelfscore.operators.directions import tile_by_direction
from shelfscore.operators.impute import column_means
from shelfscore.operators.propagation import propagate_means
from shelfscore.session import create_local_frame
from tests import brute_force
from tests.support import NAN, to_sorted_pandas


@pytest.mark.parametrize(
    ("keys", "message"), [(["a", None], "is null"), (["a", "a"], "repeated")]
)
def test_null_or_duplicate_key_raises(spark, keys, message):
    with pytest.raises(DataError, match=message):
        require_unique_key(
            create_local_frame(spark, [[key] for key in keys], "asin string"), "asin"
        )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_skew(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 200)
    bucket = col("id") % 3
    facts = spark.range(60_000).withColumn(
        "k", when(bucket == 0, 7).when(bucket == 1, col("id"))
    )
    lookup = spark.range(50_000).select(
        col("id").alias("k"), (col("id") * 2).alias("twice")
    )

    hot_keys = joins.find_hot_keys(facts, "k")
    joined = joins.salted_join(facts, lookup, "k", how, hot=hot_keys, spread_by="id")
    rows = to_sorted_pandas(joined.withColumn("task", spark_partition_id()), "id")
    assert [row.k for row in hot_keys.table.collect()] == [7]
    assert rows.drop(columns="task").equals(
        to_sorted_pandas(facts.join(lookup, "k", how), "id")
    )
    assert rows.task.value_counts().max() < len(rows) / 5


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_means_propagate_along_chains_but_not_into_isolated_cycles(
    spark, configure, monkeypatch, broadcast_bytes, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("shelfscore.operators.propagation._STEPS_BETWEEN_MERGES", 3)
    edges = [("n1", "a"), ("n1", "a"), ("n1", "b"), ("n1", "n2"), ("n1", "gone")]
    edges += [(f"n{i + 1}", f"n{i}") for i in range(1, 8)]
    edges += [("x", "y"), ("y", "x"), ("self", "self"), ("near", "b"), ("near", "n1")]
    propagated = propagate_means(
        create_local_frame(
            spark, [("a", 10.0), ("b", 40.0)], "node string, value double"
        ),
        create_local_frame(spark, edges, "node string, target string"),
    )
    assert set(propagated.collect()) == {
        ("near", 40.0, 1),
        *[(f"n{s}", 20.0, s) for s in range(1, 9)],
    }


def test_profiles_include_columns_without_values(spark):
    df = create_local_frame(
        spark, [(1, None), (2, NAN), (3, None), (4, None)], "x int, empty double"
    )
    x, empty = sorted(profile.describe(df, ["x", "empty"]).collect(), reverse=True)
    assert x[1:] == pytest.approx((4, 0, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4))
    assert empty == ("empty", 0, 4, *[None] * 7)
    assert sorted(profile.describe_approximately(df, ["empty"]).collect()) == [
        (*empty, 0)
    ]
    assert profile.describe(df.limit(0), ["x"]).collect() == [("x", 0, 0, *[None] * 7)]
    assert sorted(profile.profile_columns(df.limit(0)).collect()) == [
        ("empty", 0, 0, 0),
        ("x", 0, 0, 0),
    ]
    assert profile.histograms(df, ["empty"]).isEmpty()


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    n = 200_000
    df = spark.range(n, numPartitions=50).select(
        (col("id") * 7_919 % n + 1).alias("rank")
    )
    (summary,) = profile.describe_approximately(df, ["rank"]).collect()
    for name, fraction in profile.QUARTILES.items():
        assert summary[name] % 1 == 0 and abs(summary[name] - fraction * n) <= n / 1_000
    assert summary.n_distinct == pytest.approx(n, rel=0.03)


@pytest.mark.parametrize("values", [[0.0, 0.1, 0.3, 0.3, 0.7, 1.0], [3.0, 3.0]])
def test_histograms_match_numpy(spark, values):
    df = create_local_frame(
        spark, [[value] for value in (*values, None, NAN)], "x double"
    )
    counts, edges = np.histogram(values, bins=10)
    result = to_sorted_pandas(profile.histograms(df, ["x"]), "bin")
    assert list(result.n) == list(counts)
    assert [*result.lower_edge, result.upper_edge[9]] == list(edges)
    buckets = df.select(profile.fit_histogram_bucket(df, "x")).collect()
    assert [row[0] for row in buckets] == [*np.digitize(values, edges), None, None]


def test_deserialized_layout_applies_fitted_encoding_to_new_rows(spark):
    schema = "`a.b` string, n int, code string, none double, seen boolean"
    train_rows = [
        ("web", 1, "Z", None, True),
        ("Web", 2, None, NAN, True),
        (None, None, "A", None, True),
    ]
    layout = encoding.fit_layout_by_type(
        create_local_frame(spark, train_rows, schema), ordinal=["code"]
    )
    assert layout.names == ["n", "code", "a.b_Web", "a.b_web", "a.b_nan"]

    loaded = encoding.FeatureLayout.from_document(
        json.loads(json.dumps(layout.to_document()))
    )
    df = create_local_frame(spark, [*train_rows, ("web ", 7, "Q", 1.0, False)], schema)
    assert loaded == layout
    assert [row[0] for row in df.select(loaded.vector()).collect()] == [
        [1.0, 1.0, 0.0, 1.0, 0.0],
        [2.0, 2.0, 1.0, 0.0, 0.0],
        [1.5, 0.0, 0.0, 0.0, 1.0],
        [7.0, -1.0, 0.0, 0.0, 0.0],
    ]


def test_one_hot_encoding_maps_null_to_all_zeros(spark):
    df = create_local_frame(
        spark, [(1, "b"), (2, None), (3, "1.1M+")], "id int, c string"
    )
    encoded = encoding.one_hot_encode_columns(df, ["c"])
    assert encoded.columns == ["id", "c_1.1M+", "c_b"]
    assert encoded.collect() == [(1, 0, 1), (2, 0, 0), (3, 1, 0)]
    assert encoding.one_hot_encode_columns(df, ["c"], prefix=False).columns == [
        "id",
        "1.1M+",
        "b",
    ]


def test_categories_differing_in_case_get_separate_columns(spark, out):
    rows = [(i, 7, category) for i, category in enumerate(["web", "Web", "web ", "ID"])]
    df = create_local_frame(spark, rows, "c_id int, c_web_1 int, c string")
    encoding.one_hot_encode_columns(df, ["c"]).write.parquet(out)
    stored = spark.read.parquet(out).orderBy("c_id")
    assert {
        name: [row[0] for row in stored.select(name).collect()]
        for name in stored.columns[2:]
    } == {
        "c_ID_1": [0, 0, 0, 1],
        "c_Web_2": [0, 1, 0, 0],
        "c_web_3": [1, 0, 0, 0],
        "c_web ": [0, 0, 1, 0],
    }


def test_sanitizing_column_names_preserves_valid_names():
    raw_names = ["a b", "a_b", "1.1M+", "", "é", "Bad", "x"]
    assert (
        deduplicate_column_names(raw_names, ["bad"], plain=True)
        == "a_b_1 a_b f_1_1M_ f_ f__ Bad_1 x".split()
    )


def test_mean_of_constant_column_is_exact(spark):
    df = spark.range(1_000).select(when(col("id") > 0, 0.1).alias("x"))
    assert column_means(df, ["x"]) == {"x": (0.1, 999)}


def test_feature_scores_on_known_cases(spark):
    rows = zip([0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0], [0.0] * 4 + [1.0] * 4)
    df = create_local_frame(spark, rows, "x double, y double")
    x = col("x")
    y = col("y")

    def score_features(score_fn, features, input_df=df):
        features_df = input_df.select(
            y, *[feature.alias(f"f{i}") for i, feature in enumerate(features)]
        )
        return score_fn(
            features_df, encoding.fit_layout_by_type(features_df, ["y"]), "y"
        )

    scores = score_features(selection.chi2_scores, [x, x - 0.5, x * 0, x * 0 + 3])
    assert scores[0] == pytest.approx((0.2, 0.654720846))
    assert scores[1:] == [(None, None), (None, None), (0.0, 1.0)]
    assert score_features(selection.chi2_scores_of_ranks, [x * 8 + 2]) == scores[:1]
    assert score_features(selection.chi2_scores, [x], df.where(y == 1)) == [
        (None, None)
    ]
    sorted_scores = selection.sort_by_p_value_desc("abcd", scores)
    assert [name for name, _ in sorted_scores] == ["d", "a", "b", "c"]

    mutual_info = score_features(selection.binned_information, [y, x * 0, x, 1 - x])
    assert (
        mutual_info[:2] == [round(math.log(2), 12), 0.0]
        and mutual_info[2] == mutual_info[3]
    )
    assert (
        score_features(selection.binned_information, [x.cast("string")])
        == mutual_info[2:]
    )
    assert selection.top_k_indices(mutual_info, 2) == [0, 3]
    assert selection.top_k_indices([None, 0.0], 10) == [0, 1]


@pytest.mark.parametrize("points_per_block", [1_000_000, 170])
def test_knn_mutual_information_matches_brute_force_across_blocks(
    spark, monkeypatch, points_per_block
):
    monkeypatch.setattr(
        neighbour_information, "MOST_POINTS_PER_BLOCK", points_per_block
    )
    rng, n = np.random.default_rng(4), 1_500
    labels = rng.random(n) < 0.02
    columns = [
        rng.normal(size=n) + 1.5 * labels,
        np.where(labels, rng.normal(50, 20, n), rng.random(n)),
        np.where(rng.random(n) < 0.3, NAN, rng.lognormal(0, 4, n) * (1 + 500 * labels)),
        np.where(labels & (np.cumsum(labels) > 3), NAN, rng.random(n)),
    ]
    schema = "id int, y boolean, a double, b double, c double, d double"
    df = create_local_frame(spark, zip(range(n), labels, *columns), schema).replace(
        NAN, None
    )

    features = [col(name) for name in "abcd"]
    *estimates, sparse_estimate = neighbour_information.estimate_mutual_information(
        df, features, col("y"), "id"
    )
    assert sparse_estimate == ((~labels).sum() + 3, None)
    for estimate, values in zip(estimates, columns):
        valid_mask = ~np.isnan(values)
        expected = brute_force.knn_mutual_information(
            values[valid_mask], labels[valid_mask]
        )
        assert expected > 0
        assert estimate == pytest.approx((valid_mask.sum(), expected), abs=1e-9)


def test_knn_mutual_information_handles_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbour_information, "MOST_POINTS_PER_BLOCK", 5_000)
    y = col("id") % 2 == 0
    indicator = (y != (col("id") % 5 == 0)).cast("double")
    features = [indicator, indicator * 7 + 2, lit(1e15), (col("id") % 3).cast("double")]
    estimates = neighbour_information.estimate_mutual_information(
        spark.range(10_000), features, y, "id"
    )
    true_mi = math.log(2) + 0.2 * math.log(0.2) + 0.8 * math.log(0.8)
    assert [estimate.information for estimate in estimates] == pytest.approx(
        [true_mi, true_mi, 0, 0], abs=0.02
    )

    samples = to_sorted_pandas(
        spark.range(10_000).select(
            "id", deterministic_uniform(7, lit(0), col("id")), indicator, y
        ),
        "id",
    )
    _, noise, values, labels = (column.to_numpy() for _, column in samples.items())
    expected = brute_force.knn_mutual_information(values + noise / 10, labels)
    assert estimates[0].information == pytest.approx(expected, abs=1e-6)
    monkeypatch.setattr(neighbour_information, "MOST_POINTS_PER_BLOCK", 1_000_000)
    large_block_estimates = neighbour_information.estimate_mutual_information(
        spark.range(10_000), features, y, "id"
    )
    assert np.allclose(large_block_estimates, estimates, atol=1e-9)


@pytest.fixture(scope="module")
def labelled(spark):
    uniform = pmod(F.hash("id"), 1_000) / 1_000
    level = elt(col("id") % 3 + 1, lit("a"), lit("a"), lit("b"))
    df = spark.range(30_000).withColumns({"x": col("id") % 97 * 1e4, "level": level})
    df = df.withColumn("level", when(col("id") % 500 == 0, "rare").otherwise(level))
    probability = col("x") / 5e6 + when(col("level") == "rare", 0.7).otherwise(0.05)
    df = df.withColumn("y", (uniform < probability).cast("double"))
    return df, encoding.fit_layout_by_type(df, ["id", "y"])


def test_logistic_fit_is_correct_for_unseen_category(labelled):
    df, layout = labelled
    model = linear.fit_logistic(df, layout, "y")
    rows = to_sorted_pandas(
        df.select("id", "y", layout.vector().alias("features")), "id"
    )
    expected_params = brute_force.fit_logistic_regression(
        np.stack(rows.features), rows.y
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(
        expected_params, rel=1e-5
    )
    assert (
        linear.LinearModel.from_document(json.loads(json.dumps(model.to_document())))
        == model
    )


@pytest.mark.parametrize(
    "x",
    [
        "x * 1e-9",
        "x * 1e-15",
        "x / 1e4 + 1e9",
        "if(id = 5, 1e15, x)",
        "y * (x + 20)",
        "0.3d",
    ],
    ids=["small", "tiny", "offset", "outlier", "separating", "constant"],
)
def test_linear_models_handle_ill_conditioned_features(labelled, x):
    df = labelled[0].withColumns({"x": expr(x), "one_level": lit("t")})
    layout = encoding.fit_layout_by_type(df, ["id", "y"])
    class_weights = {0.0: 0.7, 1.0: 3.1}
    logistic = linear.fit_logistic(df, layout, "y", class_weights)
    ols = linear.fit_least_squares(df, layout, "y")
    output_cols = {
        "f": layout.vector(),
        "chance": logistic.probability(),
        "line": ols.response(),
    }
    rows = to_sorted_pandas(df.withColumns(output_cols), "id")

    features = np.stack(rows.f) - rows.f[0]
    row_weights = rows.y.map(class_weights).to_numpy()
    expected_params = brute_force.fit_logistic_regression(features, rows.y, row_weights)
    min_objective = brute_force.logistic_objective(
        expected_params, features, rows.y, row_weights
    )
    assert logistic.objective == pytest.approx(min_objective, rel=1e-7)
    assert (
        np.abs(rows.chance - brute_force.probabilities(expected_params, features)).max()
        < 1e-4
    )
    features /= np.abs(features).max(axis=0).clip(1e-300)
    expected_response = brute_force.with_intercept(
        features
    ) @ brute_force.least_squares(features, rows.y)
    assert np.abs(rows.line - expected_response).max() < 1e-6


def test_logistic_model_predicts_base_rate_with_constant_features(labelled):
    df = labelled[0].select("id", "y", lit(0.3).alias("c"), lit("t").alias("t"))
    model = linear.fit_logistic(df, encoding.fit_layout_by_type(df, ["id", "y"]), "y")
    base_rate, mean_probability = df.agg(avg("y"), avg(model.probability())).first()
    assert (mean_probability, *model.coefficients) == pytest.approx((base_rate, 0, 0))


def test_fit_raises_on_non_convergence_or_missing_values(labelled):
    df, layout = labelled
    with pytest.raises(ConvergenceError):
        linear.fit_logistic(df, layout, "y", max_passes=2)
    unimputed_layout = encoding.FeatureLayout((encoding.numeric_feature("x"),))
    with pytest.raises(DataError, match="x has a value in only"):
        linear.fit_least_squares(df.replace(0.0, None, "x"), unimputed_layout, "y")


def test_truncated_tree_matches_tree_trained_to_same_depth(spark, small):
    train_df = spark.read.parquet(f"{small}/rating_train.parquet")
    deep_tree = trees.fit_regression_tree(train_df, "overall", 6)
    scored = trees.predict_at_depths(deep_tree, train_df, [0, 2, 6])
    scored = trees.predict(
        trees.fit_regression_tree(train_df, "overall", 2), scored, "shallow"
    )
    rows = to_sorted_pandas(trees.predict(deep_tree, scored, "deep"), "row_id")
    assert rows.prediction_0.to_numpy() == pytest.approx(rows.overall.mean())
    assert rows.prediction_2.to_numpy() == pytest.approx(rows.shallow)
    assert rows.prediction_6.to_numpy() == pytest.approx(rows.deep)


def test_full_depth_predictions_match_forest_probabilities(spark, small):
    train_df = spark.read.parquet(f"{small}/rating_train.parquet")
    train_df = train_df.withColumn("y", (col("overall") < 4).cast("double"))
    forest = trees.fit_forest(train_df, "y", max_depth=4, n_trees=12)
    scored = trees.predict_at_depths(forest, train_df, [1, 4])
    rows = to_sorted_pandas(trees.predict(forest, scored, "own"), "row_id")
    assert rows.prediction_4.to_numpy() == pytest.approx(rows.own)
    assert brute_force.rmse(rows.y, rows.prediction_4) < brute_force.rmse(
        rows.y, rows.prediction_1
    )


def test_truncated_forest_prediction_does_not_allocate_row_by_tree_matrix(
    spark, monkeypatch
):
    rows = [([float(i)], float(i >= 10)) for i in range(20)] * 20
    train_df = create_local_frame(spark, rows, "features array<double>, y double")
    forest = trees.fit_forest(train_df, "y", max_depth=1, n_trees=100)
    pandas_udf, captured_funcs = F.pandas_udf, []

    def capture_udf(func, return_type):
        captured_funcs.append(func)
        return pandas_udf(func, return_type)

    monkeypatch.setattr(F, "pandas_udf", capture_udf)
    trees.predict_at_depths(forest, train_df, [1])
    values = np.arange(10_000.0) % 20
    vectors = pd.Series(list(values[:, None]))
    tracemalloc.start()
    scores = captured_funcs[0](vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(scores.prediction_1) == list(values >= 10)
    assert peak_bytes < 8 * len(values) * 100


def test_skip_gram_embeddings_cluster_by_topic(spark):
    rng, topics = np.random.default_rng(7), "abcdef"
    frequency = np.array([4.0] * 5 + [1.0] * 20) / 40
    rows = [
        [[f"{t}{i}" for i in rng.choice(25, 8, p=frequency)]] for t in topics * 1_500
    ]
    estimator = skip_gram.SkipGram(width=8, min_count=20, window=5, step=0.025, seed=1)
    learned = to_sorted_pandas(
        estimator.fit(create_local_frame(spark, rows, "t array<string>"), "t").table,
        "word",
    )
    assert list(learned.word) == sorted(
        f"{topic}{i}" for topic in topics for i in range(25)
    )

    vectors = np.stack(learned.vector)
    topic = learned.word.str[0].to_numpy()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, :25]
    assert (topic[nearest] == topic[:, None]).mean() > 0.95


@pytest.fixture(scope="module")
def word_table():
    rng = np.random.default_rng(6)
    vectors = {f"w{i:02}": rng.normal(size=4).tolist() for i in range(40)}
    return vectors | {
        word: [2.0**i, 0.0, 0.0, 0.0] for i, word in enumerate(["", *"edcba"])
    }


@pytest.fixture(scope="module")
def word_vectors(spark, word_table):
    rows = [(word, 1_000, vector) for word, vector in word_table.items()]
    schema = "word string, occurrences bigint, vector array<double>"
    return embeddings.WordVectors.of(create_local_frame(spark, rows, schema))


@pytest.mark.parametrize("words_per_tile", [1_000, 9])
def test_nearest_words_are_independent_of_tile_size(
    word_table, word_vectors, monkeypatch, words_per_tile
):
    monkeypatch.setattr(embeddings, "WORDS_PER_TILE", words_per_tile)
    normalized = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in word_table.items()
    }
    actual = dict(embeddings.find_nearest_words(word_vectors, k=3).collect())
    assert actual.keys() == normalized.keys()
    for word, synonyms in actual.items():
        nearest = sorted(
            (-normalized[word] @ normalized[other], other)
            for other in normalized
            if other != word
        )[:3]
        assert synonyms == [
            (other, pytest.approx(-neg_similarity)) for neg_similarity, other in nearest
        ]


def test_similarity_search_prunes_distant_tiles(spark):
    angle = col("id") * math.tau / 2_000
    circle = spark.range(2_000).select(
        col("id").cast("string").alias("word"),
        array(cos(angle), sin(angle)).alias("vector"),
    )
    tiled, cells = tile_by_direction(circle, 2_000, 100)
    candidates = tiled.withColumn("floor", lit(0.999)).select(
        "tile", cells.tiles_in_reach("vector", "floor")
    )
    assert all(
        query_tile in tiles and len(tiles) < cells.tile_bounds[-1] / 5
        for query_tile, tiles in candidates.collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_average_vectors_treats_unknown_tokens_as_zeros(
    spark, word_vectors, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    rows = [(1, ["e", "e", "", "other"]), (2, ["other"]), (3, None)]
    texts = create_local_frame(spark, rows, "id int, tokens array<string>")
    assert sorted(
        embeddings.average_vectors(texts, "id", "tokens", word_vectors).collect()
    ) == [
        (1, 4, 3, [1.25, 0.0, 0.0, 0.0]),
        (2, 1, 0, [0.0] * 4),
        (3, None, None, None),
    ]
