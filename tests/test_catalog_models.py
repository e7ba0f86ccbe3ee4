"""Tests for the ML and approximate catalogue jobs against NumPy and pandas reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shelfscore import jobs
from shelfscore.errors import DataError
from shelfscore.plans.catalog import sql
from tests import brute_force
from tests.support import (
    NAN,
    to_sorted_pandas,
    read_pandas,
    read_rows,
    run_sql,
    read_saved_record,
    write_table,
)


def read_examples(data_dir, split):
    examples = read_pandas(data_dir, f"rating_{split}").sort_values("row_id")
    return np.stack(examples.features), examples.overall.to_numpy()


@pytest.fixture(scope="module")
def train(tables):
    return read_examples(tables, "train")


@pytest.fixture(scope="module")
def test(tables):
    return read_examples(tables, "test")


@pytest.fixture(scope="module")
def prepared(tables):
    products = (
        read_pandas(tables, "prepared_products")
        .sort_values("asin")
        .reset_index(drop=True)
    )
    return products.assign(tokens=products.title.str.lower().str.split(" "))


def test_profile_report(spark, tables, tmp_path, out):
    parsed_rows = run_sql(sql.REVIEW_CSV_LOAD, tables).to_pylist()
    valid_rows = [row for row in parsed_rows if not row["rejected_line"]]
    data_dir = write_table(tmp_path / "exported", "reviews", valid_rows, tables)
    profiles = (
        run_sql(sql.REVIEWER_PROFILES, data_dir).to_pandas().drop(columns="reviewer_id")
    )

    rows = jobs.reviewer_profile_report(spark, tables, out).collect()
    saved = read_saved_record(out, "task_0")
    assert {row.measure: list(row)[1:] for row in rows} == {
        measure: list(statistics.values()) for measure, statistics in saved.items()
    }
    for measure, expected in profiles.describe().round(2).to_dict().items():
        assert list(saved[measure]) == list(expected)
        for name in ("count", "mean", "std", "min", "max"):
            assert saved[measure][name] == expected[name]
        values = np.sort(profiles[measure].dropna()).round(2)
        rank_tolerance = len(values) // 1000 + 1
        for name, quantile in {"25%": 0.25, "50%": 0.5, "75%": 0.75}.items():
            rank = round(quantile * (len(values) - 1))
            assert (
                values[rank - rank_tolerance]
                <= saved[measure][name]
                <= values[rank + rank_tolerance]
            )


def test_imputation(spark, tables, out):
    products = (
        read_pandas(tables, "products").sort_values("asin").reset_index(drop=True)
    )
    prices = np.sort(products.price.dropna())
    missing_mask = products.price.isna()
    median_rank = math.ceil(len(prices) / 2) - 1
    rank_tolerance = math.ceil(len(prices) / 1000)

    result = to_sorted_pandas(jobs.products_imputed(spark, tables), "asin")
    (median,) = set(result.medianImputedPrice[missing_mask])
    assert (
        median
        in prices[median_rank - rank_tolerance : median_rank + rank_tolerance + 1]
    )
    assert list(result.medianImputedPrice) == list(products.price.fillna(median))
    assert result.meanImputedPrice.to_numpy() == pytest.approx(
        products.price.fillna(prices.mean())
    )
    assert list(result.unknownImputedTitle) == list(products.title.fillna("unknown"))

    expected = {"count_total": len(products)}
    for name in ("meanImputedPrice", "medianImputedPrice"):
        expected[f"mean_{name}"] = result[name].mean()
        expected[f"variance_{name}"] = result[name].var()
        expected[f"numNulls_{name}"] = 0
    expected["numUnknowns_unknownImputedTitle"] = (
        result.unknownImputedTitle == "unknown"
    ).sum()
    report = jobs.product_imputation_report(spark, tables, out).first().asDict()
    assert report == pytest.approx(expected) and report == read_saved_record(
        out, "task_4"
    )


def test_saved_record_keeps_null_fields_when_all_prices_are_missing(
    spark, small, tmp_path, out
):
    rows = [
        {"asin": "A", "price": NAN, "title": ""},
        {"asin": "B", "title": "unknown"},
        {"asin": "C"},
    ]
    jobs.product_imputation_report(
        spark, write_table(tmp_path, "products", rows, small), out
    )
    record = read_saved_record(out, "task_4")
    assert (
        record["mean_meanImputedPrice"] is None
        and record["variance_medianImputedPrice"] is None
    )
    assert record["numNulls_medianImputedPrice"] == 3
    assert record["numUnknowns_unknownImputedTitle"] == 2


def test_approx_distinct_reviewers_per_category(spark, tables):
    exact = run_sql(
        """SELECT categories[1][1] AS category, count(*) AS n_reviews,
                  count(DISTINCT reviewer_id) AS n_reviewers, count(DISTINCT asin) AS n_products
           FROM reviews JOIN products USING (asin) WHERE category <> '' GROUP BY 1 ORDER BY 1""",
        tables,
    ).to_pandas()
    result = to_sorted_pandas(jobs.reviewer_reach_approx(spark, tables), "category")
    assert result.drop(columns="n_reviewers").equals(exact.drop(columns="n_reviewers"))
    assert result.n_reviewers.to_numpy() == pytest.approx(
        exact.n_reviewers, rel=0.03, abs=1
    )


def test_category_pca(spark, tables, prepared, out):
    counts = Counter(prepared.category)
    categories = sorted(counts, key=lambda category: (-counts[category], category))
    category_indices = prepared.category.map(categories.index).to_numpy()
    one_hot = np.eye(len(categories))[category_indices]

    result = to_sorted_pandas(jobs.category_vectors(spark, tables), "asin")
    projected = np.stack(result.categoryPCA)
    assert list(result.categoryIndex) == list(category_indices)
    assert (np.stack(result.categoryOneHot) == one_hot).all()
    axes = projected[np.unique(category_indices, return_index=True)[1]]
    covariance = np.cov(one_hot.T)
    assert (projected == axes[category_indices]).all()
    assert axes.T @ axes == pytest.approx(np.eye(15), abs=1e-9)
    assert covariance @ axes == pytest.approx(
        axes * np.linalg.eigvalsh(covariance)[:-16:-1]
    )

    report = jobs.category_pca_report(spark, tables, out).first()
    assert report.count_total == len(prepared)
    assert report.meanVector_categoryOneHot == pytest.approx(one_hot.mean(axis=0))
    assert report.meanVector_categoryPCA == pytest.approx(projected.mean(axis=0))
    assert report.asDict() == read_saved_record(out, "task_6")


@pytest.mark.parametrize(
    ("categories", "message"),
    [
        (list("abcdefghijklmn"), "at least 15"),
        ([*"abcdefghijklmnop", None], "category is null"),
    ],
)
def test_category_pca_rejects_too_few_or_null_categories(
    spark, small, tmp_path, categories, message
):
    rows = [{"asin": str(i), "category": name} for i, name in enumerate(categories)]
    with pytest.raises(DataError, match=message):
        jobs.category_pca_report(
            spark, write_table(tmp_path, "prepared_products", rows, small)
        )


def test_feature_pca(spark, tables, train, test, out):
    result = to_sorted_pandas(
        jobs.rating_feature_components(spark, tables, out), "component"
    )
    axes = np.stack(result.axis).T
    covariance = np.cov(train[0].T)
    variances, expected_axes = np.linalg.eigh(covariance)

    assert list(result.component) == list(range(1, 16))
    assert result.variance.to_numpy() == pytest.approx(variances[:-16:-1])
    assert result.explained_share.to_numpy() == pytest.approx(
        result.variance / variances.sum()
    )
    assert np.abs(axes.T @ expected_axes[:, :-16:-1]) == pytest.approx(
        np.eye(15), abs=1e-8
    )
    for split, (features, labels) in {"train": train, "test": test}.items():
        saved = to_sorted_pandas(
            spark.read.parquet(f"{out}/rating_{split}_reduced"), "row_id"
        )
        assert np.allclose(np.stack(saved.features), features @ axes)
        assert list(saved.overall) == list(labels)
        assert result[f"{split}_mean"].to_numpy() == pytest.approx(
            (features @ axes).mean(axis=0)
        )


def test_tree_rules_predictions_and_report_agree(spark, tables, train, test, out):
    nodes = {
        node.node_id: node for node in jobs.rating_tree_nodes(spark, tables).collect()
    }
    (features, labels), expected, visited = train, np.full(len(test[1]), NAN), []

    def check_subtree(node_id, train_mask, test_mask):
        node = nodes[node_id]
        visited.append(node_id)
        assert node.depth == int(math.log2(node_id)) <= 5
        assert node.n_rows == train_mask.sum()
        assert node.prediction == pytest.approx(labels[train_mask].mean())
        assert node.impurity == pytest.approx(labels[train_mask].var(), abs=1e-9)
        expected[test_mask] = node.prediction
        if node.feature_index is not None:
            train_left = features[:, node.feature_index] <= node.threshold
            test_left = test[0][:, node.feature_index] <= node.threshold
            check_subtree(2 * node_id, train_mask & train_left, test_mask & test_left)
            check_subtree(
                2 * node_id + 1, train_mask & ~train_left, test_mask & ~test_left
            )
            children = [nodes[2 * node_id], nodes[2 * node_id + 1]]
            assert (
                sum(c.n_rows * c.impurity for c in children)
                < node.n_rows * node.impurity
            )

    check_subtree(1, np.full(len(labels), True), np.full(len(expected), True))
    assert sorted(visited) == sorted(nodes)

    predictions = to_sorted_pandas(
        jobs.rating_tree_predictions(spark, tables), "row_id"
    )
    assert predictions.prediction.to_numpy() == pytest.approx(expected)
    assert predictions.squared_error.to_numpy() == pytest.approx(
        (test[1] - expected) ** 2
    )

    report = jobs.rating_tree_report(spark, tables, out).first()
    unbinned_predictions = brute_force.tree_predictions(features, labels, test[0], 5)
    assert report.asDict() == read_saved_record(out, "task_7")
    assert (report.n_train, report.n_test) == (len(labels), len(expected))
    assert report.test_rmse == pytest.approx(brute_force.rmse(test[1], expected))
    assert report.test_rmse == pytest.approx(
        brute_force.rmse(test[1], unbinned_predictions), rel=0.05
    )
    assert report.baseline_rmse == pytest.approx(
        brute_force.rmse(test[1], labels.mean())
    )


def test_depth_search(spark, tables, train, test, out):
    subsets = to_sorted_pandas(jobs.rating_random_split(spark, tables, out), "row_id")
    val_mask, (features, labels) = (subsets.subset == "validation").to_numpy(), train
    assert abs(val_mask.sum() - len(labels) / 4) < 2 * math.sqrt(len(labels))
    assert spark.read.parquet(f"{out}/rating_fit").count() == (~val_mask).sum()

    record = jobs.rating_tree_depth_search(spark, tables, out).first().asDict()
    rmse_by_depth = {
        depth: record[f"valid_rmse_depth_{depth}"] for depth in (5, 7, 9, 12)
    }
    assert record == read_saved_record(out, "task_8")
    assert (record["n_train"], record["n_valid"]) == (len(labels), val_mask.sum())
    assert record["best_depth"] == min(rmse_by_depth, key=rmse_by_depth.get)

    def compute_reference_rmse(depth, eval_features, eval_labels):
        predictions = brute_force.tree_predictions(
            features[~val_mask], labels[~val_mask], eval_features, depth
        )
        return brute_force.rmse(eval_labels, predictions)

    for depth, rmse in rmse_by_depth.items():
        expected = compute_reference_rmse(depth, features[val_mask], labels[val_mask])
        assert rmse == pytest.approx(expected, rel=0.1)
    expected = compute_reference_rmse(record["best_depth"], *test)
    assert record["test_rmse"] == pytest.approx(expected, rel=0.1)


def test_nested_split_validates_on_three_sixteenths(spark, tables):
    record = jobs.rating_tree_depth_search(
        spark, tables, depths=[2, 3], nested_split=True
    ).first()
    assert abs(record.n_valid - record.n_train * 3 / 16) < 1.5 * math.sqrt(
        record.n_train
    )


def test_tree_rejects_mismatched_feature_vector_lengths(spark, small, tmp_path):
    write_table(tmp_path, "rating_train", read_rows(small, "rating_train"), small)
    write_table(
        tmp_path,
        "rating_test",
        [{"row_id": 1, "features": [1.0], "overall": 5.0}],
        small,
    )
    with pytest.raises(DataError, match="differ in length"):
        jobs.rating_tree_report(spark, str(tmp_path))


def test_rating_model_from_raw_reviews(spark, tables, out):
    result = to_sorted_pandas(jobs.review_rating_model(spark, tables, out), "asin")
    ratings = (
        run_sql(sql.PRODUCT_RATINGS, tables).to_pandas().dropna().sort_values("asin")
    )
    assert list(result.asin) == list(ratings.asin)
    assert list(result.countRating) == list(ratings.countRating)
    assert abs(result.is_test.sum() - len(result) / 4) < 2 * math.sqrt(len(result))

    reviews = read_pandas(tables, "reviews")[["asin", "overall"]].dropna().merge(result)
    train_reviews = reviews[~reviews.is_test]
    test_reviews = reviews[reviews.is_test]
    leaf_means = train_reviews.groupby("prediction").overall.mean()
    assert len(leaf_means) <= 32 and set(result.prediction) == set(leaf_means.index)
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index)
    expected_rmse = brute_force.rmse(test_reviews.overall, test_reviews.prediction)
    assert result.test_rmse.unique() == pytest.approx([expected_rmse])

    feature_table = (
        run_sql(sql.PRODUCT_FEATURE_TABLE, tables).to_pandas().set_index("asin")
    )
    numeric = feature_table[["meanImputedPrice", "bestSalesRank", "countAlsoViewed"]]
    encoded = numeric.fillna(numeric.mean()).join(
        pd.get_dummies(feature_table.category, dtype=float)
    )
    features = encoded.loc[train_reviews.asin].to_numpy()
    unbinned_predictions = brute_force.tree_predictions(
        features, train_reviews.overall.to_numpy(), features, 5
    )
    assert brute_force.rmse(
        train_reviews.overall, train_reviews.prediction
    ) == pytest.approx(
        brute_force.rmse(train_reviews.overall, unbinned_predictions), rel=0.02
    )
    layout = read_saved_record(out, "review_rating_layout")["features"]
    assert [feature["fill"] for feature in layout[:3]] == pytest.approx(
        list(numeric.mean())
    )
    assert len(layout) == features.shape[1]


def test_word_vectors_and_nearest_neighbours(spark, tables, prepared):
    result = to_sorted_pandas(jobs.title_word_vectors(spark, tables), "word")
    category_counts = defaultdict(Counter)
    for row in prepared.dropna().itertuples():
        for token in row.tokens:
            category_counts[token][row.category] += 1
    vocab_counts = {
        word: c.total() for word, c in category_counts.items() if c.total() >= 100
    }
    assert dict(zip(result.word, result.occurrences)) == vocab_counts

    vectors = np.stack(result.vector)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, NAN)
    assert vectors.shape[1] == 16
    for similarities, synonyms in zip(cosines, result.synonyms):
        nearest = np.argsort(-similarities)[:10]
        assert [entry["word"] for entry in synonyms] == list(result.word[nearest])
        assert [entry["similarity"] for entry in synonyms] == pytest.approx(
            similarities[nearest]
        )

    top_categories = np.array(
        [category_counts[word].most_common(1)[0][0] for word in result.word]
    )
    same_category = top_categories[:, None] == top_categories
    assert np.nanmean(cosines[same_category]) > np.nanmean(cosines[~same_category])


def test_title_vectors_are_averages_of_shared_word_vectors(spark, tables, prepared):
    result = to_sorted_pandas(jobs.title_vectors(spark, tables), "asin")
    assert list(result.asin) == list(prepared.asin)
    null_title_mask = prepared.title.isna()
    assert null_title_mask.any() and result[null_title_mask].drop(
        columns="asin"
    ).isna().all(axis=None)

    result = result[~null_title_mask]
    tokens = prepared.tokens[~null_title_mask]
    vocabulary = run_sql(sql.TITLE_VOCABULARY, tables)["word"].to_pylist()
    counts = np.array([[title.count(word) for word in vocabulary] for title in tokens])
    assert list(result.n_tokens) == list(tokens.map(len))
    assert list(result.n_known) == list(counts.sum(axis=1))
    term_freqs = counts / result.n_tokens.to_numpy()[:, None]
    vectors = np.stack(result.titleVector)
    assert (
        np.abs(term_freqs @ np.linalg.lstsq(term_freqs, vectors)[0] - vectors).max()
        < 1e-9
    )
    assert list(vectors.any(axis=1)) == list(result.n_known > 0)


def test_synonym_report(spark, tables, prepared, out):
    words = ["guitar", "not-a-title-word", "tent"]
    report = jobs.title_synonym_report(spark, tables, out, words=words).first()
    assert report.asDict(recursive=True) == read_saved_record(out, "task_5")
    assert report.count_total == len(prepared)
    assert report.size_vocabulary == run_sql(sql.TITLE_VOCABULARY, tables).num_rows
    assert report.word_1_synonyms is None

    exploded = prepared.explode("tokens")

    def get_top_category(word):
        return exploded.category[exploded.tokens == word].mode()[0]

    for word, synonyms in (
        ("guitar", report.word_0_synonyms),
        ("tent", report.word_2_synonyms),
    ):
        similarities = [entry.similarity for entry in synonyms]
        assert len(synonyms) == 10 and similarities == sorted(
            similarities, reverse=True
        )
        assert word not in [entry.word for entry in synonyms]
        assert (
            sum(
                get_top_category(entry.word) == get_top_category(word)
                for entry in synonyms
            )
            >= 5
        )


@pytest.mark.parametrize(("copies", "synonyms"), [(99, None), (100, [])])
def test_empty_and_single_word_vocabularies(spark, small, tmp_path, copies, synonyms):
    titles = ["Kettle"] * copies + [None, "rare"]
    rows = [
        {"asin": f"{i:03}", "title": text, "category": "c"}
        for i, text in enumerate(titles)
    ]
    data_dir = write_table(tmp_path, "prepared_products", rows, small)

    report = jobs.title_synonym_report(spark, data_dir).first()
    assert tuple(report) == (copies + 2, copies // 100, synonyms, None, None)
    assert [
        row.synonyms for row in jobs.title_word_vectors(spark, data_dir).collect()
    ] == ([[]] * (copies // 100))
    *_, null_title_row, rare_word_row = sorted(
        jobs.title_vectors(spark, data_dir).collect()
    )
    assert null_title_row[1:] == (None, None, None) and rare_word_row[1:] == (
        1,
        0,
        [0.0] * 16,
    )
