"""Scale tests for high-cardinality columns and large numbers of features, hot keys and batches.

Also checks that model results do not depend on file layout or partitioning.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit, pmod, sqrt, when

from shelfscore import jobs
from shelfscore.operators import derivatives, encoding, joins, linear
from shelfscore.operators.components import compute_one_hot_axes
from shelfscore.session import create_local_frame
from shelfscore.sources import files
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder
from tests.support import to_sorted_pandas, read_rows, write_table


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_high_cardinality_ordinal_encoding_uses_lookup_table(
    spark, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    code = when(col("id") < 20_000, format_string("s%05d", "id"))
    df = spark.range(20_002).withColumn("code", code)
    results = ResultFolder(spark, out)
    encoding.fit_layout_by_type(df, ["id"], ordinal=["code"]).store(results, "layout")
    layout = encoding.FeatureLayout.load(results, "layout")
    assert (layout.features[0].levels, layout.features[0].n_rows) == ((), 20_000)

    unseen_df = create_local_frame(spark, [(30_000, "new")], "id bigint, code string")
    encoded = to_sorted_pandas(layout.encode(df.union(unseen_df), "id"), "id")
    assert list(np.concatenate(encoded.features)) == [*range(20_001), 20_000, -1]


@pytest.mark.parametrize(
    ("job", "key", "column"),
    [
        (jobs.credit_all_feature_risk, "row_id", "probability"),
        (jobs.credit_chi2_scores, "position", "chi2"),
        (jobs.application_forest_scores, "application_id", "probability"),
    ],
)
def test_lookup_table_encoding_matches_inline_encoding(
    spark, small, monkeypatch, job, key, column
):
    inline = to_sorted_pandas(job(spark, small), key)[column]
    monkeypatch.setattr(encoding, "INLINE_LEVELS", 3)
    assert np.allclose(
        to_sorted_pandas(job(spark, small), key)[column],
        inline,
        atol=1e-9,
        equal_nan=True,
    )


@pytest.mark.parametrize(
    "counts", [[5, 3, 2, 1], [4, 4, 4, 1, 1], [7, 7], [10**9, 2, 1, 1], [1]]
)
def test_one_hot_axes_are_covariance_eigenvectors(counts):
    shares = np.array(counts) / sum(counts)
    covariance = np.diag(shares) - np.outer(shares, shares)
    axes = compute_one_hot_axes(shares, len(counts))
    assert np.allclose(axes.T @ axes, np.eye(len(counts)), atol=1e-9)
    assert np.allclose(
        covariance @ axes, axes * np.linalg.eigvalsh(covariance)[::-1], atol=1e-14
    )


def test_category_pca_handles_high_cardinality(spark):
    category = when(col("id") < 12_000, col("id")).otherwise(
        floor(sqrt(col("id") - 12_000))
    )
    columns = {"asin": col("id"), "title": lit(""), "category": category}
    products = spark.range(12_400).select(
        *[c.cast("string").alias(name) for name, c in columns.items()]
    )
    inputs = {"prepared_products": products}
    n_products, shares, means = jobs.category_pca_report(spark, inputs).first()
    assert np.rint(np.array(shares) * n_products).tolist() == [
        *range(40, 0, -2),
        *[1] * 11_980,
    ]
    axes = compute_one_hot_axes(np.array(shares), 15)
    cov_times_axes = np.array(shares)[:, None] * (axes - means)
    assert np.allclose(
        cov_times_axes, axes * (cov_times_axes * axes).sum(axis=0), atol=1e-14
    )


def test_linear_models_converge_with_five_thousand_features(spark):
    level = floor(col("id") / 4).cast("string").alias("level")
    x = (col("id") % 7).alias("x")
    y = (pmod(F.hash("id"), 10) < col("id") % 7).cast("double").alias("y")
    df = spark.range(20_000, numPartitions=2).select("id", level, x, y)
    layout = encoding.fit_layout_by_type(df, ["id", "y"])
    logistic_model = linear.fit_logistic(df, layout, "y")
    linear_model = linear.fit_least_squares(df, layout, "y")
    rows = to_sorted_pandas(
        df.withColumns(
            {"p": logistic_model.probability(), "line": linear_model.response()}
        ),
        "id",
    )

    def compute_gradient(residuals):
        return np.array(
            [residuals.sum(), residuals @ rows.x, *residuals.groupby(rows.level).sum()]
        )

    assert len(layout) == 5_001
    assert (
        np.abs(
            compute_gradient(rows.p - rows.y) + [0, *logistic_model.coefficients]
        ).max()
        < 1e-3
    )
    assert np.abs(compute_gradient(rows.line - rows.y)).max() < 1e-5


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        (jobs.credit_logistic_coefficients, "objective"),
        (jobs.credit_loss_coefficients, "mse"),
    ],
)
def test_optimum_is_independent_of_leading_block_size(
    spark, small, monkeypatch, job, measure
):
    baseline = job(spark, small).first()[measure]
    monkeypatch.setattr(derivatives, "LEADING_TERMS", 12)
    assert job(spark, small).first()[measure] == pytest.approx(baseline, rel=1e-9)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_salted_join_handles_many_hot_keys(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    facts = spark.range(45_000).withColumn("k", col("id") % 1_500)
    lookup = spark.range(1_500).select(
        col("id").alias("k"), (-col("id")).alias("negated")
    )
    hot_keys = joins.find_hot_keys(facts, "k")
    assert dict(hot_keys.table.collect()) == dict.fromkeys(range(1_500), 3)
    rows = to_sorted_pandas(
        joins.salted_join(facts, lookup, "k", "inner", hot=hot_keys, spread_by="id"),
        "id",
    )
    assert list(rows.id) == list(range(45_000)) and (rows.negated == -rows.k).all()


def test_random_forest_is_independent_of_partitioning(
    spark, small, tmp_path, configure
):
    rows = read_rows(small, "credit_accounts")[::-1]
    for part in range(5):
        write_table(tmp_path, "credit_accounts", rows[part::5], small, f"part-{part}")
    baseline = to_sorted_pandas(jobs.credit_forest_risk(spark, small), "row_id")
    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned = to_sorted_pandas(
        jobs.credit_forest_risk(spark, str(tmp_path)), "row_id"
    )
    assert list(repartitioned.probability) == list(baseline.probability)


def test_keyed_table_listing_does_not_grow_with_batch_count(spark, out, monkeypatch):
    committed_children = files.committed_children
    listings = []

    def record_listing(*args):
        listings.append(committed_children(*args))
        return listings[-1]

    monkeypatch.setattr(files, "committed_children", record_listing)
    table = KeyedTable(spark, out, "k bigint, v bigint", ("k",), snapshot_every=2)
    for batch in range(11):
        assert table.upsert(
            create_local_frame(spark, [(batch % 3, batch)], table.schema), batch
        )
    assert len(listings) == 11 and max(map(len, listings)) == 2
    assert not any(table.upsert(table.read().limit(0), batch) for batch in range(11))
    assert sorted(table.read().collect()) == [(0, 9), (1, 10), (2, 8)]
