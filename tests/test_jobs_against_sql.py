"""Test that every job with a reference SQL query returns the same result as that query."""

import random

import pytest

from shelfscore import jobs
from shelfscore.operators import joins
from shelfscore.plans.catalog import sql as catalog_sql
from shelfscore.plans.credit import sql as credit_sql
from shelfscore.sources.schemas import DECLARED_COLUMNS
from shelfscore.streaming import sql as streaming_sql
from tests.support import NAN, assert_matches_sql, read_rows, write_table

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (catalog_sql, credit_sql, streaming_sql)
    for name in jobs.__all__
    if hasattr(module, name.upper())
}

NON_NULL_COLUMNS = {
    "reviews": [],
    "products": ["asin"],
    "prepared_products": ["asin", "category"],
    "credit_accounts": ["row_id", "annual_income"],
    "credit_applications": ["application_id"],
    "scorecard_log": ["score_id", "scorecard"],
}


@pytest.fixture(scope="module")
def awkward(small, tmp_path_factory):
    """Copy the small tables with extra nulls, NaNs, duplicates and key skew, shuffled across files."""
    rng = random.Random(5)
    tables = {name: read_rows(small, name) for name in DECLARED_COLUMNS}
    tables["scorecard_log"] = list(
        {r["score_id"]: r for r in tables["scorecard_log"]}.values()
    )

    def sample_one_third(table):
        return rng.sample(tables[table], len(tables[table]) // 3)

    hot_asin = tables["products"][0]["asin"]
    for review in sample_one_third("reviews"):
        review["asin"] = hot_asin
    for product in sample_one_third("products"):
        product["related"] = [
            ("also_viewed", [hot_asin, None, hot_asin, product["asin"]])
        ]
    for account in sample_one_third("credit_accounts"):
        account.update(annual_income=30_000.0, net_cash_flow=rng.choice([0.0, -0.0]))
    for score in sample_one_third("scorecard_log"):
        score["row_id"] = tables["credit_accounts"][0]["row_id"]
    for table, non_null_cols in NON_NULL_COLUMNS.items():
        for row in tables[table][1:]:
            for column, value in row.items():
                if column not in non_null_cols and rng.random() < 0.1:
                    row[column] = (
                        rng.choice([None, NAN]) if isinstance(value, float) else None
                    )
    tables["credit_accounts"][0]["bad"] = 1.0
    for table in ("reviews", "review_csv", "scorecard_log"):
        tables[table] += sample_one_third(table) + [tables[table][1]] * 100

    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(data_dir, table, rows[part::3], small, f"part-{part}")
    return str(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(spark, medium, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium), STATEMENTS[name], medium)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", STATEMENTS)
def test_large_scale_plans_match_sql_on_dirty_skewed_data(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    assert_matches_sql(getattr(jobs, name)(spark, awkward), STATEMENTS[name], awkward)
