"""Tests that check jobs with exact results against hand-computed values on small synthetic data."""

import math
from datetime import UTC, date, datetime

import pytest

from shelfscore import jobs
from shelfscore.operators.drift import compute_psi
from shelfscore.session import create_local_frame
from tests.support import NAN, assert_same_rows, write_table

MARCH = datetime(2023, 3, 31, 23, tzinfo=UTC)
TABLES = {
    "products": (
        "asin title price categories sales_rank related",
        (
            "A",
            "Tent",
            None,
            [["Home", "X"]],
            [("Home", 30), ("All", 1)],
            [("also_viewed", [*"BBCX"])],
        ),
        ("B", None, 10.0, [["Home"]], [("Home", 10)], [("also_viewed", [])]),
        ("C", "", 40.0, [["Toys"]], None, [("also_bought", ["A"])]),
        ("D", "Mug", NAN, [[""]], [], [("also_viewed", ["A"])]),
    ),
    "reviews": (
        "reviewer_id asin overall helpful review_time",
        ("r", "A", 5.0, "[1, 2]", "01 2, 2010"),
        ("r", "A", 3.0, "[2,6]", "01 2, 2010"),
        ("s", "B", 1.0, "n/a", "01 2, 2012"),
        ("s", "C", NAN, "[0, 0]", "01 2, 2011"),
        (None, "X", 2.0, None, "soon"),
    ),
    "prepared_products": (
        "asin title category",
        ("P", "Red  KETTLE,", "k"),
        ("Q", None, "k"),
    ),
    "credit_accounts": (
        "row_id bad bad_balance annual_income all0000 state_code channel vantage3_score",
        (1, 1.0, 100.0, 10_000.0, 2.0, "B", "web", 500.0),
        (2, 0.0, 0.0, 30_000.0, 4.0, "A", "Web", 700.0),
        (3, 0.0, NAN, 20_000.0, 6.0, "A", "web", NAN),
        (4, -1.0, 50.0, 30_000.0, 8.0, None, "post", 800.0),
    ),
    "credit_applications": (
        "application_id annual_income all0000 state_code channel",
        (1, 10_000.0, 1.0, "B", "Web"),
        (2, None, NAN, "new", "post"),
    ),
    "scorecard_log": (
        "score_id row_id scorecard probability predicted_loss scored_at",
        *[(1, 1, "s", 0.9, 70.0, MARCH)] * 2,
        (2, 1, "s", 0.6, 100.0, MARCH),
        (3, 2, "s", 0.6, 40.0, MARCH),
        (4, 3, "s", 0.2, 5.0, MARCH),
        (5, 4, "s", 0.7, None, MARCH),
        (6, 2, "s", 99.0, NAN, MARCH),
    ),
}
EXPECTED = {
    "also_viewed_links": [
        *[("A", "B", True, 10.0)] * 2,
        ("A", "C", True, 40.0),
        ("A", "X", False, None),
        ("B", None, False, None),
        ("C", None, False, None),
        ("D", "A", True, None),
    ],
    "also_viewed_prices": [
        ("A", 20.0, 4),
        ("B", None, 0),
        ("C", None, None),
        ("D", None, 1),
    ],
    "also_viewed_price_report": [(4, 20.0, None, 3, 5 / 3, 13 / 3, 1)],
    "also_viewed_price_fill": [
        ("A", 20.0, 1),
        ("B", 10.0, 0),
        ("C", 40.0, 0),
        ("D", 20.0, 2),
    ],
    "product_ratings": [
        ("A", 4.0, 2),
        ("B", 1.0, 1),
        ("C", None, None),
        ("D", None, None),
    ],
    "product_rating_report": [(4, 2.5, 4.5, 2, 1.5, 0.5, 2)],
    "product_category_and_rank": [
        ("A", "Home", "Home", 30),
        ("B", "Home", "Home", 10),
        ("C", "Toys", None, None),
        ("D", None, None, None),
    ],
    "category_rank_report": [(4, 20.0, 200.0, 1, 2, 2, 1)],
    "product_feature_table": [
        ("A", "Home", "Home", 30, 4.0, 2, 20.0, 4, 25.0, "Tent"),
        ("B", "Home", "Home", 10, 1.0, 1, None, 0, 10.0, "unknown"),
        ("C", "Toys", *[None] * 6, 40.0, ""),
        ("D", *[None] * 6, 1, 25.0, "Mug"),
    ],
    "category_overview": [
        ("Home", 2, 1, 10.0, None, 20.0, 3, 3.0),
        ("Toys", 1, 0, 40.0, None, None, 0, None),
        (None, 1, 1, None, None, None, 0, None),
    ],
    "category_top_products": [("Home", 1, "A", 2, 4.0), ("Home", 2, "B", 1, 1.0)],
    "category_review_trends": [
        ("Home", 2010, 2, 4.0, 3 / 8),
        ("Home", 2012, 1, 1.0, None),
        ("Toys", 2011, 1, None, None),
    ],
    "review_votes_and_years": [
        ("r", "A", 1, 2, 2010),
        ("r", "A", 2, 6, 2010),
        ("s", "B", None, None, 2012),
        ("s", "C", 0, 0, 2011),
        (None, "X", None, None, None),
    ],
    "reviewer_profiles": [("r", 2, 4.0, 2010, 3, 8), ("s", 2, 1.0, 2011, 0, 0)],
    "title_tokens": [("P", ["red", "", "kettle,"]), ("Q", None)],
    "application_features": [
        (1, [600.0, 10_000.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0]),
        (2, [600.0, 20_000.0, -1.0, 4.0, 1.0, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0]),
    ],
    "application_income_brackets": [(1, "0-10k", False), (2, "1.1M+", True)],
    "income_bracket_default_rates": [
        ("0-10k", 1, 1, 1.0, 500.0, 100.0),
        ("11k-30k", 3, 2, 0.0, 750.0, None),
    ],
    "credit_class_weights": [
        (1, 1.0, 0.08, 1.5),
        (2, 0.0, 0.92, 0.75),
        (3, 0.0, 0.92, 0.75),
    ],
    "credit_balance_bins": [(1, 11), (2, 1), (3, None), (4, 6)],
    "credit_rank_codes": [
        (1, 1, 0, 2, 0),
        (2, 0, 2, 0, 0),
        (3, 0, 1, 3, 0),
        (4, 2, 2, 1, 0),
    ],
    "credit_stratified_folds": [(1, 1.0, 0), (2, 0.0, 0), (3, 0.0, 1)],
    "credit_income_order": [(2, 3e4, 1), (4, 3e4, 2), (3, 2e4, 3), (1, 1e4, 4)],
    "scorecard_roc_auc": [("s", 2, 2, 3.5 / 4, 0.75)],
    "scorecard_roc_curve": [
        ("s", 0, 0, None, 0.0, 0.0),
        ("s", 0, 1, 0.9, 0.0, 0.5),
        ("s", 1, 2, 0.6, 0.5, 1.0),
        ("s", 2, 2, 0.2, 1.0, 1.0),
    ],
    "scorecard_separation": [("s", 0.5, 0.9, 0.0, 0.5)],
    "scorecard_calibration": [
        ("s", 0, 1, 0.0, 0.2),
        ("s", 1, 2, 0.5, 0.6),
        ("s", 2, 1, 1.0, 0.9),
    ],
    "scorecard_accuracy": [("s", 4, 3, 2, 0.75, 0.57 / 4)],
    "scorecard_loss_error": [("s", 3, 210.0, 200.0, 2_500 / 3, math.sqrt(2_500 / 3))],
    "scorecard_monitor_stream": [("s", date(2023, 3, 1), 4, 0.5, 0.575, 0.57 / 4)],
}


def write_tables(output_dir, tables, schema_dir):
    for table, (columns, *rows) in tables.items():
        write_table(
            output_dir,
            table,
            [dict(zip(columns.split(), row)) for row in rows],
            schema_dir,
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def worked(small, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES, small)


def assert_rows(df, expected):
    expected_records = [dict(zip(df.columns, row, strict=True)) for row in expected]
    assert_same_rows(df.toArrow().to_pylist(), expected_records)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, worked, name):
    assert_rows(getattr(jobs, name)(spark, worked), EXPECTED[name])


def test_account_scored_twice_is_declined_once(spark, worked):
    both_declined = (2 / 3, 1, 100.0, 1)
    only_defaulted_declined = (1 / 3, 1, 100.0, 0)
    expected = [
        ("s", 0.25, *both_declined),
        ("s", 0.5, *both_declined),
        ("s", 0.75, *only_defaulted_declined),
    ]
    assert_rows(jobs.scorecard_loss_prevented(spark, worked, steps=4), expected)


def test_ks_statistic_ties_ignore_floating_point_error(spark, small, tmp_path):
    probabilities = [0.9] * 3 + [0.8] + [0.1] * 6 + [0.8] + [0.1] * 9
    tables = {
        "credit_accounts": ("row_id bad", *[(i, float(i < 10)) for i in range(20)]),
        "scorecard_log": (
            "score_id row_id scorecard probability",
            *zip(range(20), range(20), "s" * 20, probabilities),
        ),
    }
    result = jobs.scorecard_separation(spark, write_tables(tmp_path, tables, small))
    assert_rows(result, [("s", 0.3, 0.9, 0.0, 0.3)])


def test_psi_detects_drift_above_tied_baseline_values(spark):
    schema = "flag int, version int, steady int, level string"
    baseline_df = create_local_frame(
        spark, [(int(i < 5), 3, i % 2, "a") for i in range(100)], schema
    )
    current_df = create_local_frame(
        spark, [(int(i < 95), 103, i % 2, None) for i in range(100)], schema
    )
    full_shift_psi = 2 * 100 / 101 * math.log(100.5 / 0.5)
    assert_rows(
        compute_psi(baseline_df, current_df, ["flag", "version", "steady"], ["level"]),
        [
            ("flag", 2, 2 * 90 / 101 * math.log(95.5 / 5.5)),
            ("version", 2, full_shift_psi),
            ("steady", 2, 0.0),
            ("level", 2, full_shift_psi),
        ],
    )
