"""Tests for physical query plans, which determine whether a job scales regardless of its output."""

import re

import pytest

from shelfscore import jobs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, small, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(job):
        result = job(spark, small)
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (jobs.review_votes_and_years, 0),
        (jobs.product_category_and_rank, 0),
        (jobs.title_tokens, 0),
        (jobs.category_vectors, 0),
        (jobs.application_features, 0),
        (jobs.credit_median_fill, 0),
        (jobs.credit_train_test_split, 0),
        (jobs.credit_stratified_folds, 0),
        (jobs.credit_all_feature_risk, 0),
        (jobs.review_csv_column_types, 1),
        (jobs.title_vocabulary, 1),
        (jobs.credit_numeric_profile, 1),
        (jobs.credit_numeric_profile_approx, 1),
        (jobs.also_viewed_links, 2),
        (jobs.credit_histograms, 2),
        (jobs.application_drift, 2),
        (jobs.also_viewed_prices, 3),
        (jobs.category_overview, 3),
        (jobs.reviewer_reach_approx, 3),
        (jobs.scorecard_roc_curve, 4),
        (jobs.scorecard_accuracy, 4),
        (jobs.scorecard_roc_auc, 7),
    ],
)
def test_plan_has_expected_shuffles_and_no_bottleneck_operators(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas|InArrow", plan
    )


def test_reviews_are_pruned_and_aggregated_before_join(plan_of):
    plan = plan_of(jobs.category_overview)
    assert "ReadSchema: struct<asin:string,overall:double>" in plan
    assert plan.index("SortMergeJoin") < plan.index("partial_avg(overall")


def test_top_products_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(jobs.category_top_products)
    )


def test_filters_are_pushed_down_to_scans(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(jobs.scorecard_calibration))
    )
    assert (
        "LessThanOrEqual(probability,1.0)" in pushed_filters
        and "In(bad, [0.0,1.0])" in pushed_filters
    )


def test_score_window_is_partitioned_by_block(plan_of):
    (window,) = re.findall(r"Window \[.*", plan_of(jobs.scorecard_roc_auc))
    assert "windowspecdefinition(_block" in window
