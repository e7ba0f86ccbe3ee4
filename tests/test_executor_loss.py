"""Test that jobs return the same results when executors are lost mid-run."""

import pytest

from shelfscore import jobs
from shelfscore.plans.catalog import sql as catalog_sql
from shelfscore.plans.credit import sql as credit_sql
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.also_viewed_price_fill, catalog_sql.ALSO_VIEWED_PRICE_FILL),
        (jobs.credit_rank_codes, credit_sql.CREDIT_RANK_CODES),
        (jobs.credit_income_order, credit_sql.CREDIT_INCOME_ORDER),
        (jobs.scorecard_roc_auc, credit_sql.SCORECARD_ROC_AUC),
        (jobs.scorecard_roc_curve, credit_sql.SCORECARD_ROC_CURVE),
    ],
)
def test_exact_jobs_match_sql(
    spark, small, lose_executors_after_each_action, job, statement
):
    lose_executors_after_each_action()
    result = job(spark, small)
    for _ in range(2):
        assert_matches_sql(result, statement, small)


def test_fit_on_cached_data_tolerates_executor_loss(
    spark, small, lose_executors_after_each_action
):
    def fit_coefficients():
        rows = jobs.credit_logistic_coefficients(spark, small).collect()
        return {row.term: row.coefficient for row in rows}

    baseline = fit_coefficients()
    lose_executors_after_each_action()
    assert fit_coefficients() == pytest.approx(baseline)
