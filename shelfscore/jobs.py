"""Registry of all jobs. Each takes a SparkSession and its inputs, and returns a DataFrame."""

from shelfscore.plans.catalog.also_viewed import (
    also_viewed_links,
    also_viewed_price_fill,
    also_viewed_price_report,
    also_viewed_prices,
)
from shelfscore.plans.catalog.category_components import (
    category_pca_report,
    category_vectors,
)
from shelfscore.plans.catalog.feature_table import (
    product_feature_table,
    review_rating_model,
)
from shelfscore.plans.catalog.imputation import (
    product_imputation_report,
    products_imputed,
)
from shelfscore.plans.catalog.products import (
    category_rank_report,
    product_category_and_rank,
)
from shelfscore.plans.catalog.profiles import (
    review_votes_and_years,
    reviewer_profile_report,
    reviewer_profiles,
    reviewer_profiles_merge,
)
from shelfscore.plans.catalog.rating_examples import (
    rating_feature_components,
    rating_feature_means,
    rating_random_split,
)
from shelfscore.plans.catalog.rating_trees import (
    rating_tree_depth_search,
    rating_tree_nodes,
    rating_tree_predictions,
    rating_tree_report,
)
from shelfscore.plans.catalog.ratings import (
    category_overview,
    category_review_trends,
    category_top_products,
    product_rating_report,
    product_ratings,
    reviewer_reach_approx,
)
from shelfscore.plans.catalog.reports import catalog_reports_run
from shelfscore.plans.catalog.review_loading import (
    review_csv_column_types,
    review_csv_load,
    review_csv_load_by_header,
)
from shelfscore.plans.catalog.titles import (
    title_synonym_lookup,
    title_synonym_report,
    title_tokens,
    title_vectors,
    title_vocabulary,
    title_word_vectors,
)
from shelfscore.plans.catalog.validation import catalog_validation
from shelfscore.plans.credit.accounts import (
    credit_accounts_load,
    credit_balance_bins,
    credit_histograms,
    credit_income_order,
    credit_median_fill,
    credit_numeric_profile,
    credit_numeric_profile_approx,
    credit_rank_codes,
    income_bracket_default_rates,
)
from shelfscore.plans.credit.applications import (
    application_default_scores,
    application_drift,
    application_expected_loss,
    application_features,
    application_forest_scores,
    application_income_brackets,
)
from shelfscore.plans.credit.feature_selection import (
    credit_chi2_scores,
    credit_feature_significance,
    credit_mutual_information,
    credit_mutual_information_knn,
)
from shelfscore.plans.credit.features import (
    credit_all_features,
    credit_bracket_features,
    credit_default_features,
    credit_feature_layout,
    credit_indicator_table,
)
from shelfscore.plans.credit.forest import (
    credit_forest_cross_validation,
    credit_forest_importance,
    credit_forest_risk,
)
from shelfscore.plans.credit.loss import credit_loss_coefficients, credit_loss_estimate
from shelfscore.plans.credit.named_tables import credit_named_feature_tables
from shelfscore.plans.credit.risk import (
    credit_all_feature_risk,
    credit_balanced_coefficients,
    credit_default_calibration,
    credit_default_risk,
    credit_default_roc_curve,
    credit_income_bracket_risk,
    credit_knn_selected_feature_risk,
    credit_logistic_coefficients,
    credit_risk_without_leakage,
    credit_selected_feature_risk,
)
from shelfscore.plans.credit.samples import (
    credit_class_weights,
    credit_stratified_folds,
    credit_train_test_split,
)
from shelfscore.plans.credit.scorecards import (
    scorecard_accuracy,
    scorecard_calibration,
    scorecard_loss_error,
    scorecard_loss_prevented,
    scorecard_roc_auc,
    scorecard_roc_curve,
    scorecard_separation,
)
from shelfscore.plans.credit.study import credit_study_run
from shelfscore.streaming.credit import (
    application_scores_stream,
    scorecard_monitor_stream,
)
from shelfscore.streaming.reviews import (
    product_ratings_stream,
    review_csv_ingest_stream,
    reviewer_profiles_stream,
)

__all__ = [
    "also_viewed_links",
    "also_viewed_price_fill",
    "also_viewed_price_report",
    "also_viewed_prices",
    "application_default_scores",
    "application_drift",
    "application_expected_loss",
    "application_features",
    "application_forest_scores",
    "application_income_brackets",
    "application_scores_stream",
    "catalog_reports_run",
    "catalog_validation",
    "category_overview",
    "category_pca_report",
    "category_rank_report",
    "category_review_trends",
    "category_top_products",
    "category_vectors",
    "credit_accounts_load",
    "credit_all_feature_risk",
    "credit_all_features",
    "credit_balance_bins",
    "credit_balanced_coefficients",
    "credit_bracket_features",
    "credit_chi2_scores",
    "credit_class_weights",
    "credit_default_calibration",
    "credit_default_features",
    "credit_default_risk",
    "credit_default_roc_curve",
    "credit_feature_layout",
    "credit_feature_significance",
    "credit_forest_cross_validation",
    "credit_forest_importance",
    "credit_forest_risk",
    "credit_histograms",
    "credit_income_bracket_risk",
    "credit_income_order",
    "credit_indicator_table",
    "credit_knn_selected_feature_risk",
    "credit_logistic_coefficients",
    "credit_loss_coefficients",
    "credit_loss_estimate",
    "credit_median_fill",
    "credit_mutual_information",
    "credit_mutual_information_knn",
    "credit_named_feature_tables",
    "credit_numeric_profile",
    "credit_numeric_profile_approx",
    "credit_rank_codes",
    "credit_risk_without_leakage",
    "credit_selected_feature_risk",
    "credit_stratified_folds",
    "credit_study_run",
    "credit_train_test_split",
    "income_bracket_default_rates",
    "product_category_and_rank",
    "product_feature_table",
    "product_imputation_report",
    "product_rating_report",
    "product_ratings",
    "product_ratings_stream",
    "products_imputed",
    "rating_feature_components",
    "rating_feature_means",
    "rating_random_split",
    "rating_tree_depth_search",
    "rating_tree_nodes",
    "rating_tree_predictions",
    "rating_tree_report",
    "review_csv_column_types",
    "review_csv_ingest_stream",
    "review_csv_load",
    "review_csv_load_by_header",
    "review_rating_model",
    "review_votes_and_years",
    "reviewer_profile_report",
    "reviewer_profiles",
    "reviewer_profiles_merge",
    "reviewer_profiles_stream",
    "reviewer_reach_approx",
    "scorecard_accuracy",
    "scorecard_calibration",
    "scorecard_loss_error",
    "scorecard_loss_prevented",
    "scorecard_monitor_stream",
    "scorecard_roc_auc",
    "scorecard_roc_curve",
    "scorecard_separation",
    "title_synonym_lookup",
    "title_synonym_report",
    "title_tokens",
    "title_vectors",
    "title_vocabulary",
    "title_word_vectors",
]
