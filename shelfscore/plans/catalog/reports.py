"""The entry point for the nine review and catalogue reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from shelfscore.plans.catalog.also_viewed import also_viewed_price_report
from shelfscore.plans.catalog.category_components import category_pca_report
from shelfscore.plans.catalog.imputation import product_imputation_report
from shelfscore.plans.catalog.products import category_rank_report
from shelfscore.plans.catalog.profiles import reviewer_profile_report
from shelfscore.plans.catalog.rating_trees import (
    rating_tree_depth_search,
    rating_tree_report,
)
from shelfscore.plans.catalog.ratings import product_rating_report
from shelfscore.plans.catalog.titles import QUERY_WORDS, title_synonym_report
from shelfscore.plans.runs import Step, run_steps
from shelfscore.session import MAX_CONCURRENT_STEPS
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs


def catalog_reports_run(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    names: Sequence[str] | None = None,
    words: Sequence[str] = QUERY_WORDS,
    at_once: int = MAX_CONCURRENT_STEPS,
) -> DataFrame:
    """Run the reports ``task_0`` to ``task_8``, or those in ``names``, and return their records.

    Pass the ``result_dir`` of an interrupted run to resume it, skipping the completed reports.
    ``words`` are the query words for the synonym report.
    """
    steps = {
        "task_0": Step(reviewer_profile_report, ("review_csv",)),
        "task_1": Step(product_rating_report, ("reviews", "products")),
        "task_2": Step(category_rank_report, ("products",)),
        "task_3": Step(also_viewed_price_report, ("products",)),
        "task_4": Step(product_imputation_report, ("products",)),
        "task_5": Step(
            partial(title_synonym_report, words=words), ("prepared_products",)
        ),
        "task_6": Step(category_pca_report, ("prepared_products",)),
        "task_7": Step(rating_tree_report, ("rating_train", "rating_test")),
        "task_8": Step(rating_tree_depth_search, ("rating_train", "rating_test")),
    }
    records = run_steps(
        steps, names, inputs, ResultFolder.for_run(spark, result_dir), at_once
    )
    count_total = from_json("record", "count_total bigint")["count_total"]
    return records.select(
        col("name").alias("job"), "record", count_total.alias("count_total")
    )
