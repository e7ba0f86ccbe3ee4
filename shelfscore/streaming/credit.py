"""Streaming jobs for credit applications and external scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    floor,
    trunc,
    unix_seconds,
    zeroifnull,
)

from shelfscore.functions.numbers import squared_error
from shelfscore.operators.joins import find_hot_keys, prefilter_lookup, salted_join
from shelfscore.operators.linear import LinearModel
from shelfscore.plans.credit.accounts import KEY, LABEL, read_accounts
from shelfscore.plans.credit.applications import score_applications, store_default_model
from shelfscore.plans.credit.scorecards import is_valid_probability, known_outcomes
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, stream_table
from shelfscore.streaming.sinks import (
    FILES_PER_BATCH,
    append_available,
    upsert_available,
)

_SECONDS_PER_DAY = 86_400
_MONTH_KEYS = ("scorecard", "month_start")
_MONTH_SUMS = ("n", "defaults", "probability_sum", "error_sum")
_MONTH_SCHEMA = (
    "scorecard string, month_start date, n bigint, defaults bigint, probability_sum double, "
    "error_sum double"
)


def application_scores_stream(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming application once and append it to ``live_application_scores``.

    The model is fitted and saved on the first run only. Later runs reload it so that all scores in
    the table are comparable.
    """
    results = ResultFolder.for_run(spark, result_dir)
    applications_df = stream_table(
        spark, inputs, "credit_applications", files_per_batch
    )
    if not results.is_finished("live_default_model"):
        store_default_model(inputs, results, "live_default_model")
    model = LinearModel.from_document(results.read_document("live_default_model"))
    scores_df = score_applications(applications_df, model, "applied_at")
    return append_available(scores_df, results, "live_application_scores")


def scorecard_monitor_stream(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each scorecard's calibration and error per UTC month in ``live_scorecard_months``.

    Late scores count toward their event-time month, and duplicates are ignored no matter how late
    they arrive. This requires one small state row per score.
    """
    results = ResultFolder.for_run(spark, result_dir)
    name = "live_scorecard_months"
    outcomes_df = known_outcomes(read_accounts(spark, inputs))
    table = KeyedTable(spark, results.path(name), _MONTH_SCHEMA, _MONTH_KEYS)
    scores_df = (
        stream_table(spark, inputs, "scorecard_log", files_per_batch)
        .filter(
            is_valid_probability()
            & F.col(KEY).isNotNull()
            & F.col("scored_at").isNotNull()
        )
        .withColumn("month_start", _utc_month(F.col("scored_at")))
        .select("score_id", KEY, "probability", *_MONTH_KEYS)
    )

    def merge_totals(batch_df: DataFrame) -> DataFrame:
        new_df = batch_df.filter("is_new")
        hot_keys = find_hot_keys(new_df, KEY)
        lookup_df = prefilter_lookup(outcomes_df, new_df, KEY)
        delta_df = (
            salted_join(
                new_df, lookup_df, KEY, "inner", hot=hot_keys, spread_by="score_id"
            )
            .groupBy(*_MONTH_KEYS)
            .agg(
                count("*").alias("n"),
                count_if(F.col(LABEL) == 1).alias("defaults"),
                F.sum("probability").alias("probability_sum"),
                F.sum(squared_error(F.col(LABEL), F.col("probability"))).alias(
                    "error_sum"
                ),
            )
        )
        current_df = table.read()
        sums = [
            (delta_df[col] + zeroifnull(current_df[col])).alias(col)
            for col in _MONTH_SUMS
        ]
        return delta_df.join(current_df, list(_MONTH_KEYS), "left").select(
            *_MONTH_KEYS, *sums
        )

    monthly_df = upsert_available(
        _deduplicate_and_flag_new(scores_df), results, name, table, merge_totals
    )
    return monthly_df.select(
        *_MONTH_KEYS,
        "n",
        (F.col("defaults") / F.col("n")).alias("positive_rate"),
        (F.col("probability_sum") / F.col("n")).alias("mean_probability"),
        (F.col("error_sum") / F.col("n")).alias("mse"),
    )


def _deduplicate_and_flag_new(df: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch and flag rows not seen in earlier batches with ``is_new``.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp, which
    stays the same when the batch is replayed.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("is_new"))
    )


def _utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month, regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")
