"""Tests that streaming and merge jobs match the batch result regardless of batching or crashes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfscore import jobs
from shelfscore.plans.catalog import profiles
from shelfscore.plans.catalog.sql import REVIEWER_PROFILES, REVIEWER_PROFILES_MERGE
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.streaming import sql
from tests.support import (
    assert_matches_sql,
    to_sorted_pandas,
    read_pandas,
    read_rows,
    write_table,
)

UPSERT_CASES = [
    (jobs.reviewer_profiles_stream, "reviews", sql.REVIEWER_PROFILES_STREAM),
    (jobs.product_ratings_stream, "reviews", sql.PRODUCT_RATINGS_STREAM),
    (jobs.scorecard_monitor_stream, "scorecard_log", sql.SCORECARD_MONITOR_STREAM),
]
INGEST_CASE = (
    jobs.review_csv_ingest_stream,
    "review_csv",
    sql.REVIEW_CSV_INGEST_STREAM,
)


@pytest.fixture
def inbox(small, tmp_path):
    input_dir = tmp_path / "inbox"
    for table in ("products", "credit_accounts"):
        write_table(input_dir, table, read_rows(small, table), small)
    return str(input_dir)


@pytest.fixture
def deliver(small, inbox):
    """Return a function that writes one of three random splits of a table to the inbox.

    By default, some rows are duplicated in every split.
    """

    def write_part(table, part, repeats=20):
        rows = read_rows(small, table)
        random.Random(8).shuffle(rows)
        write_table(
            inbox, table, rows[part::3] + rows[:repeats] * 2, small, f"part-{part}"
        )

    return write_part


def crash_once(monkeypatch, crash_batch_id, after_writing):
    original_upsert = KeyedTable.upsert
    pending_crashes = [crash_batch_id]

    def flaky_upsert(table, df, batch):
        if batch not in pending_crashes:
            return original_upsert(table, df, batch)
        pending_crashes.clear()
        if after_writing:
            original_upsert(table, df, batch)
        raise OSError("power cut")

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)


@pytest.mark.parametrize(("job", "table", "statement"), [*UPSERT_CASES, INGEST_CASE])
def test_stream_resumes_from_checkpoint(
    spark, inbox, deliver, out, configure, job, table, statement
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    Path(inbox, f"{table}.parquet").mkdir()
    assert job(spark, inbox, out).dropna().isEmpty()
    deliver(table, 0)
    assert_matches_sql(job(spark, inbox, out), statement, inbox)
    deliver(table, 1)
    deliver(table, 2)
    assert_matches_sql(job(spark, inbox, out, files_per_batch=1), statement, inbox)
    assert_matches_sql(job(spark, inbox, out), statement, inbox)


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize(("job", "table", "statement"), UPSERT_CASES)
def test_batches_are_applied_exactly_once_after_crash(
    spark, inbox, deliver, out, monkeypatch, job, table, statement, after_writing
):
    for part in range(3):
        deliver(table, part)
    crash_once(monkeypatch, 1, after_writing)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, inbox, out, files_per_batch=1)
    assert_matches_sql(job(spark, inbox, out, files_per_batch=1), statement, inbox)


def test_late_arriving_product_includes_earlier_ratings(spark, small, inbox, out):
    write_table(inbox, "reviews", [{"asin": "NEW", "overall": 2.0}], small)
    assert (
        jobs.product_ratings_stream(spark, inbox, out)
        .where("countRating > 0")
        .isEmpty()
    )
    write_table(inbox, "products", [{"asin": "NEW"}], small, "part-1")
    rated_df = jobs.product_ratings_stream(spark, inbox, out).where("countRating > 0")
    assert rated_df.collect() == [("NEW", 2.0, 1)]


def test_applications_are_scored_exactly_once_with_initial_model(
    spark, small, inbox, deliver, out
):
    deliver("credit_applications", 0, repeats=0)
    jobs.application_scores_stream(spark, inbox, out)
    # Clear the checkpoint's commit log so the first batch is replayed, as after a crash.
    for commit in Path(out, "live_application_scores_progress", "commits").iterdir():
        commit.unlink()
    defaulted_accounts = [
        {"row_id": -i, "bad": 1.0, "annual_income": 1.0} for i in range(1, 50)
    ]
    write_table(inbox, "credit_accounts", defaulted_accounts, small, "part-1")
    deliver("credit_applications", 1, repeats=0)
    deliver("credit_applications", 2, repeats=0)

    stream_scores = to_sorted_pandas(
        jobs.application_scores_stream(spark, inbox, out, 1), "application_id"
    )
    batch_scores = to_sorted_pandas(
        jobs.application_default_scores(spark, small), "application_id"
    )
    applications = read_pandas(small, "credit_applications").sort_values(
        "application_id"
    )
    assert list(stream_scores.application_id) == list(applications.application_id)
    assert list(stream_scores.applied_at) == list(applications.applied_at)
    assert list(stream_scores.probability) == pytest.approx(
        list(batch_scores.probability), 1e-4, nan_ok=True
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_merge_resumes_after_crash_and_is_idempotent(
    spark, small, out, monkeypatch, after_writing
):
    crash_once(monkeypatch, f"from-{profiles.START_OF_2024}", after_writing)
    with pytest.raises(OSError, match="power cut"):
        jobs.reviewer_profiles_merge(spark, small, out)
    for _ in range(2):
        merged_df = jobs.reviewer_profiles_merge(spark, small, out)
        assert_matches_sql(merged_df, REVIEWER_PROFILES_MERGE, small)


def test_merge_reads_only_target_table_and_new_batch(spark, inbox, deliver, out):
    table = profiles.merged_totals_table(spark, out)
    for part in range(3):
        deliver("reviews", part)
        batch_df = spark.read.parquet(f"{inbox}/reviews.parquet/part-{part}.parquet")
        merged_df = profiles.merge_reviews(table, batch_df, f"part-{part}")
    assert_matches_sql(merged_df.drop("merge_action"), REVIEWER_PROFILES, inbox)


def test_vote_total_overflow_returns_null_in_batch_and_merge(spark, small, inbox):
    max_votes_review = {
        "reviewer_id": "U",
        "helpful": f"[1, {2**63 - 1}]",
        "unix_review_time": 0,
    }
    later_review = {"reviewer_id": "U", "helpful": "[1, 1]"}
    write_table(
        inbox, "reviews", [max_votes_review, max_votes_review, later_review], small
    )
    for job in (jobs.reviewer_profiles, jobs.reviewer_profiles_merge):
        assert job(spark, inbox).select("helpful_votes", "total_votes").collect() == [
            (3, None)
        ]
