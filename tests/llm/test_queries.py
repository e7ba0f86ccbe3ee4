"""Tests for the queries over stored tables and for the corpus pipeline."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from shelfscore.llm import queries, sql
from shelfscore.session import create_local_frame
from tests.llm.made_up import replace_words, random_prose
from tests.support import (
    assert_matches_sql,
    to_sorted_pandas,
    read_pandas,
    read_rows,
    write_table,
)


@pytest.mark.parametrize(
    ("query", "label", "folds", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", (3, 1), 0.98),
        (queries.quality_scores, "quality", (5, 0), 0.98),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, folds, least_accuracy):
    data_dir = str(data_root / "sf0.1")
    scores = to_sorted_pandas(query(spark, data_dir), "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds[0] == folds[1] for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_pandas(data_dir, "labels"))
    assert (held_out.predicted == held_out[label]).mean() >= least_accuracy


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, small, query):
    tables = {
        name: queries.read_corpus_table(spark, small, name)
        for name in ("documents", "labels")
    }
    before = query(spark, tables)
    flipped_labels = {
        name: when(col("held_out"), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    tables["labels"] = (
        tables["labels"].join(before, "doc_id").withColumns(flipped_labels)
    )
    after = to_sorted_pandas(query(spark, tables), "doc_id")
    assert list(after.score) == pytest.approx(
        list(to_sorted_pandas(before, "doc_id").score)
    )


def test_piece_checksums_match_packed_ids(spark, small, monkeypatch):
    pack_documents = queries.pack_documents
    packed_dfs = []

    def pack_documents_spy(*args, **kwargs):
        packed_dfs.append(pack_documents(*args, **kwargs))
        return packed_dfs[-1]

    monkeypatch.setattr(queries, "pack_documents", pack_documents_spy)
    actual_df = queries.packed_pieces(spark, small).select(
        "sequence_id", "offset", "ids_crc32"
    )
    assert dict(packed_dfs[0].dtypes)["ids"] == "binary"
    expected = [
        (row.sequence_id, row.offset, zlib.crc32(row.ids))
        for row in packed_dfs[0].collect()
    ]
    assert sorted(actual_df.collect()) == sorted(expected) != []


def test_pii_digests(spark):
    # The email address and all numbers are synthetic.
    text = "é +1 555 010 9999, 10.0.0.1, a@b.cc, ssn 219-09-9999"
    inputs = {
        "documents": create_local_frame(
            spark, [(1, text), (2, None)], "doc_id long, text string"
        )
    }
    base_spans = "email:29:35,ip:19:27,phone:2:17"
    assert sorted(queries.personal_data(spark, inputs).collect()) == [
        (
            1,
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},number:41:52",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_archived_pages_match_sql(spark, small, tmp_path):
    pages = read_rows(small, "pages")
    duplicates = [{**page, "page_id": page["page_id"] + 1_000} for page in pages[::2]]
    data_dir = write_table(
        tmp_path, "pages", [*pages, *duplicates * 2, {"page_id": -1}], small
    )
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), sql.ARCHIVED_PAGES, data_dir
    )


def test_flags_all_verbatim_benchmark_matches(spark, medium):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = list(map(normalize_text, read_rows(medium, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(medium, "documents")
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium).collect()
        if row.contaminated
    }
    assert flagged_ids == {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.nearest_neighbours,
        queries.duplicate_classes,
        queries.repeat_removal,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, small, lose_executors_after_each_action, query
):
    baseline = sorted(query(spark, small).collect())
    lose_executors_after_each_action()
    assert sorted(query(spark, small).collect()) == baseline != []


def test_pipeline_applies_all_stages_and_resumes_from_saved_output(
    spark, medium, out, monkeypatch
):
    tables = {
        name: queries.read_corpus_table(spark, medium, name)
        for name in ("documents", "labels", "benchmark")
    }
    benchmark_text = read_rows(medium, "benchmark")[0]["text"]
    # All of these texts and the email address are synthetic.
    injected_docs = {
        -7: None,
        -6: random_prose(1, 200),
        -5: replace_words(random_prose(1, 200), {100}),
        -4: f"{random_prose(2, 40)} idiot trash {random_prose(3, 9)} stupid scum moron pathetic loser",
        -3: f"{random_prose(4, 100)} {replace_words(benchmark_text, {7})}",
        -2: f"{random_prose(5, 50)} jo@example.org",
        None: random_prose(6, 50),
    }
    injected_df = create_local_frame(
        spark, list(injected_docs.items()) * 2, "doc_id long, text string"
    )
    combined_df = tables["documents"].unionByName(injected_df, allowMissingColumns=True)
    tables["documents"] = combined_df.withColumns(
        {name: lit(1) for name in ("score", "key", "spans")}
    )
    pieces = corpus_pipeline.run(spark, tables, out).collect()

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == tables["documents"].dtypes for df in stage_dfs)
    remaining_counts = [
        Counter(row.doc_id for row in df.collect() if row.doc_id in injected_docs)
        for df in stage_dfs
    ]
    assert remaining_counts[0] == dict.fromkeys([-7, -6, -5, -3, -2, None], 2)
    assert remaining_counts[1] == dict.fromkeys([-7, -6, -3, -2, None], 1)
    assert (
        remaining_counts[2]
        == remaining_counts[3]
        == dict.fromkeys([-7, -6, -2, None], 1)
    )
    redacted = stage_dfs[3].where("doc_id = -2").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{random_prose(5, 50)} [EMAIL]",
        len(redacted.text),
    )
    assert {piece.doc_id for piece in pieces} == {
        row.doc_id for row in stage_dfs[3].collect()
    }
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, tables, out).count() == len(pieces)


def test_pipeline_handles_empty_input(spark, small):
    table_names = "documents", "labels", "benchmark"
    tables = {
        name: queries.read_corpus_table(spark, small, name).limit(0)
        for name in table_names
    }
    assert corpus_pipeline.run(spark, tables).isEmpty()
