"""Tests for fragment-based tokenization and minimum bin slack sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, lit, when
from tokenizers import Tokenizer

from shelfscore.llm import packing
from shelfscore.llm.tokens import DEFAULT_TOKENIZER, FragmentEncoder, tokenize_and_chunk
from shelfscore.session import create_local_frame
from tests.llm.made_up import make_documents, random_prose

TEXT_FRAGMENTS = [
    *"ab1.'s \n\t!é  　\x85\x1c漢😀",
    "  ",
    "'ll",
    "\r\n",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = FragmentEncoder(read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(length_counts)


def test_plan_for_trillions_of_chunks_is_compact_and_complete():
    length_counts = {length: 10**12 // length for length in range(1, 513)}
    plan = list(packing.plan_windows(length_counts, 512))
    packed_counts = Counter()
    for window, repeats in plan:
        assert sum(window.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in window.items()}
        )
    assert packed_counts == length_counts and len(plan) < 2_000
    assert 512 * sum(repeats for _, repeats in plan) < 1.0001 * np.dot(
        *zip(*length_counts.items())
    )


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rows = [(i, random_prose(i, 1 + i * 7 % 150)) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "no id"), (302, random_prose(0, 120_000))]
    rows += [(303, "twin")] * 200
    df = make_documents(spark, rows).withColumns({"length": lit("x"), "ids": lit(0)})
    chunks_df = packing.pack_documents(df, capacity=256)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(chunks_df, 256, 7).collect()
    }

    ids = defaultdict(list)
    lengths = defaultdict(dict)
    for chunk in chunks_df.orderBy("start").collect():
        sequence_tokens = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        ids[chunk.doc_id] += sequence_tokens[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        lengths[chunk.sequence_id][chunk.offset] = chunk.length
    for (doc_id, text), n_copies in Counter(rows).items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids[doc_id] == expected * n_copies
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, row in sequences.items():
        end_offsets = accumulate(
            length for _, length in sorted(lengths[sequence_id].items())
        )
        assert [*row.piece_offsets, row.n_tokens] == [
            0,
            *end_offsets,
        ] and row.n_tokens <= 256
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (256 - row.n_tokens)
        )
    assert len(sequences) <= sum(map(len, ids.values())) / 256 + 2


@pytest.mark.parametrize(("end_id", "width"), [(1, 2), (2**16, 3), (2**32 - 1, 4)])
def test_token_ids_are_stored_compactly_and_returned_as_uint32(
    spark, monkeypatch, end_id, width
):
    original_checkpointed = packing.checkpointed
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(original_checkpointed(df))
        return checkpoints[-1]

    monkeypatch.setattr(packing, "checkpointed", record_checkpoint)
    texts = [random_prose(1, 300), "", random_prose(2, 7)]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    chunks = packing.pack_documents(make_documents(spark, texts), 64, end_id).collect()
    ids = np.array(
        [n for text in texts for n in [*tokenizer.encode(text).ids, end_id]], "<u4"
    )
    assert b"".join(chunk.ids for chunk in sorted(chunks)) == ids.tobytes()
    assert sum(
        len(row.ids) for df in checkpoints for row in df.collect()
    ) == width * len(ids)


def test_packing_does_not_shuffle_token_ids(spark, stages_of):
    df = make_documents(
        spark, [random_prose(i, 2_000) for i in range(60)], partitions=5
    ).checkpoint()
    chunks = []
    stages = stages_of(lambda: chunks.extend(packing.pack_documents(df).collect()))
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert 0 < shuffle_bytes < sum(len(chunk.ids) for chunk in chunks) / 20
    sort_stages = [
        stage for stage in stages if stage.shuffleReadRecords() == len(chunks)
    ]
    assert {stage.numTasks() for stage in sort_stages} == {5}


@pytest.mark.parametrize("partitions", [1, 3, 12])
def test_null_empty_and_duplicate_rows_keep_their_assigned_positions(spark, partitions):
    # The first two chunks differ only in their token IDs.
    rows = [
        (1, "a b"),
        (1, "b a"),
        (1, "a b"),
        (2, None),
        (3, ""),
        (None, "a c"),
        (None, None),
    ]
    df = make_documents(
        spark, [*rows, (4, random_prose(4, 30))], partitions
    ).checkpoint()
    chunks = packing.pack_documents(df, 16, max_slack=1).collect()
    expected = packing.pack_chunks(
        tokenize_and_chunk(df, 16, packing.END_ID), 16
    ).collect()
    assert Counter(chunks) == Counter(expected) and len(chunks) > len(rows)


def test_short_chunks_are_reserved_to_fill_gaps_left_by_long_chunks():
    plan = list(packing.plan_windows({40: 20, 30: 20, 20: 10, 10: 10}, 100))
    assert plan[0] == ({40: 2, 20: 1}, 10)
    assert next(packing.plan_windows({40: 2, 30: 2}, 100)) == ({40: 1, 30: 2}, 1)


def test_only_unpaired_chunks_count_as_underfilled():
    assert packing.compute_underfilled_fractions({60: 40, 40: 10}, 100, 0.01) == {
        60: 0.75
    }
    assert packing.compute_underfilled_fractions({60: 40, 40: 10}, 100, 1) == {}
    assert packing.compute_underfilled_fractions({60: 12, 40: 10}, 100, 0.01) == {}


@pytest.mark.parametrize(("digest", "expect"), [(None, bytes), (crc32, zlib.crc32)])
def test_duplicates_just_over_half_capacity_are_split_to_fill_windows(
    spark, digest, expect
):
    text = random_prose(0, 30)
    ids = np.array(
        [*Tokenizer.from_str(read_tokenizer_definition()).encode(text).ids, 1], "<u4"
    )
    capacity = 2 * len(ids) - 10
    df = make_documents(spark, [text] * 2_000 + [(None, text)] * 1_000)
    chunks = packing.pack_documents(df, capacity, digest=digest).collect()

    token_counts = Counter()
    coverage = defaultdict(lambda: np.zeros(len(ids), int))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        span = slice(chunk.start, chunk.start + chunk.length)
        assert (chunk.ids, chunk.offset) == (
            expect(ids[span]),
            token_counts[chunk.sequence_id],
        )
        token_counts[chunk.sequence_id] += chunk.length
        coverage[chunk.doc_id][span] += 1
    assert set(coverage.pop(None)) == {1_000}
    assert np.array_equal(list(coverage.values()), np.ones((2_000, len(ids))))
    assert (
        max(token_counts.values()) <= capacity
        and len(token_counts) * capacity < 1.02 * token_counts.total()
    )
    assert len(chunks) < 1.6 * 3_000


def test_chunk_positions_are_independent_of_partitioning(spark, as_on_a_cluster):
    length = when(col("id") % 3 == 0, 40).otherwise(col("id") % 64 + 1).alias("length")
    chunks_df = spark.range(3_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length
    )
    results = [
        packing.pack_chunks(chunks_df.repartition(n), 64).collect() for n in (1, 7)
    ]
    assert sorted(results[0]) == sorted(results[1])
    assert len({(row.sequence_id, row.offset) for row in results[0]}) == 3_000


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert packing.pack_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack_chunks(
            create_local_frame(spark, [(1, 0, 9)], "doc_id int, start int, length int"),
            8,
        )
