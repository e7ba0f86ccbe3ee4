"""Tests for hash-based suffix sorting and substring deduplication against brute-force results."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfscore.llm.arrays import sizes_to_offsets
from shelfscore.llm.repeats import remove_repeated_substrings
from shelfscore.llm.suffix_sort import sort_suffixes
from tests.llm.made_up import make_documents, random_prose

SUFFIX_STRATEGY = st.lists(st.integers(0, 2), min_size=6, max_size=6).map(bytes)


# With hash base 1 all anagrams collide, so correctness depends on the verification step.
@pytest.mark.parametrize("first_base", [None, 1])
@settings(deadline=None)
@given(
    st.lists(st.lists(SUFFIX_STRATEGY, min_size=1, max_size=20), min_size=1, max_size=4)
)
def test_suffixes_are_sorted_within_their_groups(first_base, groups):
    rows = [row for group in groups for row in group]
    matrix = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 6)
    order, lcp_lengths = sort_suffixes(
        matrix, sizes_to_offsets(list(map(len, groups))), first_base
    )
    assert [rows[i] for i in order] == [
        row for group in groups for row in sorted(group)
    ]
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(group[i - 1 : i + 1])) if i else -1
        for group in map(sorted, groups)
        for i in range(len(group))
    ]


def assert_matches_brute_force(df, window_size, **kwargs):
    rows = remove_repeated_substrings(df, window_size, **kwargs).collect()
    contents = [(row.text or "").encode() for row in rows]
    window_counts = Counter(
        c[i : i + window_size]
        for c in contents
        for i in range(len(c) - window_size + 1)
    )
    assert len(rows) == df.count()
    for row, content in zip(rows, contents):
        removed_mask = np.zeros(len(content), bool)
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        assert row.removed == list(zip(boundaries[::2], boundaries[1::2]))
        assert row.kept == np.frombuffer(content, np.uint8)[~removed_mask].tobytes()


def test_removes_repeats_in_prose_and_edge_case_rows(spark):
    passage = random_prose(1, 90)
    ascii_text = random_prose(2, 400).encode("ascii", "ignore").decode()
    texts = [
        f"{random_prose(10 + i, 70)} {passage} {random_prose(50 + i, i)}"
        for i in range(12)
    ]
    texts += [f"{delimiter}{ascii_text[:399]}{delimiter}" for delimiter in "12"] + [
        f"{delimiter}{ascii_text[500:900]}{delimiter}" for delimiter in "34"
    ]
    texts += [
        ascii_text[1000:1250],
        ascii_text[1250:1500],
        ascii_text[1000:1500],
        "x" * 400,
        "y" * 401,
        "ab " * 30_000,
    ]
    texts += [
        f"{random_prose(3, 80)} {random_prose(4, 25_000)} {random_prose(3, 80)}",
        *[random_prose(5, 12_000)] * 2,
    ]
    rows = [
        *texts,
        (None, None),
        (90, ""),
        (91, "short"),
        (91, "short"),
        *[(92, random_prose(6, 80))] * 2,
    ]
    df = make_documents(spark, rows).withColumns(
        {name: lit(1) for name in ("key", "Removed", "kept", "n")}
    )
    assert_matches_brute_force(df, 400)


@pytest.mark.parametrize("size", [13, 32])
def test_dense_overlapping_repeats(spark, size):
    rng = random.Random(size)
    parts = ["a", "b", "ab" * 5, "aab" * 4, "\0"]
    assert_matches_brute_force(
        make_documents(spark, ["".join(rng.choices(parts, k=i)) for i in range(70)]),
        size,
    )


def test_skewed_anchor_is_sorted_in_slices(spark, as_for_large_data, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    shared_text = random_prose(7, 9)
    noise = ["".join(rng.choices("ab", k=12)) for _ in range(300)]
    texts = [
        f"{noise[i]}{shared_text[: 55 + i % 2 * 10]}{noise[-i]}" for i in range(300)
    ]
    assert_matches_brute_force(make_documents(spark, texts), 64, slice_rows=24)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()
