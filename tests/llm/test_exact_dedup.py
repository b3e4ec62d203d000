"""Tests for counting quotient filters, and for exact deduplication against a group-by-text reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import documents as selecting
from quayside.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from quayside.llm.quotient_filter import QuotientFilter
from tests.llm.brute_force import group_exact_duplicates, sha256
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows


def build_filter(counts_by_fingerprint, bits):
    fingerprints, counts = np.array(sorted(counts_by_fingerprint.items())).T
    return QuotientFilter.from_bytes(
        QuotientFilter.build(fingerprints, counts, bits).to_bytes()
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 2, 5, 9, 33, 60]))
def test_filter_merge_is_lossless_for_any_size(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**40),
        min_size=1,
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    merged = QuotientFilter.merge(
        [build_filter(counts, bits) for counts in partial_counts]
    )
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    text_variants = ["a b", "a\tb", "a \r\n b", " a b", "a b\n", "A b", "a b"]
    texts = (
        text_variants
        + ["a third of all"] * 150
        + [generate_text(rng, 1) for _ in range(300)]
    )
    return build_edge_case_rows() + list(enumerate(texts, 100))


@pytest.mark.parametrize("fingerprint_bits", [3, 56])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, rows, fingerprint_bits
):
    expected = [
        (row[0], group[0][0], len(group), row == group[0], sha256(text))
        for text, group in group_exact_duplicates(rows).items()
        for row in group
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, selecting.MAX_BROADCAST_IDENTITIES])
def test_keeps_one_unmodified_row_per_duplicate_group(
    spark, rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(selecting, "MAX_BROADCAST_IDENTITIES", broadcast_rows)
    rows = rows + [(50, "repeated whole")] * 3 + [(None, "repeated without an id")] * 2
    expected = with_extra_columns(
        group[0] for group in group_exact_duplicates(rows).values()
    )
    assert_same_rows(drop_exact_duplicates(documents(spark, rows)), expected)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
