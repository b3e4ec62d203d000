"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jaccard_join
from quayside.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from quayside.llm.parity_sketch import (
    JaccardThreshold,
    build_parity_sketch,
    shingle_sets,
)
from tests.llm.brute_force import similar_rows
from tests.llm.corpus import (
    WORDS,
    documents,
    build_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 0.9, 1.0]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_prefix_key_in_any_key_order(
    n_shared, split, similarity, seed
):
    threshold = JaccardThreshold.from_similarity(similarity)
    rng = np.random.default_rng(seed)
    n_different = threshold.max_difference(n_shared)
    union = rng.integers(2**64, size=n_shared + n_different, dtype=np.uint64)
    n_first_only = round(split * n_different)
    first = np.sort(union[: n_first_only + n_shared])
    second = np.sort(union[n_first_only:])
    assert (
        np.bitwise_count(
            build_parity_sketch(first, 2) ^ build_parity_sketch(second, 2)
        ).sum()
        <= n_different
    )

    # Worst case for prefix filtering: the shared keys sort last.
    bands = [list(threshold.segments(shingles)) for shingles in (first, second)]
    common = set.intersection(
        *({key for keys, _ in set_bands for key in keys} for set_bands in bands)
    )
    prefixes = [
        {
            key
            for keys, prefix_len in set_bands
            for key in sorted(keys, key=lambda key: (key in common, key))[:prefix_len]
        }
        for set_bands in bands
    ]
    assert prefixes[0] & prefixes[1]


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with a large cluster, a long chain, pairs of varying length and shared boilerplate.

    A third of the generated texts are exact duplicates.
    """
    rng = random.Random(3)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randrange(2)] = rng.choices(
                WORDS, k=rng.randrange(2)
            )
        return " ".join(words)

    base_text = generate_text(rng, 130)
    chain_words = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(base_text, rng.randrange(6)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(30))}" for _ in range(60)
    ]
    for n_words in range(1, 75):
        texts += [
            text := generate_text(rng, n_words),
            apply_random_edits(text, 2),
            text.title(),
        ]
    texts += [base_text] * (len(texts) // 2)
    rng.shuffle(texts)
    return build_edge_case_rows() + list(enumerate(texts, 100))


@pytest.mark.parametrize(
    ("shingle_words", "similarity", "tile_documents"),
    [(3, 0.9, 256), (5, 0.8, 16), (1, 0.5, 64), (3, 0.8, 6)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, rows, monkeypatch, shingle_words, similarity, tile_documents
):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", tile_documents)
    monkeypatch.setattr(jaccard_join, "SHARD_SEGMENTS", 3000)
    expected = [
        (row[0], n_shingles, rows[canonical_idx][0], n_links)
        for row, (n_shingles, canonical_idx, n_links) in zip(
            rows, similar_rows(rows, shingle_words, similarity)
        )
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), shingle_words, similarity),
        expected,
    )


def test_keeps_one_unchanged_row_per_cluster(spark):
    rows = build_edge_case_rows() + [(50, "repeated whole")] * 2
    canonical_indices = {idx for _, idx, _ in similar_rows(rows, 5, 0.8)}
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        with_extra_columns(rows[idx] for idx in canonical_indices),
    )


@pytest.mark.parametrize(("shingle_words", "similarity"), [(3, 0.9), (5, 0.8)])
def test_pruning_comparisons_in_large_clusters_preserves_connectivity(
    spark, rows, monkeypatch, shingle_words, similarity
):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 4)
    monkeypatch.setattr(jaccard_join, "UNCROWDED_BLOCKS", 1)
    canonical_indices = {
        idx for _, idx, _ in similar_rows(rows, shingle_words, similarity)
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), shingle_words, similarity
    )
    assert_same_rows(
        deduplicated_df, with_extra_columns(rows[idx] for idx in canonical_indices)
    )


def test_near_duplicate_cluster_has_bounded_text_replication(spark, monkeypatch):
    base_text = generate_text(random.Random(4), 200)
    texts_shingled = spark.sparkContext.accumulator(0)
    cluster = [(doc_id, f"{base_text} page {doc_id}") for doc_id in range(2_000)]

    def shingle_sets_spy(texts, shingle_words):
        texts_shingled.add(len(texts))
        return shingle_sets(texts, shingle_words)

    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 32)
    monkeypatch.setattr(jaccard_join, "shingle_sets", shingle_sets_spy)
    assert_same_rows(
        drop_near_duplicates(documents(spark, cluster)), with_extra_columns(cluster[:1])
    )
    assert len(cluster) < texts_shingled.value < 5 * len(cluster)
    texts_shingled.value = 0
    result_df = find_near_duplicates(documents(spark, cluster)).drop("n_shingles")
    assert_same_rows(
        result_df, [(doc_id, 0, len(cluster) - 1) for doc_id, _ in cluster]
    )
    assert len(cluster) < texts_shingled.value < 5 * len(cluster)


def test_link_count_includes_each_duplicate_row(spark):
    text = generate_text(random.Random(5), 100)
    result_df = find_near_duplicates(
        documents(spark, [(1, text)] * 3 + [(2, f"{text} more")])
    ).drop("n_shingles")
    assert_same_rows(result_df, [(1, 1, 3)] * 3 + [(2, 1, 3)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        [(doc_id, 0, doc_id, 0) for doc_id, _ in rows],
    )
