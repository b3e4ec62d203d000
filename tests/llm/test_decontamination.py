"""Tests for block-max WAND against exhaustive scoring, and for detecting leaks injected into synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm import decontamination
from quayside.llm.bm25 import BlockMaxIndex, compute_posting_weights
from quayside.llm.decontamination import (
    LeakRule,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("threshold", [0.05, 0.8, 2.0, 4.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(7)
    weights = rng.random((80, 600)) ** 4 * (
        rng.random((80, 600)) < 1 / np.arange(1, 81)[:, None] ** 0.7
    )
    queries = rng.random((150, 80)) < rng.random((150, 1))
    terms, entries = np.nonzero(weights)
    hits = BlockMaxIndex.build(terms, entries, weights[terms, entries]).search(
        *np.nonzero(queries), threshold
    )
    scores = queries @ weights
    assert (
        sorted(hit[:2] for hit in hits)
        == [*zip(*np.nonzero(scores >= threshold))]
        != []
    )
    assert [score for *_, score in hits] == pytest.approx(
        [scores[hit[:2]] for hit in hits]
    )


def test_posting_weights_are_normalized_bm25_scores(spark):
    entries = {1: [7, 7, 8], 2: [7, 9, 9, 9, 5], 3: [8]}
    entries_df = spark.createDataFrame(entries.items(), "entry int, terms array<long>")

    def compute_bm25(term, terms):
        doc_freq = sum(term in entry_terms for entry_terms in entries.values())
        term_freq = terms.count(term)
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / 3))
        )

    assert {
        (entry, term): weight
        for entry, term, weight in collect_rows(compute_posting_weights(entries_df))
    } == pytest.approx(
        {
            (entry, term): compute_bm25(term, terms)
            / sum(compute_bm25(other, terms) for other in set(terms))
            for entry, terms in entries.items()
            for term in terms
        }
    )


@pytest.mark.parametrize(
    ("rule", "index_words"), [(LeakRule(), 10**6), (LeakRule(term_words=1), 700)]
)
def test_finds_leaks_regardless_of_position_case_and_punctuation(
    spark, monkeypatch, rule, index_words
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", index_words)
    rng = random.Random(8)
    texts = [generate_text(rng, n_words) for n_words in [6, 300, *range(15, 65, 2)]]
    edge_case_items = [(0, texts[0]), (90, None), (91, "one")]
    items_df = spark.createDataFrame(
        [*enumerate(texts), *edge_case_items], "item_id int, text string"
    )
    rows = build_edge_case_rows() + [
        (n, generate_text(rng, 200)) for n in range(1000, 1100)
    ]
    expected = []
    for offset in range(140):
        item_id = offset % len(texts)
        leaked_text = rng.choice(
            [str, str.upper, lambda text: f"«{text}»".replace(" ", ",\n— ")]
        )(texts[item_id])
        rows.append(
            (
                100 + offset,
                f"{generate_text(rng, offset)} {leaked_text} {generate_text(rng, rng.choice([0, 5000]))}",
            )
        )
        expected.append((100 + offset, item_id, 1.0, 1.0, 1.0))
    if rule.term_words == 1:
        expected += [(doc_id, 91, 1.0, 1.0, None) for doc_id in (4, 5, 2**62)]
    assert_same_rows(find_leaks(documents(spark, rows), items_df, rule), expected)


def test_verifies_questions_and_answers_separately(spark):
    rng = random.Random(9)
    long_question = generate_text(rng, 30)
    short_question = generate_text(rng, 8)
    answer = generate_text(rng, 2)
    items = [
        ("long", long_question, answer),
        ("short", short_question, answer),
        (None, None, "an answer that stands alone"),
    ]
    items = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    reworded = " ".join(
        "changed" if i == 15 else word for i, word in enumerate(long_question.split())
    )
    bigrams_only = " gap ".join(
        " ".join(long_question.split()[i : i + 2]) for i in range(29)
    )
    contaminated_rows = [
        (1, f"{short_question}? {answer}"),
        (2, long_question),
        (2, long_question),
        (None, reworded),
        (3, "An answer that stands alone"),
    ]
    clean_rows = [
        (4, short_question),
        (5, answer),
        (6, bigrams_only),
        (7, f"{short_question} {generate_text(rng, 999)} {answer}"),
        (None, None),
    ]
    corpus_df = documents(spark, contaminated_rows + clean_rows)

    assert_same_rows(
        find_leaks(corpus_df, items).drop("bm25_share"),
        [
            (1, "short", 1.0, 1.0),
            *[(2, "long", 1.0, 0.0)] * 2,
            (None, "long", 29 / 30, 0.0),
            (3, None, None, 1.0),
        ],
    )
    assert_same_rows(
        drop_contaminated(corpus_df, items), with_extra_columns(clean_rows)
    )
    flag_counts = Counter(
        collect_rows(
            build_contamination_report(corpus_df, items).select(
                "doc_id", "contaminated"
            )
        )
    )
    assert flag_counts == Counter(
        [(row[0], row in contaminated_rows) for row in contaminated_rows + clean_rows]
    )


def test_long_contiguous_match_is_a_leak_at_any_position(spark):
    rng = random.Random(10)
    words = [generate_text(rng, n_words).split() for n_words in (59, 300, 18, 40)]
    items_df = spark.createDataFrame(
        enumerate(map(" ".join, words)), "item_id int, text string"
    )
    spans = [(0, 13, 53), (1, 60, 125), (2, 0, 13), (3, 20, 33), (3, 20, 32)]
    texts = [
        f"{generate_text(rng, 90)} {' '.join(words[item_id][start:end])} {generate_text(rng, 90)}"
        for item_id, start, end in spans
    ]
    bigrams_only = " gap ".join(" ".join(words[1][i : i + 2]) for i in range(40))
    texts.append(
        f"{bigrams_only} {generate_text(rng, 2000)} {' '.join(words[1][234:247])}"
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    assert_same_rows(
        leaks_df.drop("bm25_share"),
        [
            (0, 0, 27 / 40, 13 / 19),
            (1, 1, 0.325, 0.0),
            (2, 2, 1.0, 0.0),
            (3, 3, 7 / 27, 6 / 13),
            (5, 1, 0.0, 0.13),
        ],
    )


def test_empty_corpus_or_benchmark_produces_no_leaks(spark):
    items_df = spark.createDataFrame(
        [(1, "one two three")], "item_id long, text string"
    )
    assert build_contamination_report(documents(spark, []), items_df).isEmpty()
    assert_same_rows(
        drop_contaminated(documents(spark, build_edge_case_rows()), items_df.limit(0)),
        with_extra_columns(build_edge_case_rows()),
    )
