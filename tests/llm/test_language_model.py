"""Tests for the Gibbs sampling steps against exact distributions, and for scores against direct counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quayside.llm import language_model
from quayside.llm.language_model import SamplerConfig, score_documents
from quayside.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYor
from tests.llm.corpus import WORDS, documents, build_edge_case_rows, split_words
from tests.support import assert_same_rows, collect_rows

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)
END = " "


def table_posterior(customers, discount, weight):
    """Return the Chinese restaurant process posterior over table counts 0, 1, 2, ..., adding one customer at a time."""
    log_probs = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        log_existing = log_probs + np.log(
            np.maximum(n_seated - discount * np.arange(n_seated + 1), 1e-300)
        )
        log_probs = np.logaddexp(
            np.append(log_existing, -np.inf),
            np.append(-np.inf, log_probs + math.log(weight)),
        )
    return np.exp(log_probs - np.logaddexp.reduce(log_probs))


@pytest.mark.parametrize(
    "customers", [1, 2, 9, MAX_EXACT_CUSTOMERS, 3 * MAX_EXACT_CUSTOMERS]
)
@pytest.mark.parametrize("weight", [1e-3, 2.0, 300.0, 1e5])
def test_sampled_table_counts_match_posterior(customers, weight):
    samples = PitmanYor(0.8, 1).draw_tables(
        np.full(4000, customers), np.full(4000, weight), np.random.default_rng(0)
    )
    exact = table_posterior(customers, 0.8, weight)
    tables = np.arange(customers + 1)
    mean = exact @ tables
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(exact @ (tables - mean) ** 2), rel=0.08, abs=0.03
    )


def test_auxiliary_variable_sweeps_converge_to_joint_posterior():
    prior = PitmanYor(0.6, 2.0)
    customers = np.array([5, 3, 1])
    base_probs = np.array([0.2, 0.5, 0.3])
    rng = np.random.default_rng(0)
    tables = np.ones((20_000, 3), np.int64)
    for _ in range(15):
        weights = prior.draw_pull(tables.sum(axis=1), rng)[:, None] * base_probs
        tables = prior.draw_tables(
            np.tile(customers, len(tables)), weights.ravel(), rng
        ).reshape(-1, 3)
    dish_posteriors = [
        table_posterior(count, 0.6, base_prob)
        for count, base_prob in zip(customers, base_probs)
    ]
    exact = {
        seating: math.prod(2.0 + 0.6 * n for n in range(sum(seating)))
        * math.prod(map(np.take, dish_posteriors, seating))
        for seating in product(*(range(1, count + 1) for count in customers))
    }
    observed = Counter(map(tuple, tables.tolist()))
    for seating, weight in exact.items():
        assert observed[seating] / len(tables) == pytest.approx(
            weight / sum(exact.values()), abs=0.01
        )


def test_counts_and_unigram_scores_are_exact_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 4000)
    docs = [
        (doc_id, doc_id not in (None, 4, 6), [*split_words(text), END])
        for doc_id, text in build_edge_case_rows()
    ]
    counts = Counter(
        token for _, is_train, tokens in docs if is_train for token in tokens
    )
    total = counts.total()

    def score_unigrams(tokens):
        return round(
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            5,
        )

    results = [
        collect_rows(
            score_documents(
                documents(spark, build_edge_case_rows(), partitions),
                ~col("doc_id").isin(4, 6),
                FAST_SAMPLER,
            )
        )
        for partitions in (1, 5)
    ]
    assert_same_rows(*results)
    assert_same_rows(
        [(*row[:5], round(row[5], 5)) for row in results[0]],
        [
            (
                doc_id,
                not is_train,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                score_unigrams(tokens),
            )
            for doc_id, is_train, tokens in docs
        ],
    )
    assert all(
        score < 0 and 1 < perplexity < math.inf for *_, score, perplexity in results[0]
    )


def test_scores_match_sequential_gibbs_sampler(spark, monkeypatch):
    """The text comes from a Markov chain, so the model must also beat the unigram baseline on held-out documents."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1500)
    rng = random.Random(10)
    successors = {word: rng.sample(WORDS[:40], 6) for word in WORDS[:40]}
    texts = [[rng.choice(WORDS[:40])] for _ in range(120)]
    for text in texts * 40:
        text += rng.choices(successors[text[-1]], [32, 16, 8, 4, 2, 1])
    texts[0] += ["unknown", *rng.choices(WORDS[:40], k=30)]
    prior = PitmanYor(discount=0.5, strength=2.0)
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    scored_rows = sorted(
        score_documents(
            corpus_df, col("doc_id") >= 20, SamplerConfig(prior, prior, 5, 4)
        ).collect()
    )

    expected = sequential_gibbs(texts[20:], texts[:20], prior, rng)
    assert [row.score for row in scored_rows[:20]] == pytest.approx(expected, rel=0.02)
    assert all(row.score > 0.7 * row.base_score for row in scored_rows[1:20])


def sequential_gibbs(training, held_out, prior, rng, burn_in=15, samples=15):
    """Score held-out texts with the standard sequential Gibbs sampler for the Chinese restaurant process.

    Table sizes are tracked for each (context, token) pair. The parent (unigram) context is None.
    """
    table_sizes = {}
    customers = Counter()
    tables = Counter()
    bigrams = [bigram for text in training for bigram in pairwise([END, *text, END])]
    uniform_prob = 1 / (len({token for _, token in bigrams}) + 1)

    def get_table_weights(context, token):
        parent_prob = uniform_prob if context is None else get_probability(None, token)
        new_table_weight = (
            prior.strength + prior.discount * tables[context]
        ) * parent_prob
        return [
            size - prior.discount
            for size in table_sizes.setdefault((context, token), [])
        ] + [new_table_weight]

    def get_probability(context, token):
        return sum(get_table_weights(context, token)) / (
            prior.strength + customers[context]
        )

    def update_seating(context, token, delta):
        weights = (
            get_table_weights(context, token)
            if delta > 0
            else table_sizes[context, token]
        )
        sizes = [*table_sizes[context, token], 0]
        sizes[rng.choices(range(len(weights)), weights)[0]] += delta
        customers[context] += delta
        table_sizes[context, token] = [size for size in sizes if size]
        if len(table_sizes[context, token]) != len(sizes) - 1:
            tables[context] += delta
            if context is not None:
                update_seating(None, token, delta)

    held_out_bigrams = [list(pairwise([END, *text, END])) for text in held_out]
    mean_probs = Counter()
    for sweep in range(burn_in + samples):
        for bigram in bigrams:
            if sweep:
                update_seating(*bigram, -1)
            update_seating(*bigram, 1)
        if sweep >= burn_in:
            mean_probs.update(
                {
                    bigram: get_probability(*bigram) / samples
                    for doc in held_out_bigrams
                    for bigram in doc
                }
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in doc)
        for doc in held_out_bigrams
    ]


def test_all_tokens_are_unknown_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(False), FAST_SAMPLER
    )
    assert_same_rows(
        scored_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(documents(spark, []), lit(True), FAST_SAMPLER).isEmpty()
