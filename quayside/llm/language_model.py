"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Every table adds a customer to a shared parent restaurant, whose tables draw from a
uniform base distribution. A Gibbs sweep resamples the context restaurants, sharded by bigram, and then
the parent, sharded by word. Token probabilities are averaged over the samples after burn-in.

No word or bigram is pruned. A bigram seen once always occupies exactly one table, so sweeps process
only repeated bigrams and emit the number of customers that *joined* an existing table instead of
opening a new one. The model stays distributed; only global totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quayside.llm.blocks import (
    Blocks,
    BlocksByKind,
    flat_map_chunks,
    map_text_chunks,
    filter_by_kind,
    map_shards,
    map_shards_to_rows,
    hash_to_shard,
    store_blocks,
    sum_counters,
)
from quayside.llm.documents import clean_text_column
from quayside.llm.seating import PitmanYor
from quayside.llm.words import (
    TokenizedTexts,
    extend_hash,
    factorize,
    mix64,
    lengths_to_offsets,
)
from quayside.storage.scratch import ScratchSpace, materialize

SHARD_TOKENS = 2_000_000

# End-of-text token, which also serves as the context for the next text's first word.
_END_TOKEN = np.uint64(0)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors for both levels and the number of burn-in and sampling sweeps."""

    context: PitmanYor = PitmanYor(discount=0.85, strength=20.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=20.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError("burn_in and samples must be positive")

    def random(self, *stream: int) -> np.random.Generator:
        """Return a deterministically seeded generator for ``stream``, so task retries draw the same values."""
        return np.random.default_rng([self.seed, *stream])


class _ParentTotals(NamedTuple):
    """Totals for the parent restaurant. ``dishes`` is the vocabulary size plus one for out-of-vocabulary tokens."""

    dishes: int
    customers: int
    tables: int

    def probabilities(self, prior: PitmanYor, word_mass: np.ndarray) -> np.ndarray:
        return (word_mass + prior.new_table_mass(self.tables) / self.dishes) / (
            prior.strength + self.customers
        )


def score_documents(
    documents: DataFrame, learn_from: Column, sampler: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, and score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10
    probability under a unigram model with add-one smoothing), ``score`` (log10 probability under the
    Pitman-Yor model) and ``perplexity``.

    A null or empty text contains only the end token. Rows where ``learn_from`` is null are held out.
    Rows are not deduplicated for training or scoring. With no training data, every token is out of
    vocabulary and scores 0. The result depends on the seed, but not on row order or partitioning.
    """
    rows = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        coalesce(learn_from, lit(False)).alias("learns"),
        clean_text_column(documents).alias("text"),
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        chunks = store_blocks(scratch, map_text_chunks(rows, _encode))
        totals = sum_counters(chunks)
        shards = max(1, math.ceil(totals["tokens"] / SHARD_TOKENS))
        ngram_counts = store_blocks(
            scratch,
            map_shards(
                _aggregate_counts,
                flat_map_chunks(chunks, partial(_request_counts, shards)),
            ),
        )
        samples, parents = _run_gibbs_sweeps(ngram_counts, shards, sampler, scratch)
        sample_counts = [
            filter_by_kind(sample, "tables", "seating") for sample in samples
        ]
        responses = store_blocks(
            scratch,
            map_shards(
                partial(_serve_count_requests, sampler), ngram_counts, *sample_counts
            ),
        )
        scratch.release(ngram_counts, *samples)
        score_chunk = partial(
            _score_chunk, sampler, parents, shards, totals["train_tokens"]
        )
        scores = materialize(
            map_shards_to_rows(score_chunk, _SCORE_SCHEMA, chunks, responses)
        )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(totals["train_tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


class _Chunk(NamedTuple):
    """A batch of dictionary-encoded documents: ``codes`` indexes into ``words``, the sorted distinct word hashes."""

    doc_ids: np.ndarray
    unnamed: np.ndarray
    learns: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    words: np.ndarray

    def sharded_pairs(
        self, shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct bigram's shard, context code and target code, in that order, and each token's bigram index."""
        bigrams, bigram_indices = factorize(
            np.roll(self.codes, 1) * len(self.words) + self.codes
        )
        contexts = (bigrams // len(self.words)).astype(np.int32)
        targets = (bigrams % len(self.words)).astype(np.int32)
        del bigrams
        # The top bits of both word hashes select one of 64 shard ranges, limiting a word's fan-out to an eighth of them.
        context_hashes = self.words >> np.uint64(61) << np.uint64(61) | mix64(
            self.words
        ) >> np.uint64(6)
        target_hashes = self.words >> np.uint64(3)
        shard_ids = hash_to_shard(
            context_hashes[contexts] ^ target_hashes[targets], shards
        ).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        return shard_ids[order], contexts[order], targets[order], ranks[bigram_indices]


def _encode(number: int, rows: pa.RecordBatch) -> Iterator[Blocks]:
    tokens = TokenizedTexts.between_spaces(rows["text"])
    hashes, hash_indices = factorize(np.append(tokens.vocabulary_hashes(), _END_TOKEN))
    chunk = _Chunk(
        doc_ids=rows["doc_id"].fill_null(0).to_numpy(),
        unnamed=rows["doc_id"].is_null().to_numpy(zero_copy_only=False),
        learns=rows["learns"].to_numpy(zero_copy_only=False),
        lengths=tokens.lengths + 1,
        codes=hash_indices[
            np.insert(tokens.codes, tokens.offsets[1:], len(tokens.vocabulary))
        ],
        words=hashes,
    )
    train_tokens = int(chunk.lengths[chunk.learns].sum())
    yield Blocks.one(
        "chunk", number, chunk, tokens=len(chunk.codes), train_tokens=train_tokens
    )


def _request_counts(
    shards: int, number: int, arrays: Sequence[np.ndarray]
) -> Iterator[Blocks]:
    """Send a chunk's distinct words and bigrams to their shards, with their counts in its training texts."""
    chunk = _Chunk(*arrays)
    train_mask = np.repeat(chunk.learns, chunk.lengths)
    counts = np.bincount(chunk.codes[train_mask], minlength=len(chunk.words))
    yield Blocks.dealt(
        "words", hash_to_shard(chunk.words, shards), number, chunk.words, counts
    )
    shard_ids, contexts, targets, bigram_indices = chunk.sharded_pairs(shards)
    counts = np.bincount(bigram_indices[train_mask], minlength=len(shard_ids))
    yield Blocks.dealt(
        "pairs", shard_ids, number, chunk.words[contexts], chunk.words[targets], counts
    )


def _aggregate_counts(shard: int, received: BlocksByKind) -> Iterator[Blocks]:
    """Sum a shard's word and bigram counts, and record the lookup indices for serving each chunk's requests."""
    if "words" in received:
        hashes, counts = received["words"].arrays
        words, indices = factorize(hashes)
        counts = _sum_by_index(indices, counts, len(words))
        yield Blocks.one(
            "vocabulary", shard, [words, counts], known=int(np.count_nonzero(counts))
        )
        yield received["words"].alongside("word places", indices)
    if "pairs" in received:
        contexts, targets, counts = received["pairs"].arrays
        bigrams, indices = factorize(extend_hash(contexts, targets))
        counts = _sum_by_index(indices, counts, len(bigrams))
        request_indices = np.empty(len(bigrams), np.int64)
        request_indices[indices] = np.arange(len(indices))
        repeated_indices = request_indices[counts > 1]
        words, codes = factorize(
            np.concatenate([contexts[repeated_indices], targets[repeated_indices]])
        )
        yield Blocks.one(
            "repeated", shard, [words, *codes.reshape(2, -1), counts[counts > 1]]
        )
        # Indices 0 and 1 are reserved for unseen and singleton bigrams, respectively.
        indices = np.where(counts > 1, np.cumsum(counts > 1) + 1, counts)[indices]
        yield received["pairs"].alongside("pair places", indices)


def _run_gibbs_sweeps(
    ngram_counts: DataFrame, shards: int, sampler: SamplerConfig, scratch: ScratchSpace
) -> tuple[list[DataFrame], list[_ParentTotals]]:
    """Run one job per Gibbs sweep, and return the samples after burn-in with their parent totals."""
    vocab_size = sum_counters(ngram_counts)["known"]
    repeated_bigrams = filter_by_kind(ngram_counts, "repeated")
    vocabulary = filter_by_kind(ngram_counts, "vocabulary")
    samples = []
    parents = [_ParentTotals(vocab_size + 1, vocab_size, vocab_size)]
    for sweep in range(sampler.burn_in + sampler.samples):
        weights = [filter_by_kind(sample, "weights") for sample in samples[-1:]]
        sweep_args = (sampler, sweep, parents[-1])
        contexts = map_shards(
            partial(_resample_contexts, *sweep_args, shards), repeated_bigrams, *weights
        )
        samples.append(
            store_blocks(
                scratch,
                map_shards(
                    partial(_resample_parent, *sweep_args), vocabulary, contexts
                ),
            )
        )
        totals = sum_counters(samples[-1])
        parents.append(
            _ParentTotals(vocab_size + 1, totals["customers"], totals["tables"])
        )
        if 0 < sweep <= sampler.burn_in:
            scratch.release(samples.pop(0))
    return samples, parents[-sampler.samples :]


def _resample_contexts(
    sampler: SamplerConfig,
    sweep: int,
    parent: _ParentTotals,
    shards: int,
    shard: int,
    received: BlocksByKind,
) -> Iterator[Blocks]:
    """Resample table counts for a shard's repeated bigrams, and emit per-word counts of customers that joined a table."""
    words, contexts, targets, customers = received["repeated"].arrays
    tables = sampler.context.typical_tables(customers)
    if "weights" in received:
        context_weights, masses = received["weights"].arrays
        weights = (
            context_weights[contexts]
            * parent.probabilities(sampler.parent, masses.astype(float))[targets]
        )
        tables = sampler.context.draw_tables(
            customers, weights, sampler.random(sweep, shard, 1)
        )
    yield Blocks.one("tables", shard, [tables], origin=sweep)
    joined_by_context, joined_by_target = (
        _sum_by_index(codes, customers - tables, len(words))
        for codes in (contexts, targets)
    )
    yield Blocks.dealt(
        "joiners",
        hash_to_shard(words, shards),
        shard,
        words,
        joined_by_context,
        joined_by_target,
    )


def _resample_parent(
    sampler: SamplerConfig,
    sweep: int,
    parent: _ParentTotals,
    shard: int,
    received: BlocksByKind,
) -> Iterator[Blocks]:
    """Resample parent table counts for a shard's words, and draw the weights for the next sweep's bigrams."""
    if "tables" in received:
        yield received["tables"]
    if "vocabulary" not in received:
        return
    words, counts = received["vocabulary"].arrays
    requests = received.get("joiners") or Blocks.dealt(
        "joiners", counts[:0], shard, words[:0], counts[:0], counts[:0]
    )
    requested_words, *joined_counts = requests.arrays
    word_indices = np.searchsorted(words, requested_words)
    joined_by_context, joined_by_target = (
        _sum_by_index(word_indices, values, len(words)) for values in joined_counts
    )
    customers = counts - joined_by_target
    rng = sampler.random(sweep, shard, 2)
    # Use a shard-independent random stream so every shard draws the same new-table weight for the parent.
    weight = (
        sampler.parent.draw_pull(parent.tables, sampler.random(sweep)) / parent.dishes
    )
    tables = sampler.parent.draw_tables(customers, np.full(len(words), weight), rng)
    totals = {"customers": int(customers.sum()), "tables": int(tables.sum())}
    yield Blocks.one(
        "seating",
        shard,
        [joined_by_context, joined_by_target, tables],
        origin=sweep,
        **totals,
    )
    context_weights = sampler.context.draw_pull(counts - joined_by_context, rng).astype(
        np.float32
    )
    masses = rng.gamma(customers - sampler.parent.discount * tables).astype(np.float32)
    yield requests.reply("weights", context_weights[word_indices], masses[word_indices])


def _serve_count_requests(
    sampler: SamplerConfig, _: int, received: BlocksByKind
) -> Iterator[Blocks]:
    """Reply to each chunk with its word counts, per-sample word statistics and mean discounted bigram counts."""
    if requests := received.get("word places"):
        word_stats = [received["vocabulary"].arrays[1]]
        word_stats += [
            sample
            for array in received["seating"].arrays
            for sample in array.reshape(sampler.samples, -1)
        ]
        yield requests.reply(
            "word figures", *(array[requests.arrays[0]] for array in word_stats)
        )
    if requests := received.get("pair places"):
        mean_tables = (
            received["tables"].arrays[0].reshape(sampler.samples, -1).mean(axis=0)
        )
        masses = (
            received["repeated"].arrays[-1] - sampler.context.discount * mean_tables
        )
        masses = np.concatenate([[0, 1 - sampler.context.discount], masses]).astype(
            np.float32
        )
        yield requests.reply("pair masses", masses[requests.arrays[0]])


def _score_chunk(
    sampler: SamplerConfig,
    parents: list[_ParentTotals],
    shards: int,
    train_tokens: int,
    _: int,
    received: BlocksByKind,
) -> pa.Table:
    chunk = _Chunk(*received["chunk"].arrays)
    counts, *sample_stats = received["word figures"].arrays
    contexts, targets, bigram_indices = chunk.sharded_pairs(shards)[1:]
    masses = received["pair masses"].arrays[0].astype(float)
    for sample_index, parent in enumerate(parents):
        joined_by_context, joined_by_target, tables = sample_stats[
            sample_index :: len(parents)
        ]
        parent_probs = parent.probabilities(
            sampler.parent, counts - joined_by_target - sampler.parent.discount * tables
        )
        masses += (
            sampler.context.new_table_mass(counts - joined_by_context)[contexts]
            * (parent_probs / len(parents))[targets]
        )
    sum_per_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(chunk.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": pa.array(chunk.doc_ids, mask=chunk.unnamed),
            "held_out": ~chunk.learns,
            "n_tokens": chunk.lengths,
            "n_known": sum_per_document(np.minimum(counts, 1)[chunk.codes]),
            "base_score": sum_per_document(
                np.log10((counts + 1) / (train_tokens + parents[0].dishes))[chunk.codes]
            ),
            "score": sum_per_document(
                np.log10(masses / (sampler.context.strength + counts)[contexts])[
                    bigram_indices
                ]
            ),
        }
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
