"""Detect benchmark contamination in training documents.

Benchmark items are loaded into a BM25 inverted index. Each document passage is used as a query, and
block-max WAND retrieves all items that score above a threshold. Each candidate is then verified by the
n-gram overlap of its question and answer with the passage and its surrounding context. The search runs
map-side, so it does not shuffle the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
)

from quayside.llm.bm25 import BlockMaxIndex, compute_posting_weights
from quayside.llm.documents import (
    IDENTITY_TYPE,
    extract_doc_id,
    select_identity_and_text,
    anti_join_documents,
)
from quayside.llm.words import (
    TokenizedTexts,
    find_sorted_indices,
    ngram_hashes,
    lengths_to_offsets,
    split_text_batches,
)
from quayside.storage.scratch import ScratchSpace, materialize

# Each word takes about 40 bytes of memory. Larger benchmarks are sharded, with one corpus scan per index shard.
MAX_INDEX_WORDS = 2_000_000

_METRIC_COLUMNS = ("bm25_share", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakRule:
    """Settings for candidate retrieval and leak verification.

    Terms are n-grams of ``term_words`` words. Items are indexed in sections of at most ``section_terms``
    terms. Passages are twice as long and overlap by half, so a quoted section always fits within one.
    A passage retrieves a section if it scores at least ``min_bm25_share`` of the section's score against itself.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``run_words`` words
    that also occur in the document. A leak requires ``min_overlap`` for both, or for one of at least ``telling_words`` words.
    A retrieved item is also a leak if any ``telling_words`` consecutive words of it occur anywhere in the document.
    """

    term_words: int = 2
    section_terms: int = 64
    min_bm25_share: float = 0.2
    run_words: int = 4
    min_overlap: float = 0.7
    telling_words: int = 13

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError("all settings of a leak rule must be positive")


def find_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, ``bm25_share``, ``question_overlap`` and ``answer_overlap``.

    ``items`` must have ``item_id`` and either ``question`` and ``answer``, or just ``text``, whose last third
    is treated as the answer. Case, punctuation and whitespace are ignored. A null question or answer is
    treated as empty and has a null overlap. Items shorter than one term never match, and items are
    deduplicated. Null and empty documents have no leaks; duplicate documents produce duplicate rows.
    """
    return _detect_leaks(documents, items, rule).select(
        extract_doc_id("identity").alias("doc_id"), "item_id", *_METRIC_COLUMNS
    )


def build_contamination_report(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, matched ``item_ids`` and each metric's maximum or 0."""
    leaks = _detect_leaks(documents, items, rule)
    per_document = leaks.groupBy("identity").agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS),
    )
    return (
        select_identity_and_text(documents)
        .join(per_document, "identity", "left")
        .select(
            extract_doc_id("identity").alias("doc_id"),
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            *(coalesce(name, lit(0.0)).alias(name) for name in _METRIC_COLUMNS),
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a leak and return the remaining rows unchanged."""
    return anti_join_documents(
        documents, materialize(_detect_leaks(documents, items, rule).select("identity"))
    )


def _detect_leaks(documents: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    with ScratchSpace(documents.sparkSession) as scratch:
        items = scratch.store(_split_items(items, rule))
        sections = items.select(
            "item_key", posexplode("sections").alias("section", "terms")
        )
        postings = compute_posting_weights(
            sections.select(struct("item_key", "section").alias("entry"), "terms")
        )
        postings = scratch.store(postings.select("entry.*", "term", "weight"))
        n_shards = math.ceil(
            (items.agg(F.sum(size("words"))).first()[0] or 1) / MAX_INDEX_WORDS
        )
        shard_filters = [
            pmod("item_key", lit(n_shards)) == shard for shard in range(n_shards)
        ]
        shard_results = [
            _search_index(
                documents, items.filter(in_shard), postings.filter(in_shard), rule
            )
            for in_shard in shard_filters
        ]
    return reduce(DataFrame.union, shard_results)


def _split_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Deduplicate and tokenize items, returning their hashed ``words``, question word count and ``sections``."""
    has_answers = {"question", "answer"} <= set(items.columns)
    question, answer = (
        (items["question"], items["answer"])
        if has_answers
        else (items["text"], lit(""))
    )
    parts = [
        make_valid_utf8(coalesce(part.cast("string"), lit("")))
        for part in (question, answer)
    ]
    items = (
        items.select("item_id", *parts).toDF("item_id", "question", "answer").distinct()
    )
    items = items.coalesce(items.sparkSession.sparkContext.defaultParallelism)

    @arrow_udf(
        "struct<words: array<long>, n_question: long, sections: array<array<long>>>"
    )
    def tokenize_items(questions: pa.Array, answers: pa.Array) -> pa.Array:
        rows = []
        for question_words, answer_words in zip(
            *(
                TokenizedTexts.alphanumeric(part).hashes_by_text()
                for part in (questions, answers)
            )
        ):
            words = np.concatenate([question_words, answer_words])
            terms = ngram_hashes(words, rule.term_words).view(np.int64)
            n_sections = math.ceil(len(terms) / rule.section_terms)
            sections = (
                np.array_split(terms, n_sections)
                if len(words) >= rule.term_words
                else []
            )
            rows.append(
                (
                    words.view(np.int64),
                    (
                        len(question_words)
                        if has_answers
                        else len(words) - len(words) // 3
                    ),
                    sections,
                )
            )
        hash_list_type = pa.list_(pa.int64())
        return pa.array(
            rows,
            pa.struct(
                {
                    "words": hash_list_type,
                    "n_question": pa.int64(),
                    "sections": pa.list_(hash_list_type),
                }
            ),
        )

    keyed_items = items.select(
        "item_id", xxhash64(to_json(struct("*"))), tokenize_items("question", "answer")
    )
    return keyed_items.toDF("item_id", "item_key", "split").select(
        "item_id", "item_key", "split.*"
    )


def _search_index(
    documents: DataFrame, items: DataFrame, postings: DataFrame, rule: LeakRule
) -> DataFrame:
    """Build and broadcast the index for one shard of the items, then query it with every document."""
    local_items = items.drop("sections").toArrow().sort_by("item_key").combine_chunks()
    local_postings = postings.toArrow()
    posting_items = np.searchsorted(
        local_items["item_key"].to_numpy(), local_postings["item_key"].to_numpy()
    )
    section_keys, entries = np.unique(
        posting_items << 32 | local_postings["section"].to_numpy(), return_inverse=True
    )
    index = BlockMaxIndex.build(
        local_postings["term"].to_numpy().view(np.uint64),
        entries,
        local_postings["weight"].to_numpy(),
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        (vars(index), section_keys >> 32, local_items)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_fields, entry_items, item_table = broadcast_index.value
        benchmark = _BenchmarkIndex(
            BlockMaxIndex(**index_fields), entry_items, item_table, rule
        )
        for batch in split_text_batches(batches):
            if leaks := benchmark.leaks_in(batch["text"]):
                row_indices, item_indices = map(list, zip(*leaks, strict=True))
                metrics = [
                    pa.array(values, pa.float64())
                    for values in zip(*leaks.values(), strict=True)
                ]
                key_columns = [
                    batch["identity"].take(row_indices),
                    item_table["item_id"].take(item_indices).combine_chunks(),
                ]
                yield pa.record_batch(
                    [*key_columns, *metrics], ["identity", "item_id", *_METRIC_COLUMNS]
                )

    key_fields = [
        f"identity {IDENTITY_TYPE}",
        f"item_id {items.schema['item_id'].dataType.simpleString()}",
    ]
    return select_identity_and_text(documents).mapInArrow(
        search_partition,
        ", ".join(key_fields + [f"{name} double" for name in _METRIC_COLUMNS]),
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    index: BlockMaxIndex
    entry_items: np.ndarray
    items: pa.Table
    rule: LeakRule

    def leaks_in(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float | None, ...]]:
        """Map each leaking (text, item) pair to the metrics of its highest-scoring verified passage.

        If no passage passes but the text partially quotes the item, use the best score and the overlaps around the quote.
        """
        words = TokenizedTexts.alphanumeric(texts)
        stride = self.rule.section_terms
        hashes = words.hashes()
        leaks = {}
        best_scores = {}
        for score, text_idx, start, item_idx in sorted(
            self._retrieve(hashes, words.offsets), reverse=True
        ):
            if (text_idx, item_idx) in leaks:
                continue
            best_scores.setdefault((text_idx, item_idx), score)
            document = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            parts = self._parts(item_idx)
            overlaps = self._overlaps(parts, document, start, start + 2 * stride)
            meets_overlap = [
                overlap is None or overlap >= self.rule.min_overlap
                for overlap in overlaps
            ]
            meets_length = [len(part) >= self.rule.telling_words for part in parts]
            if all(meets_overlap) or np.logical_and(meets_overlap, meets_length).any():
                leaks[text_idx, item_idx] = (round(score, 9), *overlaps)
        for text_idx, pairs in groupby(
            sorted(best_scores.keys() - leaks.keys()), key=lambda pair: pair[0]
        ):
            document = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            for item_idx, overlaps in self._quoted(
                document, [item_idx for _, item_idx in pairs]
            ):
                leaks[text_idx, item_idx] = (
                    round(best_scores[text_idx, item_idx], 9),
                    *overlaps,
                )
        return leaks

    def _quoted(
        self, document: np.ndarray, item_indices: list[int]
    ) -> Iterator[tuple[int, list[float | None]]]:
        """Yield items sharing a ``telling_words``-gram with the document, and their overlaps around the first match."""
        ngram_size = self.rule.telling_words
        if len(document) < ngram_size:
            return
        ngrams, starts = np.unique(
            ngram_hashes(document, ngram_size), return_index=True
        )
        for item_idx in item_indices:
            parts = self._parts(item_idx)
            if len(item_words := np.concatenate(parts)) < ngram_size:
                continue
            match_indices = find_sorted_indices(
                ngrams, ngram_hashes(item_words, ngram_size)
            )
            if (match_indices >= 0).any():
                start = int(starts[match_indices[match_indices >= 0]].min())
                yield item_idx, self._overlaps(
                    parts, document, start, start + ngram_size
                )

    def _parts(self, item_idx: int) -> list[np.ndarray]:
        """Return an item's word hashes, split into question and answer."""
        item_words = self.items["words"][item_idx].values.to_numpy().view(np.uint64)
        return np.split(item_words, [self.items["n_question"][item_idx].as_py()])

    def _overlaps(
        self, parts: list[np.ndarray], document: np.ndarray, start: int, end: int
    ) -> list[float | None]:
        margin = sum(map(len, parts))
        context = document[max(0, start - margin) : end + margin]
        return [
            _ngram_overlap(part, context, self.rule.run_words) if len(part) else None
            for part in parts
        ]

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (score, text index, passage word offset, item index) for each candidate meeting the BM25 threshold."""
        stride = self.rule.section_terms
        term_ids = find_sorted_indices(
            self.index.terms, ngram_hashes(hashes, self.rule.term_words)
        )
        positions = np.flatnonzero(term_ids >= 0)
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + self.rule.term_words <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        text_indices = text_indices[in_bounds]

        # Passages overlap, so assign each term to the passage starting in its stride and to the previous one.
        passage_offsets = lengths_to_offsets(np.diff(offsets) // stride + 1)
        passage_ids = (
            passage_offsets[text_indices]
            + (positions - offsets[text_indices]) // stride
        )
        query_ids = np.concatenate(
            [passage_ids, np.maximum(passage_ids - 1, passage_offsets[text_indices])]
        )
        for passage_id, entry, score in self.index.search(
            query_ids, np.tile(term_ids[positions], 2), self.rule.min_bm25_share
        ):
            text_idx = (
                int(np.searchsorted(passage_offsets, passage_id, side="right")) - 1
            )
            yield score, text_idx, int(
                passage_id - passage_offsets[text_idx]
            ) * stride, int(self.entry_items[entry])


def _ngram_overlap(part: np.ndarray, document: np.ndarray, ngram_size: int) -> float:
    ngram_size = min(ngram_size, len(part))
    match_mask = np.isin(
        ngram_hashes(part, ngram_size), ngram_hashes(document, ngram_size)
    )
    return float(np.mean(np.convolve(match_mask, np.ones(ngram_size)) > 0))
