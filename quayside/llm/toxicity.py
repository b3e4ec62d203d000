"""Score toxicity using ordinal regression on bag-of-words features.

The features are ``log(1 + count)`` for each word. They are not normalized by text length, so
abuse is not diluted by the surrounding text. During training they are scaled by each word's squared log
ratio between harmful and harmless texts (after Wang and Manning, 2012), so that regularization zeroes
the weights of ordinary words and preserves rare, discriminative ones.
The model is trained on a bounded sample and applied map-side, without a shuffle.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from quayside.llm.documents import sample_labelled_documents, clean_text_column
from quayside.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from quayside.llm.words import (
    TokenizedTexts,
    distinct,
    find_sorted_indices,
    map_texts,
    lengths_to_offsets,
    lengths_to_run_ids,
)

# Additive smoothing: treat every word as also occurring in this many documents of average toxicity.
_SMOOTHING_DOCUMENTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model holding sorted word hashes, their nonzero weights, and the thresholds between ``grades``.

    Severity assumes a uniform prior over grades, regardless of the per-grade counts in ``examples``.
    """

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    examples: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        penalty: float = 1.0,
        ridge: float = 5.0,
        max_documents: int = 10_000,
        max_bytes: int = 48 * 2**20,
    ) -> ToxicityModel:
        """Train on at most ``max_documents`` labelled documents, totalling at most ``max_bytes``.

        ``labels`` holds ``doc_id`` and ``label``: 0 for harmless, higher integers for more toxic. Null labels
        are ignored. If all labels are equal, the model always predicts that grade; with no labels it predicts 0.
        Larger inputs are downsampled with class balancing, so that rare grades are represented.
        """
        sample = sample_labelled_documents(
            documents, labels, max_documents, max_bytes, balanced=True
        )
        word_hashes, features, labels = _collect_features(sample)
        if not len(labels):
            return cls(
                word_hashes, np.zeros(0), np.zeros(0), np.zeros(1, np.int32), np.ones(1)
            )
        grades, ranks, class_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        scales = _squared_log_ratios(features, ranks > 0)
        features.values[:] *= scales[features.columns]
        weights, thresholds = fit_ordinal(features, ranks, penalty, ridge)
        return cls(
            word_hashes[weights != 0],
            (weights * scales)[weights != 0],
            thresholds,
            grades,
            class_counts,
        )

    def assess(self, documents: DataFrame, max_severity: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``toxic``, the expected grade as ``severity``, and the most likely ``grade``.

        A document is toxic if its severity exceeds ``max_severity``. Null and empty texts score the
        same as a text with only out-of-vocabulary words. Ties between grades resolve to the lower
        grade. Each row is scored on its text alone.
        """
        scored_df = documents.select(
            documents["doc_id"].cast("long"), self._assessment(documents)
        ).toDF("doc_id", "it")
        return scored_df.select(
            "doc_id", (col("it.severity") > max_severity).alias("toxic"), "it.*"
        )

    def drop_toxic(self, documents: DataFrame, max_severity: float = 0.5) -> DataFrame:
        """Filter out the rows that ``assess`` flags as toxic and return the rest unchanged."""
        return documents.filter(self._assessment(documents)["severity"] <= max_severity)

    def _assessment(self, documents: DataFrame) -> Column:
        return map_texts(
            clean_text_column(documents),
            partial(_predict, *astuple(self)),
            "struct<severity: double, grade: int>",
        )


def _predict(
    known: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    grades: np.ndarray,
    examples: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    tokenized = TokenizedTexts.alphanumeric(texts)
    rows, columns, counts = _build_count_matrix(
        tokenized, find_sorted_indices(known, tokenized.vocabulary_hashes())
    )
    scores = np.bincount(rows, weights[columns] * np.log1p(counts), len(texts))
    likelihoods = grade_probabilities(scores, thresholds) / examples
    fields = [
        np.round(likelihoods @ grades / likelihoods.sum(axis=1), 9),
        grades[likelihoods.argmax(axis=1)],
    ]
    return pa.StructArray.from_arrays(fields, ["severity", "grade"])


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the sample's sorted word hashes, features and labels, in compact dtypes and a deterministic order."""
    word_counts = map_texts(
        col("text"), _word_counts, "array<struct<word: long, count: int>>"
    ).alias("counted")
    table = sample.select(
        "doc_id", xxhash64("text").alias("tie"), "label", word_counts
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    hashes, counts = (
        field.to_numpy() for field in pc.list_flatten(table["counted"]).flatten()
    )
    vocabulary = distinct(hashes.view(np.uint64))
    rows = np.repeat(
        np.arange(table.num_rows, dtype=np.int32),
        pc.list_value_length(table["counted"]).to_numpy(),
    )
    columns = np.searchsorted(vocabulary, hashes.view(np.uint64)).astype(np.int32)
    features = SparseRows(rows, columns, np.log1p(counts, dtype=np.float32))
    labels = table["label"].to_numpy()
    del table, hashes, counts
    pa.default_memory_pool().release_unused()
    return vocabulary, features, labels


def _squared_log_ratios(features: SparseRows, is_harmful: np.ndarray) -> np.ndarray:
    """Return the squared log ratio of each word's relative document frequency in harmful and harmless documents."""
    n_words = features.columns.max(initial=-1) + 1
    prior = _SMOOTHING_DOCUMENTS / len(is_harmful)
    harmful_freq, harmless_freq = (
        np.bincount(features.columns[mask[features.rows]], minlength=n_words)
        / max(1, mask.sum())
        + prior
        for mask in (is_harmful, ~is_harmful)
    )
    return np.log(harmful_freq / harmless_freq, dtype=np.float32) ** 2


def _build_count_matrix(
    tokenized: TokenizedTexts, word_to_column: np.ndarray
) -> SparseRows:
    """Build a sparse document-term count matrix, skipping words mapped to column -1."""
    columns = word_to_column[tokenized.codes]
    packed_indices, counts = np.unique(
        (lengths_to_run_ids(tokenized.lengths) << 32 | columns)[columns >= 0],
        return_counts=True,
    )
    return SparseRows(packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts)


def _word_counts(texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts.alphanumeric(texts)
    rows, codes, counts = _build_count_matrix(
        tokenized, np.arange(len(tokenized.vocabulary))
    )
    fields = [
        tokenized.vocabulary_hashes()[codes].view(np.int64),
        counts.astype(np.int32),
    ]
    entries = pa.StructArray.from_arrays(fields, ["word", "count"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32),
        entries,
    )
