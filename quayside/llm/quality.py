"""Document quality scoring with attention-based multiple-instance learning over passages.

Labels are per document, but often only part of a document is low quality. Each document is therefore
modelled as a bag of passages, and the network learns which ones to attend to. The model is trained on
a bounded sample, and inference runs map-side over every passage, without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from quayside.llm.attention import Bags, GatedAttention
from quayside.llm.documents import sample_labelled_documents, texts
from quayside.llm.words import (
    TokenizedTexts,
    concat_value_bytes,
    extend_hash,
    map_texts,
    lengths_to_offsets,
    lengths_to_run_ids,
)

PASSAGE_WORDS = 64

# Byte classes for word-shape features. Other ASCII bytes and non-ASCII bytes form two additional classes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_BYTE_CLASSES, 2) if chr(byte) in chars),
            byte >> 7,
        )
        for byte in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_LENGTH_BUCKETS = 20
_WORD_BUCKETS = 64
_N_FEATURES = 2 * _N_BYTE_CLASSES**2 + _LENGTH_BUCKETS + _WORD_BUCKETS + 6


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_bytes: int = 32 * 2**20,
        steps: int = 1_500,
        seed: int = 0,
    ) -> QualityModel:
        """Train on a sample of at most ``max_documents`` labelled documents, totalling at most ``max_bytes``.

        ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). Null labels are ignored.
        If there are no labels, the model scores every text 0.5.
        """
        sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
        features = map_texts(col("text"), _extract_feature_lists, "array<float>").alias(
            "features"
        )
        table = sample.select(
            "doc_id", xxhash64("text").alias("tie"), "label", features
        ).toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
        feature_lists = table["features"].combine_chunks()
        bag_sizes = feature_lists.value_lengths().to_numpy() // _N_FEATURES
        bags = Bags(
            feature_lists.flatten().to_numpy().reshape(-1, _N_FEATURES), bag_sizes
        )
        return cls(GatedAttention.fit(bags, table["label"].to_numpy() > 0, steps, seed))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` from 0 to 1, ``n_passages``, and the ``top_passage`` with its ``top_attention``.

        Passages are zero-indexed, and attention ties go to the earliest passage. A null or empty text
        is treated as a single empty passage. Each row's score depends only on its text.
        """
        schema = "struct<score: double, n_passages: long, top_passage: long, top_attention: double>"
        scored = map_texts(col("text"), partial(_predict, self.network), schema).alias(
            "scored"
        )
        return texts(documents).select("doc_id", scored).select("doc_id", "scored.*")


def _predict(network: GatedAttention, batch: pa.Array) -> pa.Array:
    bags = extract_passage_features(batch)
    activations = network.forward(bags)
    bag_offsets = lengths_to_offsets(bags.sizes)[:-1]
    top_indices = np.lexsort((-activations.attention, lengths_to_run_ids(bags.sizes)))[
        bag_offsets
    ]
    fields = [
        activations.scores,
        bags.sizes,
        top_indices - bag_offsets,
        activations.attention[top_indices].astype(float),
    ]
    return pa.StructArray.from_arrays(
        fields, ["score", "n_passages", "top_passage", "top_attention"]
    )


def extract_passage_features(batch: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and extract their features.

    Features are the relative frequencies of word shapes, word lengths and hash buckets, the duplicate
    rates of words (within the passage) and trigrams (within the text), and the passage and text lengths.
    """
    words = TokenizedTexts.between_spaces(batch, lower=False)
    bag_sizes = np.maximum(1, -(-words.lengths // PASSAGE_WORDS))
    text_ids = lengths_to_run_ids(words.lengths)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // words.lengths[text_ids]
    )
    n_words = np.bincount(passage_ids, minlength=bag_sizes.sum())

    def sqrt_frequencies(classes: np.ndarray, n_classes: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_classes + classes, minlength=len(n_words) * n_classes
        )
        return np.sqrt(
            counts.reshape(-1, n_classes) / np.maximum(n_words, 1)[:, None],
            dtype=np.float32,
        )

    lengths = pc.binary_length(words.vocabulary).to_numpy()
    byte_classes = _BYTE_TO_CLASS[concat_value_bytes(words.vocabulary)]
    ends = np.cumsum(lengths)
    first_class = byte_classes[ends - lengths]
    middle_class = byte_classes[ends - (lengths + 1) // 2]
    last_class = byte_classes[ends - 1]
    hashes = words.hashes()
    trigram_hashes = extend_hash(hashes, text_ids.astype(np.uint64))
    for lag in (1, 2):
        trigram_hashes = extend_hash(
            trigram_hashes, np.roll(hashes, lag) * (positions >= lag)
        )
    columns = [
        sqrt_frequencies(
            (first_class * _N_BYTE_CLASSES + middle_class)[words.codes],
            _N_BYTE_CLASSES**2,
        ),
        sqrt_frequencies(
            (
                byte_classes[ends - np.minimum(lengths, 2)] * _N_BYTE_CLASSES
                + last_class
            )[words.codes],
            _N_BYTE_CLASSES**2,
        ),
        sqrt_frequencies(
            (np.minimum(lengths, _LENGTH_BUCKETS) - 1)[words.codes], _LENGTH_BUCKETS
        ),
        sqrt_frequencies(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64), _WORD_BUCKETS
        ),
        sqrt_frequencies(
            pd.Index(extend_hash(hashes, passage_ids.astype(np.uint64))).duplicated(), 2
        ),
        sqrt_frequencies(pd.Index(trigram_hashes).duplicated(), 2),
        np.log((1 + n_words) / PASSAGE_WORDS),
        np.repeat(np.tanh(np.log((1 + words.lengths) / PASSAGE_WORDS)), bag_sizes),
    ]
    return Bags(
        np.column_stack([column.astype(np.float32, copy=False) for column in columns]),
        bag_sizes,
    )


def _extract_feature_lists(batch: pa.Array) -> pa.Array:
    bags = extract_passage_features(batch)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(bags.sizes * _N_FEATURES).astype(np.int32),
        bags.features.ravel(),
    )
