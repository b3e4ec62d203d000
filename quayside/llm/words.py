"""Vectorized word tokenization for Arrow batches, avoiding a Python call per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 * 2**20

_TERM_SEPARATORS = r"[^\pL\pM\pN]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def find_sorted_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hash(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return mix64(prefix_hashes * _ODD_MULTIPLIER + word_hashes)


def concat_value_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values) or values.buffers()[2] is None:
        return np.zeros(0, np.uint8)
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def balanced_slices(sizes: np.ndarray, max_bytes: int) -> list[slice]:
    """Split rows into slices of roughly equal byte size. A slice may exceed ``max_bytes`` by less than one row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total_bytes = int(ends[-1]) if len(ends) else 0
    n_slices = max(1, -(-total_bytes // max_bytes))
    boundaries = np.searchsorted(
        ends, np.arange(1, n_slices) * total_bytes / n_slices, side="right"
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(sorted({0, *boundaries.tolist(), len(ends)}))
    ]


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    return balanced_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to ``BATCH_BYTES``. Spark's default is 64 MB.

    This only affects memory usage: each worker buffers several batches, as does the JVM off-heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_texts(
    text: Column, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to a non-null text column, in Arrow batches of bounded byte size."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slice_texts_by_bytes(texts)]
        )

    return apply(text)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``offsets`` mark where each text starts."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower: bool = True) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters by default."""
        return cls._from_lists(
            pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of Unicode letters and digits."""
        pretokenized = cls.between_spaces(texts)
        subtokens = cls._from_lists(
            pc.split_pattern_regex(
                pc.utf8_lower(pretokenized.vocabulary), _TERM_SEPARATORS
            )
        )
        n_subtokens = subtokens.lengths[pretokenized.codes]
        codes = subtokens.codes[
            ranges(subtokens.offsets[pretokenized.codes], n_subtokens)
        ]
        return cls(
            codes,
            subtokens.vocabulary,
            lengths_to_offsets(n_subtokens)[pretokenized.offsets],
        )

    @classmethod
    def _from_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        words = word_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def hashes_by_text(self) -> list[np.ndarray]:
        hashes = self.hashes()
        return [hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram. Input shorter than ``n`` yields one hash, and empty input yields none."""
    n = min(n, len(word_hashes))
    count = len(word_hashes) - n + 1
    hashes = word_hashes[:count]
    for shift in range(1, n):
        hashes = extend_hash(hashes, word_hashes[shift : shift + count])
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices, using half the memory of ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    values = values[is_first]
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values, codes
