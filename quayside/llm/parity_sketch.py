"""Parity sketches of shingle sets, and the bounds implied by a Jaccard similarity threshold.

Each shingle flips one bit of its set's sketch. Shared shingles cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. If that is at most ``d``
and the sketches are split into more than ``d`` segments, at least one segment is identical in both.

For join keys, each segment is treated as 2**64 bits wide to avoid collisions between unrelated sets,
and is represented by the XOR of the positions of its set bits. For pairwise comparison, the sketch
is folded into a few machine words, which preserves the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quayside.llm.blocks import hash_to_shard
from quayside.llm.words import (
    TokenizedTexts,
    distinct,
    extend_hash,
    ngram_hashes,
    lengths_to_offsets,
    slice_texts_by_bytes,
)

# Bits allocated in a folded sketch per shingle of allowed symmetric difference.
_BITS_PER_DIFFERENCE = 8


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    word_hashes_by_text = (
        hashes
        for rows in slice_texts_by_bytes(texts)
        for hashes in TokenizedTexts.between_spaces(texts[rows]).hashes_by_text()
    )
    return [
        distinct(ngram_hashes(hashes, shingle_words)) for hashes in word_hashes_by_text
    ]


def build_parity_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build a parity sketch packed into ``n_words`` 64-bit words."""
    flip_counts = np.bincount(
        hash_to_shard(shingles, 64 * n_words), minlength=64 * n_words
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


@dataclass(frozen=True)
class JaccardThreshold:
    """A rational threshold: two sets match if their Jaccard similarity is at least ``shared / of``."""

    shared: int
    of: int

    @classmethod
    def from_similarity(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def max_difference(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference between a set and a matching set of equal or larger size."""
        return smaller_size * (self.of - self.shared) // self.shared

    def allows(self, differences: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its symmetric difference and summed set sizes."""
        return differences * (self.of + self.shared) <= total_sizes * (
            self.of - self.shared
        )

    def folded_words(self, size: int) -> int:
        return 1 + _BITS_PER_DIFFERENCE * self.max_difference(size) // 64

    def segments(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the segment keys and prefix length for each size band in which the set could have a match.

        Sizes double from band to band, and a pair is joined in the band of the smaller set. Matching sets
        share more keys than either has outside its prefix. Prefix filtering therefore applies: under any
        global key ordering, their first ``prefix_length`` keys have at least one in common.
        """
        size = len(shingles)
        if not size:
            return
        cumulative_xor = np.bitwise_xor.accumulate(np.append(np.uint64(0), shingles))
        for band in range(
            (-(-size * self.shared // self.of)).bit_length(), size.bit_length() + 1
        ):
            max_size = 2**band - 1
            n_extra_keys = self.max_difference(max_size) // 4 + 2
            n_segments = self.max_difference(max_size) + 1 + n_extra_keys
            prefix_length = self.max_difference(min(size, max_size)) + 1
            segment_sizes = np.bincount(
                hash_to_shard(shingles, n_segments), minlength=n_segments
            )
            # Descending segment size is a valid global ordering, and it drops the least selective segments.
            selected = np.argsort(-segment_sizes, kind="stable")[
                : prefix_length + n_extra_keys
            ]
            boundary_xor = cumulative_xor[lengths_to_offsets(segment_sizes)]
            yield extend_hash(
                boundary_xor[selected] ^ boundary_xor[selected + 1],
                (selected << 6 | band).view(np.uint64),
            ), prefix_length
