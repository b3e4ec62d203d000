"""BM25 weighting and an inverted index with block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, log1p, size

from quayside.llm.words import distinct, lengths_to_offsets, lengths_to_run_ids
from quayside.operators.skew import with_group_aggregates

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16

_EPSILON = 1e-6


def compute_posting_weights(entries: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``entry`` and ``term`` from a materialized table of ``entry`` and ``terms``.

    The weight is the term's BM25 score normalized by the entry's score against its own text,
    so that a single threshold works for entries of any length.
    """
    n_entries, mean_length = entries.agg(count("*"), avg(size("terms"))).first()
    occurrences = entries.select(
        "entry", size("terms").alias("length"), explode("terms").alias("term")
    )
    postings = occurrences.groupBy("entry", "length", "term").agg(
        count("*").alias("tf")
    )
    postings = with_group_aggregates(
        postings, ["term"], count("*").alias("df"), spread_by="entry"
    )
    idf = log1p((n_entries - col("df") + 0.5) / (col("df") + 0.5))
    score = (
        idf
        * col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") / (mean_length or 1)))
    )
    return postings.select(
        "entry",
        "term",
        (score / F.sum(score).over(Window.partitionBy("entry"))).alias("weight"),
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index sorted by a composite (term, entry) key. Each posting list ends with the sentinel ``end``."""

    terms: np.ndarray
    end: int
    keys: np.ndarray
    weights: np.ndarray
    term_max: np.ndarray
    block_last_keys: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> BlockMaxIndex:
        terms, term_ids = np.unique(terms, return_inverse=True)
        end = int(entries.max(initial=0)) + 1
        keys = np.concatenate(
            [term_ids * (end + 1) + entries, np.arange(len(terms)) * (end + 1) + end]
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.concatenate([weights, np.zeros(len(terms))])[order]
        lengths = np.bincount(keys // (end + 1))
        list_starts = lengths_to_offsets(lengths)[:-1]
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - np.repeat(list_starts, lengths)) % BLOCK_POSTINGS
            == 0
        )
        segment_max = np.maximum.reduceat
        block_last_keys = segment_max(keys, block_starts)
        block_max = segment_max(weights, block_starts)
        return cls(
            terms,
            end,
            keys,
            weights,
            segment_max(weights, list_starts),
            block_last_keys,
            block_max,
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` scoring at least ``threshold``. ``term_ids`` index into ``terms``.

        The search is vectorized: all queries advance in lockstep, with one posting list cursor per query term.
        """
        key_stride = self.end + 1
        threshold = threshold - _EPSILON
        results = []
        query_ids, term_ids = np.divmod(
            distinct(query_ids * len(self.terms) + term_ids), max(1, len(self.terms))
        )
        entries = self._seek(term_ids, 0)[1]
        while len(query_ids):
            order = np.argsort(query_ids * key_stride + entries, kind="stable")
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            entries = entries[order]
            group_starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
            group_ids = lengths_to_run_ids(np.diff(group_starts, append=len(query_ids)))

            # No entry before the pivot can reach the threshold, even with each posting list's maximum weight.
            upper_bounds = np.cumsum(self.term_max[term_ids])
            upper_bounds -= (upper_bounds - self.term_max[term_ids])[group_starts][
                group_ids
            ]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, entries, self.end), group_starts
            )
            active = pivots[group_ids] < self.end
            to_advance = np.flatnonzero(active & (entries <= pivots[group_ids]))

            # The block maxima at the pivot give a tighter upper bound, valid until the first of those blocks ends.
            blocks = np.searchsorted(
                self.block_last_keys,
                term_ids[to_advance] * key_stride + pivots[group_ids[to_advance]],
            )
            is_candidate = (
                np.bincount(
                    group_ids[to_advance], self.block_max[blocks], len(group_starts)
                )
                >= threshold
            )
            skip_limits = entries.copy()
            skip_limits[to_advance] = np.minimum(
                self.block_last_keys[blocks] % key_stride + 1, self.end
            )
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(skip_limits, group_starts)
            )

            to_score = to_advance[is_candidate[group_ids[to_advance]]]
            positions, found_entries = self._seek(
                term_ids[to_score], pivots[group_ids[to_score]]
            )
            scores = np.bincount(
                group_ids[to_score],
                self.weights[positions]
                * (found_entries == pivots[group_ids[to_score]]),
                len(group_starts),
            )
            hits = scores >= threshold
            results += zip(
                query_ids[group_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
                strict=True,
            )

            entries[to_advance] = self._seek(
                term_ids[to_advance], targets[group_ids[to_advance]]
            )[1]
            active &= entries < self.end
            query_ids = query_ids[active]
            term_ids = term_ids[active]
            entries = entries[active]
        return results

    def _seek(
        self, term_ids: np.ndarray, targets: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and entry of each term's first posting at or after its target."""
        positions = np.searchsorted(self.keys, term_ids * (self.end + 1) + targets)
        return positions, self.keys[positions] % (self.end + 1)
