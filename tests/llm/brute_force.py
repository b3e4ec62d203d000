"""Brute-force reference implementations of the operators, sharing no code with the library."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import nulls_last, split_words


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_exact_duplicates(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: nulls_last(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def similar_rows(rows, n: int, threshold: float) -> list[tuple[int, int, int]]:
    """Cluster by Jaccard similarity and return each row's shingle count, representative row index and edge count."""
    shingle_sets, (numerator, denominator) = [
        shingles(row[1], n) for row in rows
    ], Fraction(str(threshold)).as_integer_ratio()
    clusters = [{i} for i in range(len(rows))]
    n_edges = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and denominator * overlap >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_edges[a] += 1
            n_edges[b] += 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    representatives = [
        min(cluster, key=lambda i: (nulls_last(rows[i][0]), i)) for cluster in clusters
    ]
    return list(zip(map(len, shingle_sets), representatives, n_edges))
