"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Prefix filtering: split each document's sketch into segments per size band and count segment
   frequencies. By the pigeonhole principle, similar documents share one of their rarest segments.
   Most documents are pruned here because their rarest segments are all unique, and common
   boilerplate is excluded because its segments are the most frequent.
2. Blocking: collapse documents with identical shingle sets into one node, and group nodes that share
   segments into cells. Cells that share a segment are neighbours. Document pairs are never materialised.
3. Verification: split each cell into tiles of bounded size. The cell's nodes form the build side
   (``host``), and its own and its neighbours' nodes form the probe side (``is_guest``). Sketch Hamming
   distance prunes most pairs, and the rest are verified on their shingle sets. A pair that meets the
   threshold is a link. Each tile returns link counts and a spanning forest, whose connected components
   are the duplicate clusters.

Comparing all pairs in a cluster of near duplicates is quadratic in its size. For an oversized cell, a
first pass therefore probes only one build block, and nodes resolved to the same cluster (``family``)
are not compared again. If only cluster membership is needed, this covers all nodes that the first pass
connects. If link counts are needed, it covers only nodes close enough to the block's consensus set
that, by the triangle inequality, every pair of them is linked.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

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
from quayside.llm.documents import (
    IDENTITY_TYPE,
    extract_doc_id,
    select_identity_and_text,
    keep_representatives,
    semi_join_documents,
)
from quayside.llm.parity_sketch import (
    JaccardThreshold,
    build_parity_sketch,
    shingle_sets,
)
from quayside.llm.words import (
    factorize,
    find_sorted_indices,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
)
from quayside.operators.components import find_connected_components
from quayside.operators.skew import (
    join_by_key_frequency,
    join_skewed_lookup,
    with_group_aggregates,
)
from quayside.storage.scratch import ScratchSpace, materialize

SHARD_SEGMENTS = 1_000_000
TILE_DOCUMENTS = 256
TILE_SHINGLES = 2**20
# Cells with more blocks than this are oversized. This affects only the search strategy, not the resulting clusters.
UNCROWDED_BLOCKS = 4

_SKETCH_SCHEMA = f"identity {IDENTITY_TYPE}, n_shingles long, set_digest binary, anchor long, segments array<long>"
_EDGE_SCHEMA = f"node {IDENTITY_TYPE}, other {IDENTITY_TYPE}, n_links long"


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    has one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the
    cluster) and ``n_links`` (the number of other rows directly linked to this one).

    Null and empty texts have no shingles and no links. Null ids sort last. Duplicate rows are linked
    to each other if they contain at least one word. Shingles are compared by 64-bit hashes.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        clustered = materialize(
            _cluster_documents(
                documents, shingle_words, similarity, _Comparison.all_links, scratch
            )
        )
    return clustered.select(
        extract_doc_id("identity").alias("doc_id"),
        "n_shingles",
        extract_doc_id("leader").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the unmodified row with the lowest id from each ``find_near_duplicates`` cluster."""
    with ScratchSpace(documents.sparkSession) as scratch:
        clustered = _cluster_documents(
            documents, shingle_words, similarity, _Comparison.connecting_links, scratch
        )
        return keep_representatives(documents, clustered.filter("n_links > 0"))


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    similarity: float,
    find_links: Callable[["_Comparison", DataFrame, DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``identity``, ``n_shingles`` and ``leader`` for every row, with ``n_links`` from ``find_links``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold.from_similarity(similarity)
    sketch_chunk = partial(_sketch_chunk, shingle_words, threshold)
    chunks = store_blocks(
        scratch, map_text_chunks(select_identity_and_text(documents), sketch_chunk)
    )
    totals = sum_counters(chunks)
    shards = max(1, math.ceil(totals["segments"] / SHARD_SEGMENTS))
    requests = flat_map_chunks(
        filter_by_kind(chunks, "segments"), partial(_request_key_frequencies, shards)
    )
    sketches = scratch.store(
        map_shards_to_rows(
            _select_rarest_segments,
            _SKETCH_SCHEMA,
            chunks,
            map_shards(_compute_key_frequencies, requests),
        )
    )
    scratch.release(chunks)

    candidates = sketches.filter("anchor IS NOT NULL")
    nodes = candidates.groupBy("set_digest", "anchor", "n_shingles").agg(
        F.min("identity").alias("identity"), count("*").alias("copies")
    )
    nodes, cell_pairs = _assign_cells(nodes, candidates, totals["segments"], scratch)
    links = find_links(
        _Comparison(documents, totals["rows"], shingle_words, threshold, scratch),
        nodes,
        cell_pairs,
    )

    node_clusters = (
        nodes.withColumnRenamed("identity", "node")
        .join(find_connected_components(links.select("node", "other")), "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            "set_digest",
            "copies",
            "coalesce(root, node) AS leader",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
    )
    clustered = join_by_key_frequency(
        candidates,
        scratch.store(node_clusters),
        "set_digest",
        "copies",
        totals["rows"],
        "identity",
    )
    singletons = sketches.filter("anchor IS NULL").selectExpr(
        "identity", "n_shingles", "identity AS leader", "0L AS n_links"
    )
    return clustered.select(singletons.columns).union(singletons)


def _sketch_chunk(
    shingle_words: int, threshold: JaccardThreshold, number: int, rows: pa.RecordBatch
) -> Iterator[Blocks]:
    """Yield a chunk's document metadata and its segment keys, with one run of keys per document and size band."""
    sets = shingle_sets(rows["text"], shingle_words)
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), np.uint64
    )
    identity_fields = [
        field.to_numpy(zero_copy_only=False) for field in rows["identity"].flatten()
    ]
    yield Blocks.one(
        "rows",
        number,
        [*identity_fields, np.array([*map(len, sets)]), digests],
        rows=len(sets),
    )
    runs = [
        (row, *band)
        for row, shingles in enumerate(sets)
        for band in threshold.segments(shingles)
    ]
    keys = np.concatenate([digests[:0], *(keys for _, keys, _ in runs)])
    run_metadata = np.array(
        [(row, len(keys), prefix_length) for row, keys, prefix_length in runs], np.int64
    ).reshape(-1, 3)
    yield Blocks.one("segments", number, [keys, *run_metadata.T], segments=len(keys))


def _request_key_frequencies(
    shards: int, number: int, segments: Sequence[np.ndarray]
) -> Iterator[Blocks]:
    keys, counts = np.unique(segments[0], return_counts=True)
    yield Blocks.dealt("keys", hash_to_shard(keys, shards), number, keys, counts)


def _compute_key_frequencies(_: int, received: BlocksByKind) -> Iterator[Blocks]:
    """Reply with ``ceil(log2(count))`` of each key's corpus-wide count, so 0 means the key is unique."""
    keys, counts = received["keys"].arrays
    key_indices = factorize(keys)[1]
    log_counts = np.ceil(np.log2(np.bincount(key_indices, counts))).astype(np.int64)
    yield received["keys"].reply("levels", log_counts[key_indices])


def _select_rarest_segments(_: int, received: BlocksByKind) -> pa.Table:
    """Return one row per document with the non-unique segments in its rarest-first prefixes.

    The most frequent of these becomes the ``anchor``, a blocking key that near duplicates are likely to share.
    """
    *identity_fields, sizes, digests = received["rows"].arrays
    keys, run_rows, run_lengths, prefix_lengths = received["segments"].arrays
    log_counts = received["levels"].arrays[0] if len(keys) else sizes[:0]
    log_counts = log_counts[factorize(keys)[1]]
    run_ids = lengths_to_run_ids(run_lengths)
    shared = np.flatnonzero(log_counts)
    shared = shared[np.lexsort((keys[shared], log_counts[shared], run_ids[shared]))]
    n_shared = np.bincount(run_ids[shared], minlength=len(prefix_lengths))
    shared = shared[
        ranges(run_lengths - n_shared, n_shared) < prefix_lengths[run_ids[shared]]
    ]

    rows = run_rows[run_ids[shared]]
    anchors = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(
        anchors,
        rows,
        (-log_counts[shared] << 56) + (keys[shared] >> np.uint64(8)).view(np.int64),
    )
    n_segments = np.bincount(rows, minlength=len(sizes))
    return pa.table(
        {
            "identity": pa.StructArray.from_arrays(
                identity_fields, ["unnamed", "doc_id", "text_hash"]
            ),
            "n_shingles": sizes,
            "set_digest": pa.array(
                [digest.tobytes() for digest in digests.reshape(-1, 2)]
            ),
            "anchor": pa.array(anchors, mask=n_segments == 0),
            "segments": pa.ListArray.from_arrays(
                lengths_to_offsets(n_segments).astype(np.int32),
                keys[shared].view(np.int64),
            ),
        }
    )


def _assign_cells(
    nodes: DataFrame, candidates: DataFrame, n_segments: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their assigned ``cell``, and the (``cell``, ``host``) pairs to compare.

    Each cell is paired with itself and every lower-numbered cell that shares a segment. Anchors with the
    same lowest neighbour are merged into one cell, so a large cluster spans few cells.
    """
    doc_segments = candidates.select(
        "identity", "anchor", explode("segments").alias("segment")
    )
    multi_anchor_segments = scratch.store(
        doc_segments.groupBy("segment")
        .agg(
            F.min("anchor").alias("lowest"),
            F.max("anchor").alias("highest"),
            count("*").alias("n_rows"),
        )
        .filter("lowest < highest")
    )
    segment_anchors = join_by_key_frequency(
        doc_segments,
        multi_anchor_segments,
        "segment",
        "n_rows",
        n_segments,
        spread_by="identity",
    )
    segment_anchors = scratch.store(
        segment_anchors.select("segment", "anchor", "lowest").distinct()
    )
    anchor_cells = scratch.store(
        segment_anchors.groupBy("anchor").agg(F.min("lowest").alias("cell"))
    )
    segment_cells = (
        join_skewed_lookup(
            segment_anchors, anchor_cells, ["anchor"], spread_by="segment"
        )
        .select("segment", "cell")
        .distinct()
    )
    neighbours = segment_cells.join(
        segment_cells.toDF("segment", "host"), "segment"
    ).filter("host < cell")
    nodes = join_skewed_lookup(
        nodes, anchor_cells, ["anchor"], spread_by="identity"
    ).withColumn("cell", coalesce("cell", "anchor"))
    nodes = scratch.store(nodes)
    return (
        nodes,
        neighbours.select("cell", "host")
        .union(nodes.selectExpr("cell", "cell AS host"))
        .distinct(),
    )


class _ResolvedClusters(NamedTuple):
    """Membership (``identity``, ``family``) and links of clusters that need no further internal comparison."""

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _Comparison:
    """Compares the texts of paired cells tile by tile. Links are rows of ``node``, ``other`` and ``n_links``."""

    documents: DataFrame
    n_rows: int
    shingle_words: int
    threshold: JaccardThreshold
    scratch: ScratchSpace

    def all_links(self, nodes: DataFrame, cell_pairs: DataFrame) -> DataFrame:
        """Return a spanning forest of the clusters, counting every link once at each endpoint."""
        return self._sparing(self._cliques, nodes, cell_pairs)

    def connecting_links(self, nodes: DataFrame, cell_pairs: DataFrame) -> DataFrame:
        """Return links spanning the same clusters as ``all_links``; counts only indicate whether a node has a link."""
        return self._sparing(self._components, nodes, cell_pairs)

    def _sparing(
        self,
        resolve_clusters: Callable[[DataFrame, DataFrame], _ResolvedClusters],
        nodes: DataFrame,
        cell_pairs: DataFrame,
    ) -> DataFrame:
        routes = self._routes(nodes, cell_pairs)
        oversized_routes = routes.filter(col("blocks") > UNCROWDED_BLOCKS)
        if oversized_routes.isEmpty():
            return self._per_tile(_verify_candidates, _EDGE_SCHEMA, nodes, routes)
        clusters = resolve_clusters(
            nodes, oversized_routes.withColumn("visited_blocks", lit(1))
        )
        nodes, cell_pairs = self._split_by_family(nodes, cell_pairs, clusters.members)
        return clusters.links.union(
            self._per_tile(
                _verify_candidates, _EDGE_SCHEMA, nodes, self._routes(nodes, cell_pairs)
            )
        )

    def _cliques(self, nodes: DataFrame, routes: DataFrame) -> _ResolvedClusters:
        core_nodes = self._per_tile(
            _find_core_nodes,
            f"identity {IDENTITY_TYPE}, copies long, host long",
            nodes,
            routes,
        )
        members = core_nodes.groupBy("identity", "copies").agg(
            F.min("host").alias("family")
        )
        aggregates = F.min("identity").alias("lowest"), F.sum("copies").alias("n_rows")
        members = self.scratch.store(
            with_group_aggregates(
                members, ["family"], *aggregates, spread_by="identity"
            )
        )
        links = members.selectExpr(
            "identity AS node", "lowest AS other", "n_rows - copies AS n_links"
        )
        return _ResolvedClusters(members.select("identity", "family"), links)

    def _components(self, nodes: DataFrame, routes: DataFrame) -> _ResolvedClusters:
        links = self._per_tile(_verify_candidates, _EDGE_SCHEMA, nodes, routes)
        members = find_connected_components(links.select("node", "other")).toDF(
            "identity", "family"
        )
        members = members.union(members.select("family", "family").distinct())
        members = with_group_aggregates(
            members, ["family"], count("*").alias("n_members"), spread_by="identity"
        )
        return _ResolvedClusters(
            members.filter(col("n_members") >= TILE_DOCUMENTS).drop("n_members"), links
        )

    def _split_by_family(
        self, nodes: DataFrame, cell_pairs: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Split cells by resolved cluster and return the new nodes and cell pairs, excluding intra-cluster pairs."""
        nodes = nodes.join(members, "identity", "left").withColumn(
            "part", xxhash64("cell", "family")
        )
        nodes = self.scratch.store(nodes)
        subcells = nodes.select("cell", "part", "family").distinct()
        cell_pairs = (
            cell_pairs.join(subcells, "cell")
            .join(subcells.toDF("host", "host_part", "host_family"), "host")
            .filter(
                "(cell != host OR host_part <= part) AND (family = host_family) IS NOT TRUE"
            )
            .selectExpr("part AS cell", "host_part AS host")
        )
        return nodes.withColumn("cell", col("part")), cell_pairs

    def _routes(self, nodes: DataFrame, cell_pairs: DataFrame) -> DataFrame:
        """Map each ``host`` to its build and probe cells, with each side's bucket count (``blocks`` and ``turns``)."""
        load = F.sum(greatest("n_shingles", lit(TILE_SHINGLES // TILE_DOCUMENTS)))
        cell_stats = nodes.groupBy("cell").agg(
            count("*").alias("n_nodes"), load.alias("load")
        )
        join_sides = cell_pairs.selectExpr(
            "host", "stack(2, cell, true, host, false) AS (cell, is_guest)"
        ).distinct()
        assignments = self.scratch.store(cell_stats.join(join_sides, "cell"))
        bucket_counts = assignments.groupBy("host").agg(
            ceil(F.sum(expr("IF(is_guest, 0, load)")) / TILE_SHINGLES).alias("blocks"),
            ceil(F.sum(expr("IF(is_guest, load, 0)")) / TILE_SHINGLES).alias("turns"),
            expr("any(n_nodes > 1 OR cell != host)").alias("has_pairs"),
        )
        routes = self.scratch.store(
            assignments.join(bucket_counts.filter("has_pairs"), "host")
        )
        return routes.withColumn("visited_blocks", col("blocks"))

    def _per_tile(
        self, compare: Callable, schema: str, nodes: DataFrame, routes: DataFrame
    ) -> DataFrame:
        """Apply ``compare`` to each tile, keyed by ``host`` cell, build bucket (``block``) and probe bucket (``turn``)."""
        routed = self.scratch.store(
            join_by_key_frequency(
                nodes, routes, "cell", "n_nodes", self.n_rows, spread_by="identity"
            )
            .withColumn("draw", xxhash64("identity"))
            .withColumn(
                "at_home", expr("cell = host AND pmod(draw, blocks) < visited_blocks")
            )
            .filter("is_guest OR at_home")
        )
        texts = select_identity_and_text(
            semi_join_documents(self.documents, routed.select("identity").distinct())
        )
        tiles = (
            routed.join(texts.dropDuplicates(["identity"]), "identity")
            .withColumn(
                "stop",
                expr("explode(sequence(0, IF(is_guest, visited_blocks, turns) - 1))"),
            )
            .selectExpr(
                "host",
                "IF(is_guest, stop, pmod(draw, blocks)) AS block",
                "IF(is_guest, pmod(draw, turns), stop) AS turn",
                "is_guest",
                "at_home",
                "identity",
                "copies",
                "text",
            )
            .groupBy("host", "block", "turn")
        )
        compare = partial(compare, self.shingle_words, self.threshold)
        return self.scratch.store(
            tiles.applyInArrow(lambda tile: compare(tile), schema)
        )


def _find_core_nodes(
    shingle_words: int, threshold: JaccardThreshold, tile: pa.Table
) -> pa.Table:
    """Return the probe nodes close enough to the build side's majority shingle set to form a clique.

    Each node may differ from that set by at most its own share of the distance allowed for a linked pair.
    """
    is_probe = tile["is_guest"].to_numpy()
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    shingles, codes = factorize(
        np.concatenate([np.zeros(0, np.uint64), *compress(sets, ~is_probe)])
    )
    consensus = shingles[
        2 * np.bincount(codes, minlength=len(shingles)) > np.count_nonzero(~is_probe)
    ]
    sizes, overlaps = np.array(
        [
            (
                len(shingle_set),
                np.count_nonzero(find_sorted_indices(consensus, shingle_set) >= 0),
            )
            for shingle_set in sets
        ]
    ).T
    is_core = threshold.allows(sizes + len(consensus) - 2 * overlaps, sizes)
    return tile.select(["identity", "copies", "host"]).filter(is_probe & is_core)


def _verify_candidates(
    shingle_words: int, threshold: JaccardThreshold, tile: pa.Table
) -> pa.Table:
    """Compare a tile's probe nodes with its build nodes, and return a spanning forest and link counts.

    A pair of nodes present on both sides (``at_home``) appears twice, so it is counted only when the
    build node has the lower identity.
    """
    identities = tile["identity"].combine_chunks()
    identity_fields = [
        field.to_numpy(zero_copy_only=False) for field in identities.flatten()
    ]
    ranks = np.unique(np.column_stack(identity_fields), axis=0, return_inverse=True)[
        1
    ].ravel()
    is_probe, on_both_sides, copies = (
        tile[name].to_numpy() for name in ("is_guest", "at_home", "copies")
    )
    order = np.argsort(ranks)
    build_rows = order[~is_probe[order]]
    probe_rows = order[is_probe[order]]
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    block = _BuildSideBlock([sets[build_row] for build_row in build_rows], threshold)

    n_links = np.zeros(len(tile), np.int64)
    forest = []
    roots = np.arange(len(build_rows))
    for probe_row in probe_rows:
        n_build_rows = (
            np.searchsorted(ranks[build_rows], ranks[probe_row])
            if on_both_sides[probe_row]
            else len(build_rows)
        )
        if len(linked := block.linked_with(sets[probe_row], n_build_rows)):
            n_links[probe_row] += copies[build_rows[linked]].sum()
            n_links[build_rows[linked]] += copies[probe_row]
            linked_roots = np.unique(roots[linked])
            forest += [(probe_row, build_row) for build_row in build_rows[linked_roots]]
            roots[np.isin(roots, linked_roots)] = linked_roots[0]

    linked_rows = np.flatnonzero(n_links)
    sources, targets = np.concatenate(
        [np.array(forest, np.int64).reshape(-1, 2), np.c_[linked_rows, linked_rows]]
    ).T
    counts = np.concatenate([np.zeros(len(forest), np.int64), n_links[linked_rows]])
    return pa.table(
        {
            "node": identities.take(sources),
            "other": identities.take(targets),
            "n_links": counts,
        }
    )


class _BuildSideBlock:
    def __init__(self, sets: list[np.ndarray], threshold: JaccardThreshold) -> None:
        self.threshold = threshold
        self.sizes = np.array([len(shingles) for shingles in sets], np.int64)
        self.starts = lengths_to_offsets(self.sizes)
        self.width = threshold.folded_words(int(self.sizes.max(initial=0)))
        self.sketches = np.array(
            [build_parity_sketch(shingles, self.width) for shingles in sets], np.uint64
        ).reshape(-1, self.width)
        self.shingles, self.codes = factorize(
            np.concatenate([np.zeros(0, np.uint64), *sets])
        )

    def linked_with(self, shingles: np.ndarray, n_build_rows: int) -> np.ndarray:
        """Return the indices of sets among the first ``n_build_rows`` that meet the threshold against ``shingles``."""
        size_sums = self.sizes[:n_build_rows] + len(shingles)
        distances = np.bitwise_count(
            self.sketches[:n_build_rows] ^ build_parity_sketch(shingles, self.width)
        ).sum(axis=1, dtype=np.int64)
        candidates = np.flatnonzero(self.threshold.allows(distances, size_sums))
        if not len(candidates):
            return candidates
        # The extra slot absorbs the -1 index returned for shingles missing from the build side.
        in_probe = np.zeros(len(self.shingles) + 1, bool)
        in_probe[find_sorted_indices(self.shingles, shingles)] = True
        matches = in_probe[
            self.codes[ranges(self.starts[candidates], self.sizes[candidates])]
        ]
        overlaps = np.add.reduceat(
            matches, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self.threshold.allows(
                size_sums[candidates] - 2 * overlaps, size_sums[candidates]
            )
        ]
