"""Pack numpy arrays into Spark rows, for jobs that have one key per word of the corpus.

The overhead of one Spark row per word pair is many times the size of the pair. Instead, each task
reduces a chunk of the corpus to its distinct keys and emits one row, a *block*, per shard of the key
space. Spark groups those rows by shard. A shard returns its responses in request order, so they need
no keys. Hot keys do not cause skew, because a shard receives each key at most once per chunk.

As the corpus grows, the number of shards increases and blocks shrink, down to one key each. Small
blocks are therefore split and concatenated in Arrow, with no per-block Python calls.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from quayside.llm.words import (
    concat_value_bytes,
    lengths_to_offsets,
    find_runs,
    split_text_batches,
)
from quayside.storage.scratch import ScratchSpace

CHUNK_BYTES = 10 * 2**20
MIN_COMPRESSED_KEYS = 256

_SCHEMA = """
    kind string, shard long, origin long, size long, types string, compressed boolean, arrays array<binary>,
    tallies map<string, long>
"""
_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(["shard", "origin", "size"], pa.int64()),
        "types": pa.string(),
        "compressed": pa.bool_(),
        "arrays": pa.list_(pa.binary()),
        "tallies": pa.map_(pa.string(), pa.int64()),
    }
)

# Large rows are already compressed, and require the writer to check the page size frequently.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


class Blocks(NamedTuple):
    """A batch of blocks of one kind, with concatenated ``arrays``. ``tallies`` are counters summed over a table."""

    kind: str
    shards: np.ndarray
    origins: np.ndarray
    sizes: np.ndarray
    arrays: Sequence[np.ndarray]
    tallies: Mapping[str, int] | None = None

    @classmethod
    def one(
        cls,
        kind: str,
        shard: int,
        arrays: Sequence[np.ndarray],
        origin: int = 0,
        **tallies: int,
    ) -> Blocks:
        """Create a single block, whose arrays may differ in length."""
        return cls(
            kind, *np.array([[shard], [origin], [len(arrays[0])]]), arrays, tallies
        )

    @classmethod
    def dealt(
        cls, kind: str, sorted_shards: np.ndarray, origin: int, *arrays: np.ndarray
    ) -> Blocks:
        """Partition the arrays into one block per shard, given the sorted shard ids of their elements."""
        starts, sizes = find_runs(sorted_shards)
        return cls(
            kind, sorted_shards[starts], np.full(len(starts), origin), sizes, arrays
        )

    def alongside(self, kind: str, *arrays: np.ndarray) -> Blocks:
        """Create blocks with new values for the same elements, keeping the same partitioning."""
        return Blocks(kind, self.shards, self.origins, self.sizes, arrays)

    def reply(self, kind: str, *arrays: np.ndarray) -> Blocks:
        """Create response blocks for the same elements, routed back to their origins."""
        return Blocks(kind, self.origins, self.shards, self.sizes, arrays)


BlocksByKind = Mapping[str, Blocks]


def map_text_chunks(
    documents: DataFrame, func: Callable[[int, pa.RecordBatch], Iterable[Blocks]]
) -> DataFrame:
    """Map each text chunk and its id to blocks. Chunks depend on the partitioning, so materialize the result."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            split_text_batches(batches, CHUNK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield from map(_to_record_batch, func(chunk_id, chunk))
            _release_arrow_memory()

    return documents.mapInArrow(map_partition, _SCHEMA)


def flat_map_chunks(
    chunks: DataFrame, func: Callable[[int, Sequence[np.ndarray]], Iterable[Blocks]]
) -> DataFrame:
    """Apply ``func`` to the id and arrays of each materialized chunk to produce new blocks."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                _from_arrow(batch.slice(row, 1)) for row in range(batch.num_rows)
            ):
                yield from map(_to_record_batch, func(chunk.shards[0], chunk.arrays))

    return chunks.mapInArrow(map_partition, _SCHEMA)


def map_shards(
    func: Callable[[int, BlocksByKind], Iterable[Blocks]], *tables: DataFrame
) -> DataFrame:
    """Apply ``func`` to each shard's blocks, grouped by kind and sorted by origin, to produce new blocks."""

    def process_shard(shard: int, blocks_by_kind: BlocksByKind) -> pa.Table:
        return pa.Table.from_batches(
            map(_to_record_batch, func(shard, blocks_by_kind)), _ARROW_SCHEMA
        )

    return map_shards_to_rows(process_shard, _SCHEMA, *tables)


def map_shards_to_rows(
    func: Callable[[int, BlocksByKind], pa.Table], schema: str, *tables: DataFrame
) -> DataFrame:
    """Like ``map_shards``, but ``func`` returns regular rows with the given schema."""

    def process_group(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group["origin"])
        blocks_by_kind = {}
        for kind in pc.unique(group["kind"]).to_pylist():
            rows = group.take(order.filter(pc.equal(group["kind"].take(order), kind)))
            blocks_by_kind[kind] = _from_arrow(pa.concat_batches(rows.to_batches()))
        _release_arrow_memory()
        return func(group["shard"][0].as_py(), blocks_by_kind)

    return (
        reduce(DataFrame.union, tables)
        .groupBy("shard")
        .applyInArrow(process_group, schema)
    )


def filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.filter(col("kind").isin(*kinds))


def store_blocks(scratch: ScratchSpace, blocks: DataFrame) -> DataFrame:
    return scratch.store(blocks, _PARQUET_OPTIONS)


def sum_counters(blocks: DataFrame) -> Mapping[str, int]:
    """Sum the ``tallies`` counters of a materialized table by name. Missing counters default to zero."""
    sums = blocks.select(explode("tallies")).groupBy("key").sum("value")
    return defaultdict(int, map(tuple, sums.collect()))


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so that sorted hashes are also sorted by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def _release_arrow_memory() -> None:
    """Release unused memory held by Arrow's pool so that subsequent numpy allocations can use it."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(blocks: Blocks) -> pa.RecordBatch:
    n_blocks = len(blocks.shards)
    n_arrays = len(blocks.arrays)
    arrays = [
        np.ascontiguousarray(array, np.int64 if array.dtype.kind == "i" else None)
        for array in blocks.arrays
    ]
    is_compressed = max(map(len, arrays)) >= MIN_COMPRESSED_KEYS * n_blocks
    payloads = pa.concat_arrays(
        [
            _split_to_binary(
                array,
                lengths_to_offsets(blocks.sizes if n_blocks != 1 else [len(array)]),
                is_compressed,
            )
            for array in arrays
        ]
    )
    row_major = payloads.take(
        np.arange(n_arrays * n_blocks).reshape(n_arrays, n_blocks).T.ravel()
    )
    columns = {
        "shard": blocks.shards,
        "origin": blocks.origins,
        "size": blocks.sizes,
        "arrays": pa.ListArray.from_arrays(
            np.arange(n_blocks + 1, dtype=np.int32) * n_arrays, row_major
        ),
    }
    type_codes = "".join(array.dtype.char for array in arrays)
    constants = {
        "kind": blocks.kind,
        "types": type_codes,
        "compressed": is_compressed,
        "tallies": blocks.tallies,
    }
    for name, value in constants.items():
        columns[name] = pa.repeat(
            pa.scalar(value, _ARROW_SCHEMA.field(name).type), n_blocks
        )
    return pa.record_batch(columns, schema=_ARROW_SCHEMA)


def _from_arrow(batch: pa.RecordBatch) -> Blocks:
    compressed_mask = batch["compressed"].to_numpy(zero_copy_only=False)
    arrays = []
    for array_idx, dtype in enumerate(map(np.dtype, batch["types"][0].as_py())):
        payloads, parts = pc.list_element(batch["arrays"], array_idx), []
        for start, length in zip(*find_runs(compressed_mask), strict=True):
            if compressed_mask[start]:
                parts += [
                    _decompress(payload.as_buffer(), dtype)
                    for payload in payloads.slice(start, length)
                ]
            else:
                parts.append(
                    concat_value_bytes(payloads.slice(start, length)).view(dtype)
                )
        arrays.append(np.concatenate(parts))
    return Blocks(
        batch["kind"][0].as_py(),
        *(batch[name].to_numpy() for name in ("shard", "origin", "size")),
        arrays,
    )


def _split_to_binary(
    array: np.ndarray, offsets: np.ndarray, compress: bool
) -> pa.Array:
    if compress:
        return pa.array(
            [_compress(array[start:stop]) for start, stop in pairwise(offsets)],
            pa.binary(),
        )
    buffers = [
        None,
        pa.py_buffer((offsets * array.itemsize).astype(np.int32)),
        pa.py_buffer(array.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compress(array: np.ndarray) -> bytes:
    """Compress with zstd. Signed integers are usually small, so use byte planes and drop all-zero high planes."""
    if array.dtype.kind != "i":
        return zstandard.compress(array.tobytes())
    byte_width = max(
        1, (int(array.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    )
    return zstandard.compress(
        bytes([byte_width])
        + array.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    )


def _decompress(data: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    decompressed = np.frombuffer(zstandard.decompress(data), np.uint8)
    if dtype.kind != "i":
        return decompressed.view(dtype)
    planes = decompressed[1:].reshape(int(decompressed[0]), -1)
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    padded[:, : len(planes)] = planes.T
    return padded.view(dtype).ravel()
