"""Sharding by consistent hashing with bounded loads, based on Mirrokni, Thorup and Zadimoghaddam (2018).

Each shard has many virtual nodes on a 64-bit hash ring. A key is assigned to the next node clockwise,
skipping nodes whose shards are full. No shard exceeds its capacity, and few keys are reassigned when
a shard or new rows are added.

Keys are assigned in bulk. All keys in the arc between two nodes share a probe sequence, so Spark counts
them and the driver resolves overflow from those counts, whose number is bounded by the ring alone. Each
row then looks up its shard by its rank within the arc. Rows are processed with built-in functions only.
"""

import hashlib
import json
import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

# Rows are ranked within (arc, sector) window partitions, called cells. The ring has 2**SECTOR_BITS equal sectors.
SECTOR_BITS = 14
MAX_RING_NODES = 2**20


class Placement(NamedTuple):
    """Maps an arc's keys with ranks in ``[first_rank, end_rank)`` to shard slots starting at ``first_slot``."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class Ring:
    """A hash ring. Shards may exceed the mean load by the fraction ``slack``; at 0, loads differ by at most one."""

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack must not be negative"
            )
        if self.shards * self.virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"a ring has at most {MAX_RING_NODES} nodes; give each shard fewer"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for every virtual node, sorted by ring position."""
        return sorted(
            (
                int.from_bytes(
                    hashlib.sha256(f"{shard}/{vnode}".encode()).digest()[:8],
                    signed=True,
                ),
                shard,
            )
            for shard in range(self.shards)
            for vnode in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def place(self, arc_counts: dict[int, int]) -> list[Placement]:
        """Assign each arc's keys to its node's shard, forwarding any overflow to the next node in each round."""
        node_shards = [shard for _, shard in self.nodes()]
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        placements = []
        pending = [(arc, 0) for arc in sorted(arc_counts)]
        probe = 0
        while pending:
            overflow = []
            for arc, n_assigned in pending:
                shard = node_shards[(arc + probe) % len(node_shards)]
                if n_to_assign := min(
                    arc_counts[arc] - n_assigned, capacities[shard] - loads[shard]
                ):
                    placements.append(
                        Placement(
                            arc,
                            n_assigned,
                            n_assigned + n_to_assign,
                            shard,
                            loads[shard],
                        )
                    )
                    loads[shard] += n_to_assign
                if n_assigned + n_to_assign < arc_counts[arc]:
                    overflow.append((arc, n_assigned + n_to_assign))
            pending, probe = overflow, probe + 1
        return placements


def assign_shards(df: DataFrame, ring: Ring, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous zero-based index per shard), replacing columns with those names.

    The result does not depend on partitioning. Rows with a null key are hashed on their other columns.
    Rows with equal keys, including duplicates, get distinct slots and may be split across shards on overflow.
    ``df`` is evaluated twice, so it must be deterministic.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    row_hash = xxhash64(to_json(struct("*")))
    hashed_df = df.select(
        struct("*").alias("row"),
        row_hash.alias("content"),
        when(df[key].isNull(), row_hash)
        .otherwise(xxhash64(df[key].cast("string")))
        .alias("position"),
    ).withColumns(
        {
            "arc": _find_arc_index(col("position"), ring),
            "sector": shiftright("position", 64 - SECTOR_BITS),
        }
    )

    cell_offsets, arc_counts = [], Counter()
    for arc, sector, count in sorted(
        hashed_df.groupBy("arc", "sector").count().collect()
    ):
        cell_offsets.append((arc, sector, arc_counts[arc]))
        arc_counts[arc] += count

    rank_in_cell = (
        row_number().over(
            Window.partitionBy("arc", "sector").orderBy("position", "content")
        )
        - 1
    )
    return (
        hashed_df.withColumn("in_cell", rank_in_cell)
        .join(
            broadcast(
                _literal_table(spark, cell_offsets, ("arc", "sector", "cell_rank"))
            ),
            ["arc", "sector"],
        )
        .withColumn("rank", expr("cell_rank + in_cell"))
        .join(
            broadcast(_literal_table(spark, ring.place(arc_counts), Placement._fields)),
            "arc",
        )
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "CAST(shard AS INT) AS shard",
            "first_slot + rank - first_rank AS slot",
        )
    )


def write_shards(
    df: DataFrame, ring: Ring, path: str, key: str = "doc_id", file_rows: int = 100_000
) -> None:
    """Write Parquet to ``path/shard=N/part=M`` in slot order, ``file_rows`` rows per part. ``path`` must not exist."""
    sharded_df = assign_shards(df, ring, key).withColumn(
        "part", expr(f"slot div {file_rows}")
    )
    sorted_df = sharded_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _find_arc_index(position: Column, ring: Ring) -> Column:
    """Binary search for the index of the first node at or after ``position``, wrapping around the ring."""
    node_positions = [node_position for node_position, _ in ring.nodes()]
    position_array = from_json(lit(json.dumps(node_positions)), "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(node_positions).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(position_array, index + step - 1) < position, index + step
        ).otherwise(index)

    return (aggregate(steps, lit(0), advance) % len(node_positions)).cast("long")


def _literal_table(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    exploded_df = spark.range(1).select(
        explode(from_json(lit(json.dumps(rows)), "array<array<bigint>>"))
    )
    return exploded_df.select(
        *(col("col")[index].alias(name) for index, name in enumerate(column_names))
    )
