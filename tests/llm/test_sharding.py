"""Tests for consistent-hash sharding against a reference that assigns keys sequentially."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from quayside.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import documents, build_edge_case_rows, with_extra_columns
from tests.support import assert_same_rows, collect_rows


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


def get_shard_assignments(df, ring):
    return dict(collect_rows(assign_shards(df, ring).select("doc_id", "shard")))


@pytest.mark.parametrize(
    "ring",
    [Ring(1), Ring(7, virtual_nodes=1), Ring(24), Ring(5, virtual_nodes=3, slack=0.1)],
)
def test_assigns_keys_to_next_clockwise_shard_with_capacity(spark, ring):
    df = make_doc_ids(spark, 3001)
    points, owners = zip(*ring.nodes())
    positions = collect_rows(
        df.select(xxhash64(col("doc_id").cast("string")), "doc_id")
    )
    pending = sorted(
        (bisect_left(points, position) % len(points), position, key)
        for position, key in positions
    )
    capacities = ring.capacities(3001)
    loads = Counter()
    expected = []
    while pending:
        node, position, key = pending.pop(0)
        shard = owners[node % len(owners)]
        if loads[shard] < capacities[shard]:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            pending.append((node + 1, position, key))
    assert_same_rows(assign_shards(df, ring), expected)
    assert ring.slack or max(loads.values()) - min(loads.values()) <= 1


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    before = get_shard_assignments(make_doc_ids(spark, 20_000), Ring(24))
    for after in get_shard_assignments(
        make_doc_ids(spark, 20_000), Ring(25)
    ), get_shard_assignments(make_doc_ids(spark, 21_000), Ring(24)):
        assert sum(after[key] != shard for key, shard in before.items()) < 0.1 * len(
            before
        )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = build_edge_case_rows() + [(None, "no id")] * 9
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("shard", lit("stale")), Ring(4)
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), with_extra_columns(rows))
    assert_same_rows(
        sharded_df.select("shard", "slot"), [(n % 4, n // 4) for n in range(len(rows))]
    )
    assert_same_rows(
        assign_shards(documents(spark, rows[::-1], partitions=7), Ring(4)), sharded_df
    )
    assert assign_shards(documents(spark, []), Ring(4)).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        make_doc_ids(spark, 100), Ring(3), str(tmp_path / "shards"), file_rows=20
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id"),
        make_doc_ids(spark, 100),
    )
    assert [
        row.slot
        for row in spark.read.parquet(f"{tmp_path}/shards/shard=0/part=1").collect()
    ] == [*range(20, 34)]
