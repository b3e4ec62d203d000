"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from quayside.operators.skew import (
    join_by_key_frequency,
    join_skewed_lookup,
    with_group_aggregates,
)
from quayside.plans import files, monitoring, records, writing
from quayside.session import overriding
from tests.awkward import SECONDS_PER_DAY, write_dataset
from tests.support import get_physical_plan

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "20",
}


def test_filtering_on_validation_result_parses_each_payload_once(spark, awkward_dir):
    assert (
        get_physical_plan(writing.dead_letter_format(spark, awkward_dir)).count(
            "from_json"
        )
        == 1
    )


def test_scan_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(monitoring.delivery_delay_quantiles(spark, awkward_dir))
    assert "ReadSchema: struct<arrival_ts:timestamp,delivered_at:timestamp>" in plan


def test_skewed_join_key_is_spread_across_all_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    with overriding(spark, SHUFFLE_JOIN_CONF):
        for joined_df in (
            with_group_aggregates(
                df, ["key"], count("*").alias("count"), spread_by="id"
            ),
            join_skewed_lookup(df, df.groupBy("key").count(), ["key"], spread_by="id"),
        ):
            partition_stats = (
                joined_df.groupBy(spark_partition_id())
                .agg(count("*"), F.max("count"))
                .collect()
            )
            assert max(size for _, size, _ in partition_stats) < 1_500
            assert {max_key_count for _, _, max_key_count in partition_stats} == {
                10_000
            }


def test_join_by_key_frequency_spreads_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("id", "IF(id % 2 = 0, -1, id % 1000) AS key")
    with overriding(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_by_key_frequency(
            df, df.groupBy("key").count(), "key", "count", 200_000, spread_by="id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 15_000
