"""Tests for the request/response exchange between chunks and shards."""

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.blocks import (
    Blocks,
    map_text_chunks,
    map_shards,
    map_shards_to_rows,
    hash_to_shard,
)
from quayside.llm.words import mix64


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_responses_match_request_order_for_large_and_small_blocks(spark, shards):
    def generate_keys(chunk_id):
        return np.sort(mix64(np.arange(10 ** (chunk_id >> 32), dtype=np.uint64)))

    def send_requests(chunk_id, _):
        yield Blocks.dealt(
            "keys",
            hash_to_shard(generate_keys(chunk_id), shards),
            chunk_id,
            generate_keys(chunk_id),
        )

    def handle_requests(_, received):
        (keys,) = received["keys"].arrays
        yield received["keys"].reply("values", keys.view(np.int64), keys % 2 == 0)

    def check_responses(chunk_id, received):
        expected = (
            generate_keys(chunk_id).view(np.int64),
            generate_keys(chunk_id) % 2 == 0,
        )
        return pa.table(
            {"agrees": [*map(np.array_equal, received["values"].arrays, expected)]}
        )

    requests = map_text_chunks(
        spark.range(5, numPartitions=5).selectExpr("'' AS text"), send_requests
    )
    assert (
        map_shards_to_rows(
            check_responses, "agrees boolean", map_shards(handle_requests, requests)
        ).collect()
        == [(True,)] * 10
    )
