"""Salted joins that add group aggregates to each row without shuffling a whole group to one task.

A window function would process each group in a single task. Instead, rows are salted, the aggregation
collects each group's salts, and its result is replicated only for those salts. A hot group is then
joined across up to ``NUM_SALT_BUCKETS`` tasks, while a single-row group adds no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
)

NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_ROWS = 250_000
MAX_SPLIT_KEYS = 2**16
MIN_ROWS_PER_SPLIT = 128


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a deterministic ``salt`` by hashing ``spread_by``, a column that must vary within hot groups."""
    return rows.withColumn("salt", expr(f"pmod(hash({spread_by}), {NUM_SALT_BUCKETS})"))


def collect_salts() -> Column:
    """Collect a group's distinct ``salts``, of which there are at most ``NUM_SALT_BUCKETS``."""
    return collect_set("salt").alias("salts")


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows from ``with_salt`` to ``lookup``, which needs one row per key and ``salts`` from ``collect_salts``."""
    replicated = lookup.withColumn("salt", explode("salts")).drop("salts")
    return rows.join(replicated, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. The keys must not be null."""
    rows = with_salt(rows, spread_by)
    return join_salted(
        rows, rows.groupBy(*keys).agg(*aggregates, collect_salts()), keys
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join on possibly skewed keys to a ``lookup`` that has one row per key and is too large to broadcast."""
    rows = with_salt(rows, spread_by)
    return join_salted(
        rows,
        rows.groupBy(*keys).agg(collect_salts()).join(lookup, list(keys)),
        keys,
        how="left",
    )


def join_lookup_by_size(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Like ``join_skewed_lookup``, but measure ``lookup`` first and broadcast it if small to avoid the shuffle."""
    lookup_bytes = (
        lookup.select(expr("sum(octet_length(to_json(struct(*))))")).first()[0] or 0
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), "left")
    return join_skewed_lookup(rows, lookup, keys, spread_by)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if ``count`` is small, to avoid shuffling the other side of a join."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def join_by_key_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count: str,
    total_rows: int,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to ``lookup``, salting each key according to its row count in the ``count`` column.

    ``total_rows`` is an upper bound on the size of ``rows``. Frequent keys are split across several salt
    buckets. Only those keys are broadcast, and there are at most ``MAX_SPLIT_KEYS`` of them.
    """
    num_buckets = ceil(
        col(count) / max(MIN_ROWS_PER_SPLIT, total_rows / MAX_SPLIT_KEYS)
    )
    hot_keys = (
        lookup.select(key, num_buckets.alias("lanes")).filter("lanes > 1").distinct()
    )
    rows = rows.join(broadcast(hot_keys), key, "left")
    rows = rows.withColumn(
        "lane", expr(f"pmod(hash({spread_by}), coalesce(lanes, 1))")
    ).drop("lanes")
    lookup = lookup.withColumn("lane", explode(sequence(lit(0), num_buckets - 1)))
    return rows.join(lookup, [key, "lane"], how).drop("lane")
