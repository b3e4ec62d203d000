"""Skew handling for order-dependent operations where a few groups may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quayside.operators.barrier import computed_once

# A key with one shuffle partition's worth of rows is sampled 64 times on average, so it is almost always detected.
SAMPLES_PER_PARTITION = 64
MAX_SAMPLES = 2**18
HOT_KEY_MIN_SAMPLES = 16
SAMPLES_PER_SLICE = 8

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """Detect ``key`` values with at least one task's share of the rows, and their distribution over ``order_by``.

    Both are estimated from a random sample of at most ``MAX_SAMPLES`` rows. The estimates only select
    which of two exact algorithms processes a row, so results do not depend on the sample.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: Sequence[str] = ()):
        self._rows = rows
        self._key = key
        self._place = struct(*order_by)
        hot_keys = _find_hot_keys(rows, key, self._place).collect()
        self._hashes = sorted(hot_key.hashed for hot_key in hot_keys)
        self._places = [boundary for hot_key in hot_keys for boundary in hot_key.places]

    def apply(self, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self._hashes:
            return ordinary(self._rows)
        rows = computed_once(self._rows, self._key)
        is_hot = expr(
            f"xxhash64({self._key}) IN ({', '.join(f'{key_hash}L' for key_hash in self._hashes)})"
        )
        return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``slice``, an order-preserving salt for hot keys that is non-decreasing in the sort order.

        Its value is the number of sampled boundaries at or before the row's sort key, found by binary search.
        """
        keyed = rows.withColumn("place", self._place)
        boundaries_json = lit(f"[{','.join(self._places)}]")
        boundaries = sort_array(
            from_json(boundaries_json, ArrayType(keyed.schema["place"].dataType))
        )

        def advance_index(index: Column, step: Column) -> Column:
            candidate = index + step
            return when(
                try_element_at(boundaries, candidate) <= col("place"), candidate
            ).otherwise(index)

        step_sizes = lit(
            [2**bit for bit in range(len(self._places).bit_length() - 1, -1, -1)]
        )
        slice_id = coalesce(aggregate(step_sizes, lit(0), advance_index), lit(0))
        return computed_once(keyed, "place").select(
            *rows.columns, slice_id.alias("slice")
        )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the partition count for hot-key rows, which compress so well that Spark would use too few tasks."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_previous_row(
    rows: DataFrame, key: str, order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the preceding row in the group, or null for the first row.

    For hot keys, the lag is computed within each slice. Only the first and last row of each slice
    then have their ``slice`` set to null, which puts them in one window partition for the whole group.
    """
    hot_keys = HotKeys(rows, key, order_by)

    def lag_over(*partition_cols: Column | str) -> Column:
        return lag(struct(*lag_cols)).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    def lag_by_slice(hot_rows: DataFrame) -> DataFrame:
        has_next = lead(lit(True)).over(
            Window.partitionBy(key, "slice").orderBy(*order_by)
        )
        return (
            hot_keys.with_slice(hot_rows)
            .repartition(get_shuffle_partitions(rows), key, "slice")
            .withColumns({"previous": lag_over(key, "slice"), "has_next": has_next})
            .withColumn(
                "slice",
                when(col("previous").isNotNull() & col("has_next"), col("slice")),
            )
            .repartition(get_shuffle_partitions(rows), key, "slice")
            .select(
                *rows.columns,
                coalesce("previous", lag_over(key, "slice")).alias("previous"),
            )
        )

    return hot_keys.apply(
        ordinary=lambda df: df.withColumn("previous", lag_over(key)), hot=lag_by_slice
    )


def _find_hot_keys(rows: DataFrame, key: str, sort_key: Column) -> DataFrame:
    """Return one row per hot key, with its hash and evenly spaced slice boundaries as JSON in ``places``."""
    fraction = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(rows), MAX_SAMPLES // 2
    ) / max(rows.count(), 1)
    boundaries = F.filter(
        sort_array(collect_list(sort_key)), lambda _, i: i % SAMPLES_PER_SLICE == 0
    )
    return (
        rows.sample(min(fraction, 1.0), seed=0)
        .limit(MAX_SAMPLES)
        .groupBy(xxhash64(key).alias("hashed"))
        .agg(count("*").alias("draws"), boundaries.alias("places"))
        .filter(col("draws") >= HOT_KEY_MIN_SAMPLES)
        .selectExpr("hashed", "transform(places, place -> to_json(place)) AS places")
    )
