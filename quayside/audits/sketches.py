"""Sketch-based cardinality, frequency and membership queries that avoid shuffling every payload."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    spark_partition_id,
    xxhash64,
)

from quayside.functions.clock import utc_day
from quayside.operators.skew import join_salted, with_salt, collect_salts

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
MERGE_TASKS = 256


def build_daily_sketches(envelopes: DataFrame) -> DataFrame:
    """Return the number of ``records`` and a mergeable HyperLogLog ``sketch`` of payloads per feed and UTC day."""
    # Hash the payload first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("payload"), DISTINCT_PRECISION).alias("sketch")
    day = utc_day("arrival_ts").alias("arrival_day")
    return envelopes.groupBy("feed", day).agg(count("*").alias("records"), sketch)


def estimate_distinct_payloads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payloads per feed and day, per feed and overall, using only stored sketches."""
    return (
        sketches.rollup("feed", "arrival_day")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'feed_day' WHEN 1 THEN 'feed' ELSE 'all' END AS level"
            ),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .select("level", "feed", "arrival_day", "records", "distinct_estimate")
    )


def find_frequent_payloads(
    envelopes: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return the heavy hitters: payloads that account for at least ``1 / inverse_support`` of all envelopes.

    A frequent-items sketch with error well below that threshold yields ``2 * inverse_support`` candidates,
    which include every heavy hitter. A second scan counts only those, so rare payloads are never shuffled.
    """
    sketch = expr(f"approx_top_k_accumulate(hash, {10 * inverse_support}) AS sketch")
    hashed = envelopes.select("payload", xxhash64("payload").alias("hash"))
    candidates = (
        hashed.select("hash", (spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .groupBy("merge_task")
        .agg(sketch, count("*").alias("total"))
        # Grouping by a constant returns no rows for empty input, where a global aggregate would fail to combine.
        .groupBy(lit("all"))
        .agg(
            expr("approx_top_k_combine(sketch) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"explode(approx_top_k_estimate(sketch, {2 * inverse_support}).item) AS hash",
            "total",
        )
    )
    return (
        hashed.join(broadcast(candidates), "hash")
        .groupBy("payload", "total")
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") * inverse_support >= col("total"))
        .select("payload", md5("payload").alias("fingerprint"), "count_estimate")
    )


@dataclass(frozen=True)
class DistributedBloomFilter:
    """A Bloom filter of fingerprints, stored as a table of 64-bit words so it need not fit on a single node.

    Each fingerprint sets a few bits in a single word, so a lookup is an equi-join. At full capacity,
    the filter uses 16 bits per fingerprint and has a false positive rate of about 0.4%.
    """

    words: int
    stored: DataFrame

    FINGERPRINTS_PER_WORD = 4
    BITS_PER_FINGERPRINT = 6

    @classmethod
    def empty(cls, spark: SparkSession, capacity: int) -> DistributedBloomFilter:
        """Create a filter for ``capacity`` fingerprints. Always stores the last word so ``load`` can infer the size."""
        num_words = max(math.ceil(capacity / cls.FINGERPRINTS_PER_WORD), 1)
        return cls(num_words, spark.sql(f"SELECT {num_words - 1}L AS word, 0L AS bits"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DistributedBloomFilter:
        """Load a filter written to ``path`` by ``save_with``."""
        stored = spark.read.parquet(path)
        return cls(stored.select(F.max("word")).first()[0] + 1, stored)

    def save_with(self, df: DataFrame, path: str) -> None:
        """Write this filter to a new path with the fingerprints from ``df`` added."""
        words = self._placed(df).select("word", "bits").unionByName(self.stored)
        merged = words.groupBy("word").agg(bit_or("bits").alias("bits"))
        # Sort the word indices so that delta encoding stores them in very little space.
        merged.sortWithinPartitions("word").write.option(
            "parquet.writer.version", "v2"
        ).parquet(path)

    def flag(self, df: DataFrame, day: str, row_id: str) -> DataFrame:
        """Add ``maybe_seen``: whether a row's fingerprint may be in the filter or have arrived on an earlier ``day``."""
        salted = with_salt(self._placed(df), spread_by=row_id)
        daily = salted.groupBy("word", day).agg(
            bit_or("bits").alias("bits"), collect_salts()
        )
        word_window = Window.partitionBy("word").orderBy(asc_nulls_first(day))
        known_bits = (
            bit_or("bits")
            .over(word_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("known_bits")
        )
        lookup = daily.unionByName(self.stored, allowMissingColumns=True).select(
            "word", day, "salts", known_bits
        )
        maybe_seen = expr("coalesce((known_bits & bits) = bits, false) AS maybe_seen")
        return join_salted(salted, lookup, ["word", day]).select(
            *df.columns, maybe_seen
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # Each 6-bit slice of a second hash selects one bit position in the word.
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(fingerprint, 1), {6 * i}) & 63))"
            for i in range(self.BITS_PER_FINGERPRINT)
        )
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(fingerprint), {self.words}) AS word",
            f"{bitmask} AS bits",
        )
