"""Detect files that share records regardless of arrival time, such as resends and rolling exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from quayside.operators.components import find_connected_components
from quayside.operators.json_records import with_fingerprint
from quayside.operators.skew import with_group_aggregates
from quayside.storage.scratch import materialize


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for source overlap. Payloads in more than ``max_sources`` sources are ignored as boilerplate."""

    max_sources: int = 20
    min_shared: int = 3
    min_containment: float = 0.5


def find_overlapping_sources(
    envelopes: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return overlapping source pairs with their record counts and the smaller source's containment ratio.

    Records are aggregated by source set before pairs are generated, so a thousand-line resend yields
    one pair rather than a thousand. Each source set has at most ``max_sources`` entries.
    """
    source_sets = materialize(_count_records_by_source_set(envelopes, rule.max_sources))
    record_counts = materialize(
        source_sets.withColumn("source", explode("sources"))
        .groupBy("source")
        .agg(F.sum("records"))
    )
    pairs = (
        source_sets.selectExpr("*", "posexplode(sources) AS (position, source_a)")
        .selectExpr(
            "source_a",
            "explode(slice(sources, position + 2, size(sources))) AS source_b",
            "records",
        )
        .groupBy("source_a", "source_b")
        .agg(F.sum("records").alias("shared"))
        .filter(col("shared") >= rule.min_shared)
    )
    return (
        pairs.join(record_counts.toDF("source_a", "records_a"), "source_a")
        .join(record_counts.toDF("source_b", "records_b"), "source_b")
        .select("source_a", "source_b", "records_a", "records_b", "shared")
        .withColumn("containment", col("shared") / least("records_a", "records_b"))
        .filter(col("containment") >= rule.min_containment)
    )


def cluster_sources(
    envelopes: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Cluster sources into connected components (``family``) by overlap. The earliest in each is its ``original``."""
    components = find_connected_components(
        find_overlapping_sources(envelopes, rule).select("source_a", "source_b")
    )
    members = materialize(
        envelopes.groupBy("source")
        .agg(F.min("arrival_ts").alias("first_seen"))
        .join(components.toDF("source", "root"), "source", "left")
        .selectExpr("source", "first_seen", "coalesce(root, source) AS family")
    )
    original = min_by("source", struct("first_seen", "source")).alias("original")
    clusters = with_group_aggregates(
        members,
        ["family"],
        count("*").alias("family_size"),
        original,
        spread_by="source",
    )
    return clusters.select("source", "family", "family_size", "original")


def _count_records_by_source_set(envelopes: DataFrame, max_sources: int) -> DataFrame:
    """Count distinct ``records``, grouped by the sorted array of ``sources`` that contain them."""
    # Keeping max_sources + 1 rows is enough to detect boilerplate. Spark also applies the rank filter
    # before the shuffle, so a payload found in every file shuffles at most that many rows per task.
    rank = row_number().over(Window.partitionBy("fingerprint").orderBy("source"))
    return (
        with_fingerprint(envelopes)
        .select("fingerprint", "source")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_sources + 1)
        .groupBy("fingerprint")
        .agg(sort_array(collect_list("source")).alias("sources"))
        .filter(size("sources") <= max_sources)
        .groupBy("sources")
        .agg(count("*").alias("records"))
    )
