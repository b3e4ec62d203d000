"""Hourly rejection rates per feed, updated incrementally from the record stream."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.types import StructType

from quayside.functions.clock import HOUR, floor_time, utc_day
from quayside.operators.routing import route_envelopes
from quayside.sinks.tables import ensure_table
from quayside.storage.files import VersionedFolders
from quayside.storage.progress import JobState
from quayside.storage.scratch import caching
from quayside.streaming.job import StreamJob

COUNTS_SCHEMA = (
    "feed string, hour_start timestamp, failure_reason string, records bigint, day date"
)
METRICS_SCHEMA = """
    feed string, hour_start timestamp, records bigint, rejected bigint, reject_rate double, top_reason string, day date
"""


def count_validation_results(envelopes: DataFrame, target: StructType) -> DataFrame:
    """Count envelopes by feed, UTC hour of arrival and failure reason."""
    hour = floor_time("arrival_ts", HOUR).alias("hour_start")
    return (
        route_envelopes(envelopes, target)
        .groupBy("feed", hour, "failure_reason")
        .agg(count("*").alias("records"))
    )


def compute_hourly_metrics(counts: DataFrame) -> DataFrame:
    """Compute the rejection rate and most frequent failure reason per feed and hour.

    ``counts`` may combine any number of ``count_validation_results`` outputs.
    """
    is_rejected = col("failure_reason").isNotNull()
    rejected_count = F.sum(when(is_rejected, col("records")).otherwise(0))
    reason_sort_key = when(is_rejected, struct(-col("records"), "failure_reason"))
    totals = counts.groupBy("feed", "hour_start", "failure_reason").agg(
        F.sum("records").alias("records")
    )
    return totals.groupBy("feed", "hour_start").agg(
        F.sum("records").alias("records"),
        rejected_count.alias("rejected"),
        (rejected_count / F.sum("records")).alias("reject_rate"),
        min_by("failure_reason", reason_sort_key).alias("top_reason"),
    )


class RejectRateMonitor(StreamJob):
    """Maintains a table of hourly metrics. There is no watermark: a late row counts toward its original hour.

    Each batch appends its counts to ``<metrics_table>_counts`` exactly once. Both tables are
    partitioned by UTC ``day``, and only the partitions affected by the batch are re-aggregated and
    overwritten, so the cost of a batch does not grow with the history.
    """

    def __init__(
        self,
        envelopes: DataFrame,
        target: StructType,
        state: JobState,
        metrics_table: str,
    ):
        super().__init__(state)
        spark = envelopes.sparkSession
        self._envelopes = envelopes
        self._target = target
        self._versions = defaultdict(VersionedFolders)
        self._counts = ensure_table(
            spark, f"{metrics_table}_counts", StructType.fromDDL(COUNTS_SCHEMA), ["day"]
        )
        self.figures = ensure_table(
            spark, metrics_table, StructType.fromDDL(METRICS_SCHEMA), ["day"]
        )

    def stream(self) -> DataFrame:
        return self._envelopes

    def process(self, rows: DataFrame, batch_id: int) -> None:
        day = utc_day("hour_start")
        with caching() as cache:
            counts = cache(
                count_validation_results(rows, self._target).withColumn("day", day)
            )
            self._counts.append(counts, self.state.batch_name(batch_id))
            affected_partitions = self._counts.partitions_of(counts)
        metrics = compute_hourly_metrics(
            self._counts.read().filter(self._counts.is_in(affected_partitions))
        ).withColumn("day", day)
        for partition, folder in (
            self.figures.rewrite(affected_partitions).commit(metrics).items()
        ):
            self._versions[partition].add(folder)
