"""Monitoring reports for the record stream: rejections, sessions, overlaps and volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from quayside.audits import gap_sweep, overlap, schemas, sketches, timing
from quayside.functions.clock import utc_day
from quayside.operators.json_records import with_fingerprint
from quayside.plans.dataset import (
    TARGET_SCHEMA,
    read_table_schemas,
    read_table_stream,
    read,
    read_repartitioned,
)
from quayside.plans.workspace import Workspace
from quayside.streaming.monitor import RejectRateMonitor

# Size the persisted Bloom filter with 50% headroom for new payloads.
FILTER_CAPACITY_FACTOR = 1.5


def reject_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the envelope stream across a restart and return the stored hourly rejection rates per feed."""
    workspace = Workspace(spark)
    envelopes_df = read_table_stream(spark, data_dir, "envelopes")
    job = RejectRateMonitor(
        envelopes_df,
        TARGET_SCHEMA,
        workspace.state("monitor"),
        workspace.table_name("rates"),
    )
    job.catch_up()
    job.catch_up()
    return job.figures.read().drop("day")


def schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all records against each configured table schema and report which feeds it would reject and why."""
    return schemas.check_schema_compatibility(
        read_repartitioned(spark, data_dir, "envelopes"),
        read_table_schemas(spark, data_dir),
    )


def dedup_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that deduplication would remove for each candidate session gap."""
    return gap_sweep.sweep_gaps(read(spark, data_dir, "envelopes"))


def open_session_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return timing.peak_open_sessions(read(spark, data_dir, "envelopes"))


def repeat_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the interval between a record and its duplicate, per feed."""
    return timing.estimate_duplicate_intervals(read(spark, data_dir, "envelopes"))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery delay quantiles per day."""
    return timing.compute_delivery_delays(read(spark, data_dir, "envelopes"))


def source_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files whose records largely overlap."""
    return overlap.find_overlapping_sources(read(spark, data_dir, "envelopes"))


def resend_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file to a cluster of related resends and rolling exports."""
    return overlap.cluster_sources(read(spark, data_dir, "envelopes"))


def distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per feed and day, then use them to estimate distinct payloads at three aggregation levels."""
    daily_sketches_df = sketches.build_daily_sketches(
        read(spark, data_dir, "envelopes")
    )
    return sketches.estimate_distinct_payloads(
        Workspace(spark)
        .create_table("sketches", daily_sketches_df.schema, daily_sketches_df)
        .read()
    )


def frequent_payloads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that account for at least 0.1% of the stream."""
    return sketches.find_frequent_payloads(read(spark, data_dir, "envelopes"))


def seen_before_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records probably seen on an earlier day, and persist the Bloom filter for the next day."""
    envelopes_df = read(spark, data_dir, "envelopes")
    distinct_count = envelopes_df.select(approx_count_distinct("payload")).first()[0]
    bloom_filter = sketches.DistributedBloomFilter.empty(
        spark, capacity=int(FILTER_CAPACITY_FACTOR * distinct_count)
    )
    fingerprints_df = with_fingerprint(envelopes_df).select(
        "envelope_id", utc_day("arrival_ts").alias("arrival_day"), "fingerprint"
    )
    bloom_filter.save_with(fingerprints_df, Workspace(spark).path("seen"))
    return bloom_filter.flag(fingerprints_df, day="arrival_day", row_id="envelope_id")
