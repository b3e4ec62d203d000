"""Plans that run each stage from uploaded files to JSON records in isolation."""

from pyspark.sql import DataFrame, SparkSession

from quayside.audits.uploads import inspect_compressed_uploads
from quayside.functions.paths import file_name
from quayside.maintenance.locks import migrate_locks
from quayside.operators.admission import get_polled_uploads
from quayside.operators.barrier import computed_once
from quayside.operators.csv_records import scan_files, with_payload
from quayside.plans.dataset import (
    LIVE_CLAIM_DIR,
    read_table_stream,
    read,
    read_repartitioned,
)
from quayside.plans.workspace import Workspace
from quayside.storage.claims import CLAIM_SCHEMA
from quayside.streaming.watch import FileClaimJob, PathWatcher

WATCHED_GLOB = "*/*/*.csv"


def file_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each path matching ``WATCHED_GLOB`` exactly once across a restart, at the first poll that detects it."""
    workspace = Workspace(spark)
    discovered_table = workspace.create_table(
        "announced", "path string, poll_ts timestamp, size_bytes bigint"
    )
    uploads_df = get_polled_uploads(read_table_stream(spark, data_dir, "landing_files"))
    job = PathWatcher(
        uploads_df, WATCHED_GLOB, workspace.state("watch"), discovered_table.append
    )
    job.catch_up()
    job.close()
    return discovered_table.read()


def file_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit one upload per file name across a restart, skipping names still claimed by an earlier run."""
    workspace = Workspace(spark)
    migrate_locks(
        read(spark, data_dir, "file_claims"), LIVE_CLAIM_DIR, workspace.ledger()
    )
    admitted_table = workspace.create_table("admitted", CLAIM_SCHEMA)
    uploads_df = get_polled_uploads(read_table_stream(spark, data_dir, "landing_files"))
    job = FileClaimJob(
        uploads_df, workspace.ledger(), workspace.state("gate"), admitted_table.append
    )
    job.catch_up()
    job.close()
    return admitted_table.read().selectExpr(
        "file_key", "upload_id", "file_path", "claimed_at AS poll_ts"
    )


def file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress each compressed upload and report its size, checksum and lines, or any corruption."""
    return inspect_compressed_uploads(
        read_repartitioned(spark, data_dir, "packed_files")
    )


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload using its own header, retaining malformed lines with their failure reason."""
    return _read_records(spark, data_dir).select(
        "upload_id", "line_no", "names", "vals", "raw_line", "failure_reason"
    )


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid line to a JSON payload with its file name and fingerprint."""
    valid_df = computed_once(_read_records(spark, data_dir), "failure_reason").filter(
        "failure_reason IS NULL"
    )
    return with_payload(valid_df).select(
        "upload_id", "line_no", "source", "payload", "fingerprint"
    )


def lineage_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each line in an envelope with its file name, JSON payload (or raw text) and any failure reason."""
    return with_payload(_read_records(spark, data_dir)).selectExpr(
        "upload_id",
        "line_no",
        "source",
        "coalesce(payload, raw_line) AS payload",
        "failure_reason",
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads_df = read_repartitioned(spark, data_dir, "landing_files")
    return scan_files(
        uploads_df.select("upload_id", file_name("path").alias("source"), "content")
    )
