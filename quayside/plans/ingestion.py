"""End-to-end ingestion plans for each input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.functions.paths import file_name
from quayside.maintenance.locks import migrate_locks
from quayside.options import InputFormat
from quayside.plans.dataset import LIVE_CLAIM_DIR, read_table_stream, read, table_path
from quayside.plans.workspace import (
    DEAD_LETTER_TABLE,
    Workspace,
    union_outcomes,
    read_outcomes,
)
from quayside.sinks.failsafe import FailSafeSink
from quayside.sinks.quarantine import quarantine_table
from quayside.streaming.dedup import build_envelope_ingest_job
from quayside.streaming.ingest import IngestJob


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as a stream, then restart the job; return target and dead-letter rows."""
    workspace = Workspace(spark)
    workspace.create_target()
    job = IngestJob(spark, workspace.options(table_path(data_dir, "landing_files")))
    job.close()
    # The restart finds no new files, so it must leave the tables unchanged.
    job.catch_up()
    return read_outcomes(job.sink)


def ingest_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the upload backlog with the live job and count stored rows by file, outcome and failure reason."""
    workspace = Workspace(spark)
    workspace.create_target()
    job = IngestJob(spark, workspace.options(table_path(data_dir, "landing_files")))
    job.close()
    return (
        read_outcomes(job.sink)
        .groupBy("source", "outcome", "failure_reason")
        .agg(count("*").alias("row_count"))
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all uploads in one batch, deduplicating payloads globally; return target and dead-letter rows."""
    workspace = Workspace(spark)
    workspace.create_target()
    job = IngestJob(spark, workspace.options(table_path(data_dir, "landing_files")))
    job.backfill()
    return read_outcomes(job.sink)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the locks and tables of earlier runs; return existing and new target and dead-letter rows."""
    workspace = Workspace(spark)
    target = workspace.create_target(read(spark, data_dir, "target_rows"))
    dead_letters = workspace.create_dead_letters(read(spark, data_dir, "dead_letters"))
    job = IngestJob(spark, workspace.options(table_path(data_dir, "landing_files")))
    migrate_locks(read(spark, data_dir, "file_claims"), LIVE_CLAIM_DIR, job.ledger)
    job.close()
    return union_outcomes(target.read(), dead_letters.read())


def ingest_large_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files delivered as unordered blocks of lines; return target and dead-letter rows."""
    workspace = Workspace(spark)
    workspace.create_target()
    job = IngestJob(
        spark,
        workspace.options(
            table_path(data_dir, "bulk_lines"), input_format=InputFormat.LINES
        ),
    )
    job.close()
    return read_outcomes(job.sink)


def ingest_compressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest compressed files; return target and dead-letter rows, plus quarantined files marked 'damaged'."""
    workspace = Workspace(spark)
    workspace.create_target()
    options = workspace.options(
        table_path(data_dir, "packed_files"), input_format=InputFormat.PACKED_UPLOADS
    )
    job = IngestJob(spark, options)
    job.close()
    quarantined_df = quarantine_table(spark, options.quarantine_name).read()
    corrupt_df = quarantined_df.select(
        lit("damaged").alias("outcome"), file_name("path").alias("source")
    )
    return read_outcomes(job.sink).unionByName(corrupt_df, allowMissingColumns=True)


def ingest_envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON records in delivery order, restart, and write the first record of each session to a table."""
    workspace = Workspace(spark)
    sink = FailSafeSink.open(
        spark, workspace.create_target().name, workspace.table_name(DEAD_LETTER_TABLE)
    )
    envelopes_df = read_table_stream(spark, data_dir, "envelopes")
    build_envelope_ingest_job(
        envelopes_df, workspace.state("envelopes"), sink
    ).catch_up()
    build_envelope_ingest_job(envelopes_df, workspace.state("envelopes"), sink).close()
    return read_outcomes(sink)
