"""Plans for replaying files and sharing file claims between jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from quayside.audits.claims import (
    count_keys_by_dataset,
    select_file_keys,
    preview_replay,
)
from quayside.concurrency import run_concurrently
from quayside.functions.lines import data_line_count
from quayside.maintenance.locks import migrate_locks
from quayside.plans.dataset import LIVE_CLAIM_DIR, read_live_claims, read, table_path
from quayside.plans.workspace import (
    INITIAL_BATCH,
    Workspace,
    union_outcomes,
    read_file_keys,
)
from quayside.sinks.dead_letters import with_parsed_source
from quayside.streaming.ingest import IngestJob


def file_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, per file name, whether the next poll, a relaunch or only a full replay would read it."""
    return preview_replay(
        read_live_claims(spark, data_dir), read(spark, data_dir, "landing_files")
    )


def ingest_replay_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, rerun it with fresh state and the same claims, then replay with new claims.

    Return target and dead-letter rows, tagged with the ``run_no`` that wrote them.
    The second run writes nothing because every file is already claimed.
    """
    workspace = Workspace(spark)
    target = workspace.create_target()
    dead_letters = workspace.create_dead_letters()
    for run_no, claim_dir in enumerate(["claims", "claims", "replay-claims"], start=1):
        options = workspace.options(
            table_path(data_dir, "landing_files"),
            job_name=f"launch{run_no}",
            claim_dir=workspace.path(claim_dir),
            state_dir=workspace.path(f"launch{run_no}"),
        )
        IngestJob(spark, options).close()
    outcomes_df = union_outcomes(
        target.read_with_batch(), with_parsed_source(dead_letters.read_with_batch())
    )
    return outcomes_df.select(
        regexp_extract("batch", r"^launch(\d+)", 1).cast("int").alias("run_no"), "*"
    ).drop("batch")


def ingest_replay_released(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess only files whose locks were released; return initial, written and final row counts per file."""
    workspace = Workspace(spark)
    target = workspace.create_target(read(spark, data_dir, "target_rows"))
    job = IngestJob(
        spark,
        workspace.options(table_path(data_dir, "landing_files"), released_only=True),
    )
    migrate_locks(read(spark, data_dir, "file_claims"), LIVE_CLAIM_DIR, job.ledger)
    released_df = job.ledger.released().select("file_key")
    job.close()

    target_df = target.read_with_batch()
    is_initial_batch = col("batch") == INITIAL_BATCH
    datasets = {
        "rows_before": select_file_keys(target_df.filter(is_initial_batch)),
        "loaded": select_file_keys(target_df.filter(~is_initial_batch)),
        "dead": read_file_keys(job.sink)["dead"],
        "rows_after": select_file_keys(target_df),
    }
    return (
        released_df.join(
            job.ledger.claims().select("file_key", "upload_id"), "file_key"
        )
        .join(count_keys_by_dataset("file_key", datasets), "file_key", "left")
        .fillna(0, list(datasets))
    )


def ingest_shared_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two jobs concurrently on shared uploads and claims; report the claiming job and row counts per file."""
    workspace = Workspace(spark)
    workspace.create_target()
    uploads_df = read(spark, data_dir, "landing_files")
    make_options = partial(
        workspace.options, table_path(data_dir, "landing_files"), shared_claims=True
    )
    jobs = [IngestJob(spark, make_options(job_name=name)) for name in ("a", "b")]
    run_concurrently(spark, [job.catch_up for job in jobs])
    run_concurrently(spark, [job.close for job in jobs])

    return (
        workspace.ledger()
        .claims()
        .join(
            uploads_df.select(
                "upload_id", data_line_count("content").alias("data_lines")
            ),
            "upload_id",
        )
        .join(
            count_keys_by_dataset("file_key", read_file_keys(jobs[0].sink)),
            "file_key",
            "left",
        )
        .fillna(0, ["loaded", "dead"])
        .select("file_key", "upload_id", "data_lines", "job", "loaded", "dead")
        .withColumn("duplicates", expr("data_lines - loaded - dead"))
    )
