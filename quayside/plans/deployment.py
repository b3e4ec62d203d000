"""Launch multiple ingestion jobs from stored configuration."""

import logging
import re
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from quayside.concurrency import run_concurrently
from quayside.functions.lines import data_line_count
from quayside.maintenance.locks import migrate_locks
from quayside.options import IngestOptions, InvalidOptions
from quayside.plans.dataset import read_table_schemas, read, table_path
from quayside.plans.workspace import Workspace
from quayside.sinks.tables import MissingTable
from quayside.streaming.ingest import IngestJob

log = logging.getLogger(__name__)

REPORT_SCHEMA = "job_name string, status string, files bigint, loaded bigint, dead bigint, duplicates bigint"


class JobReport(NamedTuple):
    """A job's admitted file count and data line counts by outcome. All counts are zero for a rejected job."""

    job_name: str
    status: str
    files: int = 0
    loaded: int = 0
    dead: int = 0
    duplicates: int = 0


def ingest_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured jobs concurrently, with isolated tables and claims, and return one report row per job.

    A job with invalid options or a missing target table is rejected before it reads any files.
    """
    launch = partial(_run_job, spark, data_dir, read_table_schemas(spark, data_dir))
    reports = run_concurrently(
        spark,
        [
            partial(launch, row)
            for row in read(spark, data_dir, "job_options").collect()
        ],
    )
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def _run_job(
    spark: SparkSession, data_dir: str, tables: Mapping[str, StructType], stored: Row
) -> JobReport:
    workspace = Workspace(spark)
    if stored.output_table in tables:
        workspace.create_table(
            _make_identifier("target", stored.output_table), tables[stored.output_table]
        )
    try:
        job = IngestJob(
            spark,
            _build_options(workspace, table_path(data_dir, "landing_files"), stored),
        )
    except (InvalidOptions, MissingTable) as exc:
        log.warning("job %s refused: %s", stored.job_name, exc)
        return JobReport(
            stored.job_name,
            "missing_target" if isinstance(exc, MissingTable) else "bad_options",
        )
    migrate_locks(read(spark, data_dir, "file_claims"), stored.claim_dir, job.ledger)
    job.close()
    return _build_report(stored.job_name, job)


def _build_options(workspace: Workspace, input_path: str, stored: Row) -> IngestOptions:
    """Build job options from a stored config row, using defaults for null settings."""
    settings = {
        "job_name": _make_identifier("job", stored.job_name),
        "path_glob": stored.input_glob,
        "claim_dir": workspace.path(_make_identifier("claims", stored.claim_dir)),
        "poll_seconds": stored.poll_seconds,
        "gap_seconds": stored.gap_seconds,
        "delimiter": stored.field_delimiter,
        "target_table": workspace.table_name(
            _make_identifier("target", stored.output_table)
        ),
        "dead_letter_table": workspace.table_name(
            _make_identifier("dead", stored.dead_letter_table)
        ),
    }
    return workspace.options(
        input_path,
        **{name: value for name, value in settings.items() if value is not None},
    )


def _make_identifier(prefix: str, name: str) -> str:
    """Sanitize and prefix a free-text name so it is valid as a table or directory name."""
    return f"{prefix}_{re.sub(r'[^A-Za-z0-9]', '_', name)}"


def _build_report(job_name: str, job: IngestJob) -> JobReport:
    admitted_df = job.source.backlog().join(
        job.ledger.claims().filter("job IS NOT NULL"), "upload_id", "left_semi"
    )
    file_count, line_count = admitted_df.select(
        count("*"), coalesce(F.sum(data_line_count("content")), lit(0))
    ).first()
    loaded_count = job.sink.target.read().count()
    dead_letter_count = job.sink.dead_letters.read().count()
    return JobReport(
        job_name,
        "ok",
        file_count,
        loaded_count,
        dead_letter_count,
        line_count - loaded_count - dead_letter_count,
    )
